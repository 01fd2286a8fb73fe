"""Entry points for planning, validating and analysing experiments."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.defaults import AA_TEST_END, AA_TEST_START, SEED, TEST_END, TEST_START
from feedlens.operators.events import app_events
from feedlens.operators.histograms import histogram
from feedlens.operators.ordered import add_mid_ranks
from feedlens.operators.ranges import filter_date_range
from feedlens.operators.significance import mann_whitney_test, welch_test
from feedlens.plans.experiments import (
    bootstrap,
    cuped,
    effects,
    guardrails,
    launch,
    reports,
    splits,
    summaries,
    units,
)
from feedlens.sources.inputs import read_experiments, read_feed, read_logs
from feedlens.sources.shared import materialize
from feedlens.sources.warehouse import Warehouse

_EXPERIMENTS_PER_WRITE = 200


def _load_experiment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return units.experiment_units(
        read_feed(spark, data_dir), read_experiments(spark, data_dir)
    )


def experiment_power_plan(
    spark: SparkSession,
    data_dir: str,
    start: date = AA_TEST_START,
    end: date = AA_TEST_END,
    lifts: Sequence[int] = launch.LIFTS,
) -> DataFrame:
    """Estimate the sample size per arm for each percentage lift from a baseline week's variance."""
    user_metrics = units.count_actions(
        filter_date_range(read_feed(spark, data_dir), start, end), ["user_id"]
    )
    return launch.required_sample_sizes(user_metrics, lifts)


def experiment_assignment(
    spark: SparkSession,
    data_dir: str,
    arms: int = launch.ARMS,
    warehouse: Warehouse | None = None,
    table: str = "assignments",
) -> DataFrame:
    """Assign every user to an arm of every experiment; stored assignments are never changed."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table(table, "experiment string, user_id bigint, arm int")
    users = app_events(*read_logs(spark, data_dir)).select("user_id").distinct()
    names = (
        row.experiment for row in read_experiments(spark, data_dir).toLocalIterator()
    )
    for name_batch in batched(names, _EXPERIMENTS_PER_WRITE):
        assignments = launch.assign_arms(users, name_batch, arms)
        target.insert_missing(assignments, ["experiment", "user_id"])
    return target.read()


def aa_split_check(
    spark: SparkSession,
    data_dir: str,
    start: date = AA_TEST_START,
    end: date = AA_TEST_END,
    arms: tuple[int, int] = (2, 3),
    seed: int = SEED,
    replicates: int = splits.REPLICATES,
    size: int = splits.SAMPLE_SIZE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run an A/A test that estimates the false positive rate by resampling two untreated arms.

    Writes the tables ``aa_p_values``, ``aa_p_value_histogram`` and ``aa_ctr_histogram``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    pool = splits.build_ctr_pool(
        units.compared_units(read_feed(spark, data_dir), start, end, *arms)
    )
    p_values = warehouse.store(
        "aa_p_values", splits.aa_p_values(pool, size, replicates, seed)
    )
    warehouse.store(
        "aa_p_value_histogram", histogram(p_values, "p_value", 10, bounds=(0.0, 1.0))
    )
    warehouse.store("aa_ctr_histogram", summaries.arm_histograms(pool))
    return reports.aa_report(pool, p_values, arms, replicates)


def aa_pvalues(
    spark: SparkSession,
    data_dir: str,
    start: date = AA_TEST_START,
    end: date = AA_TEST_END,
    arms: Sequence[int] | None = (2, 3),
    seed: int = SEED,
    replicates: int = splits.REPLICATES,
    size: int = splits.SAMPLE_SIZE,
) -> DataFrame:
    """Return the Welch's t-test p-value for user CTR per replicate and pair of the given arms."""
    pool = splits.build_ctr_pool(
        units.arm_units(read_feed(spark, data_dir), start, end, arms)
    )
    return splits.aa_p_values(pool, size, replicates, seed)


def aa_pvalue_distribution(
    spark: SparkSession,
    data_dir: str,
    start: date = AA_TEST_START,
    end: date = AA_TEST_END,
    seed: int = SEED,
) -> DataFrame:
    """Return the A/A p-value CDF per pair of arms; a valid split gives uniform p-values."""
    return splits.p_value_distribution(
        aa_pvalues(spark, data_dir, start, end, None, seed)
    )


def resample_users(
    spark: SparkSession,
    data_dir: str,
    start: date = AA_TEST_START,
    end: date = AA_TEST_END,
    arms: Sequence[int] = (2, 3),
    seed: int = SEED,
    replicates: int = 100,
    size: int = splits.SAMPLE_SIZE,
) -> DataFrame:
    """Draw reproducible fixed-size samples with replacement from each arm's users."""
    pool = splits.build_ctr_pool(
        units.arm_units(read_feed(spark, data_dir), start, end, arms)
    )
    return splits.resample(pool, size, replicates, seed)


def experiment_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every experiment for sample ratio mismatch and users in multiple arms."""
    return splits.audit_splits(
        read_feed(spark, data_dir), read_experiments(spark, data_dir)
    )


def user_ctr(
    spark: SparkSession,
    data_dir: str,
    start: date = TEST_START,
    end: date = TEST_END,
    arms: Sequence[int] = (1, 2),
) -> DataFrame:
    """Return likes, views and CTR per user in each of the given arms."""
    return units.arm_units(read_feed(spark, data_dir), start, end, arms)


def preview_units(
    spark: SparkSession,
    data_dir: str,
    start: date = TEST_START,
    end: date = TEST_END,
    arms: Sequence[int] = (1, 2),
    rows: int = 5,
) -> DataFrame:
    """Return the first rows of the per-user metrics as a sanity check before the analysis."""
    return (
        user_ctr(spark, data_dir, start, end, arms)
        .orderBy("user_id", "exp_group")
        .limit(rows)
    )


def ctr_mid_ranks(
    spark: SparkSession,
    data_dir: str,
    start: date = TEST_START,
    end: date = TEST_END,
    arms: Sequence[int] = (1, 2),
) -> DataFrame:
    """Rank users by CTR across the given arms, assigning the average rank to ties."""
    pool = materialize(
        splits.filter_non_null_ctr(user_ctr(spark, data_dir, start, end, arms))
    )
    ranked = add_mid_ranks(pool, [], "ctr")
    return ranked.select("exp_group", "user_id", "ctr", "ties", "mid_rank")


def ab_test_report(
    spark: SparkSession,
    data_dir: str,
    start: date = TEST_START,
    end: date = TEST_END,
    control: int = 1,
    treatment: int = 2,
    seed: int = SEED,
    replicates: int = bootstrap.REPLICATES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compare two arms' CTR with Welch's t-test, the Mann-Whitney U test and a Poisson bootstrap.

    Writes the tables ``ab_ctr_histogram`` and ``ab_bootstrap_histogram``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = read_feed(spark, data_dir)
    arm_units = materialize(units.compared_units(feed, start, end, control, treatment))
    bootstrap_ctrs = materialize(
        bootstrap.bootstrap_ctr(arm_units, ["exp_group"], replicates, seed)
    )
    warehouse.store("ab_ctr_histogram", summaries.arm_histograms(arm_units))
    warehouse.store("ab_bootstrap_histogram", summaries.arm_histograms(bootstrap_ctrs))
    return reports.ab_report(arm_units, bootstrap_ctrs, (control, treatment))


def welch_ttest(
    spark: SparkSession,
    data_dir: str,
    start: date = TEST_START,
    end: date = TEST_END,
    control: int = 1,
    treatment: int = 2,
    metric: str = "ctr",
) -> DataFrame:
    """Run Welch's t-test on a per-user metric and include both arms' summary statistics."""
    arm_units = units.compared_units(
        read_feed(spark, data_dir), start, end, control, treatment
    )
    return welch_test(arm_units, [], metric)


def mann_whitney(
    spark: SparkSession,
    data_dir: str,
    start: date = TEST_START,
    end: date = TEST_END,
    control: int = 1,
    treatment: int = 2,
    metric: str = "ctr",
) -> DataFrame:
    """Run the Mann-Whitney U test on a per-user metric between two arms."""
    arm_units = units.compared_units(
        read_feed(spark, data_dir), start, end, control, treatment
    )
    return mann_whitney_test(arm_units, [], metric)


def poisson_bootstrap(
    spark: SparkSession,
    data_dir: str,
    start: date = TEST_START,
    end: date = TEST_END,
    arms: Sequence[int] = (1, 2),
    seed: int = SEED,
    replicates: int = bootstrap.REPLICATES,
) -> DataFrame:
    """Return the distribution of each arm's pooled CTR from a user-level Poisson bootstrap."""
    arm_units = user_ctr(spark, data_dir, start, end, arms)
    return bootstrap.bootstrap_ctr(arm_units, ["exp_group"], replicates, seed)


def linearized_ab_test(
    spark: SparkSession,
    data_dir: str,
    start: date = TEST_START,
    end: date = TEST_END,
    pairs: Sequence[tuple[int, int]] = ((0, 3), (1, 2)),
) -> DataFrame:
    """Test pairs of arms on user CTR and linearized likes to compare the metrics' sensitivity."""
    arms = sorted({arm for pair in pairs for arm in pair})
    return effects.linearization_study(
        user_ctr(spark, data_dir, start, end, arms), pairs
    )


def experiment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likes, views, CTR and linearized likes per user in every experiment."""
    return units.linearize(
        _load_experiment_units(spark, data_dir), ["experiment"]
    ).drop("role", "control_ctr")


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size, mean user CTR and pooled CTR for each arm of every experiment."""
    return summaries.summarize_arms(
        _load_experiment_units(spark, data_dir), read_experiments(spark, data_dir)
    )


def ctr_histogram(
    spark: SparkSession, data_dir: str, bins: int = summaries.CTR_BINS
) -> DataFrame:
    """Build user CTR histograms for both arms of every experiment, using shared bins."""
    return summaries.ctr_histograms(_load_experiment_units(spark, data_dir), bins)


def experiment_quantile_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the arms of every experiment at each decile of user CTR."""
    return summaries.decile_effects(_load_experiment_units(spark, data_dir))


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on four metrics per experiment, corrected for multiple comparisons."""
    return effects.build_scorecard(
        _load_experiment_units(spark, data_dir), read_experiments(spark, data_dir)
    )


def experiment_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney U tests per experiment to detect shifts that a test of means misses."""
    return effects.rank_tests(
        _load_experiment_units(spark, data_dir), read_experiments(spark, data_dir)
    )


def experiment_pooled_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every experiment's difference in pooled CTR without resampling."""
    return effects.pooled_ctr_test(_load_experiment_units(spark, data_dir))


def bootstrap_ctr_interval(
    spark: SparkSession,
    data_dir: str,
    level: float = 0.95,
    seed: int = SEED,
    replicates: int = bootstrap.REPLICATES,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each experiment's difference in pooled CTR."""
    return bootstrap.difference_intervals(
        _load_experiment_units(spark, data_dir), level, replicates, seed
    )


def experiment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's cumulative CTR effect and its significance by day."""
    return effects.daily_trend(
        read_feed(spark, data_dir), read_experiments(spark, data_dir)
    )


def experiment_segment_effects(
    spark: SparkSession,
    data_dir: str,
    start: date = TEST_START,
    end: date = TEST_END,
    control: int = 1,
    treatment: int = 2,
) -> DataFrame:
    """Test the CTR effect per gender, OS and age slice, controlling the false discovery rate."""
    events = filter_date_range(read_feed(spark, data_dir), start, end)
    arm_events = events.filter(F.col("exp_group").isin(control, treatment))
    return effects.slice_effects(
        arm_events.select("*", units.arm_role(control, treatment))
    )


def experiment_cuped(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Test every experiment's likes with CUPED, using pre-experiment likes as the covariate."""
    experiments = read_experiments(spark, data_dir)
    return cuped.cuped_likes_test(read_feed(spark, data_dir), experiments, days)


def experiment_churn_guardrail(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compare churn rates between arms in the ``days`` days after each experiment ends."""
    experiments = read_experiments(spark, data_dir)
    return guardrails.churn_test(*read_logs(spark, data_dir), experiments, days)
