"""DuckDB reference queries for the experiment jobs, using their default parameters.

For resampling jobs, only the input units are covered; their tests check the remaining results
against theoretical values.
"""

from feedlens.plans.duckdb_sql import (
    CTR,
    LIKES,
    LOGS,
    SLICE_LABELS,
    VIEWS,
    days,
    normal_p_value,
    student_p_value,
)

_AA_WEEK = "date BETWEEN DATE '2022-03-28' AND DATE '2022-04-03'"
_TEST_WEEK = "date BETWEEN DATE '2022-04-04' AND DATE '2022-04-10'"
_COUNTERS = f"{LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr"
_CONTROL = "FILTER (role = 'control')"
_TREATMENT = "FILTER (role = 'treatment')"

UNITS = f"""
    {LOGS},
    arms AS (
        SELECT experiment, start_date, end_date, unnest(['control', 'treatment']) AS role,
            unnest([control_group, treatment_group]) AS exp_group
        FROM experiments
    ),
    served AS (FROM arms JOIN feed USING (exp_group) WHERE date BETWEEN start_date AND end_date),
    units AS (
        SELECT *, likes - views * (
            sum(likes) {_CONTROL} OVER whole / nullif(sum(views) {_CONTROL} OVER whole, 0)
        ) AS linearized_likes
        FROM (
            SELECT experiment, role, exp_group, user_id, {_COUNTERS}
            FROM served GROUP BY experiment, role, exp_group, user_id
        )
        WINDOW whole AS (PARTITION BY experiment)
    )"""

_TEST_UNITS = f"""
    {LOGS},
    test_units AS (
        SELECT exp_group, user_id, {_COUNTERS} FROM feed WHERE {_TEST_WEEK}
        GROUP BY exp_group, user_id
    ),
    compared AS (
        SELECT *, if(exp_group = 1, 'control', 'treatment') AS role, ctr AS value
        FROM test_units WHERE exp_group IN (1, 2)
    )"""


def welch(relation: str, keys: str = "") -> str:
    """Build SQL for Welch's t-test of ``value`` by ``role``; non-empty ``keys`` ends in a comma."""
    return f"""
        SELECT * EXCLUDE (a, b), {student_p_value()} AS p_value
        FROM (
            SELECT *, var_control / n_control AS a, var_treatment / n_treatment AS b,
                mean_treatment - mean_control AS mean_diff,
                mean_diff / sqrt(nullif(a + b, 0)) AS t,
                pow(nullif(a + b, 0), 2)
                    / (a * a / (n_control - 1) + b * b / (n_treatment - 1)) AS df
            FROM (
                SELECT {keys}
                    count(value) {_CONTROL} AS n_control, count(value) {_TREATMENT} AS n_treatment,
                    avg(value) {_CONTROL} AS mean_control,
                    avg(value) {_TREATMENT} AS mean_treatment,
                    var_samp(value) {_CONTROL} AS var_control,
                    var_samp(value) {_TREATMENT} AS var_treatment
                FROM {relation} GROUP BY ALL
            )
        )
    """


def _mann_whitney(relation: str, keys: str = "") -> str:
    return f"""
        SELECT {keys} n_control, n_treatment, u, z, {normal_p_value("z")} AS p_value
        FROM (
            SELECT *, nullif(n_control * n_treatment, 0) AS pairs, n_control + n_treatment AS n,
                if(pairs > 0, rank_sum - n_treatment * (n_treatment + 1) / 2, NULL) AS u,
                (abs(u - pairs / 2) - 0.5)
                    / sqrt(nullif(pairs / 12 * (n + 1 - tied / (n * (n - 1))), 0)) AS z
            FROM (
                SELECT {keys}
                    count(value) {_CONTROL} AS n_control, count(value) {_TREATMENT} AS n_treatment,
                    sum(first_rank + (ties - 1) / 2) {_TREATMENT} AS rank_sum,
                    sum(ties * ties - 1) AS tied
                FROM (
                    SELECT *, rank() OVER (PARTITION BY {keys} true ORDER BY value) AS first_rank,
                        nullif(count(value) OVER (PARTITION BY {keys} value), 0) AS ties
                    FROM {relation}
                )
                GROUP BY ALL
            )
        )
    """


def _metric_values(*metrics: str) -> str:
    return f"""(
        SELECT experiment, role, unnest({list(metrics)}) AS metric,
            unnest([{", ".join(metrics)}]) AS value
        FROM experiments LEFT JOIN units USING (experiment)
    )"""


_SCORECARD_VALUES = _metric_values("likes", "views", "ctr", "linearized_likes")

EXPERIMENT_UNITS = f"WITH {UNITS} SELECT * EXCLUDE (role) FROM units"

USER_CTR = f"WITH {_TEST_UNITS} SELECT * EXCLUDE (role, value) FROM compared"

SAMPLING_POOL = f"""
    WITH {LOGS}
    SELECT exp_group, user_id, {_COUNTERS} FROM feed WHERE {_AA_WEEK} AND exp_group IS NOT NULL
    GROUP BY exp_group, user_id HAVING views > 0
"""

FIRST_UNITS = f"{USER_CTR} ORDER BY user_id, exp_group LIMIT 5"

CTR_MID_RANKS = f"""
    WITH {_TEST_UNITS}
    SELECT exp_group, user_id, ctr, count(*) OVER (PARTITION BY ctr) AS ties,
        rank() OVER (ORDER BY ctr) + (ties - 1) / 2 AS mid_rank
    FROM compared WHERE views > 0
"""

WELCH_TEST = f"WITH {_TEST_UNITS} {welch('compared')}"

MANN_WHITNEY_TEST = f"WITH {_TEST_UNITS} {_mann_whitney('compared')}"

LINEARIZATION_STUDY = f"""
    WITH {_TEST_UNITS},
    pairs AS (
        SELECT *, (
            SELECT sum(likes) / nullif(sum(views), 0) FROM test_units WHERE exp_group = control
        ) AS control_ctr
        FROM (VALUES (0, 3), (1, 2)) pairs(control, treatment)
    ),
    paired AS (
        SELECT pairs.*, if(exp_group = control, 'control', 'treatment') AS role,
            unnest(['ctr', 'linearized_likes']) AS metric,
            unnest([ctr, likes - views * control_ctr]) AS value
        FROM pairs LEFT JOIN test_units ON exp_group IN (control, treatment)
    )
    SELECT control, treatment, metric, control_ctr, n_control, n_treatment,
        -mean_diff AS mean_diff, -t AS t, df, p_value
    FROM ({welch("paired", "control, treatment, metric, control_ctr,")})
"""

ARM_SUMMARY = f"""
    WITH {UNITS}
    SELECT experiment, role, exp_group, count(user_id) AS users, count(ctr) AS users_with_views,
        coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(views), 0)::BIGINT AS views,
        avg(ctr) AS mean_ctr, stddev_samp(ctr) AS std_ctr,
        sum(likes) / nullif(sum(views), 0) AS pooled_ctr
    FROM arms LEFT JOIN units USING (experiment, role, exp_group) GROUP BY ALL
"""

CTR_HISTOGRAMS = f"""
    WITH {UNITS},
    binned AS (
        SELECT experiment, exp_group, user_id,
            min(ctr) OVER (PARTITION BY experiment) AS lo,
            max(ctr) OVER (PARTITION BY experiment) AS hi,
            if(hi = lo, 1, least(50, 1 + floor((ctr - lo) / (hi - lo) * 50)))::INT AS bin
        FROM units WHERE views > 0
    ),
    bins AS (
        SELECT *, unnest(range(1, 51))::INT AS bin
        FROM (SELECT DISTINCT experiment, exp_group, lo, hi FROM binned)
    )
    SELECT experiment, exp_group, bin, lo + (hi - lo) * (bin - 1) / 50 AS bin_low,
        lo + (hi - lo) * bin / 50 AS bin_high, count(user_id) AS users
    FROM bins NATURAL LEFT JOIN binned GROUP BY ALL
"""

DECILE_EFFECTS = f"""
    WITH {UNITS},
    sorted AS (
        SELECT experiment, list(ctr ORDER BY ctr) {_CONTROL} AS control,
            list(ctr ORDER BY ctr) {_TREATMENT} AS treatment, unnest(range(1, 10))::INT AS decile
        FROM units WHERE views > 0 GROUP BY experiment HAVING count(DISTINCT role) = 2
    )
    SELECT experiment, decile,
        control[ceil(decile * len(control) / 10)::BIGINT] AS control_ctr,
        treatment[ceil(decile * len(treatment) / 10)::BIGINT] AS treatment_ctr,
        treatment_ctr - control_ctr AS ctr_diff
    FROM sorted
"""

SCORECARD = f"""
    WITH {UNITS},
    tests AS (
        SELECT *, p_value * (
            count(p_value) OVER (PARTITION BY experiment)
            - row_number() OVER (PARTITION BY experiment ORDER BY p_value) + 1
        ) AS scaled
        FROM ({welch(_SCORECARD_VALUES, "experiment, metric,")})
    )
    SELECT experiment, metric, n_control, n_treatment, mean_diff, t, df, p_value,
        if(p_value IS NULL, NULL, least(
            1, max(scaled) OVER (PARTITION BY experiment ORDER BY p_value)
        )) AS p_holm
    FROM tests
"""

RANK_TESTS = f"""
    WITH {UNITS} {_mann_whitney(_metric_values("likes", "views", "ctr"), "experiment, metric,")}
"""

POOLED_CTR_TESTS = f"""
    WITH {UNITS},
    pooled AS (
        SELECT experiment, role, p,
            count(*) / (count(*) - 1) * sum(pow(likes - p * views, 2)) / pow(sum(views), 2) AS var
        FROM (
            SELECT *, sum(likes) OVER arm / sum(views) OVER arm AS p FROM units
            WINDOW arm AS (PARTITION BY experiment, role)
        )
        GROUP BY ALL HAVING count(*) > 1 AND sum(views) > 0
    )
    SELECT *, {normal_p_value("abs(z)")} AS p_value
    FROM (
        SELECT experiment, max(p) {_CONTROL} AS control_ctr, max(p) {_TREATMENT} AS treatment_ctr,
            sqrt(sum(var)) AS std_error, (treatment_ctr - control_ctr) / nullif(std_error, 0) AS z
        FROM pooled GROUP BY experiment HAVING count(*) = 2
    )
"""

DAILY_TREND = f"""
    WITH {UNITS},
    so_far AS (
        SELECT calendar.experiment, calendar.date, role, user_id,
            {LIKES} / nullif({VIEWS}, 0) AS value
        FROM (SELECT experiment, {days("start_date", "end_date")} AS date FROM experiments) calendar
        LEFT JOIN served ON served.experiment = calendar.experiment AND served.date <= calendar.date
        GROUP BY ALL
    )
    SELECT experiment, date, n_control, n_treatment, mean_diff, t, p_value
    FROM ({welch("so_far", "experiment, date,")})
"""

SLICE_EFFECTS = f"""
    WITH {LOGS},
    sliced AS (
        SELECT slice, if(exp_group = 1, 'control', 'treatment') AS role, user_id,
            {LIKES} / {VIEWS} AS value
        FROM (SELECT *, {SLICE_LABELS} AS slice FROM feed)
        WHERE {_TEST_WEEK} AND exp_group IN (1, 2)
        GROUP BY ALL HAVING {VIEWS} > 0
    ),
    tests AS (
        SELECT *, p_value * count(p_value) OVER () / row_number() OVER (ORDER BY p_value) AS scaled
        FROM ({welch("sliced", "slice,")})
    )
    SELECT slice, n_control, n_treatment, mean_diff, t, p_value,
        min(scaled) OVER (ORDER BY p_value DESC NULLS FIRST) AS q_value
    FROM tests
"""

ADJUSTED_LIKES_TESTS = f"""
    WITH {UNITS},
    earlier AS (
        SELECT experiment, user_id, count(*) AS n
        FROM experiments JOIN feed ON date BETWEEN start_date - 7 AND start_date - 1
        WHERE action = 'like' GROUP BY ALL
    ),
    adjusted AS (
        SELECT experiment, role, likes AS y, coalesce(n, 0) AS x,
            coalesce(covar_samp(x, y) OVER whole / nullif(var_samp(x) OVER whole, 0), 0) AS theta,
            y - theta * x AS value
        FROM units LEFT JOIN earlier USING (experiment, user_id)
        WINDOW whole AS (PARTITION BY experiment)
    ),
    overall AS (
        SELECT experiment, max(theta) AS theta, avg(y) {_TREATMENT} - avg(y) {_CONTROL} AS raw_diff,
            var_samp(value) / nullif(var_samp(y), 0) AS variance_ratio
        FROM adjusted GROUP BY experiment
    )
    SELECT experiment, theta, raw_diff, mean_diff AS adjusted_diff, t, p_value, variance_ratio
    FROM ({welch("adjusted", "experiment,")}) JOIN overall USING (experiment)
    WHERE n_control > 1 AND n_treatment > 1
"""

CHURN_TESTS = f"""
    WITH {UNITS},
    outcomes AS (
        SELECT experiment, role, (NOT EXISTS (
            FROM acts
            WHERE acts.user_id = units.user_id AND date BETWEEN end_date + 1 AND end_date + 7
        ))::INT AS gone
        FROM units JOIN experiments USING (experiment)
        WHERE end_date + 7 <= (SELECT max(date) FROM feed)
    )
    SELECT *, {normal_p_value("abs(z)")} AS p_value
    FROM (
        SELECT experiment, count(*) {_CONTROL} AS n_control, count(*) {_TREATMENT} AS n_treatment,
            avg(gone) {_CONTROL} AS churn_control, avg(gone) {_TREATMENT} AS churn_treatment,
            (churn_treatment - churn_control) / sqrt(
                nullif(avg(gone) * (1 - avg(gone)), 0) * (1 / n_control + 1 / n_treatment)
            ) AS z
        FROM outcomes GROUP BY experiment HAVING count(DISTINCT role) = 2
    )
"""

SPLIT_AUDIT = f"""
    WITH {LOGS},
    seen AS (
        SELECT experiment, user_id, bool_or(exp_group = control_group) AS control,
            bool_or(exp_group = treatment_group) AS treatment, count(DISTINCT exp_group) AS n_arms
        FROM experiments LEFT JOIN feed ON date BETWEEN start_date AND end_date GROUP BY ALL
    )
    SELECT *, {normal_p_value("sqrt(chi2)")} AS p_value
    FROM (
        SELECT experiment, count(*) FILTER (control) AS n_control,
            count(*) FILTER (treatment) AS n_treatment,
            count(*) FILTER (control AND treatment) AS in_both,
            count(*) FILTER (
                (control OR treatment) AND n_arms > control::INT + treatment::INT
            ) AS in_other_arm,
            pow(n_control - n_treatment, 2) / nullif(n_control + n_treatment, 0) AS chi2
        FROM seen GROUP BY experiment
    )
"""

REQUIRED_SIZES = f"""
    WITH {LOGS},
    per_user AS (
        SELECT {_COUNTERS} FROM feed WHERE {_AA_WEEK} GROUP BY user_id
    ),
    summary AS (
        SELECT metric, unnest([1, 2, 5, 10]) AS lift_percent,
            count(value) AS users, avg(value) AS mean, var_samp(value) AS variance
        FROM (VALUES ('likes'), ('views'), ('ctr')) metrics(metric)
        LEFT JOIN (FROM per_user UNPIVOT (value FOR metric IN (likes, views, ctr))) USING (metric)
        GROUP BY metric
    )
    SELECT *,
        2 * pow(2.801585, 2) * variance / nullif(pow(mean * lift_percent / 100, 2), 0)
            AS users_per_arm,
        coalesce(2 * users_per_arm <= users, false) AS feasible
    FROM summary
"""
