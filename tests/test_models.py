import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.defaults import HELD_OUT_WEEK
from feedlens.errors import ConvergenceError
from feedlens.functions.periods import BUCKET, WEEK
from feedlens.operators.events import feed_events, aggregate_user_days
from feedlens.plans.models import (
    churn,
    duckdb_sql,
    fitting,
    jobs,
    mixture,
    recommendations,
    shrinkage,
)
from feedlens.plans.models.segments import ACTIVITY_COLUMNS
from tests.building import (
    utc_time,
    append_input_files,
    make_like,
    generate_edge_case_tables,
    view,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    query_duckdb,
)
from tests.conftest import parametrize_datasets
from tests.measuring import shuffled_rows

# Maps each model job to the reference SQL for its observed columns and its learned column names.
OBSERVED = {
    jobs.churn_prediction: (duckdb_sql.CHURN_OUTCOMES, ["churn_score"]),
    jobs.like_prediction: (duckdb_sql.LIKE_OUTCOMES, ["like_score"]),
    jobs.user_segments: (duckdb_sql.USER_TOTALS, ["segment"]),
    jobs.metric_forecast: (duckdb_sql.HELD_OUT_COUNTS, ["forecast", "low", "up"]),
    jobs.smoothed_user_ctr: (
        duckdb_sql.FEED_USER_TOTALS,
        ["prior_a", "prior_b", "smoothed_ctr"],
    ),
}


def roc_auc(scores, labels):
    ranks = scores.rank()[labels]
    num_positives = labels.sum()
    return (ranks.mean() - (num_positives + 1) / 2) / (len(labels) - num_positives)


def log_loss(scores, labels):
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


@pytest.mark.parametrize(
    "job, cutoff, outcome",
    [
        (jobs.churn_prediction, "04-18", "churned"),
        (jobs.metric_forecast, "04-18", "actual"),
        (jobs.post_recommendations, "04-24", "hit"),
    ],
)
def test_held_out_rows_affect_only_the_outcome(
    spark, rough_dir, tmp_path, job, cutoff, outcome
):
    tables = generate_edge_case_tables()
    for name in ("feed_actions", "message_actions"):
        tables[name] = [row for row in tables[name] if row["time"] < utc_time(cutoff)]
    no_holdout_df = job(spark, append_input_files(tmp_path, **tables)).drop(outcome)
    assert not no_holdout_df.isEmpty()
    assert_same_rows(no_holdout_df, job(spark, rough_dir).drop(outcome))


def test_held_out_likes_do_not_affect_like_scores(spark, rough_dir, tmp_path):
    feed = generate_edge_case_tables()["feed_actions"]
    filtered_feed = [
        row
        for row in feed
        if row["action"] != "like" or row["time"] < utc_time("04-18")
    ]
    no_holdout_df = jobs.like_prediction(
        spark, append_input_files(tmp_path, feed_actions=filtered_feed)
    ).drop("liked")
    assert not no_holdout_df.isEmpty()
    assert_same_rows(
        no_holdout_df, jobs.like_prediction(spark, rough_dir).drop("liked")
    )


@parametrize_datasets("odd", "sf0.001")
@pytest.mark.parametrize("job", OBSERVED)
def test_observed_columns_match_sql_and_learned_columns_are_finite(
    spark, data_dir, job
):
    reference_sql, learned_cols = OBSERVED[job]
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df.drop(*learned_cols), reference_sql, data_dir)
    assert np.isfinite(collect_rows(result_df, *learned_cols)).all()


@parametrize_datasets("sf0.01", "sf0.1")
def test_churn_scores_outperform_active_days_baseline(spark, warehouse, data_dir):
    users = jobs.churn_prediction(spark, data_dir, warehouse=warehouse).toPandas()
    aucs = [
        roc_auc(score, users.churned)
        for score in (users.churn_score, -users.active_days)
    ]
    assert aucs[0] > aucs[1]
    assert users.churn_score.mean() == pytest.approx(users.churned.mean(), abs=0.05)
    report = warehouse.read("churn_prediction_quality").first()
    assert [report.auc, report.baseline_auc] == pytest.approx(aucs)


def test_like_scores_outperform_base_rate(spark, warehouse, sample):
    pairs = jobs.like_prediction(
        spark, sample("sf0.01"), warehouse=warehouse
    ).toPandas()
    losses = [
        log_loss(score, pairs.liked) for score in (pairs.like_score, pairs.liked.mean())
    ]
    assert losses[0] < losses[1]
    report = warehouse.read("like_prediction_quality").first()
    assert [report.log_loss, report.baseline_log_loss] == pytest.approx(losses)


def test_recommendations_are_unseen_and_outperform_popularity_baseline(
    spark, warehouse, sample
):
    pairs = query_duckdb(duckdb_sql.INTERACTIONS_AND_HITS, sample("sf0.01"))
    pairs = pairs.set_index(["user_id", "post_id"])
    seen, liked, hits = (
        set(pairs.index[pairs[flag]]) for flag in ("seen", "liked", "hit")
    )
    users = {user for user, _ in liked}
    like_counts = Counter(post for _, post in liked)
    by_popularity = sorted(
        {post for _, post in seen}, key=lambda post: (-like_counts[post], post)
    )
    baseline = {
        u: [(u, p) for p in by_popularity if (u, p) not in seen][:10]
        for u in sorted(users)
    }
    baseline_hits = sum(len(hits.intersection(recs)) for recs in baseline.values())
    expected_ranks = [
        (user, n + 1) for user, recs in baseline.items() for n in range(len(recs))
    ]

    result = collect_rows(
        jobs.post_recommendations(spark, sample("sf0.01"), warehouse=warehouse)
    )
    recommended = {(user, post): hit for user, _, post, _, hit in result}
    assert [row[:2] for row in result] == expected_ranks
    assert len(recommended) == len(result) and not seen & recommended.keys()
    assert {
        pair for pair, hit in recommended.items() if hit
    } == hits & recommended.keys()
    assert all(b[3] <= a[3] for a, b in zip(result, result[1:]) if a[0] == b[0])
    assert sum(recommended.values()) > baseline_hits
    report = collect_rows(warehouse.read("post_recommendations_quality"))
    assert report == [(len(result), sum(recommended.values()), baseline_hits)]


def test_top_k_unseen_returns_all_remaining_posts_when_fewer_than_k(spark):
    members_df = spark.createDataFrame([(1, 0)], "user_id long, taste int")
    scores_df = spark.range(50).selectExpr(
        "0 AS taste", "id AS post_id", "id div 2 AS score"
    )
    seen_df = spark.range(2, 49).selectExpr("1L AS user_id", "id AS post_id")
    top_k_df = recommendations.top_k_unseen(members_df, scores_df, seen_df, k=10)
    assert collect_rows(top_k_df, "rank", "post_id") == [(1, 49), (2, 0), (3, 1)]


def test_top_k_unseen_shuffles_history_only_for_users_who_saw_top_posts(
    spark, tmp_path
):
    members_df = spark.range(103).selectExpr("id AS user_id", "0 AS taste")
    scores_df = spark.range(1000).selectExpr(
        "0 AS taste", "id AS post_id", "-id AS score"
    )
    history = {user: {user % 5, *range(500, 1000)} for user in range(99)}
    history |= {
        99: set(),
        100: set(range(100)),
        101: set(range(101)),
        102: set(range(1, 900)),
    }
    pairs = [(user, post) for user, posts in history.items() for post in posts]
    seen_df = spark.createDataFrame(pairs, "user_id long, post_id long")
    with shuffled_rows(spark, tmp_path) as shuffle_counts:
        top_k_rows = collect_rows(
            recommendations.top_k_unseen(members_df, scores_df, seen_df, k=3)
        )
    assert top_k_rows == [
        (user, rank, post, -post)
        for user, posts in history.items()
        for rank, post in enumerate(sorted(set(range(1000)) - posts)[:3], 1)
    ]
    assert shuffle_counts.total() < len(pairs) / 4


@parametrize_datasets("odd", "sf0.1")
def test_segments_are_compact_and_converged(spark, warehouse, data_dir):
    users = jobs.user_segments(spark, data_dir, warehouse=warehouse).toPandas()
    log_activity = np.log1p(users[list(ACTIVITY_COLUMNS)])
    features = (log_activity - log_activity.mean()) / log_activity.std()
    centroids = features.groupby(users.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert (
        distances[users.index, users.segment].sum()
        <= 0.35 * (features.to_numpy() ** 2).sum()
    )
    sizes = collect_rows(warehouse.read("segment_profiles"), "segment", "users")
    assert dict(sizes) == Counter(users.segment)


def test_identical_users_share_a_segment(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path, feed_actions=[view(user, "04-01") for user in range(7)]
    )
    assert collect_rows(jobs.user_segments(spark, data_dir), "segment") == [(0,)] * 7


def test_forecast_is_robust_to_outages_and_spikes(spark, tmp_path):
    times = (utc_time("03-21") + n * BUCKET for n in range(4 * 7 * 96))
    active_times = [time for time in times if time.date() != utc_time("04-12").date()]
    feed = [
        view(1, time)
        for time in active_times
        for _ in range(4 if time.weekday() >= 5 else 2)
    ]
    data_dir = append_input_files(
        tmp_path, feed_actions=feed + [view(1, "04-13 12:00")] * 5000
    )
    views = collect_rows(
        jobs.metric_forecast(spark, data_dir).where("metric = 'views'"),
        "ts",
        "forecast",
    )
    assert [forecast for _, forecast in views] == pytest.approx(
        [2] * 5 * 96 + [4] * 2 * 96
    )


@parametrize_datasets("sf0.01", "sf0.1")
def test_forecast_outperforms_seasonal_naive_and_interval_is_calibrated(
    spark, warehouse, data_dir
):
    buckets = jobs.metric_forecast(spark, data_dir, warehouse=warehouse).toPandas()
    assert len(buckets.query("0 <= low <= forecast <= up")) == len(buckets) == 2016
    mae_by_metric = (
        (buckets.actual - buckets.forecast).abs().groupby(buckets.metric).mean()
    )
    for report in warehouse.read("metric_forecast_quality").collect():
        assert report.error == pytest.approx(mae_by_metric[report.metric])
        assert report.error < report.baseline_error
        assert 0.8 <= report.coverage <= 0.97


def mixture_log_likelihood(likes, views, low_weight, low_rate, high_rate):
    components = [
        np.log(weight) + likes * np.log(rate) + (views - likes) * np.log1p(-rate)
        for weight, rate in ((low_weight, low_rate), (1 - low_weight, high_rate))
    ]
    return np.logaddexp(*components), components[0]


def reference_em_log_likelihood(likes, views):
    params = np.random.default_rng(0).uniform(0.01, 0.99, (3, 60, 1))
    for _ in range(1000):
        log_likelihood, log_joint_low = mixture_log_likelihood(likes, views, *params)
        posteriors = np.exp(log_joint_low - log_likelihood), 1 - np.exp(
            log_joint_low - log_likelihood
        )
        rates = [
            posterior @ likes / (posterior @ views + 1e-300) for posterior in posteriors
        ]
        params = np.clip([posteriors[0].mean(axis=1), *rates], 1e-12, 1 - 1e-12)[
            :, :, None
        ]
    return log_likelihood.mean(axis=1).max()


def test_mixtures_converge_to_maximum_likelihood(spark):
    rng = np.random.default_rng(2)
    views = rng.integers(1, 80, 300)
    views_with_outlier = np.append(views, 3_000_000)
    arms = [
        (rng.binomial(views, rng.choice([0.1, 0.35], 300, p=[0.7, 0.3])), views),
        (rng.binomial(views, 0.2), views),
        (rng.binomial(views, rng.choice([0.18, 0.23], 300)), views),
        (
            np.append(rng.binomial(views, rng.beta(5, 20, 300)), 60_000),
            views_with_outlier,
        ),
        (np.append(rng.binomial(views[1:], 0.2), 70), np.append(views[1:], 70)),
        (0 * views, views),
        (views, views),
    ]
    units = [
        (arm, int(k), int(n))
        for arm, counts in enumerate(arms)
        for k, n in zip(*counts)
    ]
    units_df = spark.createDataFrame(
        [*units, (0, 5, 0)], "exp_group int, likes long, views long"
    )
    fitted = collect_rows(mixture.fit_mixtures(units_df))
    for (_, num_users, *params, log_likelihood), counts in zip(
        fitted, arms, strict=True
    ):
        assert num_users == len(counts[0]) and params[1] <= params[2]
        assert log_likelihood == pytest.approx(
            mixture_log_likelihood(*counts, *params)[0].mean(), abs=1e-6
        )
        assert log_likelihood > reference_em_log_likelihood(*counts) - 1e-4
    assert fitted[0][2:5] == pytest.approx((0.7, 0.1, 0.35), rel=0.1)


def beta_binomial_log_likelihood(likes, views, a, b):
    log_gamma = np.vectorize(math.lgamma)
    terms = [(likes, a, 1), (views - likes, b, 1), (views, a + b, -1)]
    return sum(
        sign * (log_gamma(n + shape) - log_gamma(shape)) for n, shape, sign in terms
    ).mean()


@pytest.mark.parametrize(
    "case", ["varied", "alike", "no likes", "all or nothing", "giant"]
)
def test_fitted_prior_maximizes_likelihood(spark, case):
    rng = np.random.default_rng(4)
    views = np.append(rng.integers(1, 200, 150), 10**7 if case == "giant" else 1)
    likes = {
        "varied": rng.binomial(views, rng.beta(3, 12, 151)),
        "alike": views // 4,
        "no likes": 0 * views,
        "all or nothing": views * (rng.random(151) < 0.3),
        "giant": rng.binomial(views, np.append(rng.beta(300, 900, 150), 0.02)),
    }[case]
    users_df = spark.createDataFrame(
        zip(likes.tolist(), views.tolist()), "hits long, views long"
    )
    a, b = shrinkage.fit_prior(users_df)
    factors = [1e-3, 0.03, 0.5, 0.9, 1, 1.1, 2, 30]
    candidate_priors = [(a * f, b * g) for f in factors for g in factors] + [
        (3, 12),
        (1e6, 3e6),
    ]
    max_log_likelihood = max(
        beta_binomial_log_likelihood(likes, views, *prior) for prior in candidate_priors
    )
    assert beta_binomial_log_likelihood(likes, views, a, b) > max_log_likelihood - 2e-4


def test_smoothing_shrinks_each_ctr_toward_prior_mean(spark, rough_dir):
    users = jobs.smoothed_user_ctr(spark, rough_dir).toPandas()
    prior_mean = users.prior_a / (users.prior_a + users.prior_b)
    raw_ctr = (np.minimum(users.likes, users.views) / users.views).fillna(prior_mean)
    assert (users.views == 0).any()
    assert (
        (users.smoothed_ctr - raw_ctr) * (users.smoothed_ctr - prior_mean) <= 0
    ).all()


def test_uplift_identifies_users_with_positive_treatment_effect(
    spark, warehouse, tmp_path
):
    feed = [view(9000, "04-20", os="iOS"), view(9001, "04-20", os="Android")]
    for user in range(400):
        arm, is_ios = 1 + user % 2, user % 4 < 2
        attrs = {"exp_group": arm, "os": "iOS" if is_ios else "Android"}
        likes = 3 + user % 3 + (0 if arm == 1 else 2 if is_ios else -2)
        feed += [view(user, "04-05", **attrs)] * 10 + [
            make_like(user, "04-05", **attrs)
        ] * likes
    scores_df = jobs.treatment_uplift(
        spark, append_input_files(tmp_path, feed_actions=feed), warehouse=warehouse
    )

    new_user_uplift = collect_rows(
        scores_df.where(F.col("user_id") >= 9000), "user_id", "uplift"
    )
    assert dict(new_user_uplift) == pytest.approx({9000: 0.2, 9001: -0.2}, abs=0.04)
    observed_effects = collect_rows(
        warehouse.read("treatment_uplift_quality"), "roll_out", "mean_diff"
    )
    assert dict(observed_effects) == pytest.approx({True: 0.2, False: -0.2}, abs=0.04)


def test_uplift_selects_few_users_when_treatment_has_no_effect(spark, tmp_path):
    rng, feed = np.random.default_rng(0), []
    for user in range(1000):
        attrs = {"exp_group": 1 + user % 2, "os": rng.choice(["iOS", "Android"])}
        attrs |= {"age": rng.integers(15, 60), "gender": rng.integers(2)}
        feed += [view(user, "03-20", **attrs)] * rng.integers(4)
        feed += [view(user, "04-05", **attrs)] * 10
        feed += [make_like(user, "04-05", **attrs)] * rng.binomial(10, 0.2)
    rollout_flags = collect_rows(
        jobs.treatment_uplift(spark, append_input_files(tmp_path, feed_actions=feed)),
        "roll_out",
    )
    assert len(rollout_flags) == 1000 and np.mean(rollout_flags) < 0.02


def test_reactivated_user_is_not_treated_as_new(table_of):
    feed_df = table_of(
        "feed_actions", [view(1, "01-03"), view(1, "01-04"), view(1, "04-16")]
    )
    snapshots_df = churn.build_weekly_snapshots(
        aggregate_user_days(feed_events(feed_df)), HELD_OUT_WEEK
    )
    assert collect_rows(
        snapshots_df, "week", "history_days", "known_for", "idle_for", "churned"
    ) == [
        (-15, 2, 7, 6, True),
        (-1, 3, 105, 2, True),
    ]


@pytest.mark.parametrize(
    "job, learned",
    [
        (jobs.churn_prediction, "churn_score"),
        (jobs.like_prediction, "like_score"),
        (jobs.metric_forecast, "forecast"),
    ],
)
def test_training_includes_oldest_weeks(spark, tmp_path, job, learned):
    recent_events = [
        view(n % 9, utc_time("04-04") + n * BUCKET, post_id=n)
        for n in range(3 * 7 * 96)
    ]
    old_events = [
        {**row, "user_id": 99, "time": row["time"] - 30 * WEEK} for row in recent_events
    ]
    old_events += [row for row in old_events if row["time"].hour < 6] * 3
    before, after = (
        collect_rows(
            job(spark, append_input_files(tmp_path, feed_actions=feed)), learned
        )
        for feed in (recent_events, old_events)
    )
    assert len(before) == len(after) and before != after


@pytest.mark.parametrize(
    "job", [jobs.user_segments, jobs.smoothed_user_ctr, jobs.churn_prediction]
)
def test_fit_raises_when_it_does_not_converge(spark, sample, monkeypatch, job):
    monkeypatch.setattr(fitting, "MAX_STEPS", 1)
    monkeypatch.setattr(shrinkage, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        job(spark, sample("sf0.001"))


@pytest.mark.usefixtures("as_if_large")
def test_recommends_posts_liked_by_similar_users(spark, tmp_path):
    feed = [make_like(user, "04-23", post_id=999) for user in range(40)]
    for user in range(40):
        cluster_posts = range(user % 2 * 100, user % 2 * 100 + 20)
        feed += [
            make_like(user, "04-23", post_id=post)
            for post in cluster_posts
            if post % 20 != user // 2
        ]
    top_k_df = jobs.post_recommendations(
        spark, append_input_files(tmp_path, feed_actions=feed), k=1, tastes=2
    )
    assert collect_rows(top_k_df, "user_id", "post_id") == [
        (u, u % 2 * 100 + u // 2) for u in range(40)
    ]
