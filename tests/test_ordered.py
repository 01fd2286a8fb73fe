import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens.operators import ordered, skew
from feedlens.operators.histograms import histogram
from feedlens.operators.series import fill_gaps
from tests.comparing import collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

RUNNING_AGGREGATES = {
    "sum_before": ordered.total("value"),
    "max_before": ordered.max_aggregate("value"),
}
OVERALL_AGGREGATES = {"min_overall": ordered.least("value")}


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    return [
        (rng.choice("aaab"), step, rng.choice([None, *range(-5, 9)]))
        for step in range(200)
    ]


@pytest.fixture
def frame(spark, records):
    return spark.createDataFrame(records, "key string, step long, value long")


@pytest.mark.parametrize("accumulate", [ordered.accumulate, ordered.accumulate_small])
def test_running_aggregates_match_reference_computation(frame, records, accumulate):
    expected = []
    for key, step, value in records:
        group = [(s, v) for k, s, v in records if k == key and v is not None]
        preceding = [v for s, v in group if s < step]
        group_min = min(v for _, v in group)
        expected.append(
            (key, step, value, sum(preceding), max(preceding, default=None), group_min)
        )
    assert collect_rows(
        accumulate(frame, ["key"], ["step"], RUNNING_AGGREGATES, OVERALL_AGGREGATES)
    ) == sorted(expected)


def test_mid_ranks_match_pandas(frame, records):
    pandas_df = pd.DataFrame(records, columns=["key", "step", "value"]).dropna()
    expected = list(zip(pandas_df.step, pandas_df.groupby("key").value.rank()))
    assert (
        collect_rows(ordered.add_mid_ranks(frame, ["key"], "value"), "step", "mid_rank")
        == expected
    )


def test_rows_are_numbered_without_gaps_in_descending_order(frame):
    numbered_df = ordered.add_row_numbers(frame, [], [F.desc("step")], "number")
    assert collect_rows(numbered_df, "number", "step") == [
        (n, 199 - n) for n in range(200)
    ]


def test_exact_quantiles_are_not_interpolated(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (7.0,), (None,)], "x double")
    assert collect_rows(ordered.exact_quantiles(df, [], "x", 4)) == [
        (1, 1.0),
        (2, 1.0),
        (3, 7.0),
    ]


def test_heavy_groups_detects_skewed_key_and_ignores_uniform_keys(spark):
    events_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    assert skew.heavy_groups(events_df, ["id"]) is None
    skewed_df = events_df.where(skew.heavy_groups(events_df, ["key"]))
    assert skewed_df.where("key = -1").count() == 10_000
    assert skewed_df.count() < 11_000


def test_explode_range_covers_every_index_across_chunks(spark):
    limits_df = spark.createDataFrame([(1,), (10_000,), (25_001,)], "n long")
    totals_df = (
        skew.explode_range(limits_df, "n", "i")
        .groupBy("n")
        .agg(F.count("i"), F.sum("i"))
    )
    assert collect_rows(totals_df) == [
        (n, n, n * (n - 1) // 2) for n in (1, 10_000, 25_001)
    ]


def test_gaps_are_filled_within_each_series(spark):
    points = [("a", 2, 5), ("a", 8, 6), ("b", 4, 7)]
    series_df = spark.createDataFrame(points, "k string, x int, n long")
    assert collect_rows(fill_gaps(series_df, "x", ["k"], step=2)) == [
        *[("a", 2, 5), ("a", 4, 0), ("a", 6, 0), ("a", 8, 6)],
        ("b", 4, 7),
    ]


@pytest.mark.parametrize(
    "values, counts",
    [([0.0, 0.5, 4.0, None], [2, 0, 0, 1]), ([3.0, 3.0], [2, 0, 0, 0])],
)
def test_histogram_includes_max_value_and_empty_bins(spark, values, counts):
    df = spark.createDataFrame([(value,) for value in values], "x double")
    assert collect_rows(histogram(df, "x", 4), "bin", "count") == list(
        enumerate(counts, 1)
    )
