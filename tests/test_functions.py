import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from feedlens.functions import periods
from feedlens.functions.distributions import normal_p_value, student_p_value
from feedlens.functions.labels import gender_label, slice_labels
from feedlens.functions.metrics import ctr_percent
from tests.building import utc_time
from tests.comparing import collect_rows


def evaluate(spark, *expressions):
    return collect_rows(
        spark.range(1).select(*(e.alias(f"c{i}") for i, e in enumerate(expressions)))
    )[0]


def test_buckets_and_days_are_end_exclusive(spark):
    before_midnight = F.lit(utc_time("04-20 23:59:59.999999"))
    midnight = F.lit(utc_time("04-21"))
    assert evaluate(
        spark,
        periods.start_of_bucket(before_midnight),
        periods.utc_date(before_midnight),
    ) == (
        utc_time("04-20 23:45"),
        date(2022, 4, 20),
    )
    assert evaluate(
        spark, periods.start_of_bucket(midnight), periods.utc_date(midnight)
    ) == (
        utc_time("04-21"),
        date(2022, 4, 21),
    )


def test_utc_date_floors_pre_epoch_timestamps(spark):
    assert evaluate(spark, periods.utc_date(F.timestamp_micros(F.lit(-1)))) == (
        date(1969, 12, 31),
    )


def test_day_shift_is_24_hours_across_dst_transition(spark):
    shifted_ts = periods.shift_timestamp(F.lit(utc_time("03-12 12:00")), periods.DAY)
    assert evaluate(spark, shifted_ts) == (utc_time("03-13 12:00"),)


def test_current_bucket_start_accepts_naive_and_aware_datetimes():
    utc_plus_3 = timezone(timedelta(hours=3))
    for now in (
        datetime(2022, 4, 21, 18, 50),
        datetime(2022, 4, 21, 21, 45, tzinfo=utc_plus_3),
    ):
        assert periods.current_bucket_start(now) == utc_time("04-21 18:45")


def test_ctr_percent_rounds_half_to_even_and_is_null_without_views(spark):
    counts_df = spark.createDataFrame(
        [(1, 32), (3, 32), (5, 0)], "likes long, views long"
    )
    assert collect_rows(counts_df.select(ctr_percent())) == [(3.12,), (9.38,), (None,)]


def test_slice_labels_keep_values_verbatim(spark):
    profiles = [(1, -1, "iOS "), (None, None, "")]
    users_df = spark.createDataFrame(profiles, "gender int, age int, os string")
    assert collect_rows(
        users_df.withColumn("gender", gender_label()).select(slice_labels())
    ) == [
        (["gender - female", "age - unknown", "os - "],),
        (["gender - male", "age - -1", "os - iOS "],),
    ]


@pytest.mark.parametrize("t", [0.0, -0.3, 2.5, 12.0])
def test_p_values_match_closed_forms(spark, t):
    normal_p = math.erfc(abs(t) / math.sqrt(2))
    expected = (
        1 - 2 * math.atan(abs(t)) / math.pi,
        1 - abs(t) / math.sqrt(2 + t * t),
        normal_p,
    )
    student_exprs = (student_p_value(F.lit(t), F.lit(dof)) for dof in (1, 2))
    p_values = evaluate(spark, *student_exprs, normal_p_value(F.lit(t)))
    assert p_values == pytest.approx(expected, rel=1e-12, abs=0)
    assert evaluate(spark, student_p_value(F.lit(t), F.lit(1e9))) == pytest.approx(
        (normal_p,), 1e-4
    )


def test_p_values_are_null_for_null_statistics(spark):
    null_col = F.lit(None).cast("double")
    p_values = evaluate(
        spark, student_p_value(null_col, null_col), normal_p_value(null_col)
    )
    assert p_values == (None, None)
