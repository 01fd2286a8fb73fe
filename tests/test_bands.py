import random

import numpy as np
import pytest

from feedlens.operators.bands import BandRule, with_centred_bands, flag_anomalies

# Any nine consecutive values have a mean of 100 and a standard deviation of 8.66.
BASELINE_VALUES = [90, 100, 110] * 4 + [90]


def make_series(spark, values):
    points = [("m", ts, x if x is None else float(x)) for ts, x in enumerate(values)]
    return spark.createDataFrame(points, "metric string, ts long, value double")


def evaluate_last_point(spark, values):
    return (
        flag_anomalies(make_series(spark, values), ["metric"])
        .orderBy("ts")
        .collect()[-1]
    )


def test_computes_bounds_and_change_for_fourteenth_point(spark):
    result = evaluate_last_point(spark, [*BASELINE_VALUES, 200])
    assert (result.low, result.up) == pytest.approx((69.689111, 130.310889))
    assert result.change == pytest.approx(11 / 9)


@pytest.mark.parametrize(
    "values, alert",
    [
        pytest.param([*BASELINE_VALUES, 200], True, id="surge"),
        pytest.param([*BASELINE_VALUES, 60], True, id="drop"),
        pytest.param(
            [*BASELINE_VALUES, 65], False, id="outside the band but a small move"
        ),
        pytest.param([*BASELINE_VALUES, 120], False, id="a sharp move inside the band"),
        pytest.param([*BASELINE_VALUES[1:], 200], False, id="too little history"),
        pytest.param(
            [None, *BASELINE_VALUES[1:], 200], False, id="a hole in the history"
        ),
        pytest.param([*BASELINE_VALUES, None], False, id="no value"),
        pytest.param([0] * 13 + [5], True, id="any rise from zero"),
        pytest.param([0] * 14, False, id="zero after zero"),
        pytest.param(
            [10] * 13 + [13], True, id="a change of 0.3 in doubles is just above it"
        ),
    ],
)
def test_alert_flag_for_last_point(spark, values, alert):
    assert evaluate_last_point(spark, values).alert is alert


def test_centred_band_masks_spike_flagged_as_anomaly(spark):
    series_df = make_series(spark, [*BASELINE_VALUES, 140, *BASELINE_VALUES])
    assert with_centred_bands(series_df, ["metric"]).filter("ts = 13").first().up > 140
    assert flag_anomalies(series_df, ["metric"]).filter("ts = 13").first().alert


def test_centred_band_with_custom_rule_matches_numpy(spark):
    values = random.Random(3).choices(range(50), k=30)
    histories = {i: values[i - 4 : i] for i in range(4, 30)}
    raw_upper = {
        i: np.mean(history) + 2 * np.std(history, ddof=1)
        for i, history in histories.items()
    }
    windows = (
        [raw_upper[j] for j in range(i - 2, i + 2) if j in raw_upper] for i in range(30)
    )
    expected = [np.mean(bounds) if len(bounds) >= 3 else None for bounds in windows]
    bands_df = with_centred_bands(
        make_series(spark, values), ["metric"], BandRule(4, 2.0, min_bands=3)
    )
    assert [row.up for row in bands_df.orderBy("ts").collect()] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("parameters", [{"history": 7}, {"history": 1, "min_bands": 1}])
def test_rejects_rule_that_can_never_alert(parameters):
    with pytest.raises(ValueError):
        BandRule(**parameters)
