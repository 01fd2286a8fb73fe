"""DuckDB SQL equivalents of the monitoring jobs with their default parameters."""

from feedlens.plans.duckdb_sql import (
    CTR_PERCENT,
    LIKES,
    LOGS,
    MESSAGES,
    RUNS,
    SLICE_LABELS,
    VIEWS,
    buckets,
)

_METRICS = f"""
    count(DISTINCT user_id) FILTER (service = 'feed') AS dau_feed,
    {VIEWS} AS views, {LIKES} AS likes, {CTR_PERCENT} AS ctr,
    count(DISTINCT user_id) FILTER (service = 'messages') AS dau_msgs, {MESSAGES} AS messages"""

_GRID = f"(SELECT {buckets('min(ts)', 'max(ts)')} AS ts FROM acts) LEFT JOIN acts USING (ts)"
_POLLED = "time >= TIMESTAMP '2022-04-20' AND time < TIMESTAMP '2022-04-21 18:45'"


def bucket_series(predicate: str = "true") -> str:
    """Build SQL for the six metrics per bucket with feed rows, filtering ``acts`` by ``predicate``."""
    return f"SELECT ts, {_METRICS} FROM acts WHERE {predicate} GROUP BY ts HAVING dau_feed > 0"


def metric_series(predicate: str = "true") -> str:
    """Build SQL that unpivots ``bucket_series`` into ``metric, ts, value`` rows."""
    return f"""
        SELECT metric, ts, value::DOUBLE AS value FROM ({bucket_series(predicate)})
        UNPIVOT INCLUDE NULLS (
            value FOR metric IN (dau_feed, views, likes, ctr, dau_msgs, messages)
        )
    """


def _with_bands(series: str, keys: str, rows_after: int, width: str = "3.5") -> str:
    return f"""
        SELECT *,
            if(count(mean) OVER near >= 5, avg(mean - {width} * std) OVER near, NULL) AS low,
            if(count(mean) OVER near >= 5, avg(mean + {width} * std) OVER near, NULL) AS up
        FROM (
            SELECT *,
                if(count(value) OVER past = 9, avg(value) OVER past, NULL) AS mean,
                if(count(value) OVER past = 9, stddev_samp(value) OVER past, NULL) AS std,
                lag(value) OVER (PARTITION BY {keys} ORDER BY ts) AS previous
            FROM ({series})
            WINDOW past AS (
                PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING
            )
        )
        WINDOW near AS (
            PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 4 PRECEDING AND {rows_after} FOLLOWING
        )
    """


def alert_evaluations(series: str, keys: str, width: str = "3.5") -> str:
    """Build SQL that adds ``low, up, change, alert`` to a series using the default alert rule."""
    return f"""
        SELECT * EXCLUDE (mean, std, previous), abs(1 - value / nullif(previous, 0)) AS change,
            coalesce(
                (value < low OR value > up) AND if(previous = 0, value > 0, change > 0.3::DOUBLE),
                false
            ) AS alert
        FROM ({_with_bands(series, keys, 0, width)})
    """


POLLED_BUCKETS = f"WITH {LOGS} {bucket_series(_POLLED)}"

LATEST_ALERT_EVALUATIONS = f"""
    WITH {LOGS}
    SELECT *, if(alert, printf(
        'Metric %s is at %s, %s the previous bucket.',
        metric,
        rtrim(rtrim(printf('%.2f', value), '0'), '.'),
        coalesce(printf('a change of %.2f%% from', change * 100), 'up from 0 in')
    ), NULL) AS message
    FROM ({alert_evaluations(metric_series(_POLLED), "metric")})
    QUALIFY ts = max(ts) OVER ()
"""

REFRESHED_BUCKETS = f"""
    WITH {LOGS}
    SELECT *, TIMESTAMP '2022-04-20 21:20' AS polled_at
    FROM ({bucket_series("date < DATE '2022-04-20' AND loaded_at <= TIMESTAMP '2022-04-20 21:20'")})
    UNION ALL
    SELECT *, TIMESTAMP '2022-04-21 18:50'
    FROM ({bucket_series(_POLLED + " AND loaded_at <= TIMESTAMP '2022-04-21 18:50'")})
"""

GAP_FILLED_METRICS = f"""
    WITH {LOGS},
    stretches AS (
        SELECT *,
            count(nullif(dau_feed, 0)) OVER (ORDER BY ts) AS feed_stretch,
            count(nullif(dau_msgs, 0)) OVER (ORDER BY ts) AS message_stretch
        FROM (SELECT ts, {_METRICS} FROM {_GRID} GROUP BY ts)
    )
    SELECT * EXCLUDE (feed_stretch, message_stretch),
        count(*) FILTER (dau_feed = 0) OVER (PARTITION BY feed_stretch ORDER BY ts) AS feed_silent,
        count(*) FILTER (dau_msgs = 0) OVER (PARTITION BY message_stretch ORDER BY ts)
            AS messages_silent
    FROM stretches
"""

CENTRED_BANDS = f"""
    WITH {LOGS} SELECT * EXCLUDE (previous) FROM ({_with_bands(metric_series(), "metric", 4)})
"""

ALERT_EVALUATION_HISTORY = f"WITH {LOGS} {alert_evaluations(metric_series(), 'metric')}"

SLICE_ALERTS = f"""
    WITH {LOGS},
    wide AS (
        SELECT slice, ts, count(DISTINCT user_id) AS dau_feed, {VIEWS} AS views, {LIKES} AS likes
        FROM (SELECT *, {SLICE_LABELS} AS slice FROM feed) GROUP BY ALL
    ),
    series AS (
        SELECT slice, metric, ts, value
        FROM wide UNPIVOT (value FOR metric IN (dau_feed, views, likes))
    )
    SELECT * EXCLUDE (alert) FROM ({alert_evaluations("FROM series", "slice, metric")}) WHERE alert
"""

REPLAYED_POLLS = f"""
    WITH {LOGS}, {RUNS},
    polls AS (
        SELECT run_id, started_at, (started_at::DATE - 1)::TIMESTAMP AS since,
            time_bucket(INTERVAL 15 MINUTE, started_at) AS until
        FROM runs WHERE job = 'alerts'
    ),
    recent AS (
        SELECT run_id, started_at, ts
        FROM polls JOIN (SELECT ts, min(loaded_at) AS appeared_at FROM feed GROUP BY ts)
            ON ts >= since AND ts < until AND appeared_at <= started_at
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC) <= 14
    ),
    wide AS (
        SELECT run_id, ts, count(DISTINCT user_id) AS dau_feed, {VIEWS} AS views, {LIKES} AS likes
        FROM recent JOIN feed USING (ts) WHERE loaded_at <= started_at GROUP BY ALL
    ),
    series AS (FROM wide UNPIVOT (value FOR metric IN (dau_feed, views, likes)))
    SELECT run_id, metric, ts, value, low, up, alert
    FROM ({alert_evaluations("FROM series", "run_id, metric")})
    QUALIFY ts = max(ts) OVER (PARTITION BY run_id)
"""

TOP_MOVERS = f"""
    WITH {LOGS},
    viewed AS (
        SELECT ts, unnest(['gender', 'os', 'age', 'user_id', 'post_id']) AS dimension,
            unnest([sex, os, age::VARCHAR, user_id::VARCHAR, post_id::VARCHAR]) AS value
        FROM feed WHERE action = 'view'
    ),
    changes AS (
        SELECT ts, dimension, coalesce(value, 'unknown') AS driver,
            sum(sign)::BIGINT AS driver_change,
            sum(sum(sign)) OVER bucket::BIGINT AS total_change,
            sum(count(*) FILTER (sign < 0)) OVER bucket AS earlier
        FROM (
            SELECT *, 1 AS sign FROM viewed
            UNION ALL
            SELECT ts + INTERVAL 15 MINUTE, dimension, value, -1 FROM viewed
        )
        WHERE ts > (SELECT min(ts) FROM viewed) AND ts <= (SELECT max(ts) FROM viewed)
        GROUP BY ts, dimension, driver
        WINDOW bucket AS (PARTITION BY ts, dimension)
    )
    SELECT * EXCLUDE (earlier) FROM changes
    WHERE 10 * abs(total_change) > 3 * earlier
    QUALIFY row_number() OVER (
        PARTITION BY ts, dimension ORDER BY sign(total_change) * driver_change DESC, driver
    ) = 1
"""

SEASONAL_ANOMALIES = f"""
    WITH {LOGS},
    wide AS (
        SELECT ts, {VIEWS} AS views, {LIKES} AS likes, {MESSAGES} AS messages
        FROM {_GRID} GROUP BY ts
    ),
    baselines AS (
        SELECT metric, ts, value,
            if(count(*) OVER past = 9, median(value) OVER past, NULL)::BIGINT AS expected,
            if(count(*) OVER past = 9, list_mad(list(value) OVER past), NULL)::BIGINT AS mad
        FROM wide UNPIVOT (value FOR metric IN (views, likes, messages))
        WINDOW past AS (
            PARTITION BY metric, ts::TIME ORDER BY ts ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING
        )
    )
    SELECT *, coalesce(abs(value - expected) > 3.5 * 1.4826 * greatest(mad, 1), false) AS alert
    FROM baselines
"""

WIDTH_SCORES = f"""
    WITH {LOGS},
    candidates AS (
        SELECT service, unnest([2, 2.5, 3, 3.5, 4, 5])::DOUBLE AS width,
            (SELECT count(*) FROM incidents WHERE incidents.service = services.service) AS noted
        FROM (VALUES ('feed'), ('messages')) services(service)
    ),
    series AS (
        SELECT service, width, ts, value
        FROM (
            SELECT service, ts, count(user_id) AS value
            FROM (SELECT service, {buckets("min(ts)", "max(ts)")} AS ts FROM acts GROUP BY service)
            LEFT JOIN acts USING (service, ts) GROUP BY ALL
        ) JOIN candidates USING (service)
    ),
    raised AS (
        FROM ({alert_evaluations("FROM series", "service, width", "width")})
        WHERE alert AND (value < low - 1e-9 OR value > up + 1e-9)
    ),
    scores AS (
        SELECT candidates.service, width, count(DISTINCT ts) AS alerts,
            count(DISTINCT ts) FILTER (incident_id IS NOT NULL) AS hits,
            count(DISTINCT incident_id) AS caught,
            if(hits = 0, 0, 2 / (alerts / hits + noted / caught)) AS f1
        FROM candidates
        LEFT JOIN raised USING (service, width)
        LEFT JOIN incidents ON incidents.service = candidates.service AND ts IS NOT NULL
            AND greatest(ts, started_at AT TIME ZONE 'UTC') < least(
                ts + INTERVAL 15 MINUTE,
                coalesce(ended_at, started_at + INTERVAL 1 HOUR) AT TIME ZONE 'UTC'
            )
        GROUP BY candidates.service, width, noted
    )
    SELECT *,
        row_number() OVER (PARTITION BY service ORDER BY round(f1, 12) DESC, width DESC) = 1
            AS chosen
    FROM scores
"""

INCIDENT_IMPACT = f"""
    WITH {LOGS},
    windows AS (
        SELECT incident_id, back, (started_at AT TIME ZONE 'UTC') - to_days(back) AS since,
            ifnull((ended_at AT TIME ZONE 'UTC') - to_days(back), since + INTERVAL 1 HOUR) AS until
        FROM (SELECT *, unnest(range(8))::INT AS back FROM incidents)
        WHERE back = 0 OR since >= (SELECT min(time) FROM acts)
    ),
    sliced AS (SELECT *, {SLICE_LABELS} AS slice FROM acts UNION ALL SELECT *, 'all' FROM acts),
    wide AS (
        SELECT incident_id, back, slice, {VIEWS} AS views, {LIKES} AS likes, {MESSAGES} AS messages,
            count(DISTINCT user_id) FILTER (service = 'feed') AS dau_feed,
            count(DISTINCT user_id) FILTER (service = 'messages') AS dau_msgs
        FROM windows JOIN sliced ON time >= since AND time < until GROUP BY ALL
    ),
    seen AS (
        FROM (UNPIVOT wide ON views, likes, messages, dau_feed, dau_msgs INTO NAME metric VALUE n)
        WHERE n > 0
    )
    SELECT incident_id, slice, metric, max(coalesce(n, 0)) FILTER (back = 0) AS actual,
        median(coalesce(n, 0)) FILTER (back > 0) AS expected,
        (actual - expected) / nullif(expected, 0) AS change
    FROM (SELECT DISTINCT incident_id, slice, metric FROM seen)
    JOIN windows USING (incident_id) LEFT JOIN seen USING (incident_id, back, slice, metric)
    GROUP BY incident_id, slice, metric
"""
