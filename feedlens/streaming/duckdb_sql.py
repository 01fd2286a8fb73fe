"""DuckDB reference queries for each stream's expected output after all input is processed."""

from feedlens.plans.duckdb_sql import LOGS, MESSAGES
from feedlens.plans.engagement.duckdb_sql import numbered_sessions
from feedlens.plans.experiments.duckdb_sql import UNITS, welch
from feedlens.plans.loading.duckdb_sql import PARSED_FEED_LINES
from feedlens.plans.monitoring.duckdb_sql import (
    bucket_series,
    metric_series,
    alert_evaluations,
)

_ON_TIME = "loaded_at <= time + INTERVAL 1 HOUR"
_MAX_EVENT_TIME = f"(SELECT max(time) FROM acts WHERE {_ON_TIME})"
_IN_CLOSED_BUCKET = f"{_ON_TIME} AND ts + INTERVAL 135 MINUTE <= {_MAX_EVENT_TIME}"

CLOSED_BUCKETS = f"WITH {LOGS} {bucket_series(_IN_CLOSED_BUCKET)}"

CLOSED_BUCKET_ALERTS = f"""
    WITH {LOGS}
    SELECT * EXCLUDE (alert) FROM ({alert_evaluations(metric_series(_IN_CLOSED_BUCKET), "metric")})
    WHERE alert
"""

CLOSED_SESSIONS = f"""
    WITH {LOGS}
    SELECT user_id, min(time) AS started_at, max(time) AS ended_at,
        count(*) FILTER (service = 'feed') AS feed_rows, {MESSAGES} AS messages
    FROM ({numbered_sessions(f"acts WHERE {_ON_TIME}")})
    GROUP BY user_id, session_number HAVING ended_at + INTERVAL 150 MINUTE < {_MAX_EVENT_TIME}
"""

TRENDING_POSTS = f"""
    WITH {LOGS},
    counted AS (FROM feed WHERE action = 'view' AND post_id IS NOT NULL AND {_ON_TIME}),
    counts AS (
        SELECT window_end, post_id, count(DISTINCT user_id) AS viewers, count(*) AS views
        FROM (SELECT *, ts + to_minutes(unnest([15, 30, 45, 60])) AS window_end FROM counted)
        WHERE window_end + INTERVAL 2 HOUR <= (SELECT max(time) FROM counted)
        GROUP BY ALL
    )
    SELECT window_end,
        row_number() OVER (
            PARTITION BY window_end ORDER BY viewers DESC, views DESC, post_id
        )::INT AS rank,
        post_id, viewers, views
    FROM counts QUALIFY rank <= 5
"""

HOURLY_LINE_COUNTS = f"""
    SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS received_hour, status,
        count(DISTINCT line_id) AS lines
    FROM ({PARSED_FEED_LINES}) JOIN feed_lines USING (line_id) GROUP BY ALL
"""

CROSS_USERS = f"""
    WITH {LOGS} SELECT date, user_id FROM feed INTERSECT SELECT date, user_id FROM sent
"""

CURRENT_CTR_TESTS = f"""
    WITH {UNITS},
    compared AS (SELECT *, ctr AS value FROM experiments LEFT JOIN units USING (experiment))
    SELECT experiment, n_control, n_treatment, mean_control, mean_treatment, t, p_value
    FROM ({welch("compared", "experiment,")})
"""
