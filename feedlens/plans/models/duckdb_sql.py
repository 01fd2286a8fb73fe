"""DuckDB queries for the ground truth used to evaluate the models with their default parameters."""

from feedlens.plans.duckdb_sql import LIKES, LOGS, MESSAGES, VIEWS, buckets

CHURN_OUTCOMES = f"""
    WITH {LOGS}
    SELECT user_id, count(DISTINCT date) FILTER (date < '2022-04-18') AS active_days,
        max(date) < '2022-04-18' AS churned
    FROM acts WHERE date BETWEEN '2022-04-11' AND '2022-04-24'
    GROUP BY user_id HAVING active_days > 0
"""

LIKE_OUTCOMES = f"""
    WITH {LOGS}
    SELECT user_id, post_id, {LIKES} > 0 AS liked
    FROM feed WHERE post_id IS NOT NULL
    GROUP BY ALL HAVING min(date) FILTER (action = 'view') >= '2022-04-18'
"""

INTERACTIONS_AND_HITS = f"""
    WITH {LOGS}
    SELECT user_id, post_id, min(date) < '2022-04-24' AS seen,
        count(*) FILTER (action = 'like' AND date < '2022-04-24') > 0 AS liked,
        count(*) FILTER (action = 'like' AND date = '2022-04-24') > 0 AS hit
    FROM feed WHERE post_id IS NOT NULL GROUP BY ALL
"""

USER_TOTALS = f"""
    WITH {LOGS}
    SELECT user_id, {VIEWS} AS views, {LIKES} AS likes, {MESSAGES} AS messages_sent,
        count(DISTINCT date) AS active_days
    FROM acts GROUP BY user_id
"""

FEED_USER_TOTALS = f"""
    WITH {LOGS} SELECT user_id, {LIKES} AS likes, {VIEWS} AS views FROM feed GROUP BY user_id
"""

HELD_OUT_COUNTS = f"""
    WITH {LOGS},
    week AS (
        SELECT ts, {VIEWS} AS views, {LIKES} AS likes, {MESSAGES} AS messages
        FROM (SELECT {buckets("TIMESTAMP '2022-04-18'", "TIMESTAMP '2022-04-24 23:45'")} AS ts)
        LEFT JOIN acts USING (ts) GROUP BY ts
    )
    SELECT metric, ts, actual FROM week UNPIVOT (actual FOR metric IN (views, likes, messages))
"""
