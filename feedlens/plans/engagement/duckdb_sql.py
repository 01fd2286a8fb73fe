"""DuckDB reference queries for the engagement jobs, using their default parameters."""

from feedlens.plans.duckdb_sql import CTR, LIKES, LOGS, MESSAGES, VIEWS

DAILY_TOP_POSTS = f"""
    WITH {LOGS},
    counts AS (
        SELECT date, post_id, {VIEWS} AS views, {LIKES} AS likes,
            count(DISTINCT user_id) FILTER (action = 'view') AS viewers
        FROM feed WHERE post_id IS NOT NULL GROUP BY ALL HAVING views > 0
    )
    SELECT date,
        row_number() OVER (PARTITION BY date ORDER BY views DESC, likes DESC, post_id)::INT AS rank,
        post_id, views, likes, viewers, {CTR} AS ctr
    FROM counts QUALIFY rank <= 10
"""

POST_LIFETIMES = f"""
    WITH {LOGS}
    SELECT post_id, first_seen, max(time) AS last_seen, {VIEWS} AS views, {LIKES} AS likes,
        count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
        count(DISTINCT user_id) FILTER (action = 'like') AS likers, {CTR} AS ctr,
        count(*) FILTER (action = 'view' AND time < first_seen + INTERVAL 1 DAY) AS first_day_views,
        quantile_disc(time, 0.5) FILTER (action = 'view') AS half_views_at
    FROM (SELECT *, min(time) OVER (PARTITION BY post_id) AS first_seen FROM feed)
    WHERE post_id IS NOT NULL GROUP BY post_id, first_seen
"""

ATTRIBUTED_LIKES = f"""
    WITH {LOGS},
    liked AS (
        SELECT user_id, post_id, time AS liked_at, count(*) AS like_rows
        FROM feed WHERE action = 'like' AND post_id IS NOT NULL GROUP BY ALL
    )
    SELECT liked.*, time AS viewed_at, (epoch_us(liked_at) - epoch_us(time)) / 1e6 AS delay_seconds
    FROM liked ASOF LEFT JOIN (FROM feed WHERE action = 'view') viewed
        ON viewed.user_id = liked.user_id AND viewed.post_id = liked.post_id AND liked_at >= time
"""


def numbered_sessions(table: str) -> str:
    """Return a query that adds a per-user ``session_number`` to each row of ``table``."""
    return f"""
        SELECT *, 1 + count(*) FILTER (pause >= INTERVAL 30 MINUTE) OVER (
            PARTITION BY user_id ORDER BY time
        ) AS session_number
        FROM (
            SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS pause
            FROM {table}
        )
    """


SESSIONS = f"""
    WITH {LOGS}
    SELECT user_id, session_number, min(time) AS started_at, max(time) AS ended_at,
        count(*) AS events, {VIEWS} AS views, {LIKES} AS likes, {MESSAGES} AS messages
    FROM ({numbered_sessions("acts")}) GROUP BY ALL
"""
