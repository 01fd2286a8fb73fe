"""DuckDB reference queries for the messaging jobs with their default parameters."""

from feedlens.plans.duckdb_sql import LOGS

_TEST_WEEK = "date BETWEEN DATE '2022-04-04' AND DATE '2022-04-10'"
_LINKS = """
    SELECT DISTINCT unnest([user_id, receiver_id]) AS src, unnest([receiver_id, user_id]) AS dst
    FROM sent"""

MESSAGE_PAIR_STATS = f"""
    WITH {LOGS},
    ordered AS (
        SELECT *, lag(user_id) OVER talk = receiver_id AS is_reply,
            (epoch_us(time) - lag(epoch_us(time)) OVER talk) / 1e6 AS gap,
            count(DISTINCT user_id) OVER pair = 2 AS reciprocal
        FROM sent WHERE user_id <> receiver_id
        WINDOW pair AS (PARTITION BY least(user_id, receiver_id), greatest(user_id, receiver_id)),
            talk AS (pair ORDER BY time, user_id)
    )
    SELECT user_id, receiver_id, count(*) AS messages, min(time) AS first_at, max(time) AS last_at,
        reciprocal, count(*) FILTER (is_reply) AS replies,
        avg(gap) FILTER (is_reply) AS mean_reply_seconds
    FROM ordered GROUP BY ALL
"""

COMPONENTS = f"""
    WITH RECURSIVE {LOGS},
    links AS ({_LINKS}),
    lowest(user_id, component) USING KEY (user_id) AS (
        SELECT DISTINCT src, src FROM links WHERE src IS NOT NULL
        UNION ALL
        SELECT dst, min(changed.component)
        FROM lowest changed
        JOIN links ON src = changed.user_id
        JOIN recurring.lowest known ON known.user_id = dst
        WHERE changed.component < known.component GROUP BY dst
    )
    SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM lowest
"""

HOPS_TO_TREATED = f"""
    WITH RECURSIVE {LOGS},
    links AS ({_LINKS} WHERE {_TEST_WEEK} AND receiver_id IS NOT NULL),
    members AS (SELECT DISTINCT exp_group, user_id FROM feed WHERE {_TEST_WEEK}),
    reached(user_id, hops, nearest_treated) USING KEY (user_id) AS (
        SELECT user_id, 0, user_id FROM members WHERE exp_group = 2
        UNION ALL
        SELECT dst, min(hops) + 1, min(nearest_treated)
        FROM reached JOIN links ON src = user_id
        WHERE dst NOT IN (SELECT user_id FROM recurring.reached) GROUP BY dst
    )
    SELECT user_id, hops, nearest_treated
    FROM members LEFT JOIN reached USING (user_id) WHERE exp_group = 1
"""

WEIGHTED_EDGES = """
    SELECT user_id, receiver_id, count(*) AS weight
    FROM message_actions WHERE user_id <> receiver_id GROUP BY ALL
"""
