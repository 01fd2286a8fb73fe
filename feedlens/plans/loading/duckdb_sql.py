"""DuckDB reference queries for the loading jobs with their default parameters."""

from feedlens.plans.duckdb_sql import LIKES, LOGS, MESSAGES, RUNS, SLICE_LABELS, VIEWS
from feedlens.plans.loading.activity import ACTIVITY_COUNTERS


def _user_activity(predicate: str = "true") -> str:
    return f"""
        WITH {LOGS},
        own AS (
            SELECT date, user_id, sex, age, os, {LIKES} AS likes, {VIEWS} AS views,
                {MESSAGES} AS messages_sent, count(DISTINCT receiver_id) AS users_sent
            FROM acts WHERE {predicate} GROUP BY ALL
        ),
        inbox AS (
            SELECT date, receiver_id, count(*) AS messages, count(DISTINCT user_id) AS users
            FROM sent WHERE {predicate} GROUP BY ALL
        )
        SELECT own.date, user_id, sex AS gender, age, os, likes, views,
            coalesce(messages, 0) AS messages_received, messages_sent,
            coalesce(users, 0) AS users_received, users_sent
        FROM own
        LEFT JOIN inbox ON inbox.date = own.date AND receiver_id = user_id AND messages_sent > 0
    """


def _slices(predicate: str = "true") -> str:
    sums = ", ".join(
        f"sum({counter})::DOUBLE AS {counter}" for counter in ACTIVITY_COUNTERS
    )
    return f"""
        SELECT date AS event_date, metrics, {sums}
        FROM (SELECT *, gender AS sex, {SLICE_LABELS} AS metrics FROM ({_user_activity(predicate)}))
        GROUP BY ALL
    """


def _parse_timestamp(expr: str) -> str:
    """Build SQL that parses a raw-line timestamp, yielding NULL unless it round-trips exactly."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"if(strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr}, {parsed}, NULL)"


def _json_integer(key: str, sql_type: str) -> str:
    is_integer = f"json_type(event, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast(event ->> '{key}' AS {sql_type}), NULL) AS {key}"


def _json_text(key: str) -> str:
    return f"if(json_type(event, '$.{key}') = 'VARCHAR', event ->> '{key}', NULL)"


def _parse_integer(expr: str, sql_type: str) -> str:
    return f"if(regexp_full_match({expr}, '-?[0-9]+'), try_cast({expr} AS {sql_type}), NULL)"


_YESTERDAY = "date = DATE '2022-04-20'"

USER_ACTIVITY = _user_activity()

ALL_SLICES = _slices()

YESTERDAYS_SLICES = _slices(_YESTERDAY)

MERGED_SLICES = f"""
    SELECT merged.*,
        CASE WHEN stored.metrics IS NULL THEN 'inserted'
            WHEN merged = stored THEN 'unchanged' ELSE 'updated' END AS status
    FROM ({ALL_SLICES}) merged
    LEFT JOIN ({_slices("loaded_at < TIMESTAMP '2022-04-21'")}) stored USING (event_date, metrics)
"""

YESTERDAYS_FEED_COUNTERS = f"""
    WITH {LOGS}
    SELECT date, user_id, sex AS gender, age, os, {VIEWS} AS views, {LIKES} AS likes
    FROM feed WHERE {_YESTERDAY} GROUP BY ALL
"""

YESTERDAYS_MESSAGE_COUNTERS = f"""
    SELECT date, user_id, gender, age, os,
        messages_sent, users_sent, messages_received, users_received
    FROM ({_user_activity(_YESTERDAY)}) WHERE messages_sent > 0
"""

ACTIVITY_WITH_RECEIVERS = f"""
    WITH {LOGS},
    own AS (
        SELECT date, user_id, {LIKES} AS likes, {VIEWS} AS views,
            {MESSAGES} AS messages_sent, count(DISTINCT receiver_id) AS users_sent,
            first(struct_pack(sex, age, os) ORDER BY time DESC, gender, age, os) AS latest
        FROM acts GROUP BY ALL
    ),
    inbox AS (
        SELECT date, receiver_id AS user_id, count(*) AS messages_received,
            count(DISTINCT sent.user_id) AS users_received
        FROM sent WHERE receiver_id IS NOT NULL GROUP BY ALL
    )
    SELECT date, user_id, coalesce(latest.sex, 'unknown') AS gender, latest.age, latest.os,
        {", ".join(f"coalesce({counter}, 0) AS {counter}" for counter in ACTIVITY_COUNTERS)}
    FROM own FULL JOIN inbox USING (date, user_id)
"""

RECEIPT_RECONCILIATION = f"""
    WITH {LOGS},
    senders AS (
        SELECT date, user_id AS receiver_id, count(DISTINCT (sex, age, os)) AS profiles
        FROM sent GROUP BY ALL
    )
    SELECT date, count(*) AS messages,
        count(*) FILTER (receiver_id IS NULL) AS no_receiver,
        count(receiver_id) FILTER (profiles IS NULL) AS lost,
        coalesce(sum(profiles - 1), 0)::BIGINT AS extra,
        messages - no_receiver - lost + extra AS credited
    FROM sent LEFT JOIN senders USING (date, receiver_id)
    GROUP BY date
"""

LOAD_COMPLETENESS = f"""
    WITH {LOGS}, {RUNS},
    loads AS (
        SELECT scheduled_at::DATE - 1 AS date, count(*) AS n, max(started_at) AS last_start,
            first(run_id ORDER BY started_at DESC, run_id DESC) AS run_id
        FROM runs WHERE job = 'slices_load' GROUP BY ALL
    )
    SELECT date AS event_date, coalesce(n, 0) AS attempts, run_id, count(*) AS total_rows,
        total_rows - count(*) FILTER (loaded_at <= last_start) AS missed_rows,
        CASE WHEN n IS NULL THEN 'missing' WHEN missed_rows > 0 THEN 'stale'
            ELSE 'complete' END AS status
    FROM acts LEFT JOIN loads USING (date)
    GROUP BY date, n, run_id
"""

LOG_QUALITY = f"""
    WITH {LOGS}
    SELECT service AS log, date, count(*) AS row_count,
        row_count - count(
            DISTINCT (user_id, post_id, receiver_id, action, time, gender, age, os, exp_group)
        ) AS repeats,
        count(*) FILTER (gender IS NULL OR age IS NULL OR os IS NULL OR if(
            service = 'feed',
            post_id IS NULL OR action IS NULL OR exp_group IS NULL,
            receiver_id IS NULL
        )) AS with_nulls,
        count(*) FILTER (action NOT IN ('view', 'like')) AS odd_action,
        count(*) FILTER (os NOT IN ('iOS', 'Android')) AS odd_os,
        count(*) FILTER (loaded_at > time + INTERVAL 1 HOUR) AS late_rows,
        count(*) FILTER (loaded_at < time) AS early_rows
    FROM acts GROUP BY service, date
"""

USER_STATE = f"""
    WITH {LOGS}
    SELECT user_id, min(time) AS first_seen, max(time) AS last_seen,
        count(DISTINCT date) AS active_days, {VIEWS} AS views, {LIKES} AS likes,
        {MESSAGES} AS messages_sent,
        first(os ORDER BY time DESC, os DESC) FILTER (os IS NOT NULL) AS last_os
    FROM acts GROUP BY user_id
"""

PARSED_FEED_LINES = f"""
    WITH events AS (
        SELECT DISTINCT line_id, if(json_valid(line), line, 'null') AS event FROM feed_lines
    ),
    typed AS (
        SELECT line_id, json_type(event) = 'OBJECT' AS well_formed,
            {_json_integer("user_id", "BIGINT")}, {_json_integer("post_id", "BIGINT")},
            {_json_text("action")} AS action, {_parse_timestamp(_json_text("time"))} AS time,
            {_json_integer("gender", "INT")}, {_json_integer("age", "INT")},
            {_json_text("os")} AS os, {_json_integer("exp_group", "INT")}
        FROM events
    ),
    verdicts AS (
        SELECT line_id,
            CASE WHEN NOT well_formed THEN 'malformed' WHEN user_id IS NULL THEN 'bad_user'
                WHEN time IS NULL THEN 'bad_time' WHEN action IN ('view', 'like') THEN 'ok'
                ELSE 'bad_action' END AS status
        FROM typed
    )
    SELECT verdicts.*, typed.* EXCLUDE (line_id, well_formed)
    FROM verdicts LEFT JOIN typed ON typed.line_id = verdicts.line_id AND status = 'ok'
"""

PARSED_MESSAGE_LINES = rf"""
    WITH fields AS (
        SELECT DISTINCT line_id, string_split(line, chr(9)) AS part FROM message_lines
    ),
    typed AS (
        SELECT line_id, coalesce(len(part) = 6, false) AS well_formed,
            {_parse_integer("part[1]", "BIGINT")} AS user_id,
            {_parse_integer("part[2]", "BIGINT")} AS receiver_id,
            {_parse_timestamp("part[3]")} AS time,
            {_parse_integer("part[4]", "INT")} AS gender,
            {_parse_integer("part[5]", "INT")} AS age,
            nullif(part[6], '\N') AS os
        FROM fields
    ),
    verdicts AS (
        SELECT line_id,
            CASE WHEN NOT well_formed THEN 'malformed' WHEN user_id IS NULL THEN 'bad_user'
                WHEN time IS NULL THEN 'bad_time' ELSE 'ok' END AS status
        FROM typed
    )
    SELECT verdicts.*, typed.* EXCLUDE (line_id, well_formed)
    FROM verdicts LEFT JOIN typed ON typed.line_id = verdicts.line_id AND status = 'ok'
"""
