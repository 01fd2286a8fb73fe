"""DuckDB reference queries for the reporting jobs, using their default parameters."""

from feedlens.plans.duckdb_sql import (
    CTR,
    CTR_PERCENT,
    LIKES,
    LOGS,
    MESSAGES,
    RUNS,
    VIEWS,
    buckets,
    days,
)

_LAST_WEEK = "date BETWEEN DATE '2022-04-14' AND DATE '2022-04-20'"
_ROUNDED_CTR = f"round_even({CTR} * 10000, 0) / 10000"
_CTR_TEXT = f"coalesce(printf('%.4f', {_ROUNDED_CTR}), 'undefined')"

_WEEK_CTE = f"""
    {LOGS},
    week AS (
        SELECT date,
            count(DISTINCT user_id) FILTER (service = 'feed') AS dau_feed,
            {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr,
            count(DISTINCT user_id) FILTER (service = 'feed' AND os = 'iOS') AS ios,
            count(DISTINCT user_id) FILTER (service = 'feed' AND os = 'Android') AS android,
            count(DISTINCT post_id) AS posts,
            count(DISTINCT user_id) FILTER (service = 'messages') AS dau_msg,
            {MESSAGES} AS msg_cnt,
            count(DISTINCT user_id) FILTER (service = 'messages' AND os = 'iOS') AS msg_ios,
            count(DISTINCT user_id) FILTER (service = 'messages' AND os = 'Android') AS msg_android,
            dau_feed + dau_msg - count(DISTINCT user_id) AS user_cnt
        FROM (SELECT {days("DATE '2022-04-14'", "DATE '2022-04-20'")} AS date)
        LEFT JOIN acts USING (date)
        GROUP BY date
    )"""

FEED_REPORT = f"""
    WITH {_WEEK_CTE}
    SELECT date, dau_feed AS dau, views, likes, {_ROUNDED_CTR} AS ctr,
        if(date = DATE '2022-04-20', concat_ws(chr(10),
            'Feed for ' || date, 'Active users: ' || dau_feed, 'Views: ' || views,
            'Likes: ' || likes, 'CTR: ' || {_CTR_TEXT}
        ), NULL) AS message
    FROM week
"""

APP_REPORT = f"""
    WITH {_WEEK_CTE}
    SELECT *,
        if(date = DATE '2022-04-20', concat_ws(chr(10),
            'App for ' || date, 'Feed users: ' || dau_feed, 'Likes: ' || likes, 'Views: ' || views,
            'CTR: ' || {_CTR_TEXT}, 'Feed users on iOS: ' || ios,
            'Feed users on Android: ' || android, 'Active posts: ' || posts,
            'Messenger users: ' || dau_msg, 'Messages sent: ' || msg_cnt,
            'Users of both services: ' || user_cnt
        ), NULL) AS message
    FROM week
"""

REPORTS_AS_SENT = f"""
    WITH {LOGS}, {RUNS},
    last_runs AS (
        SELECT job, scheduled_at::DATE - 1 AS report_date, run_id, started_at,
            count(*) OVER (PARTITION BY job, report_date) AS attempts
        FROM runs WHERE job IN ('feed_report', 'app_report')
        QUALIFY row_number() OVER (
            PARTITION BY job, report_date ORDER BY started_at DESC, run_id DESC
        ) = 1
    )
    SELECT job, report_date, attempts, run_id,
        count(DISTINCT user_id) FILTER (service = 'feed') AS dau,
        {VIEWS} AS views, {LIKES} AS likes, if(job = 'app_report', {MESSAGES}, NULL) AS msg_cnt,
        concat_ws(chr(10),
            if(job = 'app_report', 'App for ', 'Feed for ') || report_date, 'Active users: ' || dau,
            'Views: ' || views, 'Likes: ' || likes, 'Messages sent: ' || msg_cnt
        ) AS message
    FROM last_runs LEFT JOIN acts ON date = report_date AND loaded_at <= started_at
    GROUP BY job, report_date, attempts, run_id
"""

DAILY_ACTIONS = f"""
    WITH {LOGS} SELECT date, action, count(*) AS events FROM feed WHERE {_LAST_WEEK} GROUP BY ALL
"""

NUMBERED_DAILY_ACTIONS = f"""
    SELECT row_number() OVER (ORDER BY date DESC, action NULLS LAST) AS position, *
    FROM ({DAILY_ACTIONS})
"""

DAILY_FEED_KPIS = f"""
    WITH {_WEEK_CTE}
    SELECT date, dau_feed, likes, views, ctr, ios, android, posts FROM week WHERE dau_feed > 0
"""

DAILY_MESSAGE_KPIS = f"""
    WITH {_WEEK_CTE}
    SELECT date, dau_msg, msg_cnt, msg_ios AS ios, msg_android AS android
    FROM week WHERE dau_msg > 0
"""

DAILY_CROSS_USERS = (
    f"WITH {_WEEK_CTE} SELECT date, user_cnt FROM week WHERE user_cnt > 0"
)

DAILY_DAU = (
    f"WITH {_WEEK_CTE} SELECT date, dau_feed AS dau FROM week WHERE dau_feed > 0"
)

DAILY_CTR = (
    f"WITH {_WEEK_CTE} SELECT date, {_ROUNDED_CTR} AS ctr FROM week WHERE dau_feed > 0"
)

KPI_CHANGES = f"""
    WITH {LOGS},
    daily AS (
        SELECT date,
            count(DISTINCT user_id) FILTER (service = 'feed') AS dau_feed,
            count(DISTINCT user_id) FILTER (service = 'messages') AS dau_msg,
            {VIEWS} AS views, {LIKES} AS likes, {MESSAGES} AS msg_cnt
        FROM (SELECT {days("min(date)", "max(date)")} AS date FROM acts)
        LEFT JOIN acts USING (date)
        GROUP BY date
    )
    SELECT metric, date, value,
        value / nullif(lag(value, 1) OVER w, 0) - 1 AS day_change,
        value / nullif(lag(value, 7) OVER w, 0) - 1 AS week_change,
        min(value) OVER (w ROWS 6 PRECEDING) AS week_min,
        max(value) OVER (w ROWS 6 PRECEDING) AS week_max
    FROM daily UNPIVOT (value FOR metric IN (dau_feed, dau_msg, views, likes, msg_cnt))
    WINDOW w AS (PARTITION BY metric ORDER BY date)
"""

AUDIENCE_CUBE = f"""
    WITH {LOGS}
    SELECT date, grouping(sex, os, age)::INT AS level, sex AS gender, os, age,
        count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
    FROM feed GROUP BY date, CUBE (sex, os, age)
"""

FEED_BY_PERIOD = f"""
    WITH {LOGS}
    SELECT period, date_trunc(period, date)::DATE AS period_start,
        count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr,
        count(DISTINCT user_id) FILTER (os = 'iOS') AS ios,
        count(DISTINCT user_id) FILTER (os = 'Android') AS android,
        count(DISTINCT post_id) AS posts
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM feed)
    GROUP BY period, period_start
"""

LIVE_FEED = f"""
    WITH {LOGS},
    series AS (
        SELECT ts, count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
            {CTR_PERCENT} AS ctr
        FROM (SELECT {buckets("TIMESTAMP '2022-04-14'", "TIMESTAMP '2022-04-21 18:30'")} AS ts)
        LEFT JOIN feed USING (ts)
        GROUP BY ts
    )
    SELECT today.*,
        d.users AS users_day_ago, d.views AS views_day_ago, d.likes AS likes_day_ago,
        w.users AS users_week_ago, w.views AS views_week_ago, w.likes AS likes_week_ago
    FROM series today
    JOIN series d ON d.ts = today.ts - INTERVAL 1 DAY
    JOIN series w ON w.ts = today.ts - INTERVAL 7 DAY
"""

AUDIENCE_BY_SERVICE = f"""
    WITH {LOGS},
    labelled AS (
        SELECT *, if(
            count(DISTINCT service) OVER (PARTITION BY date, user_id) = 2,
            'both',
            service || '_only'
        ) AS audience
        FROM acts
    )
    SELECT date, audience, count(DISTINCT user_id) AS users,
        {VIEWS} AS views, {LIKES} AS likes, {MESSAGES} AS messages,
        users / sum(users) OVER (PARTITION BY date) AS user_share
    FROM labelled GROUP BY date, audience
"""

RECIPIENTS_IN_FEED = f"""
    WITH {LOGS},
    inboxes AS (
        SELECT date, receiver_id, count(*) AS n, min(time) AS since
        FROM sent WHERE receiver_id != user_id GROUP BY ALL
    ),
    days AS (SELECT date, sum(n)::BIGINT AS deliveries FROM inboxes GROUP BY date)
    SELECT days.date, deliveries, count(DISTINCT receiver_id) AS recipients,
        count(DISTINCT user_id) AS in_feed,
        count(DISTINCT user_id) FILTER (time >= since) AS in_feed_after,
        count(*) FILTER (time >= since AND action = 'view') AS views_after,
        count(*) FILTER (time >= since AND action = 'like') AS likes_after
    FROM days JOIN inboxes USING (date)
    LEFT JOIN feed ON feed.date = days.date AND user_id = receiver_id
    GROUP BY ALL
"""
