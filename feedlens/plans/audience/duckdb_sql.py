"""DuckDB reference queries for the audience jobs, using their default parameters."""

from feedlens.plans.duckdb_sql import CTR, LIKES, LOGS, VIEWS, days

ROLLING_AUDIENCES = f"""
    WITH {LOGS},
    active AS (SELECT DISTINCT unnest([service, 'app']) AS used, user_id, date AS day FROM acts),
    calendar AS (
        SELECT unnest(['feed', 'messages', 'app']) AS service, date
        FROM (SELECT {days("min(date)", "max(date)")} AS date FROM acts)
    )
    SELECT service, date, count(DISTINCT user_id) FILTER (day = date) AS dau,
        count(DISTINCT user_id) FILTER (day > date - 7) AS wau, count(DISTINCT user_id) AS mau,
        dau / nullif(mau, 0) AS stickiness
    FROM calendar LEFT JOIN active ON used = service AND day BETWEEN date - 29 AND date
    GROUP BY service, date
"""

AUDIENCE_FLOW = f"""
    WITH {LOGS},
    active AS (
        SELECT DISTINCT service, period, if(period = 'day', 1, 7) AS length, user_id,
            date_trunc(period, date)::DATE AS start
        FROM (SELECT *, unnest(['day', 'week']) AS period FROM acts)
    ),
    calendar AS (
        SELECT service, period, length,
            unnest(generate_series(min(start), max(start), to_days(length)))::DATE AS period_start
        FROM active GROUP BY service, period, length
    ),
    histories AS (
        SELECT service, period, period_start, user_id, bool_or(start = period_start) AS present,
            bool_or(start = period_start - length) AS just_before,
            bool_or(start < period_start) AS known
        FROM calendar JOIN active USING (service, period, length) GROUP BY ALL
    )
    SELECT service, period, period_start,
        count(*) FILTER (present AND NOT known) AS new_users,
        count(*) FILTER (present AND just_before) AS retained,
        count(*) FILTER (present AND known AND NOT just_before) AS returned,
        count(*) FILTER (just_before AND NOT present) AS churned
    FROM histories GROUP BY ALL
"""

DAILY_RETENTION = f"""
    WITH {LOGS},
    followed AS (
        SELECT user_id, cohort, {days("cohort", "(SELECT max(date) FROM feed)")} AS date
        FROM (SELECT user_id, min(date) AS cohort FROM feed GROUP BY user_id)
    )
    SELECT cohort, (date - cohort)::INT AS day_offset, count(*) AS cohort_size,
        count(active) AS active_users, active_users / cohort_size AS retention
    FROM followed LEFT JOIN (SELECT DISTINCT user_id, date, true AS active FROM feed)
        USING (user_id, date)
    GROUP BY cohort, day_offset
"""

RETENTION_BY_FIRST_SERVICE = f"""
    WITH {LOGS},
    active AS (
        SELECT user_id, date,
            if(count(DISTINCT service) = 2, 'both', min(service) || '_only') AS used
        FROM acts GROUP BY ALL
    ),
    followed AS (
        SELECT *, {days("cohort", "(SELECT max(date) FROM acts)")} AS date
        FROM (
            SELECT user_id, min(date) AS cohort, arg_min(used, date) AS first_service
            FROM active GROUP BY user_id
        )
    )
    SELECT first_service, (date - cohort)::INT AS day_offset, count(*) AS eligible,
        count(used) AS active_users, active_users / eligible AS retention
    FROM followed LEFT JOIN active USING (user_id, date)
    GROUP BY first_service, day_offset
"""

WEEKLY_COHORT_METRICS = f"""
    WITH {LOGS},
    members AS (
        SELECT user_id, date_trunc('week', min(date))::DATE AS cohort,
            count(*) OVER (PARTITION BY cohort) AS cohort_size
        FROM feed GROUP BY user_id
    )
    SELECT cohort, ((date - cohort) // 7)::INT AS week_offset, cohort_size,
        count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
    FROM feed JOIN members USING (user_id)
    GROUP BY cohort, week_offset, cohort_size
"""

SURVIVAL_CURVES = f"""
    WITH {LOGS},
    lives AS (
        SELECT date_trunc('week', min(date))::DATE AS cohort,
            (max(date) - min(date))::INT AS lifetime_days,
            max(date) + 7 <= (SELECT max(date) FROM acts) AS gone
        FROM acts GROUP BY user_id
    )
    SELECT *,
        product(1 - churned / at_risk) OVER (PARTITION BY cohort ORDER BY lifetime_days) AS survival
    FROM (
        SELECT cohort, lifetime_days,
            sum(count(*)) OVER (PARTITION BY cohort ORDER BY lifetime_days DESC)::BIGINT AS at_risk,
            count(*) FILTER (gone) AS churned, count(*) FILTER (NOT gone) AS censored
        FROM lives GROUP BY cohort, lifetime_days
    )
"""

# Exact results used to validate the approximate jobs.

WEEKLY_AUDIENCES = f"""
    WITH {LOGS}
    SELECT date_trunc('week', date) AS week, service, list(DISTINCT user_id) AS users
    FROM acts GROUP BY ALL ORDER BY week, service
"""

DAILY_USER_COUNTS = f"""
    WITH {LOGS}
    SELECT date, if(service = 'feed', action || 's', 'messages_sent') AS metric, user_id,
        count(*) AS n
    FROM acts WHERE service = 'messages' OR action IN ('view', 'like') GROUP BY ALL
"""

DAILY_ID_COUNTS = f"""
    WITH {LOGS},
    ids AS (
        SELECT date, unnest(['feed_user', 'post']) AS kind, unnest([user_id, post_id]) AS id
        FROM feed
        UNION ALL
        SELECT date, unnest(['sender', 'receiver']), unnest([user_id, receiver_id]) FROM sent
    )
    SELECT *, count(*) AS n, sum(n) OVER (PARTITION BY date, kind) AS total
    FROM ids WHERE id IS NOT NULL GROUP BY date, kind, id
"""

ACTIVATION_STAGES = f"""
    WITH {LOGS},
    placed AS (
        SELECT *, date_trunc(period, date)::DATE AS start,
            min(start) OVER (PARTITION BY period, user_id) AS cohort
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM acts)
    ),
    viewed AS (
        SELECT *, (cohort + ('1 ' || period)::INTERVAL)::DATE AS next_start,
            min(time) FILTER (action = 'view' AND start = cohort) OVER one_user AS viewed_at
        FROM placed WINDOW one_user AS (PARTITION BY period, user_id)
    ),
    liked AS (
        SELECT *, min(time) FILTER (action = 'like' AND start = cohort AND time >= viewed_at)
            OVER (PARTITION BY period, user_id) AS liked_at
        FROM viewed
    ),
    newcomers AS (
        SELECT period, cohort, next_start, bool_or(start = next_start) AS came_back,
            CASE WHEN bool_or(service = 'messages' AND start = cohort AND time >= liked_at) THEN 4
                WHEN min(liked_at) IS NOT NULL THEN 3 WHEN min(viewed_at) IS NOT NULL THEN 2
                ELSE 1 END AS reached
        FROM liked GROUP BY period, cohort, next_start, user_id
    ),
    stages AS (
        SELECT period, cohort, stage, count(*) FILTER (reached >= stage) AS users,
            count(*) FILTER (stage > 1 AND reached >= stage - 1) AS before,
            if(next_start > (SELECT max(time) FROM acts), NULL,
                count(*) FILTER (reached >= stage AND came_back)) AS retained
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage FROM newcomers)
        GROUP BY period, cohort, next_start, stage
    )
    SELECT period, cohort, stage, users, users / nullif(before, 0) AS conversion, retained,
        retained / nullif(users, 0) AS retention
    FROM stages
"""
