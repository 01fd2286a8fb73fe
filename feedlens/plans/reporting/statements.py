"""Default statements for the ad hoc SQL jobs."""

# Filter on both columns: ``event_date`` for partition pruning and ``time`` for row group skipping.
WEEKLY_ACTIONS = """
    SELECT event_date AS date, action, count(*) AS events
    FROM IDENTIFIER(:source)
    WHERE event_date BETWEEN date_sub(:run_day, 7) AND date_sub(:run_day, 1)
        AND time >= timestamp_seconds(86400L * (unix_date(:run_day) - 7))
        AND time < timestamp_seconds(86400L * unix_date(:run_day))
    GROUP BY ALL
"""

# Use an inner join between the feed and the inboxes so that adaptive query execution can split
# partitions skewed by high-volume users on either side.
RECIPIENTS_IN_FEED = """
    WITH inboxes AS (
        SELECT event_date AS date, receiver_id, count(*) AS deliveries, min(time) AS first_delivery
        FROM IDENTIFIER(:messages)
        WHERE receiver_id != user_id
        GROUP BY ALL
    ),
    visitors AS (
        SELECT /*+ MERGE(inboxes) */ date, receiver_id,
            bool_or(time >= first_delivery) AS came_after,
            count_if(time >= first_delivery AND action = 'view') AS views_after,
            count_if(time >= first_delivery AND action = 'like') AS likes_after
        FROM inboxes JOIN IDENTIFIER(:feed) ON event_date = date AND user_id = receiver_id
        GROUP BY date, receiver_id
    )
    SELECT date, sum(deliveries) AS deliveries, count(*) AS recipients,
        count(came_after) AS in_feed, count_if(came_after) AS in_feed_after,
        nvl(sum(views_after), 0) AS views_after, nvl(sum(likes_after), 0) AS likes_after
    FROM inboxes LEFT JOIN visitors USING (date, receiver_id)
    GROUP BY date
"""
