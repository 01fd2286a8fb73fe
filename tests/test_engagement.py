import pytest
from pyspark.sql import functions as F

from feedlens.operators import skew
from feedlens.plans.engagement import jobs
from feedlens.plans.engagement.attribution import attribute_likes
from feedlens.plans.engagement.posts import post_lifetimes
from feedlens.plans.messaging.pairs import summarize_message_pairs
from tests.building import utc_time, append_input_files, make_like, make_message, view
from tests.comparing import collect_rows


@pytest.fixture(params=["ordinary", "heavy"])
def either_path(request, monkeypatch):
    is_skewed = request.param == "heavy"
    monkeypatch.setattr(
        skew, "heavy_groups", lambda *_: F.lit(True) if is_skewed else None
    )


@pytest.mark.usefixtures("either_path")
def test_like_is_attributed_to_latest_view_at_or_before_it(table_of):
    feed = [
        make_like(1, "04-01"),
        view(1, "04-02"),
        make_like(1, "04-03"),
        make_like(1, "04-03"),
    ]
    feed += [make_like(1, "04-04"), view(1, "04-04"), make_like(1, "04-04 00:00:00.25")]
    feed += [
        view(2, "04-01"),
        view(1, "04-01", post_id=2),
        make_like(1, "04-09", post_id=None),
    ]
    attributed_df = attribute_likes(table_of("feed_actions", feed))
    assert collect_rows(attributed_df, "liked_at", "like_rows", "delay_seconds") == [
        (utc_time("04-01"), 1, None),
        (utc_time("04-03"), 2, 86_400),
        (utc_time("04-04"), 1, 0),
        (utc_time("04-04 00:00:00.25"), 1, 0.25),
    ]


@pytest.mark.usefixtures("either_path")
def test_post_lifetime_metrics(table_of):
    feed = [make_like(1, "04-01"), view(1, "04-01 23:59:59"), view(1, "04-02")]
    feed += [view(2, "04-05"), view(2, "04-05"), make_like(3, "04-07", post_id=2)]
    assert collect_rows(post_lifetimes(table_of("feed_actions", feed))) == [
        (
            1,
            utc_time("04-01"),
            utc_time("04-05"),
            4,
            1,
            2,
            1,
            0.25,
            1,
            utc_time("04-02"),
        ),
        (2, utc_time("04-07"), utc_time("04-07"), 0, 1, 0, 1, None, 0, None),
    ]


@pytest.mark.usefixtures("either_path")
def test_only_first_message_after_sender_change_counts_as_reply(table_of):
    events = [
        (2, 1, "10:00"),
        (1, 2, "10:00"),
        (1, 2, "10:05"),
        (1, 2, "10:05"),
        (2, 1, "10:15"),
    ]
    events += [(1, 3, "11:00"), (1, 1, "11:00"), (1, None, "11:00")]
    messages_df = table_of(
        "message_actions",
        [make_message(src, dst, f"04-01 {time}") for src, dst, time in events],
    )
    assert collect_rows(
        summarize_message_pairs(messages_df).drop("first_at", "last_at")
    ) == [
        (1, 2, 3, True, 1, 300),
        (1, 3, 1, False, 0, None),
        (2, 1, 2, True, 2, 300),
    ]


def test_gap_of_exactly_thirty_minutes_ends_session(spark, tmp_path):
    feed = [view(1, "04-01 23:40"), make_like(1, "04-02 00:39:59.999999")]
    messages = [make_message(1, 2, "04-02 00:09:59.999999")]
    data_dir = append_input_files(tmp_path, feed_actions=feed, message_actions=messages)
    sessions_df = jobs.user_sessions(spark, data_dir)
    assert collect_rows(
        sessions_df, "session_number", "events", "views", "likes", "messages"
    ) == [
        (1, 2, 1, 0, 1),
        (2, 1, 0, 1, 0),
    ]
