"""Builders for small test input tables. All data is synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedlens.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_time(value: str | datetime) -> datetime:
    """Parse ``MM-DD`` or ``MM-DD HH:MM[:SS]`` as a UTC time in 2022; datetimes pass through."""
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(f"2022-{value}").replace(tzinfo=UTC)


def _make_log_row(
    user: int, time: str | datetime, loaded: str | datetime | None, columns: dict
) -> dict:
    defaults = {
        "gender": 1,
        "age": 20,
        "os": "iOS",
        "loaded_at": utc_time(loaded or time),
    }
    return {"user_id": user, "time": utc_time(time), **defaults, **columns}


def view(
    user: int, time: str | datetime, loaded: str | datetime | None = None, **columns
) -> dict:
    return _make_log_row(
        user, time, loaded, {"post_id": 1, "action": "view", "exp_group": 1, **columns}
    )


def make_like(
    user: int, time: str | datetime, loaded: str | datetime | None = None, **columns
) -> dict:
    return view(user, time, loaded, action="like", **columns)


def make_message(
    user: int,
    receiver: int | None,
    time: str | datetime,
    loaded: str | datetime | None = None,
    **columns,
) -> dict:
    return _make_log_row(user, time, loaded, {"receiver_id": receiver, **columns})


def make_job_run(
    run_id: int, job: str, scheduled_at: str, started_at: str | None
) -> dict:
    timestamps = {
        "scheduled_at": utc_time(scheduled_at),
        "started_at": started_at and utc_time(started_at),
    }
    return {"run_id": run_id, "job": job, "attempt": 1, **timestamps}


def make_incident(
    incident_id: int, started_at: str, ended_at: str | None = None
) -> dict:
    timestamps = {
        "started_at": utc_time(started_at),
        "ended_at": ended_at and utc_time(ended_at),
    }
    return {"incident_id": incident_id, "service": "feed", **timestamps}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def append_input_files(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each given table; any other missing table is created empty."""
    for name in SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_path = table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
            temp_path = table_dir / ".next"
            pq.write_table(make_arrow_table(name, tables.get(name, ())), temp_path)
            temp_path.rename(part_path)
    return str(data_dir)


def make_feed_line(**overrides) -> str:
    event = {
        "user_id": 7,
        "post_id": 8,
        "action": "view",
        "time": "2022-04-25 10:00:00",
    }
    return json.dumps(
        {**event, "gender": 1, "age": 30, "os": "iOS", "exp_group": 2, **overrides}
    )


def make_raw_lines(lines: Iterable[str | None], first_id: int = 0) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "received_at": utc_time("04-25") + timedelta(hours=line_id),
            "line": line,
        }
        for line_id, line in enumerate(lines, first_id)
    ]


def _generate_edge_case_logs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    users = [-(2**63), 2**63 - 1, -1, 0, *range(1, 40)]
    days = [
        "03-07",
        "03-27",
        "03-28",
        "03-29",
        "04-03",
        "04-04",
        "04-05",
        "04-10",
        "04-11",
    ]
    days += ["04-14", "04-17", "04-18", "04-19", "04-20", "04-21", "04-22", "04-24"]
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    delays = [timedelta(0), timedelta(seconds=20)] * 6 + [
        hour,
        hour + microsecond,
        -hour / 20,
        50 * hour,
    ]

    def generate_common_columns() -> dict:
        user = 1 if rng.random() < 1 / 3 else rng.choice(users)
        active_days = days[user % 5 : len(days) - user % 7] if user != 1 else days
        bucket = rng.choice([0, 96, *range(56, 77), 74, 74, 74, 74])
        jitter = rng.choice(
            [timedelta(0), -microsecond, timedelta(seconds=rng.randrange(900))]
        )
        time = utc_time(rng.choice(active_days)) + bucket * hour / 4 + jitter
        return {
            "user_id": user,
            "time": time,
            "loaded_at": time + rng.choice(delays),
            "gender": rng.choice([user % 2] * 6 + [None, 2, -1]),
            "age": rng.choice([20 + user % 3] * 6 + [None, -(2**31), 255]),
            "os": rng.choice(
                ["iOS", "Android"] * 4 + [None, "unknown", "", "iOS ", "ｉOS", "📱"]
            ),
        }

    feed = []
    for _ in range(6000):
        row = generate_common_columns()
        row["action"] = rng.choice(
            ["view"] * 12 + ["like"] * 5 + [None, "", "View", "like "]
        )
        row["post_id"] = rng.choice([5] * 12 + [None, -3, 2**62, *range(6, 30)])
        row["exp_group"] = rng.choice([row["user_id"] % 5] * 40 + [None, 1, 2])
        feed.append(row)
    feed += [make_like(77, "04-05", exp_group=2), view(78, "04-05", exp_group=8)]
    feed += [view(user, "04-05", exp_group=10 + user % 2) for user in range(80, 86)]
    feed += [make_like(user, "04-05", exp_group=12) for user in (90, 91)]

    messages = []
    for _ in range(1500):
        row = generate_common_columns()
        row["receiver_id"] = rng.choice(
            [None, row["user_id"], 1, 2, 2, 500, rng.choice(users)]
        )
        messages.append(row)
    user_chain = [81, *range(630, 620, -1), 2]
    messages += [
        make_message(sender, receiver, "04-05 12:00")
        for sender, receiver in zip(user_chain, user_chain[1:])
    ]
    messages += [
        make_message(700, 701, "04-06"),
        make_message(701, 700, "04-06"),
        make_message(702, 702, "04-06"),
    ]
    feed += [view(81, "04-06", exp_group=1), view(700, "04-06", exp_group=1)]
    return feed + feed[:200], messages + messages[:50]


def _generate_edge_case_runs(rng: random.Random) -> list[dict]:
    schedule = [
        ("alerts", utc_time("04-21 13:00") + timedelta(minutes=15 * n))
        for n in range(-100, 50)
    ]
    schedule += [
        (job, utc_time(f"04-{day} {hour}:00"))
        for day in (12, 13, 15, 20, 21, 22)
        for job, hour in (
            ("feed_report", "08"),
            ("app_report", "08"),
            ("slices_load", "23"),
        )
    ]
    attempts = [
        (job, time, n) for job, time in schedule for n in range(1, rng.randrange(1, 5))
    ]
    attempts += [
        ("Alerts", utc_time("04-21 18:00"), 1),
        ("alerts", utc_time("02-01"), 1),
    ]
    return [
        {
            "run_id": run_id,
            "job": job,
            "scheduled_at": time,
            "attempt": attempt,
            "started_at": rng.choice(
                [None, time, time, time + timedelta(seconds=20 * attempt)]
            ),
        }
        for run_id, (job, time, attempt) in enumerate(attempts)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates, ties, boundary times, extreme IDs and skew."""
    rng = random.Random(seed)
    feed, messages = _generate_edge_case_logs(rng)
    experiments = [
        ("ranker", 4, 10, 1, 2),
        ("reversed", 4, 10, 2, 1),
        ("it's a/b 100%", 3, 18, 0, 3),
        ("", 5, 5, 4, 0),
        ("one user", 4, 10, 1, 8),
        ("nobody varies", 4, 10, 10, 11),
        ("control has no views", 4, 10, 12, 1),
        ("empty arm", 4, 10, 7, 1),
        ("no rows", 28, 30, 1, 2),
    ]
    incidents = [
        ("feed", "04-21 18:20", None),
        ("feed", "04-20 18:45", "04-20 19:00"),
        ("feed", "04-19 18:40", "04-19 18:35"),
        ("feed", "04-18 18:35", "04-18 18:35"),
        ("messages", "01-01", "04-05"),
        ("messages", "04-04 18:00", "04-04 18:30"),
        ("Feed", "04-14 18:30", None),
        (None, "04-14 18:30", None),
    ]
    # These lines include intentionally malformed records.
    feed_lines = [
        make_feed_line(),
        make_feed_line(),
        make_feed_line(user_id="7"),
        make_feed_line(age=2**31),
        None,
        "",
    ]
    feed_lines += [
        make_feed_line() + "x",
        make_feed_line(time="2022-02-30 10:00:00"),
        make_feed_line(action=None),
    ]
    message_lines = [
        "1\t2\t2022-04-25 10:00:00\t1\t 3\t",
        "1\t\\N\t2022-04-25\t1\t3\tiOS",
        None,
    ]
    return {
        "feed_actions": feed,
        "message_actions": messages,
        "job_runs": _generate_edge_case_runs(rng),
        "experiments": [
            dict(
                zip(
                    SCHEMAS["experiments"],
                    (name, date(2022, 4, start_day), date(2022, 4, end_day), *arms),
                )
            )
            for name, start_day, end_day, *arms in experiments
        ],
        "incidents": [
            dict(
                zip(
                    SCHEMAS["incidents"],
                    (
                        incident_id,
                        service,
                        utc_time(start),
                        end and utc_time(end),
                        None,
                    ),
                )
            )
            for incident_id, (service, start, end) in enumerate(incidents)
        ],
        "feed_lines": make_raw_lines(feed_lines) * 2,
        "message_lines": make_raw_lines(message_lines) * 2,
    }
