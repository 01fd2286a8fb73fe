"""Ingestion tests using synthetic raw lines, most of which are intentionally corrupted."""

import json
import random
from datetime import date

from feedlens.plans.loading.jobs import ingest_feed_lines, ingest_message_lines
from feedlens.plans.reporting.jobs import daily_dau
from feedlens.sources.lines import (
    FEED_FIELDS,
    MESSAGE_FIELDS,
    parse_feed_lines,
    parse_message_lines,
)
from tests.building import utc_time, append_input_files, make_feed_line, make_raw_lines
from tests.comparing import collect_rows

VALID_LINE = make_feed_line()
BAD_TIMES = [
    "2022-02-29 10:00:00",
    "2022-04-25 24:00:00",
    "2022-04-25 10:00:60",
    "2022-04-25",
]
BAD_TIMES += ["2022-4-25 10:00:00", "2022-04-25T10:00:00", "2022-04-25 10:00:00\n", ""]
BAD_TIMES += ["0000-01-01 00:00:00", "2022-04-25 10:00:00.5", "２０２２-04-25 10:00:00"]

FEED_LINES_BY_STATUS = {
    "ok": [
        VALID_LINE,
        f" \t{VALID_LINE}\r\n",
        json.dumps(json.loads(VALID_LINE), indent=2, sort_keys=True),
        VALID_LINE.replace('"view"', r'"\u0076iew"'),
        make_feed_line(
            extra={"user_id": "x", "deep": [True, None]}, trace="é" * 40_000
        ),
        make_feed_line(user_id=-(2**63), USER_ID="x"),
        make_feed_line(time="2024-02-29 23:59:59"),
        *(
            f"{{{x}, {VALID_LINE[1:]}"
            for x in ('"x":1,"x":2', '"m":{"a":1,"a":2}', '"user_id":"x"')
        ),
        f'{{"x": {"9" * 1200}.{"9" * 1200}, "seal": 1, {VALID_LINE[1:]}',
    ],
    "malformed": [
        *[
            None,
            "",
            "null",
            "7",
            '"text"',
            "upstream timed out",
            VALID_LINE[:-1],
            f"[{VALID_LINE}]",
        ],
        *[
            VALID_LINE + suffix
            for suffix in ("x", ",", "]", "}", VALID_LINE, "," + VALID_LINE, ",1]")
        ],
        *[
            VALID_LINE.replace('"', "'"),
            VALID_LINE.replace("30", "NaN"),
            VALID_LINE.replace("30", "030"),
        ],
    ],
    "bad_user": [
        "{}",
        VALID_LINE.replace("user_id", "USER_ID"),
        VALID_LINE.replace('"os"', '"user_id"'),
        VALID_LINE.replace("7", "7" * 1200),
        *(
            make_feed_line(user_id=value, time="x")
            for value in (None, "7", 7.0, 1e20, 2**63, True, [7])
        ),
    ],
    "bad_time": [
        make_feed_line(time=value, action="x")
        for value in (*BAD_TIMES, None, 1650880800)
    ],
    "bad_action": [
        make_feed_line(action=value)
        for value in ("View", "like ", "", None, 1, ["view"])
    ],
}


def test_feed_lines_get_first_matching_status(table_of):
    expected = [
        (line, status)
        for status, lines in FEED_LINES_BY_STATUS.items()
        for line in lines
    ]
    parsed_df = parse_feed_lines(
        table_of("feed_lines", make_raw_lines(line for line, _ in expected))
    )
    assert [
        row[1:] for row in collect_rows(parsed_df, "line_id", "line", "status")
    ] == expected
    assert set(collect_rows(parsed_df.filter("status != 'ok'"), *FEED_FIELDS)) == {
        (None,) * 8
    }


def test_malformed_status_matches_python_json_parser_on_fuzzed_lines(table_of):
    def corrupt_line(line):
        position = rng.randrange(len(line))
        return (
            line[:position]
            + rng.choice(["", *'{}[]",:\\\t0-.e'])
            + line[position + 1 :]
        )

    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    rng = random.Random(0)
    valid_lines = [
        VALID_LINE,
        make_feed_line(os='a"b\\é'),
        make_feed_line(post_id=[1, {"q": 2}], other={"r": []}),
    ]
    lines = [corrupt_line(rng.choice(valid_lines)) for _ in range(5000)]
    parsed_df = parse_feed_lines(table_of("feed_lines", make_raw_lines(lines)))
    well_formed = {
        line
        for (line,) in collect_rows(parsed_df.filter("status != 'malformed'"), "line")
    }
    assert well_formed == set(filter(is_json_object, lines))


def test_optional_feed_fields_with_wrong_type_become_null(table_of):
    lines = [
        make_feed_line(post_id="8", gender=1.0, age=2**31, os=5, exp_group={}),
        make_feed_line(os=" é "),
    ]
    assert collect_rows(
        parse_feed_lines(table_of("feed_lines", make_raw_lines(lines))), *FEED_FIELDS
    ) == [
        (7, 8, "view", utc_time("04-25 10:00"), 1, 30, " é ", 2),
        (7, None, "view", utc_time("04-25 10:00"), None, None, None, None),
    ]


def make_message_line(
    user="1", receiver="2", time="2022-04-25 10:00:00", age="30", os="iOS"
):
    return "\t".join([user, receiver, time, "1", age, os])


def test_message_lines_get_first_matching_status(table_of):
    lines_by_status = {
        "ok": [
            make_message_line(),
            make_message_line(user="-007"),
            make_message_line(os=""),
        ],
        "malformed": [
            None,
            "",
            make_message_line(os='"a\tb"'),
            make_message_line().replace("\t", ","),
        ],
        "bad_user": [
            make_message_line(user=value, time="x")
            for value in (
                "user_id",
                "",
                r"\N",
                "+1",
                " 1",
                "1\n",
                "1.0",
                "١",
                str(2**63),
            )
        ],
        "bad_time": [make_message_line(time=value) for value in (*BAD_TIMES, r"\N")],
    }
    expected = [
        (line, status) for status, lines in lines_by_status.items() for line in lines
    ]
    parsed_df = parse_message_lines(
        table_of("message_lines", make_raw_lines(line for line, _ in expected))
    )
    assert [
        row[1:] for row in collect_rows(parsed_df, "line_id", "line", "status")
    ] == expected


def test_message_fields_are_neither_trimmed_nor_unquoted(table_of):
    lines = [
        make_message_line(receiver=r"\N", age=" 30", os=r"\N"),
        make_message_line(age=str(2**31), os='"iOS '),
        make_message_line(os=""),
    ]
    assert collect_rows(
        parse_message_lines(table_of("message_lines", make_raw_lines(lines))),
        *MESSAGE_FIELDS,
    ) == [
        (1, 2, utc_time("04-25 10:00"), 1, 30, ""),
        (1, 2, utc_time("04-25 10:00"), 1, None, '"iOS '),
        (1, None, utc_time("04-25 10:00"), 1, None, None),
    ]


def test_overlapping_batches_are_deduplicated_and_readable_downstream(
    spark, warehouse, tmp_path
):
    first_batch = make_raw_lines([VALID_LINE, VALID_LINE, "junk"])
    second_batch = make_raw_lines(
        [make_feed_line(user_id=8), make_feed_line(time="2022-04-24 23:59:59")],
        first_id=3,
    )
    for batch_id, batch in enumerate([first_batch * 2, second_batch + first_batch[1:]]):
        ingest_feed_lines(
            spark,
            append_input_files(tmp_path / str(batch_id), feed_lines=batch),
            warehouse,
        )

    assert collect_rows(warehouse.read("feed_actions"), "line_id") == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]
    quarantined_df = warehouse.read("feed_actions_quarantine")
    assert collect_rows(quarantined_df, "line", "status") == [("junk", "malformed")]
    assert collect_rows(daily_dau(spark, warehouse.location, date(2022, 4, 26))) == [
        (date(2022, 4, 24), 1),
        (date(2022, 4, 25), 2),
    ]


def test_sentinel_dates_are_ingested_exactly_once(spark, warehouse, tmp_path):
    times = ["0001-01-01 00:00:00", "1582-10-10 00:00:00", "9999-12-31 23:59:59"]
    data_dir = append_input_files(
        tmp_path, feed_lines=make_raw_lines(make_feed_line(time=time) for time in times)
    )
    for _ in range(2):
        ingest_feed_lines(spark, data_dir, warehouse)
    dates_df = warehouse.read("feed_actions").selectExpr("string(event_date)")
    assert collect_rows(dates_df) == [(time[:10],) for time in times]


def test_message_ingestion_is_idempotent(spark, warehouse, tmp_path):
    data_dir = append_input_files(
        tmp_path, message_lines=make_raw_lines([make_message_line(), None])
    )
    for _ in range(2):
        assert ingest_message_lines(spark, data_dir, warehouse).count() == 2
    assert collect_rows(warehouse.read("message_actions"), "event_date") == [
        (date(2022, 4, 25),)
    ]
    assert collect_rows(warehouse.read("message_actions_quarantine"), "line_id") == [
        (1,)
    ]
