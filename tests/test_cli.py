from datetime import date, datetime

import pytest

from feedlens import cli
from feedlens.operators.bands import BandRule
from feedlens.sources.shared import generate_unique_name
from tests.building import utc_time, append_input_files, view
from tests.comparing import collect_rows

NOW = utc_time("04-03 11:00")


def parse(command_line):
    return cli.build_parser(NOW).parse_args(command_line.split())


def test_scheduled_jobs_default_to_current_time():
    assert parse("feed_report --data d --warehouse w").run_day == date(2022, 4, 3)
    assert parse("anomaly_alert_run --data d --warehouse w").now == NOW
    assert parse("bucket_refresh --data d --warehouse w").polls == [NOW]


@pytest.mark.parametrize(
    "line, name, value",
    [
        ("user_ctr --arms 0,3", "arms", [0, 3]),
        ("user_ctr --start 2022-01-02", "start", date(2022, 1, 2)),
        ("bucket_metrics --now 2022-01-02T03:04", "now", datetime(2022, 1, 2, 3, 4)),
        ('anomaly_history --rule {"width":3}', "rule", BandRule(width=3)),
        ("linearized_ab_test --pairs [[1,4]]", "pairs", [[1, 4]]),
        ('source_query --parameters {"os":"iOS"}', "parameters", {"os": "iOS"}),
    ],
)
def test_options_are_parsed_by_type(line, name, value):
    assert getattr(parse(f"{line} --data d"), name) == value


def test_every_job_supports_help(capsys):
    parser = cli.build_parser(NOW)
    for args in ([], *([name] for name in cli.JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "The daily load" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, reason",
    [
        ("daily_slices_load", "required: --warehouse"),
        ('anomaly_history --rule {"history":3}', "min_bands must be from 1 to 2"),
    ],
)
def test_invalid_arguments_print_error_message(capsys, line, reason):
    with pytest.raises(SystemExit):
        parse(f"{line} --data d")
    assert reason in capsys.readouterr().err


def test_run_writes_table_and_output_and_prints_result(spark, tmp_path, capsys):
    data_dir = append_input_files(tmp_path / "data", feed_actions=[view(1, "04-02")])
    path_args = (
        f"--data {data_dir} --warehouse {tmp_path}/tables --output {tmp_path}/result"
    )
    cli.run(
        spark,
        parse(f"daily_slices_load {path_args} --database {generate_unique_name()}"),
    )
    assert "gender - male" in capsys.readouterr().out
    for subdir in ("result", "tables/slices.parquet"):
        assert (
            collect_rows(spark.read.parquet(str(tmp_path / subdir)), "views")
            == [(1,)] * 3
        )
