"""Declared schemas of the input tables, and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

SCHEMAS = {
    "feed_actions": {
        "user_id": "bigint",
        "post_id": "bigint",
        "action": "string",
        "time": "timestamp",
        "gender": "int",
        "age": "int",
        "os": "string",
        "exp_group": "int",
        "loaded_at": "timestamp",
    },
    "message_actions": {
        "user_id": "bigint",
        "receiver_id": "bigint",
        "time": "timestamp",
        "gender": "int",
        "age": "int",
        "os": "string",
        "loaded_at": "timestamp",
    },
    "feed_lines": {"line_id": "bigint", "received_at": "timestamp", "line": "string"},
    "message_lines": {
        "line_id": "bigint",
        "received_at": "timestamp",
        "line": "string",
    },
    "experiments": {
        "experiment": "string",
        "start_date": "date",
        "end_date": "date",
        "control_group": "int",
        "treatment_group": "int",
    },
    "job_runs": {
        "run_id": "bigint",
        "job": "string",
        "scheduled_at": "timestamp",
        "attempt": "int",
        "started_at": "timestamp",
    },
    "incidents": {
        "incident_id": "bigint",
        "service": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "note": "string",
    },
}


class SchemaMismatch(ValueError):
    """Raised when a stored table does not match its declared schema."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def require_columns(
    df: DataFrame, table_name: str, expected_types: Mapping[str, str]
) -> None:
    """Raise ``SchemaMismatch`` listing any expected columns that are missing or mistyped."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{column} is {actual_types[column]}, not {data_type}"
            if column in actual_types
            else f"{column} is missing"
        )
        for column, data_type in expected_types.items()
        if actual_types.get(column) != data_type
    ]
    if errors:
        raise SchemaMismatch(f"{table_name}: {'; '.join(errors)}")
