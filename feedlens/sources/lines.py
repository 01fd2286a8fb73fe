"""Parsers that convert raw collector log lines into typed rows.

Both parsers return ``line_id, received_at, line, status`` and the fields of their log. The status
is ``ok`` or the first validation error, and fields are populated only for ``ok`` rows. A value of
the wrong type in an optional field becomes null and does not reject the line.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.metrics import LIKE, VIEW
from feedlens.sources.schemas import SCHEMAS

OK = "ok"
ENVELOPE_COLUMNS = ("line_id", "received_at", "line")

FEED_FIELDS, MESSAGE_FIELDS = (
    {name: dtype for name, dtype in SCHEMAS[log].items() if name != "loaded_at"}
    for log in ("feed_actions", "message_actions")
)

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_OBJECT_START_PATTERN = r"\A\s*\{"
_NULL_FIELD = r"\N"

# The pattern matches a JSON string after its opening quote, where the marker is inserted.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\(?s:.))*+"?'
_STRING_MARKER = "~"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _parse_strict(text: Column, dtype: str) -> Column:
    """Parse ``text`` as ``dtype``, or return null. Unlike a cast, require the exact format."""
    if dtype == "string":
        return text
    if dtype == "timestamp":
        return F.when(
            text.rlike(_TIMESTAMP_PATTERN),
            F.concat(text, F.lit("Z")).try_cast("timestamp"),
        )
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(dtype))


def _with_status(
    parsed: DataFrame, fields: Mapping[str, str], **extra_checks: Column
) -> DataFrame:
    """Set ``status`` to the first failed check or ``ok``, and null the fields of invalid rows."""
    checks = {
        "malformed": F.col("well_formed"),
        "bad_user": F.col("user_id").isNotNull(),
        "bad_time": F.col("time").isNotNull(),
        **extra_checks,
    }
    errors = (
        F.when(~check.eqNullSafe(True), error_code)
        for error_code, check in checks.items()
    )
    is_ok = F.col("status") == OK
    return parsed.withColumn("status", F.coalesce(*errors, F.lit(OK))).select(
        *ENVELOPE_COLUMNS,
        "status",
        *(F.when(is_ok, F.col(name)).alias(name) for name in fields),
    )


def _mark_json_strings(line: Column) -> Column:
    """Prefix every JSON string with a marker and truncate numbers too long for the parser."""
    truncated = F.regexp_replace(
        line, f'("{_STRING_BODY_PATTERN})|([0-9]{{100}})[0-9]++', "$1$2"
    )
    sanitized = F.when(F.octet_length(line) < 1000, line).otherwise(truncated)
    return F.regexp_replace(
        sanitized, f'"({_STRING_BODY_PATTERN})', f'"{_STRING_MARKER}$1'
    )


def _parse_json_value(value: Column, dtype: str) -> Column:
    if dtype in ("string", "timestamp"):
        value = F.when(
            value.startswith(_STRING_MARKER),
            F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
        )
    return _parse_strict(value, dtype)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as a single JSON object, keeping the last value of any duplicate key.

    All values are read as strings to avoid type errors, and a marker identifies those that were
    JSON strings. ``from_json`` ignores trailing content, so each line is wrapped in an array with
    its own hash as a sentinel. The sentinel is parsed as the second element only if the line is
    valid JSON with no trailing content.
    """
    line_hash = F.xxhash64("line").cast("string")
    wrapped = F.format_string(
        '{"items":[%s,{"seal":%s}]}', _mark_json_strings(F.col("line")), line_hash
    )
    fields_ddl = ", ".join(f"`{_STRING_MARKER}{name}` string" for name in FEED_FIELDS)
    json_struct = F.from_json(
        wrapped,
        f"items array<struct<{fields_ddl}, seal string>>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    event, sentinel = (F.get("read.items", index) for index in (0, 1))
    is_valid_json = F.col("read.damage").isNull() & (sentinel["seal"] == line_hash)
    parsed = lines.withColumn("read", json_struct).select(
        *ENVELOPE_COLUMNS,
        (is_valid_json & F.col("line").rlike(_OBJECT_START_PATTERN)).alias(
            "well_formed"
        ),
        *(
            _parse_json_value(event[_STRING_MARKER + n], dtype).alias(n)
            for n, dtype in FEED_FIELDS.items()
        ),
    )
    return _with_status(
        parsed, FEED_FIELDS, bad_action=F.col("action").isin(VIEW, LIKE)
    )


def parse_message_lines(lines: DataFrame) -> DataFrame:
    r"""Parse message log lines as unquoted tab-separated values, with ``\N`` for null."""
    fields = (
        _parse_strict(F.nullif(F.get("parts", index), F.lit(_NULL_FIELD)), dtype).alias(
            name
        )
        for index, (name, dtype) in enumerate(MESSAGE_FIELDS.items())
    )
    parsed = lines.withColumn("parts", F.split("line", "\t")).select(
        *ENVELOPE_COLUMNS,
        (F.array_size("parts") == len(MESSAGE_FIELDS)).alias("well_formed"),
        *fields,
    )
    return _with_status(parsed, MESSAGE_FIELDS)
