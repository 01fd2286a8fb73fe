"""Display labels for users and their attributes."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PROFILE_COLUMNS = ("gender", "age", "os")
UNKNOWN = "unknown"


def validate_choices(
    names: Sequence[str], allowed: Collection[str], param_name: str
) -> list[str]:
    """Check that ``names`` is a non-empty subset of ``allowed`` and return it deduplicated."""
    if not names or not set(names) <= set(allowed):
        raise ValueError(
            f"{param_name} must be among {', '.join(allowed)}, not {list(names)}"
        )
    return list(dict.fromkeys(names))


def gender_label(column: str = "gender") -> Column:
    """Map gender code 1 to ``male`` and anything else, including null, to ``female``."""
    return F.when(F.col(column) == 1, "male").otherwise("female")


def string_or_unknown(column: str) -> Column:
    """Cast a column to string, replacing nulls with ``unknown``."""
    return F.coalesce(F.col(column).cast("string"), F.lit(UNKNOWN))


def slice_labels(dims: Sequence[str] = PROFILE_COLUMNS) -> Column:
    """Return slice labels such as ``os - iOS`` and ``age - 25``. Expects a labelled gender."""
    names = validate_choices(dims, PROFILE_COLUMNS, "dims")
    return F.array(
        *(F.concat(F.lit(f"{name} - "), string_or_unknown(name)) for name in names)
    )


def service_usage_label() -> Column:
    """Label a user ``feed_only``, ``messages_only`` or ``both`` by their row count in each log."""
    return (
        F.when(F.col("messages") == 0, "feed_only")
        .when(F.col("feed_rows") == 0, "messages_only")
        .otherwise("both")
    )
