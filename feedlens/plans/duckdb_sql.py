"""Shared SQL fragments for the DuckDB reference queries that tests compare job output against."""

_LOG_COLUMNS = """
    * REPLACE (time AT TIME ZONE 'UTC' AS time, loaded_at AT TIME ZONE 'UTC' AS loaded_at),
    (time AT TIME ZONE 'UTC')::DATE AS date,
    time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts,
    if(gender = 1, 'male', 'female') AS sex"""

LOGS = f"""
    feed AS (SELECT {_LOG_COLUMNS} FROM feed_actions),
    sent AS (SELECT {_LOG_COLUMNS} FROM message_actions),
    acts AS (
        SELECT 'feed' AS service, * FROM feed
        UNION ALL BY NAME
        SELECT 'messages' AS service, * FROM sent
    )"""

RUNS = """
    runs AS (
        SELECT run_id, job, scheduled_at AT TIME ZONE 'UTC' AS scheduled_at,
            started_at AT TIME ZONE 'UTC' AS started_at
        FROM job_runs WHERE started_at IS NOT NULL
    )"""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
MESSAGES = "count(*) FILTER (service = 'messages')"
CTR = "likes / nullif(views, 0)"
CTR_PERCENT = f"round_even({CTR} * 100 * 100, 0) / 100"

SLICE_LABELS = """unnest([
    'gender - ' || sex,
    'os - ' || coalesce(os, 'unknown'),
    'age - ' || coalesce(age::VARCHAR, 'unknown')
])"""


def days(start: str, end: str) -> str:
    """Return SQL generating one row per date between two date expressions, inclusive."""
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE"


def buckets(start: str, end: str) -> str:
    """Return SQL generating 15-minute bucket starts between two timestamp expressions, inclusive."""
    return f"unnest(generate_series({start}, {end}, INTERVAL 15 MINUTE))"


def _simpson_integral(integrand: str, upper: str, steps: int = 2000) -> str:
    """Return SQL integrating a function of ``x`` from 0 to ``upper`` using Simpson's rule."""
    return f"""list_sum(list_transform(
        list_transform(generate_series(0, {steps}), lambda i: ({upper}) * i / {steps}),
        lambda x, i: ({integrand}) * if(i IN (1, {steps + 1}), 1, if(i % 2 = 0, 4, 2))
    )) * ({upper}) / {3 * steps}"""


def student_p_value(t: str = "t", df: str = "df") -> str:
    """Return SQL for a two-sided t-test p-value, integrating the PDF by tangent substitution."""
    scale = f"exp(lgamma(({df} + 1) / 2) - lgamma({df} / 2)) / sqrt(pi())"
    area = _simpson_integral(f"pow(cos(x), {df} - 1)", f"atan(abs({t}) / sqrt({df}))")
    return f"if({t} IS NULL, NULL, greatest(0, 1 - 2 * {scale} * {area}))"


def normal_p_value(z: str) -> str:
    """Return SQL for twice the standard normal upper-tail probability at ``z``, capped at 1."""
    area = _simpson_integral("exp(-x * x / 2) / sqrt(2 * pi())", f"least({z}, 40)")
    return f"if({z} IS NULL, NULL, least(1, greatest(0, 1 - 2 * {area})))"
