"""Shared DuckDB SQL pieces for the statements that state what each query returns.

The statements run over the input tables registered as views named
``alert_feed``, ``asset_inventory``, ``analyst_roster`` and ``burst_plan``.
"""

# Surrounding white space, as DuckDB characters.
WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

TIMESTAMP_RE = "'[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9]([.][0-9]+)?'"

NUMBER_RE = "'[nN][aA][nN]|[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def event_time(text: str) -> str:
    """Timestamp of a delivered text, null if malformed."""
    return (
        f"CASE WHEN regexp_full_match(trim({text}, {WS}), {TIMESTAMP_RE}) "
        f"THEN try_cast(trim({text}, {WS}) AS TIMESTAMP) END"
    )


def number(text: str) -> str:
    """Number of a delivered text, null if malformed."""
    return (
        f"CASE WHEN regexp_full_match(trim({text}, {WS}), {NUMBER_RE}) "
        f"THEN try_cast(trim({text}, {WS}) AS DOUBLE) END"
    )


def rate(flag: str) -> str:
    """100 x true / non-null, rounded half up to one decimal."""
    return f"round(100.0::DOUBLE * count_if({flag}) / nullif(count({flag}), 0), 1)"


def pct(num: str, den: str, digits: int = 1) -> str:
    return f"round(100.0::DOUBLE * ({num}) / nullif({den}, 0), {digits})"


def mean(value: str) -> str:
    """Mean of values of zero or more, rounded half up from exact millionths."""
    total = f"sum(CAST(round({value} * 1000000) AS HUGEINT))"
    return (
        f"((20 * {total} + 1000000 * count({value}))::HUGEINT // nullif(2000000 * count({value}), 0))::DOUBLE / 10"
    )


HEADLINE = (
    "count(*) AS total_alerts, "
    f"{rate('false_positive')} AS false_positive_rate_pct, "
    f"{mean('time_to_triage_minutes')} AS avg_time_to_triage_minutes, "
    f"{rate('sla_breached_calc')} AS sla_breach_rate_pct"
)

HIGH_SHARE = "round(100.0::DOUBLE * count_if(severity IN ('Critical', 'High')) / count(*), 1)"
