"""Column functions shared by the operators (all JVM-side built-ins)."""

from airledger.functions.scalars import (
    WHITESPACE_CLASS,
    calendar_columns,
    digit_tokens,
    is_weekend,
    parse_local,
    parse_utc,
    pollutant_code,
    pollutant_display,
    r2,
    rank_key,
    round_half_away,
    to_number,
    ustrip,
)

__all__ = [
    "WHITESPACE_CLASS",
    "calendar_columns",
    "digit_tokens",
    "is_weekend",
    "parse_local",
    "parse_utc",
    "pollutant_code",
    "pollutant_display",
    "r2",
    "rank_key",
    "round_half_away",
    "to_number",
    "ustrip",
]
