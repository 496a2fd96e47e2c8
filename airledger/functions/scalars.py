"""Scalar column expressions: text clean-up, number and time parsing, rounding.

All of them are compositions of Spark built-ins, so they stay inside
whole-stage code generation. The DuckDB fragments next to them state the same
rule in SQL for the oracle queries used by the tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): the ASCII controls tab to
# carriage return, NEL, and every space, line and paragraph separator.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO-8601 instants as the API writes them: a 'Z' or a numeric offset is required.
UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
# Local times: the wall-clock part is group 1; the offset, if any, is dropped.
LOCAL_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$"
# Those in whole seconds, spelled out since repetition counts make the match slower.
_D2 = "[0-9][0-9]"
LOCAL_SECONDS_TEXT = rf"^{_D2}{_D2}-{_D2}-{_D2}T{_D2}:{_D2}:{_D2}(Z|[+-]{_D2}:{_D2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


# Any character that a plain decimal can't contain.
_NOT_DECIMAL = r"[^0-9.eE+-]"


def _plain_decimal(s: Column) -> Column:
    # Text made only of decimal characters that also parses as a double is a
    # plain decimal; this agrees with PLAIN_DECIMAL, and looking for one other
    # character takes half as long as matching that or translating the text.
    return F.when(~s.rlike(_NOT_DECIMAL), s.try_cast("double"))


def to_number(c: Column | str) -> Column:
    """Text to double when, stripped, it is a plain decimal; otherwise NULL.

    ``try_cast`` alone would accept 'NaN', 'Infinity' and '1d', which are not
    readings; only sign, digits, point and exponent characters are allowed.
    Text without outer white space takes the fast path; the rest is stripped
    first.
    """
    s = _col(c)
    return F.coalesce(_plain_decimal(s), F.when(s.isNotNull(), _plain_decimal(ustrip(s))))


def parse_utc(c: Column | str) -> Column:
    """ISO text with 'Z' or an offset to an instant (TimestampType); else NULL."""
    s = _col(c)
    return F.when(s.rlike(UTC_TEXT), s.try_cast("timestamp"))


def parse_local(c: Column | str) -> Column:
    """ISO text to the wall-clock time as written (TimestampNTZType), offset dropped.

    Times in whole seconds, which are nearly all, are cut at a fixed length; extracting
    by pattern takes three times as long.
    """
    s = _col(c)
    wall = F.regexp_extract(s, LOCAL_TEXT, 1)
    return (F.when(s.rlike(LOCAL_SECONDS_TEXT), F.substring(s, 1, 19).try_cast("timestamp_ntz"))
            .when(wall != "", wall.try_cast("timestamp_ntz")))


def round_half_away(c: Column | str, scale: int, via: int = 9) -> Column:
    """Round half away from zero after fixing the value at ``via`` decimals.

    Going through a decimal makes ``1.005`` round to 1.01 as written, and the
    first rounding to ``via`` places stops summation-order noise in the last
    bits of an average from moving a tie. NaN and infinities give NULL.
    """
    return F.round(_col(c).try_cast(f"decimal(38,{via})"), scale).cast("double")


def r2(c: Column | str) -> Column:
    """Two-decimal presentation rounding used by every reported average."""
    return round_half_away(c, 2)


def rank_key(c: Column | str) -> Column:
    """An average fixed at 9 decimals, used to rank so that float noise cannot split ties."""
    return _col(c).try_cast("decimal(38,9)")


def digit_tokens(c: Column | str) -> Column:
    """Split a ';'-joined id list into its all-digit tokens, as BIGINTs, in order."""
    tokens = F.transform(F.split(_col(c), ";"), lambda t: ustrip(t))
    ids = F.transform(
        F.filter(tokens, lambda t: t.rlike("^[0-9]+$")), lambda t: t.try_cast("bigint")
    )
    return F.filter(ids, lambda t: t.isNotNull())


def pollutant_code(parameter: Column | str) -> Column:
    """Normalised pollutant code: the parameter stripped and lower-cased."""
    return F.lower(ustrip(parameter))


def pollutant_display(code: Column | str) -> Column:
    """Display name of a pollutant code: 'PM2.5' for pm25, else upper case."""
    code = _col(code)
    return F.when(code == "pm25", F.lit("PM2.5")).otherwise(F.upper(code))


def is_weekend(local: Column | str) -> Column:
    """1 on a local Saturday or Sunday, else 0 (also 0 for a NULL time)."""
    return F.when(F.dayofweek(_col(local)).isin(1, 7), 1).otherwise(0)


# English month names, January first, and weekday names in dayofweek() order (Sunday = 1).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
               "October", "November", "December"]
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def month_name(t: Column | str) -> Column:
    """Full English month name (a lookup, cheaper than date formatting per row)."""
    t = _col(t)
    return F.when(t.isNotNull(), F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(t)))


def day_name(t: Column | str) -> Column:
    """Full English weekday name."""
    t = _col(t)
    return F.when(t.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.dayofweek(t)))


def calendar_columns(local: Column | str) -> dict[str, Column]:
    """Calendar parts of a local wall-clock time, keyed by output column name."""
    t = _col(local)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "month_name": month_name(t),
        "day_name": day_name(t),
        "is_weekend": is_weekend(t),
    }


# --- The same rules for DuckDB, used by oracle SQL in the tests. -------------

SQL_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_number(expr: str) -> str:
    s = sql_strip(expr)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def sql_utc(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
            f"(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END")


def sql_local(expr: str) -> str:
    return (f"TRY_CAST(NULLIF(regexp_extract({expr}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
            f"(\\.[0-9]+)?)(Z|[+-][0-9]{{2}}:[0-9]{{2}})?$', 1), '') AS TIMESTAMP)")


def sql_r2(expr: str) -> str:
    return f"round(TRY_CAST({expr} AS DECIMAL(38,9)), 2)::DOUBLE"


def sql_rank_key(expr: str) -> str:
    return f"TRY_CAST({expr} AS DECIMAL(38,9))"
