"""Column expressions used across the library.

Money arrives as doubles in the logs. Sums of doubles depend on the order
in which partitions are combined, which makes lifetime values that should
tie differ in the last bit and breaks rank-based reports. Money is therefore
summed as ``DECIMAL(28, 9)`` (exact, associative) and turned back into a
double only for ratios and final output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(28, 9)

_SIGN_MASK = 0x7FFFFFFFFFFFFFFF


def money(c: Column | str) -> Column:
    """A money amount as an exact decimal."""
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, kept at the money scale."""
    return F.sum(money(c)).cast(MONEY)


def as_double_money(c: Column | str) -> Column:
    """Money as a double for reporting."""
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def event_param_int(params: Column | str, key: str) -> Column:
    """int_value of the first event parameter named ``key``, NULL when absent.

    Keys can repeat inside one event, so the array is filtered rather than
    turned into a map (which rejects repeated keys).
    """
    arr = F.col(params) if isinstance(params, str) else params
    return F.get(F.filter(arr, lambda p: p["key"] == F.lit(key)), 0)["value"]["int_value"]


def session_id(user: Column | str, date_text: Column) -> Column:
    """64-bit session id of a player-day.

    The first 8 bytes of SHA-1 over ``'<user>|<YYYY-MM-DD>'`` read as a
    big-endian integer with the sign bit cleared. ``conv`` with a negative
    target base reads the 16 hex digits as a signed 64-bit value, which the
    mask then makes non-negative.
    """
    u = F.col(user) if isinstance(user, str) else user
    digest = F.sha1(F.concat(u, F.lit("|"), date_text))
    signed = F.conv(F.substring(digest, 1, 16), 16, -10).cast("long")
    return signed.bitwiseAND(F.lit(_SIGN_MASK))


def hash13(text: Column) -> Column:
    """Integer value of the first 13 hex digits of the MD5 of ``text``.

    A 52-bit hash that Spark and other SQL engines compute identically, used
    for stable sampling and experiment assignment.
    """
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def date_text(c: Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(c, "yyyy-MM-dd")


def utc_date(micros: Column | str) -> Column:
    """UTC date of epoch microseconds, whatever the session's time zone."""
    column = F.col(micros) if isinstance(micros, str) else micros
    return F.date_from_unix_date(F.floor(column / F.lit(86_400_000_000)).cast("int"))
