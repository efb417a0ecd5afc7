"""Scalar column expressions: rounding, money sums, ratios, params, slugs, hashes.

Money is summed as an exact decimal so that totals do not depend on how the
rows are partitioned, and rounded half away from zero.  Ratios are computed in
double precision and rounded with an explicit half-away-from-zero formula,
since ``round`` on a double rounds the binary value and differs between
engines on ties such as 1.005.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type for one money value (amounts carry two decimals).
MONEY = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """One money value as an exact decimal."""
    return _col(c).cast(MONEY)


def sum_money(c: Column | str) -> Column:
    """Exact sum of money values; NULLs are ignored and all-NULL gives NULL."""
    return F.sum(money(c))


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(_col(c), places).cast("double")


def round_half_away(x: Column | str, places: int) -> Column:
    """Round a double half away from zero; never returns -0.0."""
    x = _col(x).cast("double")
    scale = float(10**places)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale + F.lit(0.0)


def safe_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero; NULL on a zero or NULL divisor."""
    return round_half_away(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), places)


def _param_index(params: Column, key: str) -> Column:
    """1-based position of ``key`` in the bag's keys (0 if absent); fails on a repeated key."""
    keys = params["key"]
    repeated = F.size(F.filter(keys, lambda k: k == F.lit(key))) > 1
    return F.when(
        repeated, F.raise_error(F.lit(f"event parameter '{key}' occurs more than once in one event"))
    ).otherwise(F.array_position(keys, F.lit(key)))


def event_param(params: Column | str, key: str, field: str | None = None) -> Column:
    """The value of the key/value element named ``key``, NULL if absent.

    The bag is searched without exploding it, and a key present twice fails
    the query instead of picking one element.  With ``field`` (for example
    ``"int_value"``) only that value field is returned; the expression then
    touches only the bag's ``key`` and ``value.<field>`` columns, so the
    Parquet scan skips the other value fields (long page URLs among them).
    """
    params = _col(params)
    pos = _param_index(params, key)
    values = params["value"] if field is None else params["value"][field]
    return F.when(pos > 0, F.element_at(values, pos.cast("int")))


def slug(c: Column | str) -> Column:
    """Lower-case, runs of characters other than a-z and 0-9 to '_', outer '_' stripped."""
    s = F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def stable_bucket(parts: list[Column], seed: int, buckets: int = 10000) -> Column:
    """Repeatable bucket in [0, buckets): first 12 hex digits of MD5 over
    ``seed||part||...``, read as an integer, modulo ``buckets``."""
    payload = F.concat_ws("||", F.lit(str(seed)), *parts)
    h = F.conv(F.substring(F.md5(payload), 1, 12), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(buckets)).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
