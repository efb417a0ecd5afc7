"""JSON text of check values and limits, written the way the report history stores them.

Objects use ``", "`` and ``": "`` separators (the history's existing
format), so new and old report rows compare as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _null() -> Column:
    return F.lit("null")


def json_int(c: Column) -> Column:
    return F.coalesce(c.cast("bigint").cast("string"), _null())


def json_text(c: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), '"', r'\\"')
    return F.coalesce(F.concat(F.lit('"'), escaped, F.lit('"')), _null())


def json_day(c: Column) -> Column:
    return json_text(F.date_format(c, "yyyy-MM-dd"))


def json_text_list(c: Column) -> Column:
    items = F.array_join(F.transform(c, lambda x: json_text(x)), ", ")
    return F.coalesce(F.concat(F.lit("["), items, F.lit("]")), _null())


def json_object(*pairs: tuple[str, Column]) -> Column:
    parts = []
    for i, (k, v) in enumerate(pairs):
        parts.append(F.lit(("" if i == 0 else ", ") + f'"{k}": '))
        parts.append(v)
    return F.concat(F.lit("{"), *parts, F.lit("}"))
