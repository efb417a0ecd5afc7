"""Whole-unit allocation where the totals of days and of campaigns both hold.

Ad platforms count a conversion on the day of the click, web analytics counts
the purchase on the day it happens.  To look at conversions by web campaign and
day, they are laid out like the web purchases, while every day and every ad
campaign keeps the total that its platform reported.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 1000
# How far a fitted total may be from the wanted one before fitting ends.
CLOSE = 1e-9


def fit_totals(weights: np.ndarray, rows: np.ndarray, columns: np.ndarray, row_totals: np.ndarray, column_totals: np.ndarray) -> np.ndarray:
    """Iterative proportional fitting: ``weights`` of cells scaled by row and by column in turn until both totals hold.

    Cells are listed with the numbers of their row and column.  Where a cell has to
    fade to zero the totals are only approached, and fitting ends after ``MAX_ROUNDS``.
    """
    fitted = weights.astype(float)
    for _ in range(MAX_ROUNDS):
        for place, totals in ((columns, column_totals), (rows, row_totals)):
            sums = np.bincount(place, fitted, len(totals))
            fitted = fitted * np.divide(totals, sums, out=np.zeros(len(totals)), where=sums > 0)[place]
        if np.abs(np.bincount(columns, fitted, len(column_totals)) - column_totals).max() <= CLOSE * max(1, column_totals.max()):
            break
    return fitted


def _route(starts: np.ndarray, rows: np.ndarray, columns: np.ndarray, up: np.ndarray, down: np.ndarray, open_columns: np.ndarray) -> list[int]:
    """Cells from a row in ``starts`` to an open column, by turns one that can take a unit and one that can give one."""
    of_row, of_column = {}, {}
    for cell in np.flatnonzero(up):
        of_row.setdefault(rows[cell], []).append(cell)
    for cell in np.flatnonzero(down):
        of_column.setdefault(columns[cell], []).append(cell)
    came = {("row", r): None for r in starts}
    waiting = deque(came)
    while waiting:
        here = kind, at = waiting.popleft()
        if kind == "column" and open_columns[at]:
            path = []
            while came[here] is not None:
                here, cell = came[here]
                path.append(cell)
            return path[::-1]
        for cell in (of_row if kind == "row" else of_column).get(at, ()):
            there = ("column", columns[cell]) if kind == "row" else ("row", rows[cell])
            if there not in came:
                came[there] = (here, cell)
                waiting.append(there)
    return []


def round_to_totals(fitted: np.ndarray, rows: np.ndarray, columns: np.ndarray, row_totals: np.ndarray, column_totals: np.ndarray) -> np.ndarray:
    """Whole numbers near ``fitted`` with exactly the given totals.

    Every cell gets its fitted value rounded down; units left over go to the
    largest remainders first, then along routes on which other cells give one up.
    Cells stay within one unit of the fit wherever the fit meets the totals.
    """
    low = np.floor(fitted + 1e-6).astype(np.int64)
    high = np.maximum(np.ceil(fitted - 1e-6).astype(np.int64), low)
    out = np.zeros(len(fitted), np.int64)
    row_left, column_left = row_totals.astype(np.int64), column_totals.astype(np.int64)

    def give(cell: int, units: int) -> None:
        out[cell] += units
        row_left[rows[cell]] -= units
        column_left[columns[cell]] -= units

    for cell in range(len(out)):
        give(cell, min(low[cell], row_left[rows[cell]], column_left[columns[cell]]))
    for cell in np.argsort(low - fitted, kind="stable"):
        if out[cell] < high[cell] and row_left[rows[cell]] and column_left[columns[cell]]:
            give(cell, 1)
    for bounded in (True, False):
        while row_left.any():
            able = (out < high, out > low) if bounded else (np.ones(len(out), bool), out > 0)
            path = _route(np.flatnonzero(row_left), rows, columns, *able, column_left > 0)
            if not path:
                break
            # A route gives to its first cell, takes from the next, and so on.
            for step, cell in enumerate(path):
                give(cell, -1 if step % 2 else 1)
    return out


def allocate_conversions_two_way(pairs: DataFrame) -> DataFrame:
    """Reported conversions per day, ad campaign and web campaign, laid out like the web purchases of each month.

    Takes ad campaigns with their matched web campaigns.  Within a client,
    platform and month, ``allocated`` adds up to the reported conversions of every
    day and of every ad campaign; the layout follows ``weight``, the purchases or 1.
    Conversions of an ad campaign that matches several web campaigns count once;
    missing or negative ones count as none.  Spark groups the cells; a group holds
    one month of one platform's campaigns.
    """
    none = F.lit(0).cast("long")
    cells = pairs.where(F.col("web_campaign").isNotNull()).select(
        "client_id",
        F.col("source_date").alias("date"),
        "platform",
        "campaign_name",
        "matched_ga4_campaign",
        "web_campaign",
        F.greatest(F.coalesce("ga4_purchases", none), F.lit(1).cast("long")).alias("weight"),
        F.greatest(F.coalesce("platform_conversions", none), none).cast("long").alias("reported"),
    )
    keys = ["date", "campaign_name", "matched_ga4_campaign", "web_campaign"]
    campaign = ["campaign_name", "matched_ga4_campaign"]

    def allocate(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(keys, ignore_index=True)
        days = group.groupby("date", dropna=False).ngroup().to_numpy()
        campaigns = group.groupby(campaign, dropna=False).ngroup().to_numpy()
        reported = group["reported"].where(~group.duplicated(["date", *campaign]), 0).to_numpy()
        day_totals, campaign_totals = (np.zeros(n.max() + 1, np.int64) for n in (days, campaigns))
        np.add.at(day_totals, days, reported)
        np.add.at(campaign_totals, campaigns, reported)
        fitted = fit_totals(group["weight"].to_numpy(), days, campaigns, day_totals, campaign_totals)
        return group.assign(fitted=fitted, allocated=round_to_totals(fitted, days, campaigns, day_totals, campaign_totals))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cells.schema) + ", fitted double, allocated long"
    return cells.groupBy("client_id", "platform", F.trunc("date", "month")).applyInPandas(allocate, schema)
