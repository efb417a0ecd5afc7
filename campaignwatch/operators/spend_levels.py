"""How spend and other measures move over time: lasting levels, figures as known on a day, drift and repeated rows."""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignwatch.functions import money, round_half_away, round_money, utc_day
from campaignwatch.operators import web as W
from campaignwatch.operators.settings import DEFAULT_WINDOW_DAYS
from campaignwatch.sources.tables import scan_event_shards

MIN_SEGMENT_DAYS = 7
QUANTILES = 200
MICROS = 1_000_000


def _median(ordered: list) -> float:
    half = len(ordered) // 2
    return ordered[half] if len(ordered) % 2 else (ordered[half - 1] + ordered[half]) / 2


def segment_ends(values: list[int], unit: int = MICROS, shortest: int = MIN_SEGMENT_DAYS) -> list[int]:
    """Where the best cut of ``values`` (in 1/``unit``) into level segments ends each of them.

    A segment costs the distances of its values from their median, plus a
    charge that grows with the usual change from value to value.  The best cut
    up to each position is built from the best cuts up to earlier ones.
    """
    n = len(values)
    if n < 2 * shortest:
        return [n]
    usual = max(_median(sorted(abs(b - a) for a, b in zip(values, values[1:]))), unit)
    charge = 2 * usual * math.log(n)
    # Per end: cost, number of segments, ends so far (the order of choice) and the exact sum of distances.
    best = {0: (0.0, 0, (), 0)}
    for end in range(shortest, n + 1):
        window, low, high = [], 0, 0  # sums of the smaller and the larger half
        options = []
        for start in range(end - 1, -1, -1):
            value, half = values[start], len(window) // 2
            place = bisect_left(window, value)
            # The middle value of an odd window belongs to the larger half.
            if len(window) % 2 == 0:
                if place < half:
                    low, high = low + value - window[half - 1], high + window[half - 1]
                else:
                    high += value
            elif place <= half:
                low += value
            else:
                low, high = low + window[half], high - window[half] + value
            insort(window, value)
            if end - start >= shortest and start in best:
                middle = window[len(window) // 2] if len(window) % 2 else 0
                total, count = best[start][3] + high - low - middle, best[start][1] + 1
                options.append((total + count * charge, count, (*best[start][2], end), total))
        if options:
            best[end] = min(options)
    return list(best[n][2])


def spend_change_points(ads: DataFrame) -> DataFrame:
    """Per client, the segments of days between lasting changes of its daily spend, with each segment's median and change.

    Spark sums the spend; a client's days, bounded by the calendar, are cut in one group.
    """
    daily = ads.groupBy("client_id", "source_date").agg((F.sum(money("spend")) * MICROS).cast("long").alias("micros"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source_date")
        days, values, out, start, before = rows["source_date"].tolist(), rows["micros"].tolist(), [], 0, None
        for number, end in enumerate(segment_ends(values), 1):
            level = _median(sorted(values[start:end])) / MICROS
            change = (level - before) / before * 100 if before else None
            out.append((rows["client_id"].iloc[0], number, days[start], days[end - 1], end - start, level, change))
            start, before = end, level
        return pd.DataFrame(out, columns=["client_id", "segment", "start_date", "end_date", "days", "median_spend", "change_pct"])

    return daily.where("micros IS NOT NULL").groupBy("client_id").applyInPandas(
        cut, "client_id string, segment long, start_date date, end_date date, days long, median_spend double, change_pct double")


def spend_as_known(ads: DataFrame) -> DataFrame:
    """Per client, day and platform, the figures that were the known ones from ``valid_from`` to ``valid_to``.

    A new interval begins on each UTC day on which more rows were pulled.
    """
    keys = ["client_id", "source_date", "platform"]
    daily = ads.groupBy(*keys, utc_day("extracted_at").alias("valid_from")).agg(
        F.sum(money("spend")).alias("spend"), F.sum("clicks").alias("clicks"), F.sum("platform_reported_conversions").alias("conversions"))
    order = Window.partitionBy(*keys).orderBy("valid_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(*keys, "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"), round_money(F.sum("spend").over(so_far)).alias("spend"),
                        F.sum("clicks").over(so_far).alias("clicks"), F.sum("conversions").over(so_far).alias("platform_conversions"))


def _measures(df: DataFrame, **measures: Column | str) -> DataFrame:
    """(client_id, source_date, measure, value) of each row's values that are not NULL."""
    each = [F.struct(F.lit(name).alias("measure"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("value")) for name, c in measures.items()]
    return df.select("client_id", "source_date", F.inline(F.array(*each)))


def share_up_to(points: Column, x: Column) -> Column:
    """The share of values that are at most ``x``, from evenly spaced quantiles."""
    return F.size(F.filter(points, lambda p: p <= x)) / F.size(points)


def measure_drift_check(events: DataFrame, ads: DataFrame, bookings: DataFrame, deployments: DataFrame, start=W.DEFAULT_START, end=W.DEFAULT_END) -> DataFrame:
    """Per client and measure, the largest gap between the value distributions of the last N days and of the N days before.

    Each period is reduced to evenly spaced quantiles, whose errors stay well
    below 0.02, so a change in mere volume shows no gap.
    """
    day = F.to_date("event_date", "yyyyMMdd")
    sales = scan_event_shards(events, start, end).where("event_name = 'purchase'").select("client_id", day.alias("source_date"), "ecommerce.purchase_revenue_in_usd")
    tables = [(_measures(ads, spend="spend", clicks="clicks", platform_reported_conversions="platform_reported_conversions"), ads),
              (_measures(bookings, booking_revenue="booking_revenue"), bookings), (_measures(sales, purchase_revenue="purchase_revenue_in_usd"), sales)]
    settings = deployments.select("client_id", F.coalesce("rolling_window_days", F.lit(DEFAULT_WINDOW_DAYS)).cast("int").alias("n"))
    rows = None
    for values, table in tables:
        latest = table.groupBy("client_id").agg(F.max("source_date").alias("latest")).join(settings, "client_id")
        age = F.datediff("latest", "source_date")
        part = values.where("value IS NOT NULL").join(latest, "client_id").where(age < 2 * F.col("n")).select("client_id", "measure", "value", (age < F.col("n")).alias("current"))
        rows = part if rows is None else rows.unionByName(part)
    steps = F.array(*[F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)])
    of = lambda current: F.when(F.col("current") == current, F.col("value"))
    both = rows.groupBy("client_id", "measure").agg(F.count(of(True)).alias("current_count"), F.count(of(False)).alias("previous_count"),
                                                    F.percentile_approx(of(True), steps, 10_000).alias("now"), F.percentile_approx(of(False), steps, 10_000).alias("then"))
    gaps = F.transform(F.array_distinct(F.concat("now", "then")), lambda x: F.abs(share_up_to(F.col("now"), x) - share_up_to(F.col("then"), x)))
    limit = F.greatest(F.lit(0.1), 1.63 * F.sqrt(1 / F.col("current_count") + 1 / F.col("previous_count")))
    out = both.where("current_count > 0 AND previous_count > 0").withColumns({"distance": F.array_max(gaps), "max_distance": limit})
    return out.select("client_id", "measure", "current_count", "previous_count", "distance", "max_distance", (F.col("distance") <= F.col("max_distance")).alias("passed"))


def _with_and_without_repeats(df: DataFrame, columns: list[str], metrics: dict[str, Column]) -> DataFrame:
    """(client_id, metric, repeated_rows, reported, clean) of one table; equal rows meet by a digest of all columns."""
    row = F.md5(F.to_json(F.struct(*columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}))
    values = [c.cast("decimal(28,6)").alias(name) for name, c in metrics.items()]
    once = df.select("client_id", row.alias("row"), *values).groupBy("client_id", "row").agg(F.count(F.lit(1)).alias("n"), *[F.max(m).alias(m) for m in metrics])
    sums = [F.struct(F.lit(m).alias("metric"), F.sum(F.col(m) * F.col("n")).cast("decimal(38,6)").alias("reported"), F.sum(m).cast("decimal(38,6)").alias("clean")) for m in metrics]
    out = once.groupBy("client_id").agg((F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"), F.array(*sums).alias("metrics"))
    return out.select("client_id", "repeated_rows", F.inline("metrics"))


def repeated_row_impact(events: DataFrame, ads: DataFrame, bookings: DataFrame, start=W.DEFAULT_START, end=W.DEFAULT_END) -> DataFrame:
    """Per client and metric: its value with rows that were delivered twice, and with each row counted once."""
    web = {"purchases": (F.col("event_name") == "purchase").cast("int"), "purchase_revenue": F.col("ecommerce.purchase_revenue_in_usd")}
    paid = {m: F.col(c) for m, c in {"spend": "spend", "clicks": "clicks", "impressions": "impressions", "platform_conversions": "platform_reported_conversions"}.items()}
    booked = {m: F.col(m) for m in ("appointments_booked", "booking_revenue")}
    rows = _with_and_without_repeats(scan_event_shards(events, start, end), events.columns, web).unionByName(
        _with_and_without_repeats(ads, ads.columns, paid)).unionByName(_with_and_without_repeats(bookings, bookings.columns, booked))
    value = lambda c: round_money(F.coalesce(F.col(c), F.lit(0)))
    rows = rows.select("client_id", "metric", "repeated_rows", value("reported").alias("reported_value"), value("clean").alias("clean_value"))
    excess = F.try_divide(F.col("reported_value") - F.col("clean_value"), F.col("clean_value")) * 100
    return rows.withColumn("excess_pct", round_half_away(excess, 2))
