"""What happens within and between sessions: steps to the purchase, and the channels on the way to it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignwatch.functions import event_param
from campaignwatch.operators import web as W
from campaignwatch.operators.arrivals import TAGS
from campaignwatch.sources.tables import scan_event_shards

STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")
STEP_MINUTES = 30

# Channels whose removal is worked out together in one task.
CHANNELS_AT_ONCE = 64
START, WON, LOST = -1, -2, -3


def session_funnel_steps(events: DataFrame, start=W.DEFAULT_START, end=W.DEFAULT_END, steps: tuple[str, ...] = STEPS, minutes: int = STEP_MINUTES) -> DataFrame:
    """Per client, first day of the session and step: the sessions that reached it in order, each event in time after the one before.

    An event completes its step when the last earlier event that completed the
    step before is recent enough; no other choice among repeated events can do
    better.  Events outside the steps are reduced to one row per session before
    rows are moved.
    """
    number = F.coalesce(*[F.when(F.col("event_name") == name, i) for i, name in enumerate(steps, 1)], F.lit(0))
    flat = scan_event_shards(events, start, end).select(
        "client_id", "user_pseudo_id", event_param("event_params", "ga_session_id", "int_value").alias("session"), "event_date",
        number.alias("step"), F.when(number > 0, F.unix_micros("event_ts")).otherwise(0).alias("at")).where("session IS NOT NULL")
    keys = ["client_id", "user_pseudo_id", "session"]
    rows = flat.groupBy(*keys, "step", "at").agg(F.min("event_date").alias("event_date"))
    earlier = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("done1", F.when(F.col("step") == 1, F.col("at")))
    for i in range(2, len(steps) + 1):
        before = F.max(f"done{i - 1}").over(earlier)
        rows = rows.withColumn(f"done{i}", F.when((F.col("step") == i) & (F.col("at") - before <= minutes * 60_000_000), F.col("at")))
    sessions = rows.groupBy(*keys).agg(F.min("event_date").alias("day"), *[F.count(f"done{i}").alias(f"n{i}") for i in range(1, len(steps) + 1)])
    counts = [F.count_if(F.col(f"n{i}") > 0).alias(f"s{i}") for i in range(1, len(steps) + 1)]
    days = sessions.groupBy("client_id", F.to_date("day", "yyyyMMdd").alias("source_date")).agg(F.count(F.lit(1)).alias("s0"), *counts)
    each = [F.struct(F.lit(i).cast("long").alias("step_number"), F.lit(name).alias("step"), F.col(f"s{i}").alias("sessions"),
                     F.try_divide(F.col(f"s{i}").cast("double"), F.col(f"s{i - 1}").cast("double")).alias("share_of_previous")) for i, name in enumerate(steps, 1)]
    return days.select("client_id", "source_date", F.inline(F.array(*each)))


def channel_moves(sessions: DataFrame) -> DataFrame:
    """(client_id, from, to, moves): how often users went from channel to channel; ``from`` is null at the start of a path,
    and ``to`` is null at its end, where ``won`` tells whether it ended in a purchase.

    A session with a purchase ends its path, and the user's next session starts a new one.
    """
    channel, converted = F.struct(*TAGS), F.col("purchases") > 0
    visits = Window.partitionBy("client_id", "user_pseudo_id").orderBy("started_at", "session")
    rows = sessions.select("client_id", channel.alias("to"), converted.alias("won"),
                           F.when(~F.lag(converted).over(visits), F.lag(channel).over(visits)).alias("from"), F.lead("session").over(visits).isNull().alias("last"))
    none = F.lit(None).cast(rows.schema["to"].dataType)
    enter = rows.select("client_id", "from", "to", F.lit(False).alias("won"))
    leave = rows.where("won OR last").select("client_id", F.col("to").alias("from"), none.alias("to"), "won")
    return enter.unionByName(leave).groupBy("client_id", "from", "to", "won").agg(F.count(F.lit(1)).alias("moves"))


def won_without(rows: pd.DataFrame, removed: np.ndarray) -> np.ndarray:
    """Chance of a path from the start to a purchase when every move into the channel ``removed[i]`` is lost.

    The chances from every channel are improved in turn until they stay the same.
    """
    places, source = np.unique(rows["from"], return_inverse=True)
    order = np.argsort(source, kind="stable")
    source, target, share = source[order], rows["to"].to_numpy()[order], rows["moves"].to_numpy(float)[order]
    first = np.flatnonzero(np.r_[True, np.diff(source) > 0])
    share = share / np.repeat(np.add.reduceat(share, first), np.diff(np.r_[first, len(share)]))
    won, inner = (target == WON)[:, None], target >= 0
    at = np.searchsorted(places, np.where(inner, target, places[0]))
    lost = ~inner[:, None] | (target[:, None] == removed[None, :])
    chance = np.zeros((len(places), len(removed)))
    while True:
        better = np.add.reduceat(share[:, None] * np.where(won, 1.0, np.where(lost, 0.0, chance[at])), first)
        if np.abs(better - chance).max() < 1e-15:
            return better[np.searchsorted(places, START)]
        chance = better


def channel_removal_effect(sessions: DataFrame, at_once: int = CHANNELS_AT_ONCE) -> DataFrame:
    """Per client and channel: the share of purchases lost without the channel, and the purchases credited to it for that.

    Tasks get one client's counted moves and some of its channels at a time.
    """
    sessions = sessions.select("client_id", "user_pseudo_id", "session", "started_at", *TAGS, "purchases")
    totals = sessions.groupBy("client_id", F.struct(*TAGS).alias("channel")).agg(F.sum("purchases").alias("purchases"))
    named = totals.select("client_id", "channel", (F.row_number().over(Window.partitionBy("client_id").orderBy("channel")) - 1).alias("n"))
    moves = channel_moves(sessions)
    of = lambda side: named.select("client_id", F.col("channel").alias(side), F.col("n").alias(f"{side}_n"))
    moves = moves.join(of("from"), ["client_id", "from"], "left").join(of("to"), ["client_id", "to"], "left")
    end = F.when(F.col("won"), WON).otherwise(LOST)
    moves = moves.select("client_id", F.coalesce("from_n", F.lit(START)).alias("from"), F.coalesce("to_n", end).alias("to"), "moves")
    parts = named.groupBy("client_id").agg(F.count(F.lit(1)).alias("channels"))
    parts = parts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("channels") - 1) / at_once))))

    def effects(rows: pd.DataFrame) -> pd.DataFrame:
        low = int(rows["part"].iloc[0]) * at_once
        removed = np.arange(low, min(low + at_once, int(rows["channels"].iloc[0])))
        everything, *without = won_without(rows, np.r_[START, removed])  # no move leads to the start
        effect = 1 - np.array(without) / everything if everything else np.zeros(len(removed))
        return pd.DataFrame({"client_id": rows["client_id"].iloc[0], "n": removed, "removal_effect": np.where(effect < 1e-9, 0.0, effect)})

    found = moves.join(parts, "client_id").groupBy("client_id", "part").applyInPandas(effects, "client_id string, n int, removal_effect double")
    client = Window.partitionBy("client_id")
    out = found.join(named, ["client_id", "n"]).join(totals, ["client_id", "channel"]).withColumns(
        {"all": F.sum("purchases").over(client), "effects": F.sum("removal_effect").over(client)}).where("all > 0")
    return out.select("client_id", "channel.*", "removal_effect", (F.col("all") * F.col("removal_effect") / F.col("effects")).alias("credited_purchases"))
