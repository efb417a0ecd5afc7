"""How far each client's sources get before an error, decided from the settings and events alone.

Errors are data here: a client with a faulty setting or feed gets a row that
names the step and the error, so the run can go on for all other clients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignwatch.operators.settings import ADS, BOOKINGS, VALID_SEVERITIES, WEB
from campaignwatch.sources.tables import scan_event_shards

CONFIG, EXTRACT = "config", "extract"
SESSION_PARAM = "ga_session_id"


def clients_with_repeated_sessions(events: DataFrame, start, end) -> DataFrame:
    """Clients with an event in the span that carries its session id more than once."""
    keys = scan_event_shards(events, start, end).select("client_id", F.col("event_params")["key"].alias("keys"))
    return keys.where(F.size(F.filter("keys", lambda k: k == SESSION_PARAM)) > 1).select("client_id").distinct()


def setting_error(sources: Column, overrides: Column) -> Column:
    """Why a client's settings are rejected; NULL when they are fine."""
    names = F.transform(sources, lambda s: s["name"])
    bad = F.exists(F.coalesce(overrides, F.array()), lambda o: ~F.coalesce(F.upper(o["severity"]).isin(*VALID_SEVERITIES), F.lit(False)))
    return (
        F.when(F.coalesce(F.size(sources), F.lit(0)) <= 0, "no sources are configured")
        .when(F.exists(names, lambda n: n.isNull()), "a source has no name")
        .when(F.size(F.array_distinct(names)) < F.size(names), "two sources have the same name")
        .when(bad, "a severity override is neither CRITICAL nor WARN")
    )


def intake(deployments: DataFrame, repeated_sessions: DataFrame) -> DataFrame:
    """The deployments with ``failed_step``, ``error`` and, as ``sources``, those that land.

    Sources land in listed order until one fails: one of an unknown category,
    or web analytics of a client in ``repeated_sessions``.  A client whose
    settings are rejected lands nothing.
    """
    marked = deployments.join(repeated_sessions.select("client_id", F.lit(True).alias("repeated")), "client_id", "left")
    rejected = setting_error(F.col("sources"), F.col("severity_overrides"))
    known = lambda s: F.coalesce(s["category"].isin(WEB, ADS, BOOKINGS), F.lit(False))
    fails = F.transform("sources", lambda s: ~known(s) | ((s["category"] == WEB) & F.coalesce(F.col("repeated"), F.lit(False))))
    marked = marked.withColumns({"rejected": rejected, "at": F.coalesce(F.array_position(fails, True), F.lit(0)).cast("int")})
    failing = F.try_element_at("sources", F.greatest("at", F.lit(1)))
    reason = F.when(known(failing), f"event parameter '{SESSION_PARAM}' occurs more than once in one event").otherwise(
        F.concat(F.lit("unknown source category: "), F.coalesce(failing["category"], F.lit("none"))))
    step = F.when(F.col("rejected").isNotNull(), CONFIG).when(F.col("at") > 0, EXTRACT)
    error = F.when(step == CONFIG, F.col("rejected")).when(step == EXTRACT, F.concat(F.lit("source "), failing["name"], F.lit(": "), reason))
    landing = F.when(step == CONFIG, F.slice("sources", 1, 0)).when(step == EXTRACT, F.slice("sources", F.lit(1), F.col("at") - 1)).otherwise(F.col("sources"))
    columns = [landing.alias(c) if c == "sources" else c for c in deployments.columns]
    return marked.select(*columns, step.alias("failed_step"), error.alias("error"))
