"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignwatch.llm.common import checkpointed

# A small graph dealt over many tasks leaves more in file overhead than in rows.
TASK_ROWS, LEAST_TASKS = 100_000, 48


def _towards_smallest(edges: DataFrame, keep: str, tasks: int) -> DataFrame:
    """Links the neighbours of every node ``u`` to the smallest node among them and ``u``, in at most ``tasks`` tasks."""
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    near = edges.join(smallest, "u").where(keep)
    linked = near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(smallest.select("u", F.col("m").alias("v"))).where("u > v")
    return linked.coalesce(tasks).distinct().coalesce(tasks)


def components(edges: DataFrame) -> DataFrame:
    """(u, v): for each node ``u`` of the edges (u, v) other than the smallest of its component, that smallest node.

    Larger and smaller neighbours are linked to the smallest one in turn until
    every component is a star; the rounds grow with the logarithm of its size,
    and no neighbourhood is gathered in one row.  The tasks grow with the number of links.
    """
    stars, before = checkpointed(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()), None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars
        before = now
        tasks = max(LEAST_TASKS, now[0] // TASK_ROWS)
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v"))).coalesce(tasks)
        stars = checkpointed(_towards_smallest(_towards_smallest(both, "v > u", tasks), "v < u", tasks))
