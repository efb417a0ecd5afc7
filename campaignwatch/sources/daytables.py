"""Tables kept by day, whose days are replaced together and whose old rows can be wiped.

Each replacement is written to a numbered version folder, which nobody reads
until the log names it.  One log entry puts the new days of several tables in
force at once, so they never disagree.  A write that was stopped keeps its
number free: the next one overwrites that folder with all that was left in it.
One job at a time may write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignwatch.sources.warehouse import Warehouse

LOG = "table string, day string, version int"
KEYS = ["version", "day"]
# Days that a task writes side by side; it sorts the rows of any further ones.
OPEN_DAYS = 128


class DayTables:
    """``schemas`` maps each table's name to its columns; rows also carry ``day``, the text they are stored by."""

    def __init__(self, wh: Warehouse, schemas: dict[str, T.StructType]):
        self.wh = wh
        self.schemas = schemas
        self.log_path = f"{wh.root}/days/_log"

    def path(self, table: str) -> str:
        return f"{self.wh.root}/days/{table}"

    def _log(self) -> DataFrame:
        log = self.wh.read(self.log_path, LOG)
        return self.wh.spark.createDataFrame([], LOG) if log is None else log

    def _in_force(self, table: str) -> DataFrame:
        return self._log().where(F.col("table") == table).groupBy("day").agg(F.max("version").alias("version"))

    def _stored(self, table: str) -> DataFrame:
        keys = [T.StructField("version", T.IntegerType()), T.StructField("day", T.StringType())]
        return self.wh.spark.read.schema(T.StructType([*self.schemas[table].fields, *keys])).parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        """The rows in force, with their ``day``."""
        return self._stored(table).join(self._in_force(table), KEYS, "left_semi").drop("version")

    def next_version(self) -> int:
        latest = self._log().agg(F.max("version")).first()[0]
        return 0 if latest is None else latest + 1

    def write(self, table: str, rows: DataFrame, version: int, moved: bool = True) -> DataFrame:
        """Write new days of a table without putting them in force; returns them read back.

        Unless ``moved``, rows are not brought together by day first: each task
        writes a file for every day it holds.  That suits wide rows, which cost
        many times their stored size when they are shuffled or sorted.
        """
        rows, path = rows.select(*self.schemas[table].names, "day"), f"{self.path(table)}/version={version}"
        if moved:
            self.wh.laid_out(rows, ["day"]).write.mode("overwrite").partitionBy("day").parquet(path)
        else:
            with self.wh.files_open_at_once(OPEN_DAYS):
                rows.write.mode("overwrite").partitionBy("day").parquet(path)
        return self._stored(table).where(F.col("version") == version).drop("version")

    def publish(self, version: int, days: DataFrame) -> None:
        """Put the version's ``days`` of all tables in force, also those that have no rows left."""
        entries = [days.select(F.lit(t).alias("table"), "day", F.lit(version).alias("version")) for t in self.schemas]
        reduce(DataFrame.unionByName, entries).distinct().coalesce(1).write.mode("append").parquet(self.log_path)

    def wipe_replaced(self) -> None:
        """Overwrite the files of all days that are no longer in force with one row of NULLs each."""
        for table, schema in self.schemas.items():
            old = self._stored(table).select(*KEYS).distinct().join(self._in_force(table), KEYS, "left_anti")
            blank = old.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema], *KEYS)
            self.wh.upsert_partitions(blank, self.path(table), KEYS)
