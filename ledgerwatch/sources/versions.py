"""Stored tables that change together, or not at all.

A table is kept in parts, such as the months of its postings.  A change writes
the parts that it touches anew, beside the old ones, and then one entry in the
log, which names them.  Readers take every part from the last entry that names
it.  A change that fails midway has no entry, so nobody sees it, and the same
change can simply be made again.  Nothing is deleted or overwritten.

One job at a time may change the tables of a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.operators.execution import path_exists

PART = "part"


def month_part(at: str = "posted_at") -> Column:
    """The month of a time as the name of a part; NULL has a part of its own."""
    return F.coalesce(F.date_format(at, "yyyy-MM"), F.lit("none"))


class Versions:
    """Tables at ``path``; ``schema`` describes what the log says about each change."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _log(self) -> DataFrame | None:
        return self.spark.read.parquet(f"{self.path}/log") if path_exists(self.spark, f"{self.path}/log") else None

    def log(self) -> DataFrame:
        """What was logged with all changes so far."""
        entries = self._log()
        if entries is None:
            return self.spark.createDataFrame([], self.schema)
        return entries.where("said IS NOT NULL").select("said.*")

    def last_change(self) -> int:
        """The number of the latest change, 0 if there was none."""
        entries = self._log()
        return (entries.agg(F.max("number")).first()[0] or 0) if entries is not None else 0

    def last_said(self) -> Row | None:
        """What was logged with the latest change, where that is a single row."""
        entries = self._log()
        last = entries.where("said IS NOT NULL").orderBy(F.desc("number")).first() if entries is not None else None
        return last.said if last else None

    def parts(self, table: str) -> list[str]:
        """The parts of ``table`` that have rows."""
        return sorted(self._places(table))

    def _places(self, table: str, since: int = 0) -> dict[str, str]:
        """The folder of each part of ``table`` that has rows and was written after change ``since``."""
        entries = self._log()
        if entries is None:
            return {}
        # One row for each change and part.
        rows = entries.where(F.col("tables").isNotNull()).select("number", PART, "version", F.array_contains("tables", table).alias("filled")).collect()
        latest = {r[PART]: r for r in sorted(rows)}
        return {p: f"{self.path}/{table}/version={r.version}/{PART}={p}" for p, r in latest.items()
                if r.filled and r.number > since}

    def read(self, table: str, schema: T.StructType, parts: list[str] | None = None, since: int = 0) -> DataFrame:
        """The rows of ``table``, or only of some ``parts`` or those written after change ``since``; no other part is read."""
        places = [place for p, place in self._places(table, since).items() if parts is None or p in parts]
        if not places:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*places)

    def change(self, tables: dict[str, DataFrame], touched: list[str], said: DataFrame) -> None:
        """Replace the ``touched`` parts of all ``tables`` and log ``said`` along with it.

        Each table has a column ``part`` and holds the new rows of these parts.
        """
        number = 1 + self.last_change()
        version, filled = f"{number}-{uuid.uuid4().hex[:8]}", {p: [] for p in touched}
        for name, rows in tables.items():
            folder = f"{self.path}/{name}/version={version}"
            rows.hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
            kept = rows.select(PART).distinct().collect()
            for row in kept:
                filled[row[PART]].append(name)
        parts = self.spark.createDataFrame([(number, version, p, names) for p, names in filled.items()],
                                           f"number long, version string, {PART} string, tables array<string>")
        entry = parts.withColumn("said", F.lit(None).cast(self.schema)).unionByName(
            said.select(F.lit(number).cast("long").alias("number"), F.lit(version).alias("version"), F.lit(None).cast("string").alias(PART),
                        F.lit(None).cast("array<string>").alias("tables"), F.struct(*self.schema.names).cast(self.schema).alias("said")))
        # One small file, so the entry is there as a whole or not at all.
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
