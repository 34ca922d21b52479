"""Ledger order and distributed row positions.

A position over all rows is computed without moving the rows to one task: the
rows are range-partitioned and sorted on the ordering keys, frozen in a
checkpoint so both passes below see identical partitions, then each partition's
row count is summed into an offset.  Only one count per partition passes
through a single task, and that table is broadcast back (its size is the
partition count).  A hot key is split across partitions by the later keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.execution import dimension, frozen

# Ledger order: account, posting time, then the remaining transaction columns
# as tie-breakers, all ascending with NULLs first.
LEDGER_KEYS = ("account_id", "posted_at", "amount", "account_number", "account_name")


def ledger_sort(keys=LEDGER_KEYS) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   start: int | Column = 0) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, ... in ``order``, unique and consecutive."""
    ranged = frozen(df.repartitionByRange(*order).sortWithinPartitions(*order))
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    tagged = ranged.select("*", pid.alias("_pid"), local.alias("_local"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start).cast("long")
    placed = tagged.join(dimension(offsets, bounded=True), "_pid", "inner")
    return placed.select(*df.columns, (base + F.col("_offset") + F.col("_local") + 1).alias(name))


def chunked(df: DataFrame, order: list[Column]) -> DataFrame:
    """Sort ``df`` into ranges of about equal size, numbered by ``chunk``.

    A window by ``chunk`` and ``order`` then stays small, even where one key
    has very many rows.
    """
    return frozen(df.repartitionByRange(*order).withColumn("chunk", F.spark_partition_id()))


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, str]) -> DataFrame:
    """Add for each of ``sums`` the total of a column over all rows up to this one in ``order``.

    Totals run on from one key to the next; subtract what a key began with.
    ``order`` must tell all rows apart.
    """
    ranged = chunked(df, order)
    totals = ranged.groupBy("chunk").agg(*(F.sum(c).alias(c) for c in sums.values()))
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)  # one row for each chunk
    offsets = totals.select("chunk", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{name}") for name, c in sums.items()))
    so_far = Window.partitionBy("chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(dimension(offsets, bounded=True), "chunk").select(
        *df.columns, *((F.col(f"_{name}") + F.sum(c).over(so_far)).alias(name) for name, c in sums.items()))


def with_previous(df: DataFrame, order: list[Column], columns: list[str], name: str = "previous") -> DataFrame:
    """Add ``name``, the ``columns`` of the row before this one in ``order``, NULL for the first."""
    ranged, row = chunked(df, order), F.struct(*columns)
    in_chunk = Window.partitionBy("chunk").orderBy(*order)
    edges = ranged.withColumn("_place", F.row_number().over(in_chunk)).groupBy("chunk").agg(F.max_by(row, "_place").alias("_last"))
    handed = edges.select("chunk", F.lag("_last").over(Window.orderBy("chunk")).alias("_last"))
    return ranged.join(dimension(handed, bounded=True), "chunk").select(
        *df.columns, F.coalesce(F.lag(row).over(in_chunk), F.col("_last")).alias(name))


def first_rows(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with positions 1..n (distributed top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias(name), *df.columns)
