"""Relational-database source and sink through Spark's JDBC data source.

Reads are split into parallel slices by account id (``partitionColumn`` with
bounds taken from the table), so each executor reads its own range.  Writes
append in batches of 1,000 rows per statement; each task commits its own
partition, so the findings are validated and frozen before the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.config import JDBC_BATCH_ROWS


def read_sliced(spark: SparkSession, url: str, table: str, column: str = "account_id",
                slices: int = 64, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``slices`` parallel ranges of ``column``."""
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
              .load().collect()[0])
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", column)
            .option("lowerBound", str(bounds["lo"])).option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(slices)).load())


def read_ledger(spark: SparkSession, url: str, tables: dict[str, str],
                properties: dict | None = None, slices: int = 64) -> dict[str, DataFrame]:
    """Journal and catalog sliced by account id; the small settings table whole."""
    out = {}
    for name, table in tables.items():
        if name in ("gl_postings", "gl_accounts"):
            out[name] = read_sliced(spark, url, table, "account_id", slices, properties)
        else:
            out[name] = spark.read.format("jdbc").options(url=url, dbtable=table,
                                                          **(properties or {})).load()
    return out


def append_findings(findings: DataFrame, url: str, table: str,
                    properties: dict | None = None) -> int:
    """Append findings to a database table in batches; return the rows written.

    The table's identity column assigns ids, so ``anomaly_id`` is not sent.
    """
    rows = findings.drop("anomaly_id")
    if rows.isEmpty():
        return 0
    n = rows.count()
    (rows.write.format("jdbc").mode("append")
     .options(url=url, dbtable=table, batchsize=str(JDBC_BATCH_ROWS), **(properties or {}))
     .save())
    return n
