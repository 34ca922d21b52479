"""CSV export of a run's anomalies, and reading it back.

The export is written by all tasks in parallel, range-partitioned in ledger
order, into one output named from the run time (``anomalies_<stamp>.csv``), so
reading it back, or concatenating its parts in name order, yields the rows in
ledger order.  Options make text round-trip exactly: quotes are escaped by
doubling, leading and trailing blanks are kept, an empty string is written
as ``""`` and NULL as nothing, and records may span lines.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerwatch.operators.order import ledger_sort

CSV_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("posted_at", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(19, 2)),
    T.StructField("avg_amount", T.DoubleType()),
    T.StructField("deviation_pct", T.DoubleType()),
    T.StructField("threshold_pct", T.DoubleType()),
    T.StructField("detected_at", T.TimestampNTZType()),
])
CSV_COLUMNS = tuple(f.name for f in CSV_SCHEMA.fields)

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "multiLine": "true",
}


def export_name(detected_at: datetime) -> str:
    return f"anomalies_{detected_at.strftime('%Y%m%d_%H%M%S')}.csv"


def export_csv(anomalies: DataFrame, folder: str, detected_at: datetime) -> str:
    """Write every anomaly, unrounded, with a header; return the output path."""
    path = os.path.join(folder, export_name(detected_at))
    rows = anomalies.select(*CSV_COLUMNS)
    (rows.repartitionByRange(*ledger_sort()).sortWithinPartitions(*ledger_sort())
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))
    return path


# Reading, an unquoted empty field stands for NULL and a quoted one for "".
# Spark maps a field to NULL when it equals ``nullValue``; a marker that an
# export never contains keeps the two apart.
READ_NULL_MARKER = "\u0000<null>\u0000"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with its declared schema."""
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = ""
    opts["nullValue"] = READ_NULL_MARKER
    return spark.read.schema(CSV_SCHEMA).options(**opts).option("mode", "FAILFAST").csv(path)
