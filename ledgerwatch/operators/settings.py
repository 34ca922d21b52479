"""Settings table: threshold lookup, seeding defaults, updating values by key.

Keys are compared exactly (case, inner and outer blanks and accents matter).
The lookup runs as one small aggregation; its errors are raised inside the
plan with ``raise_error``, and only the one-row result reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.config import (THRESHOLD_DEFAULT_DESCRIPTION, THRESHOLD_DEFAULT_VALUE,
                                THRESHOLD_KEY)
from ledgerwatch.operators.execution import dimension

# A finite decimal number: optional sign, digits with an optional point, and an
# optional exponent.  Leading and trailing blanks are trimmed before matching.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

SETTING_COLUMNS = ("setting_key", "setting_value", "setting_description")


def threshold_frame(settings: DataFrame, key: str = THRESHOLD_KEY) -> DataFrame:
    """One row ``(setting_key, threshold_pct)``, or a failing plan.

    Fails if no row has the key, if a matching value is NULL, not a finite
    number, or if matching rows give different numbers.  Equal repeats are fine.
    """
    text = F.trim(F.col("setting_value"))
    number = F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))
    usable = number.isNotNull() & (F.abs(number) < F.lit(float("inf")))
    stats = (settings.where(F.col("setting_key") == F.lit(key))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(~usable).alias("bad"),
                  F.min(F.when(usable, number)).alias("lo"),
                  F.max(F.when(usable, number)).alias("hi")))
    value = (F.when(F.col("n") == 0, F.raise_error(F.lit(f"setting '{key}' not found")))
             .when(F.col("bad") > 0, F.raise_error(F.lit(f"setting '{key}' is not a finite number")))
             .when(F.col("lo") != F.col("hi"), F.raise_error(F.lit(f"setting '{key}' has conflicting values")))
             .otherwise(F.col("lo")))
    return stats.where(value.isNotNull()).select(F.lit(key).alias("setting_key"), value.cast("double").alias("threshold_pct"))


def threshold_value(settings: DataFrame, key: str = THRESHOLD_KEY) -> float:
    """The threshold percentage as a number, for use as a literal in plans."""
    return float(threshold_frame(settings, key).collect()[0]["threshold_pct"])


def _rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in SETTING_COLUMNS])
    return spark.createDataFrame(rows, schema)


def seed_settings(settings: DataFrame, defaults: list[tuple[str, str, str | None]] | None = None) -> DataFrame:
    """Add each default row whose key no stored row has; never change a value.

    Seeding the result again changes nothing.
    """
    if defaults is None:
        defaults = [(THRESHOLD_KEY, THRESHOLD_DEFAULT_VALUE, THRESHOLD_DEFAULT_DESCRIPTION)]
    wanted = _rows(settings.sparkSession, defaults)
    stored_keys = settings.select("setting_key").distinct()
    missing = wanted.join(stored_keys, "setting_key", "left_anti")
    return settings.select(*SETTING_COLUMNS).unionByName(missing)


def update_settings(settings: DataFrame, changes: list[tuple[str, str]]) -> DataFrame:
    """Set values by exact key; unknown keys add no row.  A repeated key fails."""
    keys = [k for k, _ in changes]
    if len(set(keys)) != len(keys):
        raise ValueError("a setting key is given twice in changes")
    spark = settings.sparkSession
    patch = spark.createDataFrame(
        [(k, v, True) for k, v in changes],
        "setting_key string, new_value string, matched boolean")
    joined = settings.join(dimension(patch, bounded=True), "setting_key", "left")
    value = F.when(F.col("matched"), F.col("new_value")).otherwise(F.col("setting_value"))
    return joined.select("setting_key", value.alias("setting_value"), "setting_description")


def write_settings(settings: DataFrame, path: str) -> DataFrame:
    """Write a settings snapshot as a new table and read it back."""
    settings.write.mode("errorifexists").parquet(path)
    return settings.sparkSession.read.parquet(path)


THRESHOLD_LOOKUP_SQL = """
SELECT 'percentage Anomalias' AS setting_key, min(TRY_CAST(trim(setting_value) AS DOUBLE)) AS threshold_pct
FROM ledger_settings WHERE setting_key = 'percentage Anomalias'
"""

SETTINGS_SEED_SQL = """
SELECT setting_key, setting_value, setting_description FROM ledger_settings
UNION ALL
SELECT * FROM (VALUES ('percentage Anomalias', '50', 'Threshold percentage for anomaly detection'))
  AS d(setting_key, setting_value, setting_description)
WHERE NOT EXISTS (SELECT 1 FROM ledger_settings s WHERE s.setting_key = d.setting_key)
"""

SETTINGS_UPDATE_SQL = """
SELECT s.setting_key,
       CASE WHEN c.k IS NOT NULL THEN c.v ELSE s.setting_value END AS setting_value,
       s.setting_description
FROM ledger_settings s
LEFT JOIN (VALUES ('percentage Anomalias', '60'), ('no such key', '1')) AS c(k, v)
  ON s.setting_key = c.k
"""
