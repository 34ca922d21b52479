"""The lasting clean journal, brought up to date with every nightly extract.

Journal, quarantine, posting rollup and day sums change together, by month.  All extracts
that were not loaded yet are taken at once; the log still tells what each one of
them brought.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.config import ROLLUP_LOOKBACK_YEARS
from ledgerwatch.functions.columns import net_amount, ts_lit, years_before
from ledgerwatch.operators import journal, rollup
from ledgerwatch.operators.execution import dimension, frozen
from ledgerwatch.operators.ledger import with_accounts
from ledgerwatch.sources.tables import POSTINGS_SCHEMA
from ledgerwatch.sources.versions import PART, Versions, month_part

LOG_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("extract_rows", T.LongType()), T.StructField("added", T.LongType()),
    T.StructField("replaced", T.LongType()), T.StructField("rejected", T.LongType()), T.StructField("journal_postings", T.LongType()),
    T.StructField("journal_balance", T.DecimalType(29, 2))])
STATE_SCHEMA = T.StructType([*POSTINGS_SCHEMA.fields, T.StructField("versions", T.LongType()), T.StructField("reject_reason", T.StringType())])
ROLLUP_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("account_number", T.StringType()), T.StructField("account_name", T.StringType()),
    T.StructField("posted_at", T.TimestampNTZType()), T.StructField("amount", T.DecimalType(29, 2))])
SUMS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("txn_count", T.LongType()),
    T.StructField("total_amount", T.DecimalType(29, 2))])


class Books:
    """The lasting tables at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.tables = Versions(spark, path, LOG_SCHEMA)

    def journal(self, parts: list[str] | None = None) -> DataFrame:
        return self.tables.read("journal", STATE_SCHEMA, parts)

    def quarantine(self, parts: list[str] | None = None) -> DataFrame:
        return self.tables.read("quarantine", STATE_SCHEMA, parts)

    def everything(self, parts: list[str] | None = None) -> DataFrame:
        """Every posting loaded so far, in its current version."""
        return self.journal(parts).unionByName(self.quarantine(parts))

    def rollup(self, as_of: datetime) -> DataFrame:
        """The posting rollup of the calendar year before ``as_of``."""
        return self.tables.read("rollup", ROLLUP_SCHEMA).where(F.col("posted_at") >= ts_lit(years_before(as_of, ROLLUP_LOOKBACK_YEARS)))

    def months_from(self, start: date) -> list[str]:
        """The months of the journal from that of ``start`` on."""
        return [p for p in self.tables.parts("journal") if f"{start.year:04}-{start.month:02}" <= p < "none"]

    def day_sums(self, parts: list[str] | None = None) -> DataFrame:
        """Number and sum of each account's net debits by day."""
        return self.tables.read("day_sums", SUMS_SCHEMA, parts)

    def moves(self, since: int) -> DataFrame:
        """How the day sums moved with each change after number ``since``."""
        return self.tables.read("moves", SUMS_SCHEMA, since=since)

    def log(self) -> DataFrame:
        return self.tables.log()


def day_sums(postings: DataFrame, sign: int = 1) -> DataFrame:
    """Number and sum of the net debits of each account and day, times ``sign``."""
    lines = postings.select("account_id", F.to_date("posted_at").alias("day"), net_amount().alias("amount")).where("amount > 0")
    return lines.groupBy("account_id", "day").agg(
        (F.count(F.lit(1)) * sign).alias("txn_count"), (F.sum("amount") * sign).cast("decimal(29,2)").alias("total_amount"))


def _day_totals(events: DataFrame, old: DataFrame, done: DataFrame) -> DataFrame:
    """What each load brought, and the size and balance of the journal after it."""
    state = lambda rows: rows.withColumn("state", F.struct("loaded_at", F.col("reject_reason").isNull().alias("good"), net_amount().alias("net")))
    timeline = state(events).select("posting_id", "load_date", "extract_rows", "state").unionByName(
        state(old).select("posting_id", F.lit(None).cast("date").alias("load_date"), F.lit(0).cast("long").alias("extract_rows"), "state"))
    posting = Window.partitionBy("posting_id").orderBy("load_date")  # a few versions; what was stored before comes first
    moves = (timeline.withColumn("now", F.max("state").over(posting.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("was", F.lag("now").over(posting)).where("load_date IS NOT NULL"))
    counts = lambda c: F.coalesce(F.col(f"{c}.good"), F.lit(False)).cast("int")
    worth = lambda c: F.when(F.col(f"{c}.good"), F.col(f"{c}.net")).otherwise(F.lit(0))
    days = moves.groupBy("load_date").agg(
        F.sum("extract_rows").alias("extract_rows"), F.count_if(F.col("was").isNull()).alias("added"), F.count_if(F.col("was").isNotNull()).alias("replaced"),
        F.count_if(~F.col("now.good")).alias("rejected"), F.sum(counts("now") - counts("was")).alias("more"), F.sum(worth("now") - worth("was")).alias("balance"))
    last = done.orderBy(F.desc("load_date")).first()
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)  # one row for each load
    return days.select("load_date", "extract_rows", "added", "replaced", "rejected",
                       (F.sum("more").over(so_far) + (last.journal_postings if last else 0)).alias("journal_postings"),
                       (F.sum("balance").over(so_far) + F.lit(last.journal_balance if last else 0)).cast("decimal(29,2)").alias("journal_balance"))


def nightly_load(postings: DataFrame, accounts: DataFrame, books: Books) -> DataFrame:
    """Load every extract that the log does not name yet; return the whole log.

    An extract is what arrived on one date.  A posting stands in its latest
    version, in the journal or, if it has no usable account or time, in the
    quarantine.  If anything fails, all tables stay as they were.
    """
    done = books.log()
    rest = [c for c in journal.JOURNAL_COLUMNS if c not in ("posting_id", "loaded_at")]
    events = (postings.withColumn("load_date", F.to_date("loaded_at")).join(dimension(done.select("load_date")), "load_date", "left_anti")
              .groupBy("posting_id", "load_date").agg(F.max(F.struct("loaded_at", *rest)).alias("row"), F.count(F.lit(1)).alias("extract_rows"),
                                                     F.size(F.collect_set("loaded_at")).cast("long").alias("versions")))
    events = frozen(journal.judged(events.select("posting_id", "load_date", "row.*", "extract_rows", "versions"), accounts))
    if events.isEmpty():
        return done
    ids = events.select("posting_id").distinct()
    old = frozen(books.everything().join(ids, "posting_id", "left_semi"))

    columns = [c for c in STATE_SCHEMA.names if c not in ("posting_id", "versions")]
    columns = ["loaded_at", *(c for c in columns if c != "loaded_at")]
    current = (events.select(*STATE_SCHEMA.names).unionByName(old).groupBy("posting_id")
               .agg(F.max(F.struct(*columns)).alias("row"), F.sum("versions").alias("versions")).select("posting_id", "row.*", "versions"))
    current = frozen(current.select(*STATE_SCHEMA.names))
    # Months are few.  A posting may have moved from one to another.
    touched = sorted(r[0] for r in current.unionByName(old).select(month_part()).distinct().collect())
    now = current.withColumn(PART, month_part())
    if not {*books.tables.parts("journal"), *books.tables.parts("quarantine")}.isdisjoint(touched):
        same = books.everything(touched).join(ids, "posting_id", "left_anti")
        now = frozen(now.unionByName(same.withColumn(PART, month_part())))
    usable = lambda rows: rows.where("reject_reason IS NULL")
    good = usable(now)
    # No other change loads these dates, so its moves get a part that stays.
    load = "load-" + str(events.agg(F.max("load_date")).first()[0])
    moves = (day_sums(usable(current)).unionByName(day_sums(usable(old), -1)).groupBy("account_id", "day")
             .agg(F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast("decimal(29,2)").alias("total_amount"))
             .where("txn_count != 0 OR total_amount != 0"))
    lines = with_accounts(good.select("account_id", "account_number", "posted_at", net_amount().alias("amount")), accounts)
    books.tables.change({"journal": good, "quarantine": now.where("reject_reason IS NOT NULL"),
                         "rollup": rollup.aggregate(lines).withColumn(PART, month_part()),
                         "day_sums": day_sums(good).withColumn(PART, month_part("day")), "moves": moves.withColumn(PART, F.lit(load))},
                        [*touched, load], _day_totals(events, old, done))
    return books.log()
