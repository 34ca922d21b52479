"""Conversations rebuilt from messages that quote what they answer.

The leading ``>`` marks of each line give its quote level.  A message is known
by the hash of its own words and of the passage it quotes; a reply quotes both,
one level deeper, and so names the message that it answers.  If several
messages have the same words, the latest one before the reply is meant.

A reply may quote only a part.  Then every quoted line, and every two that
follow each other, name the latest earlier message that has them, and the one
with most of the quoted lines is meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.components import ends
from ledgerwatch.operators.execution import frozen
from ledgerwatch.operators.order import with_positions

# Messages that one step of the search for the latest earlier message looks at together.
SPAN = 4096
_MARKS = r"^((?:\s*>)*)"


def _passage(lines: Column, level: int) -> Column:
    """The lines of one quote level, without marks."""
    marks = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"\s", ""))
    kept = F.filter(lines, lambda line: marks(line) == level)
    return F.array_join(F.transform(kept, lambda line: F.regexp_replace(line, _MARKS + " ?", "")), "\n")


def _plain(passage: Column) -> Column:
    """A passage whatever its case and spacing."""
    return F.trim(F.regexp_replace(F.lower(passage), r"\s+", " "))


def _hash(*passages: str) -> Column:
    return F.xxhash64(*(_plain(F.col(p)) for p in passages))


def _lines(passage: Column) -> Column:
    """Hashes of the lines of a passage that are not blank."""
    plain = F.filter(F.transform(F.split(passage, "\n"), _plain), lambda line: line != "")
    return F.transform(plain, lambda line: F.xxhash64(line))


def _line_keys(messages: DataFrame, lines: str) -> DataFrame:
    """``key, message_id`` for every line, and for every two lines in a row."""
    line = messages.select("message_id", F.posexplode(lines).alias("at", "line"), F.col(lines).alias("all"))
    # The array ends where ``get`` gives NULL; a line alone then has its own key only.
    two = F.when(F.get("all", F.col("at") + 1).isNotNull(), F.xxhash64("line", F.get("all", F.col("at") + 1)))
    return (line.select("message_id", F.explode(F.array("line", two)).alias("key"))
            .where("key IS NOT NULL").select("key", "message_id").distinct())


def _latest_before(asked: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``key, message_id`` the largest smaller id in ``known`` with the same key.

    Rows are searched in spans of equal length, so a key that very many messages
    share is spread over tasks; a span hands only its last id on to the next ones.
    """
    there = lambda rows, yes: rows.select("key", "message_id", F.lit(yes).alias("there"))
    # A message that both asks and is known comes first as the one that asks, so it never finds itself.
    order = [F.col("key"), F.col("message_id"), F.col("there")]
    both = with_positions(there(asked, False).union(there(known, True)), order, "place")
    both = both.withColumn("span", F.floor(F.col("place") / SPAN)).withColumn("id", F.when(F.col("there"), F.col("message_id")))
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("near", F.last("id", True).over(earlier("key", "span", "place"))).where("NOT there")
    carried = (both.groupBy("key", "span").agg(F.max("id").alias("last"))
               .select("key", "span", F.last("last", True).over(earlier("key", "span")).alias("carried")).where("carried IS NOT NULL"))
    return (near.join(carried, ["key", "span"], "left")
            .select("message_id", F.coalesce("near", "carried").alias("parent_id")).where("parent_id IS NOT NULL"))


def _partly_quoted(asked: DataFrame, known: DataFrame) -> DataFrame:
    """The earlier message with most of the lines that each reply quotes, and at least half of them."""
    wanted = frozen(_line_keys(asked, "quoted"))
    found = _latest_before(wanted, _line_keys(known, "own").join(wanted.select("key").distinct(), "key", "left_semi")).distinct()
    pairs = found.join(asked.select("message_id", F.array_distinct("quoted").alias("quoted")), "message_id")
    pairs = frozen(pairs.join(known.select(F.col("message_id").alias("parent_id"), "own"), "parent_id")
                   .select("message_id", "parent_id", F.size("quoted").alias("n"), F.size(F.array_intersect("quoted", "own")).alias("same")))
    return pairs.where("2 * same >= n").groupBy("message_id").agg(F.max_by("parent_id", F.struct("same", "parent_id")).alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations from ``messages(message_id, text)``.

    Returns ``conversation_id`` (the id of its first message), ``position`` from
    1 on, ``message_id``, ``parent_id`` and ``text`` without quotes.  Ids rise
    with time, so a message comes after the one it answers.  A message begins a
    conversation if no earlier one has at least half of the lines that it quotes.  NULL texts count as empty; empty
    messages are answered by nothing.  Of repeated ids one row stays, rows
    without id are left out, and other columns are ignored.
    """
    lines = F.split(F.coalesce("text", F.lit("")), r"\r?\n")
    parts = frozen(messages.filter("message_id IS NOT NULL").groupBy("message_id").agg(F.min("text").alias("text"))
                   .select("message_id", *(F.trim(_passage(lines, i)).alias(f"level{i}") for i in range(3))))
    parts = parts.withColumns({"own": _lines(F.col("level0")), "quoted": _lines(F.col("level1"))})
    known = parts.filter("level0 != ''")
    asked = parts.filter("level1 != ''")
    # A reply that cuts off deeper quotes is matched by the answered words alone.
    exact = _latest_before(asked.select(_hash("level1", "level2").alias("key"), "message_id"),
                           known.select(_hash("level0", "level1").alias("key"), "message_id"))
    loose = _latest_before(asked.filter("level2 = ''").select(_hash("level1").alias("key"), "message_id"),
                           known.select(_hash("level0").alias("key"), "message_id"))
    answered = frozen(exact.join(loose.withColumnRenamed("parent_id", "loose"), "message_id", "full").select(
        "message_id", F.coalesce("parent_id", "loose").alias("parent_id")))
    rest = frozen(asked.join(answered, "message_id", "left_anti").select("message_id", "quoted"))
    if not rest.isEmpty():
        answered = answered.union(_partly_quoted(rest, known))
    placed = frozen(parts.select("message_id", F.col("level0").alias("text")).join(answered, "message_id", "left"))
    roots = ends(frozen(placed.select(F.col("message_id").alias("node"), F.coalesce("parent_id", "message_id").alias("up"))))
    whole = placed.join(roots.select(F.col("node").alias("message_id"), F.col("up").alias("conversation_id")), "message_id")
    ordered = frozen(with_positions(whole, [F.col("conversation_id"), F.col("message_id")], "place"))
    first = frozen(ordered.filter("message_id = conversation_id").select("conversation_id", F.col("place").alias("first")))
    return ordered.join(first, "conversation_id").select(
        "conversation_id", (F.col("place") - F.col("first") + 1).alias("position"), "message_id", "parent_id", "text")
