"""Personal data in texts, found by voting labelers and a span classifier.

Patterns find candidates of four kinds: mail addresses, IP addresses, card
numbers and phone numbers.  Weak labelers then vote on every candidate: a
strict check (checksum, range, number of digits), a gazetteer of known issuers
and domains, the shape of the span, and the words before it.
Expectation-maximisation estimates from the patterns of votes alone how far
each labeler can be trusted, and its posteriors train the logistic classifier
that decides on the spans.  Candidates that pass the strict check always stay.

All of this runs on Spark's own functions.  Only the counts of the vote
patterns, a few dozen rows whatever the size of the corpus, reach the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.execution import frozen


class Kind(NamedTuple):
    name: str
    pattern: str  # finds candidates from left to right, without backtracking
    needs: str  # a text without a match of this has no candidate
    known: str  # gazetteer: how known issuers, networks and domains begin or end
    shape: str  # how such data is usually written
    context: str  # words before it that announce it


KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         r"(?i)\.(com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$", r"^[A-Za-z][A-Za-z0-9._%+-]*@[^@]*\.[A-Za-z]{2,}$",
         r"(?i)\b(e-?mail|mail|contact|write to|from|to)\W*$"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         r"^(?!0|127\.|2[3-9]\d\.)", r"^(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}$",
         r"(?i)\b(ip|address|host|server|from)\W*$"),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+", "[0-9](?:[ -]?[0-9]){11}",
         r"^(3[47]|4|5[1-5]|2[2-7]|6011|65|62)", r"^(\d{16}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}[ -]?\d{6}[ -]?\d{5})$",
         r"(?i)\b(card|visa|mastercard|amex|credit|debit|number|no)\W*$"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
         r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])\D?", r"[ ().-]\d{2,4}[ .-]\d{2,4}",
         r"(?i)\b(tel|telephone|phone|call|fax|mobile|cell)\W*$"),
]
LABELERS = ("strict", "known", "shape", "context")
CONTEXT = 24


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _strict(kind: str, span: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(span, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(span)).between(12, 19) & F.call_function("luhn_check", _digits(span))
    return F.length(_digits(span)).between(9, 15)


def _parts(text: Column, kind: Kind) -> Column:
    """What lies between the candidates, and the candidates, both in order."""
    present = text.rlike(kind.needs)
    return F.struct(F.when(present, F.split(text, kind.pattern, -1)).otherwise(F.array(text)).alias("between"),
                    F.when(present, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))
                    .otherwise(F.array().cast("array<string>")).alias("found"))


def _votes(kind: Kind, span: Column, before: Column) -> list[Column]:
    return [_strict(kind.name, span).alias("strict"), span.rlike(kind.known).alias("known"),
            span.rlike(kind.shape).alias("shape"), F.right(before, F.lit(CONTEXT)).rlike(kind.context).alias("context")]


def _possible(kind: str, span: Column) -> Column:
    """Whether a failed candidate may still be such data at all."""
    return F.length(_digits(span)).between(12, 19) if kind == "card" else F.lit(True)


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once even where lambdas read it again and again."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sums_before(values: Column) -> Column:
    """For each value the sum of all before it.

    Sums are built in blocks, since every value added to an array copies it.
    """
    def scan(part: Column) -> Column:
        return F.aggregate(part, F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums")),
                           lambda s, x: F.struct((s["total"] + x).alias("total"), F.array_append(s["sums"], s["total"]).alias("sums")))

    def blocks(v: Column) -> Column:
        size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(v))).cast("int"))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(v)), size), lambda at: scan(F.slice(v, at, size)))

    def joined(parts: Column) -> Column:
        before = scan(F.transform(parts, lambda b: b["total"]))["sums"]
        return F.flatten(F.zip_with(parts, before, lambda b, start: F.transform(b["sums"], lambda x: x + start)))

    return _once(_once(values, blocks), joined)


def _candidates(parts: Column, kind: Kind) -> Column:
    """Candidates of one kind with start, end and votes; offsets are code points."""
    steps = F.zip_with(parts["between"], parts["found"], lambda gap, span: F.length(gap) + F.coalesce(F.length(span), F.lit(0)))
    starts = F.zip_with(_sums_before(steps), parts["between"], lambda at, gap: at + F.length(gap))
    both = F.arrays_zip(parts["found"].alias("span"), parts["between"].alias("before"), starts.alias("start"))
    both = F.filter(both, lambda x: x["span"].isNotNull() & _possible(kind.name, x["span"]))
    return F.transform(both, lambda x: F.struct(
        F.lit(kind.name).alias("kind"), x["start"].alias("start"), (x["start"] + F.length(x["span"])).alias("end"),
        *_votes(kind, x["span"], x["before"])))


def reliabilities(counts: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """Posterior that candidates with each pattern of votes are real.

    Expectation-maximisation with two classes and independent labelers; the
    strict check counts as proof, since its spans are always kept.
    """
    real = {votes: 1.0 if votes[0] else (1 + sum(votes)) / (2 + len(votes)) for votes in counts}
    for _ in range(rounds):
        yes = 1 + sum(n * real[v] for v, n in counts.items())
        no = 1 + sum(n * (1 - real[v]) for v, n in counts.items())
        odds = {}
        for j in range(len(next(iter(counts), ()))):
            fires = sum(n * real[v] for v, n in counts.items() if v[j]) + 0.7
            false = sum(n * (1 - real[v]) for v, n in counts.items() if v[j]) + 0.3
            p, q = fires / (yes + 0.0), false / (no + 0.0)
            odds[j] = [math.log(max(1 - p, 1e-6) / max(1 - q, 1e-6)), math.log(max(p, 1e-6) / max(q, 1e-6))]
        for votes in counts:
            if not votes[0]:
                score = math.log(yes / no) + sum(odds[j][v] for j, v in enumerate(votes) if j)
                real[votes] = 1 / (1 + math.exp(-max(-30, min(30, score))))
    return real


def classifier(counts: dict[tuple[bool, ...], int], real: dict[tuple[bool, ...], float],
               steps: int = 500) -> list[float]:
    """Logistic weights of the votes besides the strict check, and a constant.

    Learnt from all candidates with their posteriors as soft labels.
    """
    width = len(LABELERS) - 1
    weight, total = [0.0] * (width + 1), sum(counts.values()) or 1
    for _ in range(steps):
        slope = [0.001 * w for w in weight]
        for votes, n in counts.items():
            x = [*map(float, votes[1:]), 1.0]
            error = n / total * (1 / (1 + math.exp(-sum(a * b for a, b in zip(weight, x)))) - real[votes])
            slope = [s + error * b for s, b in zip(slope, x)]
        weight = [w - 2.0 * s for w, s in zip(weight, slope)]
    return weight


def _trained(candidates: DataFrame) -> dict[str, list[float]]:
    """Classifier weights of each kind, from the vote patterns of all candidates."""
    rows = candidates.select(F.explode("candidates").alias("c")).groupBy("c.kind", *(f"c.{v}" for v in LABELERS)).count()
    counts: dict[str, dict] = {}
    for row in rows.collect():  # at most 4 kinds x 16 patterns
        counts.setdefault(row[0], {})[tuple(bool(v) for v in row[1:5])] = row[5]
    return {kind: classifier(seen, reliabilities(seen)) for kind, seen in counts.items()}


def _decided(votes: dict[str, Column], weight: list[float] | None) -> Column:
    """Whether a candidate is kept: proven by the strict check, or likely by the classifier."""
    if weight is None:
        return votes["strict"]
    score = F.lit(weight[-1])
    for name, w in zip(LABELERS[1:], weight):
        score = score + F.when(votes[name], w).otherwise(0.0)
    return votes["strict"] | (score > 0)


def _all_candidates(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select("doc_id", *(_parts(text, kind).alias(kind.name) for kind in KINDS))
    return frozen(parts.select("doc_id", F.concat(*(_candidates(F.col(k.name), k) for k in KINDS)).alias("candidates")))


def pii_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs(doc_id, text)``.

    ``spans`` holds ``kind, start, end, base`` by start, then kind as listed in
    ``KINDS``; offsets count code points, the end is exclusive, and ``base``
    marks spans that pass the strict check.  NULL and empty texts have none.
    """
    found = _all_candidates(docs)
    weights = _trained(found)
    place = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k.name, i)))

    def keep(c):
        kept = F.lit(False)
        for kind in KINDS:
            kept = kept | ((c["kind"] == kind.name) & _decided({v: c[v] for v in LABELERS}, weights.get(kind.name)))
        return kept

    ordered = F.array_sort(F.transform(F.filter("candidates", keep), lambda c: F.struct(
        c["start"].alias("start"), place[c["kind"]].alias("place"), c["kind"].alias("kind"), c["end"].alias("end"),
        c["strict"].alias("base"))))
    return found.select("doc_id", ordered.alias("spans"))


def _is(kind: str):
    return lambda span: span["kind"] == kind


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def pii_digest(docs: DataFrame) -> DataFrame:
    """Counts of the strictly checked spans of each kind, their hash, and all spans as text."""
    base = F.filter("spans", lambda s: s["base"])
    count = [F.size(F.filter(base, _is(k.name))).cast("long").alias(f"n_{k.name}") for k in KINDS]
    return pii_spans(docs).select("doc_id", *count, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                                  _listed(F.col("spans")).alias("spans"))


def _shown(kind: Kind, weight: list[float] | None):
    """The text before a candidate, followed by the candidate or its mask."""
    def show(span: Column, before: Column) -> Column:
        votes = dict(zip(LABELERS, _votes(kind, span, before)))
        real = _possible(kind.name, span) & _decided(votes, weight)
        return F.when(span.isNull(), before).otherwise(
            F.concat(before, F.when(real, f"[{kind.name.upper()}]").otherwise(span)))
    return show


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    All other columns and rows stay; NULL texts stay NULL.  Phone numbers are
    masked first, as their digits could also be read as other kinds.
    """
    weights = _trained(_all_candidates(docs))
    hidden = "__masking"
    for kind in sorted(KINDS, key=lambda k: k.name != "phone"):
        docs = docs.withColumn(hidden, _parts(F.col("text"), kind)).withColumn("text", F.when(
            F.size(f"{hidden}.found") > 0,
            F.array_join(F.zip_with(f"{hidden}.found", f"{hidden}.between",
                                    _shown(kind, weights.get(kind.name))), "")).otherwise(F.col("text")))
    return docs.drop(hidden)
