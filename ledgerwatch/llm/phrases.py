"""Phrases whose words stand together far more often than chance would have it.

Phrases are counted by length.  Every task sorts the phrases of its texts and
builds a count transducer from them: an acyclic automaton that reads a phrase
word by word and ends in its count.  The transducers are cut into ranges of
prefixes, and those of one range are united, which adds up their counts.  A
phrase can only be frequent if the phrases one word shorter in it are, so a
bitmap of these, whose size is fixed, keeps most rare phrases out of the
shuffle.  It may let some through, but holds back no frequent one.

To score a phrase, each of its parts is then followed through the transducer
that holds it.

Words are kept as 64-bit codes of the word and its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.text import mix, pieces, words
from ledgerwatch.operators.execution import dimension, frozen, scratch_dir

LONGEST, LEAST, BEST = 5, 100, 2000
# Size of the bitmaps of frequent phrases.
BITS = 2**27
# Words for each range of prefixes, phrases that a task holds, and questions that one task answers.
RANGE_WORDS, HELD, ASKED = 2**20, 2**19, 2**19

_STOPS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~(_STOPS | np.isin(np.arange(256), list(b" \t")))
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Transducer:
    """Counts of phrases of equal length, kept as the states of an acyclic automaton.

    ``label[d]`` has the word that leads into each state after ``d + 1`` words,
    in the order of the paths, and ``follow[d]`` how many states come after each
    state before it.  ``count`` belongs to the last states.
    """

    def __init__(self, label: list[np.ndarray], follow: list[np.ndarray], count: np.ndarray):
        self.label, self.follow, self.count = label, follow, count

    @classmethod
    def build(cls, phrases: np.ndarray, count: np.ndarray) -> Transducer:
        """From sorted, distinct phrases, one in each row."""
        label, follow = [], []
        new, above = np.zeros(len(phrases), bool), np.zeros(len(phrases), np.int64)
        new[:1] = True
        for column in phrases.T:
            states = int(above[-1]) + 1 if len(above) else 1
            new[1:] |= column[1:] != column[:-1]
            label.append(column[new])
            follow.append(np.bincount(above[new], minlength=states))
            above = np.cumsum(new) - 1
        return cls(label, follow, count)

    @classmethod
    def load(cls, raw: bytes, size: int) -> Transducer:
        states = np.frombuffer(raw, np.int64, size)
        at, parts = 8 * size, []
        for kind, lengths in ((np.uint64, states), (np.int32, [1, *states[:-1]]), (np.int64, states[-1:])):
            for n in lengths:
                parts.append(np.frombuffer(raw, kind, n, at))
                at += parts[-1].nbytes
        return cls(parts[:size], parts[size:-1], parts[-1])

    def dump(self) -> bytes:
        return b"".join([np.array([len(x) for x in self.label], np.int64).tobytes(), *(x.tobytes() for x in self.label),
                         *(x.astype(np.int32).tobytes() for x in self.follow), self.count.astype(np.int64).tobytes()])

    def phrases(self) -> np.ndarray:
        """All paths, in order."""
        columns = []
        for label, follow in zip(self.label, self.follow):
            columns = [np.repeat(c, follow) for c in columns] + [label]
        return np.stack(columns, 1)

    def frequent(self, least: int) -> Transducer:
        """Only the phrases with a count of ``least`` or more."""
        keep = self.count >= least
        return Transducer.build(self.phrases()[keep], self.count[keep])

    def counts(self, phrases: np.ndarray) -> np.ndarray:
        """Follow each phrase through the automaton to its count, 0 if it leads nowhere."""
        state, lost = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), bool)
        for label, follow, wanted in zip(self.label, self.follow, phrases.T):
            ends = np.cumsum(follow)
            low, high = ends[state] - follow[state], ends[state]
            end = high
            while (busy := low < high).any():  # the states after one are sorted by word
                middle = (low + high) // 2
                less = busy & (label[np.minimum(middle, len(label) - 1)] < wanted)
                low, high = np.where(less, middle + 1, low), np.where(busy & ~less, middle, high)
            state = np.minimum(low, len(label) - 1)
            lost |= (low >= end) | (label[state] != wanted)
            state = np.where(lost, 0, state)
        return np.where(lost, 0, self.count[state])


def union(parts: list[Transducer]) -> Transducer:
    """One transducer with the phrases of all ``parts``; the counts of equal ones are added up."""
    place = [np.zeros(1, np.int64) for _ in parts]
    states, label, follow = 1, [], []
    for depth in range(len(parts[0].label)):
        word = np.concatenate([p.label[depth] for p in parts])
        above = np.concatenate([np.repeat(at, p.follow[depth]) for at, p in zip(place, parts)])
        order = np.lexsort((word, above))
        word, above = word[order], above[order]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (above[1:] != above[:-1])
        label.append(word[new])
        follow.append(np.bincount(above[new], minlength=states))
        merged = np.empty(len(word), np.int64)
        merged[order] = np.cumsum(new) - 1
        place, states = np.split(merged, np.cumsum([len(p.label[depth]) for p in parts])[:-1]), len(label[-1])
    count = np.zeros(states, np.int64)
    np.add.at(count, np.concatenate(place), np.concatenate([p.count for p in parts]))
    return Transducer(label, follow, count)


def _hash(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` codes from each place on."""
    total = np.full(max(len(codes) - size + 1, 0), size, np.uint64)
    for j in range(size):
        total = total * _BASE + codes[j:len(codes) - size + 1 + j]
    return mix(total)


def _range(phrases: np.ndarray, bits: int) -> np.ndarray:
    """The range of prefixes that a phrase belongs to; a frequent first word is split by the second."""
    second = bits // 2
    first = [phrases[:, 0] >> np.uint64(63 - bits + second), phrases[:, 1] >> np.uint64(63 - second)]
    return ((first[0] >> np.uint64(1) << np.uint64(second)) | (first[1] >> np.uint64(1))).astype(np.int32)


def _binary(codes: np.ndarray) -> pa.Array:
    """Each row of codes as bytes."""
    ends = np.arange(len(codes) + 1, dtype=np.int32) * np.int32(8 * codes.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(codes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(codes))])


def _coded(piece: pa.RecordBatch):
    """The words of some texts, their codes, and the number of the unbroken run that each stands in."""
    found = words(piece["text"], _IN_WORD)
    row, names = found.row(), piece["lang"].fill_null("und").dictionary_encode()
    salt = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little")
                     for x in names.dictionary.to_pylist()], np.uint64)
    language = np.array(names.indices)[row]
    codes = mix(found.hash + salt[language]) if len(row) else np.zeros(0, np.uint64)
    stops = np.cumsum(_STOPS[found.data])[found.start] if len(row) else row
    new = np.zeros(len(row), np.int64)
    new[1:] = (row[1:] != row[:-1]) | (stops[1:] != stops[:-1])
    return found, codes, np.cumsum(new), names.dictionary.take(pa.array(language))


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words; rows without a code count all words of a language."""
    held, total = {}, {}

    def out():
        code = np.array([*held], np.uint64)
        language, word, n = zip(*held.values()) if held else ((), (), ())
        return pa.RecordBatch.from_arrays([_binary(code[:, None]), pa.array((_hash(code, 1) % BITS).astype(np.int64)),
                                           pa.array(language, pa.string()), pa.array(word, pa.string()), pa.array(n, pa.int64())],
                                          ["code", "bit", "lang", "word", "n"])
    for batch in batches:
        for piece in pieces(batch):
            found, codes, _, language = _coded(piece)
            for x in language.value_counts().to_pylist():
                total[x["values"]] = total.get(x["values"], 0) + x["counts"]
            distinct, first, n = np.unique(codes, return_index=True, return_counts=True)
            whole = found.data.tobytes()
            names = language.take(pa.array(first)).to_pylist()
            for code, name, a, b, more in zip(distinct.tolist(), names, found.start[first].tolist(), found.end[first].tolist(), n.tolist()):
                if code in held:
                    held[code][2] += more
                else:  # bytes.lower leaves all but A to Z alone
                    held[code] = [name, whole[a:b].lower().decode(), more]
            if len(held) > HELD // 4:
                yield out()
                held.clear()
    yield out()
    yield pa.RecordBatch.from_arrays([pa.nulls(len(total), pa.binary()), pa.nulls(len(total), pa.int64()), pa.array(total, pa.string()),
                                      pa.nulls(len(total), pa.string()), pa.array(total.values(), pa.int64())],
                                     ["code", "bit", "lang", "word", "n"])


def _counted(size: int, known: np.ndarray, bits: int) -> Callable:
    """Count transducers of phrases whose shorter phrases ``known`` may hold, by range of prefixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0

        def squeezed():
            hashes, phrases, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(hashes)
            first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
            return hashes[order[first]], phrases[order[first]], np.add.reduceat(n[order], first)

        def out():
            _, phrases, n = squeezed()
            part = _range(phrases, bits)
            order = np.lexsort((*phrases.T[::-1], part))
            phrases, n, part = phrases[order], n[order], part[order]
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            for i in range(0, len(cuts) - 1, 64):
                some = [*zip(cuts[i:i + 64], cuts[i + 1:i + 65])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[[a for a, _ in some]]),
                     pa.array([Transducer.build(phrases[a:b], n[a:b]).dump() for a, b in some], pa.binary())], ["part", "counts"])

        for batch in batches:
            for piece in pieces(batch):
                _, codes, run_of, _ = _coded(piece)
                if len(codes) < size:
                    continue
                shorter = _hash(codes, size - 1) % BITS
                inside = (known[shorter >> np.uint64(3)] >> (shorter & np.uint64(7)).astype(np.uint8)) & 1
                at = np.flatnonzero(inside[:-1] & inside[1:] & (run_of[size - 1:] == run_of[:len(codes) - size + 1]))
                if not len(at):
                    continue
                hashes, first, n = np.unique(_hash(codes, size)[at], return_index=True, return_counts=True)
                held.append((hashes, codes[at[first][:, None] + np.arange(size)], n))
                waiting += len(first)
                if waiting > HELD:
                    held = [squeezed()]
                    waiting = len(held[0][0])
                    if waiting > HELD // 2:
                        yield from out()
                        held, waiting = [], 0
        if held:
            yield from out()
    return run


def _united(size: int, least: int) -> Callable:
    def run(rows: pa.Table) -> pa.Table:
        whole = union([Transducer.load(raw, size) for raw in rows["counts"].to_pylist()]).frequent(least)
        return pa.table({"size": pa.array([size], pa.int32()), "part": rows["part"][:1].cast(pa.int32()),
                         "phrases": pa.array([len(whole.count)], pa.int64()), "counts": pa.array([whole.dump()], pa.binary())})
    return run


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every phrase of the transducers with its count and its bit in the bitmap."""
    for batch in batches:
        for size, raw in zip(batch["size"].to_pylist(), batch["counts"].to_pylist()):
            found = Transducer.load(raw, size)
            phrases = found.phrases()
            for i in range(0, len(phrases), 50_000):
                some = phrases[i:i + 50_000]
                total = np.full(len(some), size, np.uint64)
                for column in some.T:
                    total = total * _BASE + column
                yield pa.RecordBatch.from_arrays([_binary(some), pa.array(found.count[i:i + 50_000]),
                                                  pa.array((mix(total) % BITS).astype(np.int64))], ["phrase", "a", "bit"])


def _questions(bits: int) -> Callable:
    """For every phrase its parts of two and more words: the first ``cut`` words, or the rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 20_000):
                rows = batch.slice(i, 20_000)
                size = np.array(pa.compute.binary_length(rows["phrase"])) // 8
                for n in np.unique(size[size > 2]).tolist():
                    own = rows.filter(pa.array(size == n))
                    codes = np.frombuffer(b"".join(own["phrase"].to_pylist()), np.uint64).reshape(-1, n)
                    for cut, rest, part in [*((k, False, codes[:, :k]) for k in range(2, n)), *((k, True, codes[:, k:]) for k in range(1, n - 1))]:
                        same = lambda x, kind: pa.array(np.full(len(codes), x), kind)
                        yield pa.RecordBatch.from_arrays(
                            [same(part.shape[1], pa.int32()), pa.array(_range(part, bits)), _binary(part), own["phrase"], own["a"],
                             same(cut, pa.int32()), same(rest, pa.bool_())], ["size", "part", "asked", "phrase", "a", "cut", "rest"])
    return run


def _answered(counts: pa.Table, asked: pa.Table) -> pa.Table:
    """Follow the parts of phrases through the transducer of their range."""
    if not len(asked) or not len(counts):
        return asked.slice(0, 0).select(["asked", "phrase", "a", "cut", "rest"]).append_column("n", pa.array([], pa.int64()))
    size = asked["size"][0].as_py()
    codes = np.frombuffer(b"".join(asked["asked"].to_pylist()), np.uint64).reshape(-1, size)
    n = Transducer.load(counts["counts"][0].as_py(), size).counts(codes)
    return asked.select(["asked", "phrase", "a", "cut", "rest"]).append_column("n", pa.array(n))


def _bitmap(rows: DataFrame) -> np.ndarray:
    """The ``bit`` of every row as a bitmap, which has the same size for any number of rows."""
    at = F.col("bit") + 1
    pages = (rows.groupBy(F.bitmap_bucket_number(at).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toArrow())
    known = np.zeros((BITS // 32768, 4096), np.uint8)
    for page, bits in zip(pages["page"].to_pylist(), pages["bits"].to_pylist()):
        known[page - 1] = np.frombuffer(bits, np.uint8)
    return known.ravel()


def _score(cut: int) -> Column:
    """1000 times the count of a phrase over what its two parts let expect, rounded down."""
    whole = lambda c: c.cast("decimal(19,0)")
    both = whole(F.element_at("firsts", F.lit(cut))) * whole(F.element_at("rests", F.lit(cut)))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * whole(F.col("a")) * F.col("total").cast("decimal(15,0)"), both)


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of each language.

    Phrases have two to five words and occur ``a >= least`` times.  They never
    cross a stop or a line end.  A phrase is cut in two where the score
    ``1000 * a * n / (l * r)`` is lowest; ``l`` and ``r`` count the two parts,
    and ``n`` all words of the language.  A phrase is left out if a longer one
    around it occurs as often.  Rows without language count as ``und``, those
    without text as empty, and repeated rows each time.
    """
    spark, texts = docs.sparkSession, docs.select("text", "lang")
    folder = scratch_dir(spark, "phrases")
    (texts.mapInArrow(_vocabulary, "code binary, bit long, lang string, word string, n long")
     .groupBy("code", "lang", "bit", "word").agg(F.sum("n").alias("n"))
     .filter(F.col("code").isNull() | (F.col("n") >= least)).write.parquet(f"{folder}/words"))
    counted = spark.read.parquet(f"{folder}/words")
    vocabulary, totals = counted.filter("code IS NOT NULL"), counted.filter("code IS NULL").select("lang", F.col("n").alias("total"))
    everything = totals.agg(F.sum("total")).first()[0] or 0
    bits = (everything // RANGE_WORDS).bit_length()
    known = _bitmap(vocabulary)
    for size in range(2, LONGEST + 1):
        (texts.mapInArrow(_counted(size, known, bits), "part int, counts binary").groupBy("part")
         .applyInArrow(_united(size, least), "size int, part int, phrases long, counts binary")
         .filter("phrases > 0").write.parquet(f"{folder}/counts/{size}"))
        listed = spark.read.parquet(f"{folder}/counts/{size}").mapInArrow(_listed, "phrase binary, a long, bit long")
        if size < LONGEST:
            known = _bitmap(listed)
    transducers = spark.read.parquet(*(f"{folder}/counts/{size}" for size in range(2, LONGEST + 1)))
    phrases = frozen(transducers.mapInArrow(_listed, "phrase binary, a long, bit long").select("phrase", "a"))

    # Very common parts are asked for by many phrases; these are dealt over copies of the transducer.
    asked = frozen(phrases.mapInArrow(_questions(bits), "size int, part int, asked binary, phrase binary, a long, cut int, rest boolean"))
    copies = asked.groupBy("size", "part").agg(F.ceil(F.count(F.lit(1)) / ASKED).cast("int").alias("copies"))
    copies = frozen(copies)
    keys = ["size", "part", "copy"]
    left = transducers.join(copies, ["size", "part"]).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    right = asked.join(dimension(copies), ["size", "part"]).withColumn("copy", F.pmod(F.xxhash64("phrase"), "copies").cast("int"))
    found = frozen(left.select(*keys, "counts").groupBy(*keys).cogroup(right.drop("copies").groupBy(*keys))
                   .applyInArrow(_answered, "asked binary, phrase binary, a long, cut int, rest boolean, n long"))

    longer = F.length("phrase") - F.length("asked") == 8
    hidden = found.filter(longer & (F.col("n") <= F.col("a"))).select(F.col("asked").alias("phrase")).distinct()
    side = lambda rest: F.map_from_entries(F.collect_list(F.when(F.col("rest") == rest, F.struct("cut", "n"))))
    parts = found.groupBy("phrase").agg(side(False).alias("firsts"), side(True).alias("rests"))
    known_words = dimension(vocabulary.select("code", "lang", F.col("n").alias("word_n")))
    size = (F.length("phrase") / 8).cast("int")
    ends = (phrases.join(hidden, "phrase", "left_anti").join(parts, "phrase", "left")
            .withColumn("code", F.substring("phrase", 1, 8)).join(known_words, "code").withColumnRenamed("word_n", "first_n")
            .withColumn("code", F.expr("substring(phrase, length(phrase) - 7)")).join(known_words.drop("lang"), "code")
            .join(dimension(totals), "lang"))
    one = lambda cut, n: F.map_from_arrays(F.array(cut), F.array(n))
    empty = F.create_map().cast("map<int,bigint>")
    ends = ends.withColumns({"firsts": F.map_concat(one(F.lit(1), F.col("first_n")), F.coalesce("firsts", empty)),
                             "rests": F.map_concat(one(size - 1, F.col("word_n")), F.coalesce("rests", empty))})
    cuts = F.array_compact(F.array(*(F.when(size > k, F.struct(_score(k).alias("score"), F.lit(k).alias("cut"))) for k in range(1, LONGEST))))
    scored = ends.withColumn("lowest", F.array_min(cuts)).select(
        "lang", "phrase", "a", F.element_at("firsts", F.col("lowest.cut")).alias("l"), F.element_at("rests", F.col("lowest.cut")).alias("r"),
        F.col("total").alias("n"), "lowest.score")
    order = [F.desc("score"), F.desc("a")]
    top = frozen(scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best))

    # Texts are needed for the best phrases only, and for those that share the last place.
    at = F.sequence(F.lit(0), size - 1)
    spelled = (top.select("phrase", F.posexplode(F.transform(at, lambda i: F.substring(F.col("phrase"), i * 8 + 1, F.lit(8)))).alias("i", "code"))
               .join(dimension(vocabulary.select("code", "word")), "code").groupBy("phrase")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda x: x["word"]), " ").alias("text")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text"))
    return (top.join(spelled, "phrase").withColumn("rank", place.cast("long")).filter(F.col("rank") <= best)
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))
