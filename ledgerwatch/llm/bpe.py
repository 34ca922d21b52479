"""Byte-pair encoding with a word lexicon kept as a minimal automaton.

Most words of a corpus are frequent ones.  Their token ids are compiled once
into an acyclic automaton whose words share both beginnings and endings; the
number of words passed on the way to a word's end is its number, and with it
the place of its ids.  The automaton is a flat file that every task maps into
memory.  Words that it lacks are merged exactly, pair by pair, so the result
does not depend on what the lexicon holds.
"""

from __future__ import annotations

import heapq
import json
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.text import pieces
from ledgerwatch.operators.execution import scratch_dir

# How a byte-level tokenizer cuts a text into words.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A word always begins at a space before anything but white space.
GAP = r" (?=\P{White_Space})"
# Frequent words in the lexicon, and words that a task remembers at a time.
LEXICON_WORDS = 50_000
REMEMBERED = 400_000
# Words of more bytes are merged with a queue, shorter ones by looking at all pairs.
SHORT = 100


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Token bytes, merge order and special tokens of a byte-level tokenizer file."""

    def __init__(self, content: str):
        model = json.loads(content)
        letters, ids = byte_letters(), model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.token = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.token[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token[i] = token.encode()
        self.byte = [0] * 256
        for letter, b in letters.items():
            self.byte[b] = ids[letter]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.merge = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.rank = {pair: rank for pair, (rank, _) in self.merge.items()}
        self.joined = {rank: joined for rank, joined in self.merge.values()}

    def ids(self, word: bytes) -> list[int]:
        """Merge the neighbouring pair of lowest rank, leftmost first, until none is left."""
        if len(word) > SHORT:
            return self._long_ids(word)
        ids, rank, none = [self.byte[b] for b in word], self.rank.get, float("inf")
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (lowest := min(ranks)) < none:
            i = ranks.index(lowest)
            ids[i:i + 2] = [self.joined[lowest]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
        return ids

    def _long_ids(self, word: bytes) -> list[int]:
        ids, merge = [self.byte[b] for b in word], self.merge
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(*merge[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in merge]
        heapq.heapify(queue)
        while queue:
            _, joined, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = joined, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
                if (right := (joined, ids[after[i]])) in merge:
                    heapq.heappush(queue, (*merge[right], i, right))
            if before[i] >= 0 and (left := (ids[before[i]], joined)) in merge:
                heapq.heappush(queue, (*merge[left], before[i], left))
        return [i for i in ids if i >= 0]


def compile_lexicon(words: dict[bytes, list[int]]) -> np.ndarray:
    """The minimal automaton of ``words`` with their ids, as one flat array.

    Words are added in byte order; once a word leaves a branch, the branch can
    no longer change and is replaced by an equal one if there is any.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    path: list[list] = [[False, []]]  # the states of the word being added: end of a word, and edges

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            end, edges = path.pop()
            key = (end, tuple(edges))
            if key not in known:
                known[key] = len(states)
                states.append(key)
            path[-1][1][-1] = (path[-1][1][-1][0], known[key])

    last, order = b"", sorted(words)
    for word in order:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        for b in word[shared:]:
            path[-1][1].append((b, -1))
            path.append([False, []])
        path[-1][0], last = True, word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    below, edges = [], []
    for i, (end, out) in enumerate(states):  # targets come before the states that lead to them
        passed = int(end)
        for b, target in out:
            edges.append((i * 256 + b, target, passed))
            passed += below[target]
        below.append(passed)
    ids = [words[w] for w in order]
    sections = [np.array(edges, np.int64).reshape(-1, 3).T.ravel(), np.array([s[0] for s in states], np.int64),
                np.cumsum([0, *map(len, ids)]), np.array([*chain(*ids)], np.int64)]
    return np.concatenate([[len(s) for s in sections], *sections]).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled automaton, many at a time."""

    def __init__(self, flat: np.ndarray):
        ends = 4 + np.cumsum([0, *flat[:4]])
        edges, self.final, self.first, self.ids = (flat[a:b] for a, b in zip(ends, ends[1:]))
        self.edge, self.target, self.passed = edges.reshape(3, -1)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for those that the lexicon lacks."""
        size = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        start = np.cumsum(size) - size
        state, number = np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        alive = np.arange(len(words)) if len(self.edge) else np.zeros(0, np.int64)
        lost = np.full(len(words), not len(self.edge))
        for depth in range(int(size.max(initial=0))):
            alive = alive[size[alive] > depth]
            if not len(alive):
                break
            key = state[alive] * 256 + data[start[alive] + depth]
            at = np.minimum(np.searchsorted(self.edge, key), len(self.edge) - 1)
            there = self.edge[at] == key
            lost[alive[~there]] = True
            alive, at = alive[there], at[there]
            number[alive] += self.passed[at]
            state[alive] = self.target[at]
        return np.where(lost | (self.final[state] == 0), -1, number)


class Encoder:
    """Turns texts into ids; remembers the words that it met lately."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon, self.split = vocabulary, lexicon, regex.compile(SPLIT)
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None
        self.forget()

    def forget(self) -> None:
        self.place, self.first, self.ids = {}, array("q", [0]), array("i")
        for token, i in self.vocabulary.special.items():
            self.add(token, [i])

    def add(self, word: str, ids: list[int]) -> None:
        self.place[word] = len(self.place)
        self.ids.extend(ids)
        self.first.append(len(self.ids))

    def words(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self.split.findall(text)
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.split.findall(part))]

    def learn(self, words: list[str]) -> None:
        coded = [w.encode() for w in words]
        known = self.lexicon
        for word, raw, number in zip(words, coded, known.numbers(coded).tolist()):
            self.add(word, self.vocabulary.ids(raw) if number < 0
                     else known.ids[known.first[number]:known.first[number + 1]].tolist())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ends of the texts' ids, and all ids in order."""
        if len(self.place) > REMEMBERED:
            self.forget()
        found = [self.words(t) for t in texts]
        flat = [*chain.from_iterable(found)]
        if new := sorted(set(flat) - self.place.keys()):
            self.learn(new)
        place = np.fromiter(map(self.place.__getitem__, flat), np.int64, len(flat))
        first, ids = np.array(self.first), np.array(self.ids)
        values, ends = spread(first, ids, place)
        return np.concatenate([[0], ends])[np.cumsum([0, *map(len, found)])], values


def spread(first: np.ndarray, values: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value runs ``first[i]:first[i + 1]`` for each chosen ``i`` in a row, and where each run ends."""
    size = first[chosen + 1] - first[chosen]
    ends = np.cumsum(size)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[chosen] - ends + size, size)], ends


def _share(spark: SparkSession, data: bytes, name: str) -> str:
    """Write a small file to the shared folder and hand it to all tasks; returns its name there."""
    name = f"{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_dir(spark, 'shared-file')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def count_words(texts: Iterator[str]) -> Iterator[Counter]:
    """How often each word occurs, in several tables if there are very many words.

    What stands between two gaps is counted as a whole and cut into words only once.
    """
    split, gap = regex.compile(SPLIT), regex.compile(GAP)
    counts, after_gap = Counter(), Counter()

    def total() -> Counter:
        for part, n in after_gap.items():
            for word in split.findall(f" {part}"):
                counts[word] += n
        return counts

    for text in texts:
        first, *rest = gap.split(text)
        counts.update(split.findall(first))
        after_gap.update(rest)
        if len(counts) + len(after_gap) > REMEMBERED:
            yield total()
            counts, after_gap = Counter(), Counter()
    yield total()


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, at most ``limit``.

    Ties go to the smaller word.  A word that occurs once is not frequent.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text or "" for batch in batches for piece in pieces(batch) for text in piece["text"].to_pylist())
        for counts in count_words(texts):
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    return [r.word for r in counted.orderBy(F.desc("n"), "word").limit(limit).select("word").collect()]


def encode(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id`` and token ``ids`` for every row of ``docs(doc_id, text)``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file.  Special
    tokens written out in a text become their ids, none are added.  NULL counts
    as empty and gives no ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    spark, vocabulary = docs.sparkSession, Vocabulary(content)
    words = {w.encode(): vocabulary.ids(w.encode()) for w in frequent_words(docs, lexicon_words)}
    model = _share(spark, content.encode(), "tokenizer")
    automaton = _share(spark, compile_lexicon(words).tobytes(), "lexicon")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(model), encoding="utf-8") as file:
            encoder = Encoder(Vocabulary(file.read()), Lexicon(np.memmap(SparkFiles.get(automaton), np.int64, "r")))
        for batch in batches:
            for piece in pieces(batch):
                ends, ids = encoder.encode([t or "" for t in piece["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))],
                    ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` of every row stand for; NULL ids give an empty text.

    Bytes that are not UTF-8 become the replacement character.
    """
    with open(tokenizer, encoding="utf-8") as file:
        token = Vocabulary(file.read()).token
    first, data = np.cumsum([0, *map(len, token)]), np.frombuffer(b"".join(token), np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = batch.slice(i, 256)
                ids = rows["ids"].fill_null([])
                raw, ends = spread(first, data, np.array(ids.flatten(), np.int64))
                cuts = np.concatenate([[0], ends])[np.cumsum([0, *ids.value_lengths().to_pylist()])]
                whole = raw.tobytes()
                texts = [whole[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def round_trip_digest(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens, and hashes of the ids and of the text decoded from them, per document."""
    return decode(encode(docs, tokenizer), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
