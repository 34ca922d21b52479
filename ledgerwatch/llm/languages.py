"""Language identification in two steps: the family first, then the language within it.

Languages whose texts look alike form a family; families are found from the
labelled texts themselves.  One linear support vector machine for each pair of
families chooses the family, and one for each pair of its languages the
language.  So the machines that part close relatives never see other texts.

A text is a vector of hashed letter runs and words, taken over its whole length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.labelled import remainder
from ledgerwatch.llm.text import LETTER_OR_DIGIT, mix, pieces, words
from ledgerwatch.operators.execution import dimension

FEATURES = 4096
_RUNS = 3072  # places for letter runs; words have the others
# At most so many labelled texts are learned from, of each language and in all.
OF_EACH, IN_ALL = 1500, 12_000
# Languages whose mean vectors have at least this cosine are one family.
ALIKE = 0.6
# Texts in one matrix.
_TOGETHER = 512


def _folded(data: np.ndarray) -> np.ndarray:
    """Small letters for A to Z and for the accented capitals of western Europe; other symbols become blanks."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data)
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    low = np.where(accented, low + 32, low)
    return np.where(LETTER_OR_DIGIT[data] & ~((data >= 48) & (data <= 57)), low, 32)


def features(texts: pa.Array) -> np.ndarray:
    """Unit vectors of texts; a text without letters gets the zero vector."""
    found = words(texts, LETTER_OR_DIGIT)
    low, row = _folded(found.data).astype(np.uint64), found.row()
    total = np.zeros((len(texts), FEATURES), np.float32)
    if not len(row):
        return total
    padded = np.concatenate([np.full(1, 32, np.uint64), low, np.full(2, 32, np.uint64)])
    # Letter runs start at the blank before a word and do not leave it, so texts never mix.
    length = found.end - found.start + 1
    at = np.arange(length.sum()) + np.repeat(found.start - np.cumsum(length) + length, length)
    of = np.repeat(row, length)
    first = padded[at].copy()
    starts = np.cumsum(length) - length
    first[starts] = 32
    last = np.zeros(len(at), bool)
    last[starts + length - 1] = True
    third = np.where(last, 32, padded[at + 2])
    third[starts + length - 1] = 32
    second = np.where(last, 32, padded[at + 1])
    runs = mix(first + second * np.uint64(256) + third * np.uint64(65536)) % np.uint64(_RUNS)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(low + np.uint64(7)) * np.uint64(3))])
    whole = _RUNS + mix(sums[found.end] - sums[found.start] + length.astype(np.uint64)) % np.uint64(FEATURES - _RUNS)
    n = np.bincount(np.concatenate([of, row]) * FEATURES + np.concatenate([runs, whole]).astype(np.int64), minlength=total.size)
    total[:] = np.sqrt(n.reshape(total.shape))
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def machine(x: np.ndarray, positive: np.ndarray, cost: float = 4.0, rounds: int = 150) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; its last weight is the bias."""
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], 1)
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32) * 100 * cost
    step = 1 / (1 + 2 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2) if len(x) < 64 else None
    if step is None:  # the largest singular value, by power iteration
        v = np.ones(x.shape[1], np.float32)
        for _ in range(20):
            v = x.T @ (share * (x @ v))
            norm = np.linalg.norm(v)
            v /= max(norm, 1e-12)
        step = 1 / (1 + 2.2 * norm)
    weight = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):  # accelerated gradient descent
        gap = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - step * (ahead - 2 * x.T @ (share * sign * gap))
        ahead, weight = new + i / (i + 3) * (new - weight), new
    return weight


class Choice(NamedTuple):
    """Pairwise machines that choose one of ``options``."""

    options: list
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def learn(cls, x: np.ndarray, y: np.ndarray, options: list) -> Choice:
        """``y`` has the place of each row's option."""
        pairs = [*combinations(range(len(options)), 2)]
        weights = []
        for a, b in pairs:
            rows = (y == a) | (y == b)
            weights.append(machine(x[rows], y[rows] == a))
        return cls(options, pairs, np.array(weights, np.float32).reshape(len(pairs), x.shape[1] + 1))

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the option with most votes for each row, and how sure its closest contest was."""
        votes, sure = np.zeros((len(x), len(self.options))), np.ones((len(x), len(self.options)))
        for (a, b), weight in zip(self.pairs, self.weights):
            chance = 1 / (1 + np.exp(-np.clip(3.0 * (x @ weight[:-1] + weight[-1]), -30, 30)))
            for option, p in ((a, chance), (b, 1 - chance)):
                votes[:, option] += (p >= 0.5) + p * 1e-3
                sure[:, option] = np.minimum(sure[:, option], p)
        best = votes.argmax(1)
        return best, sure[np.arange(len(x)), best]


class Languages(NamedTuple):
    """The choice of a family, and for each family the choice of a language."""

    family: Choice
    within: list[Choice]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.family(x)
        names = np.empty(len(x), object)
        for i, choice in enumerate(self.within):
            rows = np.flatnonzero(family == i)
            if len(rows):
                place, sure = choice(x[rows])
                names[rows] = np.array(choice.options, object)[place]
                score[rows] *= sure
        return names, score


def families(means: np.ndarray, alike: float = ALIKE) -> list[list[int]]:
    """Join the two closest groups of languages until none are ``alike``."""
    groups = [[i] for i in range(len(means))]
    centred = means - means.mean(0) * (len(means) > 2)
    unit = centred / np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)
    near = unit @ unit.T
    limit = alike if len(means) <= 2 else 0.0  # beside the common mean, relatives lie on the same side
    while len(groups) > 1:
        close = {(a, b): near[np.ix_(groups[a], groups[b])].mean() for a, b in combinations(range(len(groups)), 2)}
        a, b = max(close, key=close.get)
        if close[a, b] < limit:
            break
        groups[a] += groups.pop(b)
    return groups


def learn(x: np.ndarray, names: np.ndarray) -> Languages | None:
    """Fit families and machines on labelled vectors; None if there are no labels."""
    known, y = np.unique(names, return_inverse=True)
    if not len(known):
        return None
    groups = families(np.stack([x[y == i].mean(0) for i in range(len(known))]))
    family = np.zeros(len(known), int)
    for i, group in enumerate(groups):
        family[group] = i
    within = []
    for group in groups:
        rows = np.isin(y, group)
        within.append(Choice.learn(x[rows], np.array([group.index(i) for i in y[rows]], int), [known[i] for i in group]))
    return Languages(Choice.learn(x, family[y], groups), within)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            for i in range(0, len(piece), _TOGETHER):
                rows = piece.slice(i, _TOGETHER)
                yield pa.RecordBatch.from_arrays([rows["lang"], pa.array([v.tobytes() for v in features(rows["text"]).astype(np.float16)], pa.binary())],
                                                 ["lang", "vector"])


def fit(docs: DataFrame, of_each: int = OF_EACH, in_all: int = IN_ALL) -> Languages | None:
    """Learn from a bounded sample of ``docs(doc_id, text, lang)`` with text and language.

    It has at most ``of_each`` texts of a language, those with the smallest hash
    of their id, and ``in_all`` texts in all.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy("chance", "doc_id"))
    good = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Only the ids with the smallest hashes are sorted, so a very common language fits into one task.
    share = good.groupBy("lang").agg((F.lit(4.0 * of_each) / F.count(F.lit(1))).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / float(2**40)
    chosen = good.select("doc_id", "lang").join(dimension(share), "lang").withColumn("chance", chance).filter("chance < share")
    chosen = chosen.withColumn("place", place).filter(F.col("place") <= of_each).orderBy("place", "lang").limit(in_all)
    # At most ``in_all`` ids, so the broadcast is bounded.
    texts = good.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi")
    sample = texts.select("lang", "text").mapInArrow(_vectors, "lang string, vector binary").limit(2 * in_all).toArrow()
    raw = b"".join(sample["vector"].to_pylist())
    return learn(np.frombuffer(raw, np.float16).reshape(-1, FEATURES).astype(np.float32), np.array(sample["lang"].to_pylist(), str))


def _predicted(model: Languages | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                for i in range(0, len(piece), _TOGETHER):
                    rows = piece.slice(i, _TOGETHER)
                    names, score = model.predict(features(rows["text"])) if model else ([None] * len(rows), np.zeros(len(rows)))
                    yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["held_out"], rows["letters"], pa.array([n and str(n) for n in names], pa.string()),
                                                      pa.array(score, pa.float64())], ["doc_id", "held_out", "letters", "lang", "score"])
    return run


def language_predictions(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs(doc_id, text, lang)``.

    The fold ``held_out`` is not learned from.  Texts that are NULL or have no
    letter are ``und`` with score 0, as is everything if nothing is labelled.
    """
    fold = F.coalesce(remainder(folds) == held_out, F.lit(False))
    model = fit(docs.filter(F.col("doc_id").isNotNull() & ~fold))
    rows = docs.select("doc_id", fold.alias("held_out"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), "text")
    found = rows.mapInArrow(_predicted(model), "doc_id long, held_out boolean, letters boolean, lang string, score double")
    named = F.col("letters") & F.col("lang").isNotNull()
    return found.select("doc_id", "held_out", F.when(named, F.col("lang")).otherwise("und").alias("lang_pred"),
                        F.when(named, F.col("score")).otherwise(0.0).alias("score"))
