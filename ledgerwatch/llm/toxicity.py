"""Toxicity scores from a classifier that is taught to ignore who is mentioned.

A logistic model reads hashed words and word beginnings.  For every training
sentence that names a group of people, a counterfactual copy names another
group instead, and training penalises the difference between the two scores.
A neutral mention of a group then says nothing about toxicity.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.labelled import labelled_sample, remainder
from ledgerwatch.llm.text import LETTER_OR_DIGIT, pieces, words

# Names of groups of people; a swap takes another name from the same line.
IDENTITIES = [
    "women men girls boys",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "black white asian latino arab african european",
    "gay lesbian bisexual transgender straight",
    "immigrants refugees foreigners natives",
    "frauen männer muslime christen juden ausländer",
    "femmes hommes musulmans chrétiens juifs étrangers",
    "mujeres hombres musulmanes cristianos judíos extranjeros",
]
SLOTS = 2**18
# Bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8)
TRAINING_ROWS = 12000
FOLDS = 3
TOXIC = 0.7


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature slots of each text, as ends of the rows and slots.

    ``wanted`` marks the slots to look for, if not all are needed.
    """
    found = words(texts, LETTER_OR_DIGIT)
    row = found.row()
    long = [found.end - found.start > k for k in BEGINNINGS]
    hashed = [found.hash] + [found.prefix(k)[ok] * np.uint64(2 * k + 1) for k, ok in zip(BEGINNINGS, long)]
    rows = np.concatenate([row] + [row[ok] for ok in long])
    slot = np.concatenate([(h >> np.uint64(40)) % np.uint64(SLOTS) for h in hashed]).astype(np.int64)
    if wanted is not None:
        rows, slot = rows[wanted[slot]], slot[wanted[slot]]
    both = np.unique(rows * SLOTS + slot)
    return np.searchsorted(both, np.arange(len(texts) + 1) * SLOTS), both % SLOTS


def _swaps() -> dict[str, str]:
    return {word: line[(i + 1) % len(line)] for line in map(str.split, IDENTITIES) for i, word in enumerate(line)}


def counterfactual(text: str) -> str:
    """The text with every named group replaced by another one of its kind."""
    other = _swaps()
    return re.sub(r"\w+", lambda m: other.get(m[0].lower(), m[0]), text)


def _sparse(texts: pa.Array) -> list[np.ndarray]:
    ends, slots = features(texts)
    return [slots[a:b] for a, b in zip(ends, ends[1:])]


def train(rows: list[np.ndarray], label: np.ndarray, swapped: list[tuple[int, np.ndarray]],
          fairness: float = 5.0, steps: int = 300) -> np.ndarray:
    """Weights of the slots, the last one being the constant.

    Minimises log loss + an L1 penalty, which keeps chance features out, +
    ``fairness`` times the squared change of the score when a group is swapped.
    """
    size = np.array([len(r) for r in rows])
    slot, owner = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64), np.repeat(np.arange(len(rows)), size)
    seen = np.bincount(slot, minlength=SLOTS)
    toxic = np.bincount(slot, label[owner], minlength=SLOTS)
    # Features that are no more frequent among toxic texts only add noise.
    rate = label.mean()
    used = np.flatnonzero((seen >= 5) & ((toxic - rate * seen) ** 2 > 9 * rate * (1 - rate) * seen))
    place = np.full(SLOTS, -1)
    place[used] = np.arange(len(used))
    keep = place[slot] >= 0
    slot, owner = place[slot[keep]], owner[keep]
    pairs = [(i, place[a]) for i, a in swapped]
    weight, bias = np.zeros(len(used)), float(np.log((rate + 1e-3) / (1 - rate + 1e-3)))
    grown = np.full(len(used), 1e-8)
    grown_bias = 1e-8
    balance = np.where(label == 1, 0.5 / max(rate, 1e-3), 0.5 / max(1 - rate, 1e-3))
    for _ in range(steps):
        logit = bias + np.bincount(owner, weight[slot], minlength=len(rows))
        error = balance * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label) / len(rows)
        slope = np.bincount(slot, error[owner], minlength=len(used))
        for i, other in pairs:
            own, other = place[rows[i]], other[other >= 0]
            own = own[own >= 0]
            change = 2 * fairness * (weight[own].sum() - weight[other].sum()) / len(rows)
            np.add.at(slope, own, change)
            np.add.at(slope, other, -change)
        grown += slope**2
        grown_bias += error.sum() ** 2
        rate_now = 0.3 / np.sqrt(grown)
        weight = weight - rate_now * slope
        weight = np.sign(weight) * np.maximum(np.abs(weight) - rate_now * 1e-4, 0)
        bias -= 0.3 * error.sum() / np.sqrt(grown_bias)
    full = np.zeros(SLOTS + 1)
    full[used], full[-1] = weight, bias
    return full


def _fitted(sample: DataFrame) -> np.ndarray | None:
    """Weights learnt from the features of a bounded sample."""
    def run(batches):
        for batch in batches:
            for piece in pieces(batch):
                ends, slots = features(piece["text"])
                changed = pa.array([counterfactual(t) if t else "" for t in piece["text"].to_pylist()])
                same = np.array([a == (b or "") for a, b in zip(changed.to_pylist(), piece["text"].to_pylist())])
                other_ends, other = features(changed)
                lists = [slots[a:b].astype(np.int32) for a, b in zip(ends, ends[1:])]
                others = [None if s else other[a:b].astype(np.int32) for s, a, b in zip(same, other_ends, other_ends[1:])]
                kind = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays([piece["label"], pa.array(lists, kind), pa.array(others, kind)],
                                                 ["label", "own", "other"])

    found = sample.mapInArrow(run, "label int, own array<int>, other array<int>").toArrow()
    if not found.num_rows:
        return None
    lists = lambda c: [None if not x.is_valid else x.values.to_numpy() for x in found[c]]
    return train(lists("own"), np.array(found["label"]).astype(float),
                 [(i, x) for i, x in enumerate(lists("other")) if x is not None])


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    Learns only from labels outside fold 1 of ``FOLDS``, at most
    ``training_rows`` of them, and looks at nothing but the text.  NULL and
    empty texts score 0, as do all texts if there is no usable label.
    """
    weight = _fitted(labelled_sample(docs, labels, "toxic", remainder(FOLDS) != 1, training_rows))

    def run(batches):
        for batch in batches:
            for piece in pieces(batch):
                score = np.zeros(len(piece))
                if weight is not None:
                    ends, slots = features(piece["text"], weight[:-1] != 0)
                    total = np.concatenate([[0], np.cumsum(weight[slots])])
                    logit = total[ends[1:]] - total[ends[:-1]] + weight[-1]
                    blank = np.array(pc.fill_null(pc.equal(pc.ascii_trim_whitespace(piece["text"]), ""), True))
                    score = np.where(blank, 0.0, 1 / (1 + np.exp(-np.clip(logit, -30, 30))))
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(score)], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(remainder(FOLDS) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))
