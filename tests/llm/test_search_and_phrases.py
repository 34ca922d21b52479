"""Phrases, ranked search and languages against plain Python versions, on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerwatch.llm import languages, phrases, ranking

# Invented syllables and texts.
random.seed(4)
WORDS = ["to", "be", "or", "not", "Zürich", "été", "x1", "don't", "a", "b"]
STOPS = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]


def sentence(n, vocabulary=WORDS):
    return "".join(random.choice(vocabulary) + random.choice(STOPS) for _ in range(n))


TEXTS = [(i, sentence(random.randint(1, 60)), random.choice(["en", "de", None, "und"])) for i in range(120)]
TEXTS += [(200 + i, "To be or not to be that is the question " * 3, "en") for i in range(6)]
TEXTS += [(300, None, "en"), (301, "", None), (302, " .\n", "de"), (303, "word " * 5000, "fr"), (303, "word " * 50, "fr"),
          (None, "to be", "en"), (304, "42 1.5 --", "de"), (305, "ß" * 3000, "de")]


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns clash with names that operators use themselves.
    rows = [(i, t, lang, 7, "x", 1) for i, t, lang in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, phrase string, score int").repartition(5)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def best_phrases(rows, least, best):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            w = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(w)
            for size in range(1, 6):
                f[lang or "und"].update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and a >= counts[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in hidden:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), a, counts[p[:k]], counts[p[k:]], n[lang], score))
        out += [(lang, rank, s[2].decode(), *s[3:]) for rank, s in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, best, range_words, held", [(3, 2000, 2**20, 2**20), (2, 7, 64, 50)])
def test_phrases_equal_plain_counting(docs, monkeypatch, least, best, range_words, held):
    # The second case has many ranges, flushes often, and asks in several copies.
    for name, value in (("RANGE_WORDS", range_words), ("HELD", held), ("ASKED", held)):
        monkeypatch.setattr(phrases, name, value)
    found = phrases.collocations(docs, least, best)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == best_phrases(TEXTS, least, best)


def test_transducers_add_up_and_look_up():
    rng = np.random.default_rng(1)
    total, parts = Counter(), []
    for _ in range(4):
        count = Counter(tuple(p) for p in rng.integers(0, 6, (200, 3)).tolist())
        total += count
        paths = sorted(count)
        one = phrases.Transducer.build(np.array(paths, np.uint64), np.array([count[p] for p in paths]))
        parts.append(phrases.Transducer.load(one.dump(), 3))
        assert [*map(tuple, parts[-1].phrases().tolist())] == paths
    asked = [(a, b, c) for a in range(7) for b in range(7) for c in range(7)]
    assert phrases.union(parts).counts(np.array(asked, np.uint64)).tolist() == [total[p] for p in asked]


def best_scores(rows, items, most):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    found = [(i, Counter(terms(text))) for i, text, *_ in rows]
    documents, total = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in found:
            m = 10 + 90 * sum(c.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("held, together", [(2_000_000, 1000), (300, 5)])
def test_ranking_equals_scoring_everything(spark, docs, monkeypatch, held, together):
    monkeypatch.setattr(ranking, "HELD", held)  # documents are ordered and cut in small groups
    monkeypatch.setattr(ranking, "TOGETHER", together)
    monkeypatch.setattr(ranking, "BUCKET", 8)
    monkeypatch.setattr(ranking, "HEAVY", 2)
    items = [(i, sentence(random.randint(1, 12))) for i in range(12)] + [(50, None), (51, "?!"), (52, "word question question"), (53, "nowhere")]
    found = ranking.best_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, found.collect()), key=str) == best_scores(TEXTS, items, 10)


def test_nothing_to_search(spark, docs):
    items = spark.createDataFrame([(1, "to be")], "item_id long, text string")
    assert ranking.best_documents(docs.limit(0), items).count() == 0
    assert ranking.best_documents(docs, items.limit(0)).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert languages.language_predictions(docs.limit(0)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Four made-up languages: two share most syllables with each other, and so do the other two.
    north, south = ["ka", "tu", "rik", "sol", "ven", "dar"], ["mia", "lo", "que", "sa", "ñe", "ti"]
    own = {"n1": north + ["ath", "wen"], "n2": north + ["öst", "jag"], "s1": south + ["ção", "lh"], "s2": south + ["llo", "rr"]}
    word = lambda parts: "".join(random.choice(parts) for _ in range(random.randint(1, 3)))
    rows = [(i, " ".join(word(own[name]) for _ in range(40)), name) for i, name in enumerate(random.choices([*own], k=600))]
    shouted = [(1000 + i, text.upper(), lang) for i, text, lang in rows[:60]]
    odd = [(2000, None, "n1"), (2001, "12 34", "n1"), (2002, "", None), (2003, rows[0][1] * 300, None), (None, rows[0][1], "n1")]
    frame = spark.createDataFrame(rows + shouted + odd, "doc_id long, text string, lang string")
    found = languages.language_predictions(frame).collect()
    assert len(found) == len(rows) + len(shouted) + len(odd)
    truth = {i: lang for i, _, lang in rows + shouted}
    tested = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(tested) > 150 and sum(r.lang_pred == truth[r.doc_id] for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id in (2000, 2001, 2002, 2003)} == {2000: "und", 2001: "und", 2002: "und", 2003: rows[0][2]}
    groups = languages.fit(frame).family.options
    assert sorted(map(sorted, groups)) == [[0, 1], [2, 3]]


def test_without_labels_every_text_is_undetermined(spark):
    rows = spark.createDataFrame([(1, "some text", None), (2, "other text", None)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in languages.language_predictions(rows).collect()} == {"und"}
