"""Text operators against plain Python versions, on small made-up rows."""

import hashlib
import os
import re
from collections import Counter

import pytest
import regex
from tokenizers import Tokenizer

from ledgerwatch.llm import bpe, jaccard, latent, licences, mixing, pii, quality, toxicity

LONG = " ".join(f"w{i}" for i in range(120))
# Invented for the tests, as are the addresses and numbers in it.
ODD = [None, "", " \n", "one", "one two", LONG, LONG, LONG.upper(), LONG + " tail", LONG.replace("w60 ", "other "),
       " ".join(f"v{i}" for i in range(120)), "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 0255.0.0.001 256.1.1.1",
       "4111 1111 1111 1111, é😀 +49 30 1234567", "x<|endoftext|>y", "don't   stop\r\n\r\n ǅ½", "word " * 3000,
       "Under the MIT License. CC-BY-NC 4.0", "GNU General Public License, version 3."]


@pytest.fixture(scope="module")
def docs(spark):
    # ``content`` and ``n_shingles`` clash with names that operators use themselves.
    return spark.createDataFrame([(i, t, "s", None, "x", 1) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, source string, lang string, content string, n_shingles int")


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(docs, size, percent):
    sets = [shingles(t, size) for t in ODD]
    root = list(range(len(ODD)))
    for _ in ODD:
        for a in root[:]:
            for b, other in enumerate(sets):
                if sets[a] and other and 100 * len(sets[a] & other) >= percent * len(sets[a] | other):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_groups(docs, size, percent).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_linked_sets_may_differ_much_in_size(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(n))) for i, n in enumerate((14, 20))]  # 12 and 18 word triples
    found = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 60)
    assert {r.component_id for r in found.collect()} == {0}


def test_one_row_of_each_group_keeps_its_columns(docs):
    kept = jaccard.first_of_each_group(docs.union(docs.limit(6)))
    assert kept.columns == docs.columns
    assert len({r.doc_id for r in kept.collect()}) == kept.count() == len(ODD) - 4


def test_texts_without_an_id_of_their_own_stay(spark):
    # Made-up rows: two unlike texts share an id, and others have none.
    rows = [(1, "a b c d e f"), (1, "g h i j k l"), (None, "m n o p q r"), (None, "m n o p q r"), (None, "a b c d e f"),
            (None, " \n"), (2, "a b c d e f")]
    kept = jaccard.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[:3], rows[5]], key=str)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, span):
    digits = [int(c) for c in span if c.isascii() and c.isdigit()]
    doubled = [sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in span.split(".")),
            "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_checked_spans_equal_plain_patterns(docs):
    found = {r.doc_id: r for r in pii.pii_digest(docs).collect()}
    for i, text in enumerate(ODD):
        spans = sorted((m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PATTERNS.items())
                       for m in re.finditer(p, text or "") if valid(kind, m[0]))
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans)
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_a_text_with_very_many_numbers(spark):
    # Made-up numbers; only the last of each hundred can be an address.
    text = " ".join("1.2.3.4" if i % 100 == 99 else f"+12 {i}" for i in range(60_000))
    row = pii.pii_digest(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    spans = [s.split(":") for s in row.spans.split(",")]
    assert row.n_ip == 600 and all(text[int(a):int(b)] == "1.2.3.4" for kind, a, b in spans if kind == "ip")


def test_masking_hides_data_and_nothing_else(docs):
    masked = pii.masked(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] is None and texts[5] == LONG and texts[13] == "[CARD], é😀 [PHONE]"


def test_tokens_equal_the_public_tokenizer(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, coded = Tokenizer.from_file(path), bpe.encode(docs, path, lexicon_words=40)
    for row in bpe.decode(coded, path).collect():
        ids = known.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.text == known.decode(ids, skip_special_tokens=False) == (ODD[row.doc_id] or "")


def test_frequent_words_are_counted_in_every_text(spark):
    # Made-up texts with odd spaces; some words occur in very few of them.
    spaces = [" ", "  ", "\n", " \n ", "\t ", "\u3000", "\x1c", " \x1c", "\xa0 "]
    texts = [f"{spaces[i % 9]}of{spaces[i % 7]}of, it's{spaces[i % 8]}{i}{' seldom' if i % 12_000 == 5 else ''}{spaces[i % 5]}" for i in range(30_000)]
    want = Counter(w for t in texts for w in regex.findall(bpe.SPLIT, t))
    assert sum(bpe.count_words(iter(texts)), Counter()) == want and want[" seldom"] == 3
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert bpe.frequent_words(docs, 100_000) == sorted((w for w in want if want[w] > 1), key=lambda w: (-want[w], w.encode()))


def test_short_and_long_words_are_merged_alike():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    for word in ("", "a", " internationalisation", "aaaaaaaaaaaaa", "é😀é", "thethethethe" * 8):
        assert vocabulary.ids(word.encode()) == vocabulary._long_ids(word.encode())


def test_licences(docs):
    found = {r.doc_id: r for r in licences.licence_labels(docs).collect()}
    assert (found[17].n_words, found[17].n_base, found[17].first_word, found[17].last_word) == (9, 2, 0, 4)
    assert found[17].base_labels == "cc-by-nc,mit" and found[18].labels == "gpl-3" and found[18].base_labels == ""
    assert found[0].n_words == 0 and found[0].labels == "" and found[5].score == 0


def test_altered_licence_notices(spark):
    # Made-up texts that quote notices with small changes, and one that only comes close.
    texts = {
        "GNU General Public License as published by the Free Software Foundation, either version 3 of it": "gpl-3",
        "see the GNU General Public License v3": "gpl-3",
        "the GNU Lesser General Public License, version 3": "lgpl",
        "Permission is granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Redistribution or use in source and binary form, with or without changes are permitted": "",
        "x " * 5000 + "Redistribution and use in source or binary forms, with or without any modification, are permitted": "bsd",
        "a GNU General Public License exists": "",
        "GNU General Public License version 2. GNU General Public License version 3": "gpl-2,gpl-3",
        "under the MIT license": "mit",
    }
    rows = [(None if i % 2 else 7, t) for i, t in enumerate(texts)]
    found = licences.licence_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.labels for r in found) == sorted(texts.values())


def test_alignment_equals_a_plain_table():
    import numpy as np
    rng = np.random.default_rng(5)
    for _ in range(50):
        notice, text = rng.integers(0, 4, 6), rng.integers(0, 4, rng.integers(0, 12))
        price = rng.integers(1, 4, 6)
        cost = {(0, j): 0 for j in range(len(text) + 1)}
        for i in range(6):
            for j in range(len(text) + 1):
                ways = [cost[i, j] + price[i]]
                if j:
                    ways += [cost[i + 1, j - 1] + 1, cost[i, j - 1] + price[i] * (notice[i] != text[j - 1])]
                cost[i + 1, j] = min(ways)
        assert licences.changes(notice, price, text)[0] == min(cost[6, j] for j in range(len(text) + 1))


def test_operators_accept_empty_tables(docs, spark):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (jaccard.jaccard_groups(none), pii.pii_digest(none), bpe.encode(none, path), mixing.mixture(none),
                   licences.licence_labels(none), quality.quality_scores(none, labels), toxicity.toxicity_scores(none, labels)):
        assert result.count() == 0
    assert {r.quality_score for r in quality.quality_scores(docs, labels).collect()} == {0.0, 0.5}


def test_directions_come_from_all_texts(spark):
    import numpy as np
    import pyarrow as pa
    # Made-up texts of three subjects, the last of which is rare.
    texts = ["river boat"] * 6000 + ["piano song"] * 2000 + ["quark lepton"] * 2
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    counts, _ = latent.term_counts(pa.array(texts))
    whole, found = latent.fit(counts), latent.fit_corpus(docs)
    assert np.allclose(found.weight, whole.weight)
    assert np.allclose(np.abs((found.basis[:, :3] * whole.basis[:, :3]).sum(0)), 1, atol=1e-3)


@pytest.mark.parametrize("here", [0, 1000])
def test_raking_meets_all_marginals(spark, here):
    import numpy as np
    cells = np.arange(1.0, 25).reshape(2, 3, 4)
    aims = {"source": [1, 1], "lang": [3, 2, 1], "topic": [1, 2, 3, 4]}
    table = spark.createDataFrame([(*map(str, at), int(n)) for at, n in np.ndenumerate(cells)],
                                  "source string, lang string, topic string, n long")
    wanted = {d: spark.createDataFrame([(str(i), float(x)) for i, x in enumerate(aim)], f"{d} string, aim double")
              for d, aim in aims.items()}
    fitted = np.zeros(cells.shape)
    for r in mixing.rake(table, wanted, here).collect():
        fitted[int(r.source), int(r.lang), int(r.topic)] = r.fitted
    for axis, aim in enumerate(aims.values()):
        sums = fitted.sum(tuple(i for i in range(3) if i != axis))
        assert np.allclose(sums / sums.sum(), np.array(aim) / sum(aim))


def test_every_source_keeps_its_own_target(spark):
    rows = [(i, f"s{i % 700}", "en", 0, 10) for i in range(1400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic int, n_tokens long")
    targets = {f"s{i}": 1.0 + i % 3 for i in range(700)}
    weight = {r.source: r.weight for r in mixing.mixing_weights(docs, {"source": targets}).collect()}
    mean = sum(targets.values()) / 700
    assert all(weight[s] == pytest.approx(share / mean) for s, share in targets.items())


def test_mixture_keeps_columns_and_follows_targets(spark):
    rows = [(i, f"text number {i}", "big" if i % 10 else "small", "en", "mine") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    kept = mixing.sampled(docs, {"source": {"big": 0.5, "small": 0.5}})
    assert kept.columns == docs.columns
    count = {r.source: r["count"] for r in kept.groupBy("source").count().collect()}
    assert 0.7 < count["big"] / count["small"] < 1.4
    # The small source is repeated, so the sample is as large as the corpus.
    assert 3800 < sum(count.values()) < 4200


def auc(rows):
    good, bad = ([r[0] for r in rows if r[1] == y] for y in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad))


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    for scores, label in ((quality.quality_predictions(docs, labels), "quality"),
                          (toxicity.toxicity_scores(docs, labels), "toxic")):
        rows = scores.filter("held_out").join(labels, "doc_id").select("score", label).collect()
        assert auc(rows) > 0.95


def test_swapped_groups_do_not_change_the_score():
    import numpy as np
    import pyarrow as pa
    # Made-up sentences in which one group is mentioned only in toxic ones.
    texts = ["those women are idiots", "stupid women idiots", "the men walk home", "men read calm books"] * 20
    label = np.array([1.0, 1, 0, 0] * 20)
    slots = lambda ts: (lambda e, s: [s[a:b] for a, b in zip(e, e[1:])])(*toxicity.features(pa.array(ts)))
    swapped = [*enumerate(slots([toxicity.counterfactual(t) for t in texts]))]
    gap = []
    for fairness in (0.0, 20.0):
        weight = toxicity.train(slots(texts), label, swapped, fairness)
        women, men = (weight[s].sum() for s in slots(["women", "men"]))
        gap.append(women - men)
    assert gap[1] < gap[0] / 2
