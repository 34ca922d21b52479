"""Vector operators and quote linking against brute force, on small made-up rows."""

import numpy as np
import pytest

from ledgerwatch.llm import neighbours, quotes, search
from ledgerwatch.llm.components import components


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 8))
    near = base[:80] + rng.standard_normal((80, 8)) * 0.05
    rows = [(i, [float(x) for x in v], i % 3 if i < 300 else (i - 300) % 3)
            for i, v in enumerate(np.concatenate([base, near, base[:5]]))]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] + [1.0] * 7, 1), (903, [None] + [1.0] * 7, 1),
           (904, rows[0][1], None), (905, [], 1)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


def test_search_equals_brute_force(embeddings):
    usable = {r.vec_id: np.floor(64 * np.array(r.embedding, float)) for r in embeddings.collect()
              if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)}
    expected = set()
    for q in (i for i in usable if i % 20 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:20]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    vectors = search.whole_vectors(embeddings)
    assert {tuple(r) for r in search.top_products(vectors, vectors.filter("vec_id % 20 = 0")).collect()} == expected


def test_near_copies_equal_brute_force(embeddings):
    rows = [r for r in embeddings.collect() if r.vec_id < 900]
    unit = np.array([r.embedding for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r.label for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    root = neighbours._roots(len(rows), *np.nonzero(linked))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in neighbours.near_copies(embeddings).collect()}
    assert len(found) == len(rows) + 6
    for i in range(len(rows)):
        assert found[i] == (linked[i].sum(), root[i], root[i] == i)
    assert all(found[i] == (0, i, True) for i in range(900, 906))


def test_components_of_a_chain_a_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 150)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_quotes_link_replies_in_order(spark):
    # Made-up mails; 10 and 20 begin with the same words.
    rows = [(10, "Lunch today?"), (11, "> lunch  today?\nYes"), (12, "> > Lunch today?\n> Yes\nFine"), (20, "Lunch today?"),
            (21, "> Lunch today?\nNo"), (30, None), (31, "> never sent\nhello"), (31, "> never sent\nhello"), (None, "x")]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {(r.conversation_id, r.position, r.message_id, r.parent_id, r.text) for r in found} == {
        (10, 1, 10, None, "Lunch today?"), (10, 2, 11, 10, "Yes"), (10, 3, 12, 11, "Fine"),
        (20, 1, 20, None, "Lunch today?"), (20, 2, 21, 20, "No"), (30, 1, 30, None, ""), (31, 1, 31, None, "hello")}


def test_quotes_of_single_lines(spark, monkeypatch):
    # Made-up mails; most begin and end with the same words.
    monkeypatch.setattr(quotes, "SPAN", 2)
    mail = lambda *lines: "\n".join(["Hello,", *lines, "Regards"])
    rows = [(1, mail("The roof leaks.", "", "Who can come?"), None), (2, mail("The door sticks."), None), (3, mail("Who can come?"), None),
            (4, "> The roof leaks.\nSince when?\n> Who can come?\nMe", 1), (5, "> who can come?\nNot me", 3), (6, "> Hello,\nHello", 3),
            (7, "> Hello,\n> The roof fell in.\n> Help\nwhat?", None), (8, "> The door sticks.\n> Regards\nPush", 2),
            (9, "> Me\n> > Who can come?\nThanks", 4), (10, "Hello,\n> Hello,\nagain", 3)]
    found = quotes.conversations(spark.createDataFrame([r[:2] for r in rows], "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {r[0]: r[2] for r in rows}


def test_links_of_a_dense_group_over_several_shards(spark, monkeypatch):
    # Made-up vectors: 500 near copies of one direction, 60 pairs, and others that are alone.
    monkeypatch.setattr(neighbours, "SHARD", 400)
    rng = np.random.default_rng(8)
    group = rng.standard_normal(16) + rng.standard_normal((500, 16)) * 0.12
    pairs = np.repeat(rng.standard_normal((60, 16)), 2, 0) + rng.standard_normal((120, 16)) * 0.05
    vectors = np.concatenate([group, pairs, rng.standard_normal((700, 16))]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    root = neighbours._roots(len(unit), *np.nonzero(linked))
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.near_copies(frame).collect()}
    assert linked.sum(1).max() > 300
    assert found == {i: (linked[i].sum(), root[i]) for i in range(len(unit))}
