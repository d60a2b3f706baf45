"""MinHash groups, hash tree proofs and whitened embeddings against plain versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import embedding_whitening, manifest_tree, minhash_groups

from .conftest import DOCS, prose


def word_pairs(text: str | None) -> set:
    words = (text or "").lower().split()
    return set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} if words else set()


def plain_groups(texts: dict) -> dict:
    sets = {k: word_pairs(t) for k, t in texts.items()}
    root = {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {k: find(k) for k in texts}


@pytest.mark.parametrize("short", [2, minhash_groups.SHORT])
def test_similar_texts_are_grouped_as_by_comparing_all_pairs(spark, monkeypatch, short):
    """One large group of near copies around the limit, small ones, single texts and very short ones."""
    monkeypatch.setattr(minhash_groups, "SHORT", short)
    monkeypatch.setattr(minhash_groups, "BLOCK", 16)
    draw = random.Random(3)

    def changed(text: str, count: int) -> str:
        words = text.split()
        for at in draw.sample(range(len(words)), count):
            words[at] = f"x{draw.randrange(10**6)}"
        return " ".join(words)

    base = prose(100, 1, 5000)
    texts = [base, *[changed(base, draw.randint(1, 10)) for _ in range(60)]]
    for seed in range(2, 20):
        one = prose(80, seed, 5000)
        texts += [one, changed(one, 2), changed(one, 9)]
    texts += ["one", "ONE", "two", "one two", "", None]
    docs = dict(enumerate(texts))
    found = minhash_groups.groups(spark.createDataFrame(list(docs.items()), DOCS), size=2, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(docs)
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(word_pairs(t)) for k, t in docs.items()}


def test_one_comparison_a_member_connects_a_large_group(spark, monkeypatch):
    """Each further turn of comparing and connecting members takes many small steps."""
    draw, words = random.Random(5), prose(100, 1, 5000).split()
    texts = [" ".join(words)]
    for k in range(60):
        copy = list(words)
        for at in draw.sample(range(len(words)), 3):
            copy[at] = f"x{k}-{at}"
        texts.append(" ".join(copy))
    confirmed, links = minhash_groups._confirmed, []

    class Seen(Exception):
        pass

    def first(*given):
        links.extend(confirmed(*given).collect())
        raise Seen

    monkeypatch.setattr(minhash_groups, "_confirmed", first)
    with pytest.raises(Seen):
        minhash_groups.groups(spark.createDataFrame(list(enumerate(texts)), DOCS), size=2, percent=80)
    group = {links[0].a}
    for _ in links:
        group |= {end for link in links if group & {link.a, link.b} for end in (link.a, link.b)}
    assert len(links) <= len(texts) and len(group) > 0.9 * len(texts)


def test_groups_of_odd_rows(odd_docs, odd_rows):
    rows = minhash_groups.groups(odd_docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in odd_rows)
    assert all(r.component_id == r.doc_id for r in rows)
    assert minhash_groups.groups(odd_docs.limit(0)).count() == 0


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [sha("".join(digests[k : k + 2])) for k in range(0, len(digests), 2)]
    return digests[0]


def test_proofs_lead_to_the_root_and_show_changes(spark):
    """Groups of one leaf, of a power of two, and of more leaves than a band of levels holds; one without a name."""
    sizes = {None: 1, "a": 2, "b": 300, "é": 8}
    rows = [(k * 1000 + n, name, sha(f"{name}{n}"), "x") for k, (name, size) in enumerate(sizes.items()) for n in range(size)]
    random.Random(1).shuffle(rows)
    records = spark.createDataFrame(rows, "id long, part string, leaf string, proof string")
    proofs = manifest_tree.with_proofs(records, "part", "id", "leaf")
    steps = F.col("proof.steps")
    found = proofs.select("part", "proof.subroot", "proof.root", manifest_tree.folded(F.col("leaf"), steps).alias("own"), manifest_tree.folded(F.lit(sha("other")), steps).alias("other")).collect()
    subroots = {name: plain_root([leaf for _, part, leaf, _ in sorted(rows, key=lambda r: r[0]) if part == name]) for name in sizes}
    assert len(found) == len(rows) and {r.part: r.subroot for r in found} == subroots
    root = plain_root(list(subroots.values()))
    assert all(r.root == r.own == root != r.other for r in found)
    assert manifest_tree.with_proofs(records.limit(0), "part", "id", "leaf").count() == 0


def test_record_digest_keeps_values_apart(spark):
    rows = spark.createDataFrame([("é1", "2"), ("é", "12"), (None, "-"), ("-", None)], "a string, b string")
    found = [r[0] for r in rows.select(manifest_tree.record_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [sha(t) for t in ("3:é11:2", "2:é2:12", "-1:-", "1:--")]


def test_whitened_vectors_are_uncorrelated_and_exact(spark):
    """Repeated vectors count once; unusable ones and extra columns don't matter."""
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((200, 5)) @ draw.standard_normal((5, 5))).tolist()
    odd = [None, [None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0]]
    rows = [(k, v, "x") for k, v in enumerate([*vectors, *vectors[:50], *odd])]
    steps = embedding_whitening.in_steps(spark.createDataFrame(rows, "vec_id long, embedding array<double>, white string"))
    model = embedding_whitening.fit(steps, 3)
    x = np.floor(256 * np.array(vectors)).astype(int)
    want = np.cov(x.T, bias=True)
    assert model.n == 200 and model.sums == x.sum(axis=0).tolist() and model.identity_error < 1e-9
    assert np.allclose(want @ model.axes, model.axes * model.variances)
    assert np.allclose(model.explained, np.linalg.eigvalsh(want)[::-1][:3] / np.trace(want))
    found = {r.vec_id: r.white for r in embedding_whitening.with_whitened(steps, model).collect()}
    assert sorted(found) == list(range(250))
    assert np.allclose(np.cov(np.array([found[k].whitened for k in range(200)]).T, bias=True), np.eye(3))
    assert all(int(found[k].deviation) == int(((200 * x[k] - x.sum(axis=0)) ** 2).sum()) for k in range(200))


def test_whitening_without_vectors_or_variance(spark):
    none = embedding_whitening.in_steps(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert embedding_whitening.fit(none) is None and embedding_whitening.with_whitened(none, None).count() == 0
    same = embedding_whitening.in_steps(spark.createDataFrame([(k, [1.0, 2.0]) for k in range(3)], "vec_id long, embedding array<float>"))
    model = embedding_whitening.fit(same)
    assert [r.white.whitened for r in embedding_whitening.with_whitened(same, model).collect()] == [[]] * 3


def test_sums_stay_exact_for_large_entries():
    rows = np.array([[2**38, -(2**38)], [1, 2**38 - 1]])
    squares = embedding_whitening.pair_squares(rows)
    plain = [[int(v) for v in row] for row in rows]
    assert squares.tolist() == [sum(r[0] ** 2 for r in plain), sum((r[0] + r[1]) ** 2 for r in plain), sum(r[1] ** 2 for r in plain)]
