"""Corpus operators that compare or move documents, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from ledgerline.llm import curve_packing, repeated_passages, resharding, simhash_groups, web_archive
from ledgerline.llm.tables import scratch_folder, written

from .conftest import DOCS, prose


def components(nodes: list, linked) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for k, a in enumerate(nodes):
        for b in nodes[:k]:
            if linked(a, b):
                root[find(a)] = find(b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("longest", [5, simhash_groups.LONGEST_LIST])
def test_close_fingerprints_connect_like_all_pairs(spark, longest):
    """Some scattered values, small clusters, and one cluster larger than ``longest``."""
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(100)}
    for value in [*list(values)[:40], *[0x123456789ABCDEF0] * 150]:
        values.add(value ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 6))))
    values = sorted(values)
    signed = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    pairs = [tuple(x % (1 << 64) for x in r) for r in simhash_groups.close_pairs(signed, 4, longest).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in pairs)
    links = set(pairs) | {(b, a) for a, b in pairs}
    got, want = (components(values, f) for f in (lambda a, b: (a, b) in links, lambda a, b: (a ^ b).bit_count() <= 4))
    assert {frozenset(v for v in values if got[v] == r) for r in got.values()} == {frozenset(v for v in values if want[v] == r) for r in want.values()}


def test_fingerprints_and_groups_of_odd_rows(odd_docs, odd_rows):
    text = "One two three FOUR five six"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(3)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 3)
    assert int.from_bytes(simhash_groups.fingerprint(text.encode(), 4), "big") == want
    rows = simhash_groups.groups(simhash_groups.fingerprints(odd_docs)).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in odd_rows)
    assert {r.doc_id: r.component_id for r in rows} == {None: None, 1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}
    assert simhash_groups.groups(simhash_groups.fingerprints(odd_docs.limit(0))).count() == 0


def test_one_row_of_each_group_stays_even_if_ids_repeat_or_are_null(spark):
    a, b, c, d = (prose(80, k) for k in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (2, d)]
    docs = written(spark.createDataFrame(rows, DOCS))
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (None, b), (3, c), (2, d)])


def without_repeats(docs: list[tuple], size: int) -> dict:
    first: dict[tuple, tuple] = {}
    for doc_id, text in sorted(docs):
        words = (text or "").split()
        for at in range(len(words) - size + 1):
            first.setdefault(tuple(words[at : at + size]), (doc_id, at))
    result = {}
    for doc_id, text in docs:
        words = (text or "").split()
        gone = {at + k for at in range(len(words) - size + 1) if first[tuple(words[at : at + size])] != (doc_id, at) for k in range(size)}
        result[doc_id] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    return result


@pytest.mark.parametrize("size", [20, 3, 1])
def test_repeated_passages_match_brute_force(spark, size):
    draw = random.Random(3)
    shared = [prose(40, k, 9) for k in range(6)]
    docs = [(300, None), (301, ""), (302, "x " * 90), (303, "x\n" * 50)]
    for k in range(150):
        parts = [draw.choice([prose(draw.randint(0, 30), 1000 * k + j, 9), draw.choice(shared), " ".join(shared[0].split()[draw.randint(0, 15) :])]) for j in range(draw.randint(0, 5))]
        docs.append((k, " ".join(parts)))
    rows = repeated_passages.without_repeats(spark.createDataFrame(docs, DOCS).repartition(5), size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in rows} == without_repeats(docs, size)


def test_repeated_passages_of_odd_rows(odd_docs):
    """A row that repeats its id and text stays as it is; other columns pass through."""
    rows = repeated_passages.without_repeats(odd_docs).collect()
    assert len(rows) == 8 and all(r.n_removed == 0 and r.shard == "x" for r in rows)
    assert repeated_passages.without_repeats(odd_docs.limit(0)).count() == 0


def test_hilbert_keys_visit_each_cell_once_in_steps_of_one():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    keys = curve_packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_rows_close_in_space_stay_close_along_the_curve(spark):
    """Points on a line in random order, far more than an axis has quantiles."""
    line = np.random.default_rng(1).random(4000)
    tokens = spark.createDataFrame([(k, 1, [x] * 3) for k, x in enumerate(line.tolist())], "row long, n long, place array<double>")
    order = [r.row for r in sorted(curve_packing.along_curve(tokens).collect(), key=lambda r: r["at"])]
    assert sorted(order) == list(range(4000))
    assert np.abs(np.diff(line[order])).mean() < 0.002


def test_words_tokenised_apart_give_the_ids_of_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        known = curve_packing.TokenIds(file.read(), np.dtype("u2"))
    texts = ["It's 3.14, (a), rock'n'roll,' »b». U.S.A. \x01 c\x01d. \x01.", "", "é, ≠ x.'s don't! [don't]", "It's a. a b."]
    whole = [known.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "u2").tolist() for ids in known.of([text.encode() for text in texts])] == whole


def test_packed_sequences_hold_every_token_once(spark, odd_docs, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = curve_packing.packed(odd_docs, path, 64).collect()
    documents: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert len(p.ids) == 4 * p.length
        documents.setdefault((p.doc_id, p.doc_tokens), {}).setdefault(p.start, []).append(p.ids)
    for doc_id, text in odd_rows:
        want = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        parts = documents[doc_id, len(want) // 4]
        if doc_id != 4:  # the repeated row is packed twice, perhaps cut at other places
            assert b"".join(parts[start][0] for start in sorted(parts)) == want
    places = [p.sequence_id * 64 + p.offset + k for p in pieces for k in range(p.length)]
    assert sorted(places) == list(range(len(places)))
    assert curve_packing.packed(odd_docs.limit(0), path).count() == 0


def test_cheapest_flow_beats_every_other_plan():
    draw = random.Random(1)

    def best(supply, room, cost):
        if not supply:
            return 0
        if supply[0] == 0:
            return best(supply[1:], room, cost[1:])
        tries = [cost[0][j] + best((supply[0] - 1, *supply[1:]), (*room[:j], room[j] - 1, *room[j + 1 :]), cost) for j in range(len(room)) if room[j]]
        return min(tries, default=10**6)

    for _ in range(60):
        supply, room = tuple(draw.randint(0, 3) for _ in range(2)), tuple(draw.randint(0, 4) for _ in range(3))
        if sum(supply) > sum(room):
            continue
        cost = [[draw.randint(0, 4) for _ in room] for _ in supply]
        flow = resharding.cheapest_flow(list(supply), list(room), np.array(cost))
        assert (flow >= 0).all() and tuple(flow.sum(axis=1)) == supply and (flow.sum(axis=0) <= room).all()
        assert (flow * cost).sum() == best(supply, room, cost)


@pytest.mark.parametrize("files,shards", [(1, 8), (5, 8), (8, 8), (30, 8), (40, 3)])
def test_files_without_a_home_are_solved_as_one(files, shards):
    draw = np.random.default_rng(files)
    sizes = [int(s) for s in draw.integers(1, 1000, files)]
    away = np.arange(files)[:, None] != np.arange(shards)[None, :]
    flow, room = resharding.least_moves(sizes, shards), resharding.even_capacities(sum(sizes), shards)
    assert (flow >= 0).all() and list(flow.sum(axis=1)) == sizes and list(flow.sum(axis=0)) == room
    assert (flow * away).sum() == (resharding.cheapest_flow(sizes, room, away) * away).sum()


def test_resharding_keeps_all_rows_and_evens_sizes(spark, odd_docs, odd_rows):
    folder = scratch_folder(odd_docs)
    docs = spark.createDataFrame([(k, prose(k % 50, k)) for k in range(600)], DOCS)
    docs.repartition(5).write.parquet(folder)
    rows = resharding.reshard(spark.read.parquet(folder), 3, 64).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == sorted((r.doc_id, r.text) for r in docs.collect())
    sizes = [sum(len(r.text) + 1 for r in rows if r.shard == k) for k in range(3)]
    assert max(sizes) - min(sizes) < 300
    odd = scratch_folder(odd_docs)
    odd_docs.write.parquet(odd)
    assert Counter((r.doc_id, r.text) for r in resharding.reshard(spark.read.parquet(odd), 2).collect()) == Counter(odd_rows)
    empty = scratch_folder(odd_docs)
    odd_docs.limit(0).write.parquet(empty)
    assert resharding.reshard(spark.read.parquet(empty), 2).count() == 0


def test_one_large_file_among_many_is_spread_evenly(spark):
    docs = spark.createDataFrame([(k, prose(40, k)) for k in range(2000)], DOCS)
    folder = scratch_folder(docs)
    docs.where("doc_id < 1400").coalesce(1).write.parquet(folder)
    docs.where("doc_id >= 1400").repartition(60).write.mode("append").parquet(folder)
    rows = resharding.reshard(spark.read.parquet(folder), 3, 64).collect()
    assert sorted(r.doc_id for r in rows) == list(range(2000))
    sizes = [sum(len(r.text) + 1 for r in rows if r.shard == k) for k in range(3)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 3


def test_archives_give_back_what_was_written(spark):
    long_page = "<p>é\r\n\r\n" + "x" * 200
    pages = [(1, "http://a.example/ä b", long_page), (2, None, long_page), (3, "http://b.example/\r\nX: y", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long_page), (1, "again", long_page)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = scratch_folder(table)
    index = web_archive.write_archives(table, folder)
    rows = web_archive.read_archives(index, folder).collect()
    got = Counter((r.page_id, r.url, r.html, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows)
    want = Counter()
    for page_id, url, html in pages:
        payload = (html or "").encode()
        revisit = page_id == 2
        want[page_id, url, None if revisit else html or "", "revisit" if revisit else "response", 1 if revisit else None, len(payload), hashlib.sha256(payload).hexdigest()] += 1
    assert got == want
    one = web_archive.read_archives(index.where("page_id = 4"), folder).collect()
    assert [(r.page_id, r.html) for r in one] == [(4, "short")]
    for name in {r.file for r in index.collect()}:
        with open(folder.removeprefix("file:") + "/" + name, "rb") as file:
            assert zlib.decompressobj(31).decompress(file.read()).startswith(b"WARC/1.1\r\n")
    assert web_archive.write_archives(table.limit(0), scratch_folder(table)).count() == 0


def test_texts_with_added_tokens_get_the_tokenizers_own_ids():
    """Added tokens count in their own case only, wherever they stand in a text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        known = curve_packing.TokenIds(file.read(), np.dtype("u2"))
    known.LIMIT = 3  # so that words are taken over from a full table
    texts = ["x <|endoftext|> y", "a<|ENDOFTEXT|>b", "(<|startoftext|>word).", "plain words, and more words.", "words again", "plain words"]
    for text in texts:
        assert np.frombuffer(known.of([text.encode()])[0], "u2").tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids
