"""Corpus operators that look at one text at a time, compared with plain versions."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from tokenizers import Tokenizer, models

from ledgerline.llm import benchmark_passages, boosted_trees, curve_packing, greedy_pieces, language_centroids, quality_rules, toxicity_grades

from .conftest import DOCS, prose


def test_piece_counts_match_an_independent_greedy_tokenizer():
    draw = random.Random(1)
    pieces = {" ", *"abc", *("".join(draw.choices("abc", k=draw.randint(2, 5))) for _ in range(60))}
    pieces |= {" " + p for p in list(pieces)[:30] if p != " "}
    automaton = greedy_pieces.LongestMatch(p.encode() for p in pieces)
    plain = Tokenizer(models.WordPiece({p: k for k, p in enumerate(["?", *sorted(pieces)])}, unk_token="?", continuing_subword_prefix=""))
    for _ in range(2000):
        word = " " + "".join(draw.choices("abcd" if draw.random() < 0.1 else "abc", k=draw.randint(1, 15)))
        found = plain.encode(word)
        assert automaton.count(word.encode()) == (-1 if found.tokens == ["?"] else len(found.ids)), word


def test_token_counts_of_odd_rows(odd_docs, odd_rows):
    pieces = greedy_pieces.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = greedy_pieces.token_counts(odd_docs, pieces).collect()
    assert sorted(r.n_words for r in rows) == sorted(len((t or "").split()) for _, t in odd_rows)
    assert all((r.n_tokens == 0) == (r.n_words == 0) and r.n_tokens >= r.n_words for r in rows)
    assert greedy_pieces.token_counts(odd_docs.limit(0), pieces).count() == 0


def counted(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    places: dict[tuple, list[int]] = {}
    for at in range(len(words) - 2):
        places.setdefault(tuple(words[at : at + 3]), []).append(at)
    repeated = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_a_learned_rule(spark, odd_docs, odd_rows):
    plain = quality_rules.Filter(None, 0.0)
    rows = [r.quality for r in quality_rules.with_quality(odd_docs, plain).collect()]
    assert sorted(tuple(r[:5]) for r in rows) == sorted(counted(t or "") for _, t in odd_rows)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) == (not r.kept) for r in rows)
    texts = [prose(80, k) if k % 2 else prose(80, k).upper() + " !!" * 9 for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    labels = spark.createDataFrame([(k, k % 2) for k in range(150)] + [(None, 1), (3, None)], "doc_id long, quality int")
    judged = quality_rules.with_quality(docs, quality_rules.fit(docs, labels)).collect()
    assert all(r.quality.kept == bool(r.doc_id % 2) for r in judged)
    assert quality_rules.fit(docs, labels.limit(0)).trees is None


def test_trees_learn_and_keep_to_their_directions():
    draw = np.random.default_rng(5)
    rows = draw.random((3000, 3))
    labels = (rows[:, 0] + 0.5 * np.sin(9 * rows[:, 1]) + 0.3 * draw.standard_normal(3000) > 0.6).astype(float)
    model = boosted_trees.fit(rows[:2000], labels[:2000], np.array([1, 0, -1]))
    assert ((model.score(rows[2000:]) > 0) == labels[2000:]).mean() > 0.8
    for feature, sign in ((0, 1), (2, -1)):
        moved = np.repeat(draw.random((50, 3)), 40, axis=0)
        moved[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        steps = np.diff(model.score(moved).reshape(50, 40), axis=1)
        assert (sign * steps >= -1e-9).all()


def test_toxicity_on_held_out_texts_and_odd_rows(spark, odd_docs):
    insults = ["zork", "blarg", "grumph"]  # made-up words stand for insults

    def text(k):
        return prose(60, k) + "".join(f" {insults[j % 3]}" for j in range(k % 5 if k % 5 > 1 else 0))

    docs = spark.createDataFrame([(k, text(k)) for k in range(900)], DOCS)
    labels = spark.createDataFrame([(k, int(k % 5 > 1)) for k in range(600)], "doc_id long, toxic int")
    model = toxicity_grades.fit(docs, labels)
    assert (np.diff(model.thresholds) >= 0).all()
    rows = [r for r in toxicity_grades.with_toxicity(docs, model).collect() if r.doc_id >= 600]
    assert np.mean([r.toxicity.toxic == (r.doc_id % 5 > 1) for r in rows]) > 0.97
    means = [np.mean([r.toxicity.severity for r in rows if r.doc_id % 5 == k]) for k in (0, 2, 4)]
    assert means == sorted(means)
    odd = toxicity_grades.with_toxicity(odd_docs, model).collect()
    assert len(odd) == 8 and all(r.toxicity.severity == 0 for r in odd if not (r.text or "").strip())
    assert not any(r.toxicity.toxic for r in toxicity_grades.with_toxicity(docs.limit(5), toxicity_grades.fit(docs, labels.limit(0))).collect())


def test_languages_on_held_out_texts(spark, odd_docs):
    syllables = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["ção", "lha", "nho", "que"]}

    def text(lang, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 3))) for _ in range(30))

    rows = [(k, text(lang, k), lang) for k in range(300) for lang in [list(syllables)[k % 3]]]
    train = spark.createDataFrame([*rows[:200], (900, None, "aa"), (901, "ka to", None)], DOCS + ", lang string")
    model = language_centroids.fit(train)
    assert set(model.languages) == set(syllables)
    test = language_centroids.with_language(spark.createDataFrame(rows[200:], DOCS + ", lang string"), model).collect()
    assert all(r.language.lang == r.lang and 0 <= r.language.score <= 1 for r in test)
    odd = language_centroids.with_language(odd_docs, model).collect()
    assert [r.language.lang == "und" for r in odd] == [not re.search(r"[^\W\d_]", r.text or "") for r in odd]
    assert language_centroids.with_language(odd_docs, language_centroids.fit(train.limit(0))).where("language.lang <> 'und'").isEmpty()


def test_benchmark_passages_match_a_plain_search(spark, odd_docs):
    draw = random.Random(4)
    items = [(k, prose(draw.choice([5, 13, 30]), 50 + k)) for k in range(12)] + [(12, None), (None, prose(20, 99)), (13, " - "), (0, prose(9, 98))]
    texts = []
    for k in range(80):
        _, passage = draw.choice(items)
        words = (passage or "").split()
        cut = words[draw.randint(0, 5) :] if draw.random() < 0.5 else words
        texts.append((k, f"{prose(draw.randint(0, 30), k)} {', '.join(cut).upper()}; {prose(draw.randint(0, 9), k + 500)}"))
    docs, benchmark = spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows: dict[tuple, set] = {}
    for item, text in items:
        found = words(text)
        for at in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[at : at + 13]), set()).add(item)
    for block_bytes in (8_000_000, 600):
        for r in benchmark_passages.with_passages(docs, benchmark, block_bytes=block_bytes).collect():
            found, hit, ids = words(r.text), set(), set()
            for window, of in windows.items():
                for at in range(len(found) - len(window) + 1):
                    if tuple(found[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        ids |= of
            assert (r.found.n_words, r.found.n_hit, r.found["items"]) == (len(found), len(hit), sorted(str(i) for i in ids - {None}))
            assert [w for s in r.found.spans for w in words(r.text[s.start : s.end])] == [found[k] for k in sorted(hit)]
    assert benchmark_passages.with_passages(odd_docs, benchmark).count() == 8
    assert benchmark_passages.with_passages(odd_docs, benchmark.limit(0)).where("found.n_hit > 0").isEmpty()


def test_a_repeated_word_is_looked_up_once():
    class Counted(curve_packing.TokenIds):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as model:
        known = Counted(model.read(), np.dtype("uint16"))
    # Made-up texts with odd white space.
    texts = ["", "  ", "again " * 1000, " Again\tand\x0b\x0cagain,\r\n it's\u00a0\u00e9t\u00e9 "]
    found = [np.frombuffer(ids, known.kind).tolist() for ids in known.of([text.encode() for text in texts])]
    own = Tokenizer.from_file(file)
    assert found == [own.encode(text, add_special_tokens=False).ids for text in texts]
    assert known.lookups < 50
