"""Token counts by greedy longest match, in time linear in the text.

A trie holds the vocabulary. A failure link leads from a node to the node that remains after the
longest pieces at its front are taken off, and the number of pieces taken off is kept beside the
link. A word is then counted in one pass over its bytes, without building its pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import per_text

# Byte-level vocabularies write a word's first piece with the space before it.
WORD_START = b" "


class LongestMatch:
    """Counts the pieces that repeated longest match cuts a word into."""

    def __init__(self, pieces: Iterable[bytes]):
        self.child: dict[int, int] = {}
        self.fail, self.popped = [-1], [0]
        whole = {piece for piece in pieces if piece}
        edges: list[list[tuple[int, int, int]]] = []
        ends = set()
        for piece in whole:
            node = 0
            for depth, byte in enumerate(piece):
                after = self.child.get(node << 8 | byte)
                if after is None:
                    after = self.child[node << 8 | byte] = len(self.fail)
                    self.fail.append(-1)
                    self.popped.append(0)
                    if depth == len(edges):
                        edges.append([])
                    edges[depth].append((node, byte, after))
                node = after
            ends.add(node)
        for level in edges:  # a node's link follows links of shorter strings only
            for node, byte, after in level:
                if after in ends:
                    self.fail[after], self.popped[after] = 0, 1
                    continue
                back, taken = self.fail[node], self.popped[node]
                while back >= 0 and back << 8 | byte not in self.child:
                    taken += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[after], self.popped[after] = self.child[back << 8 | byte], taken

    def count(self, word: bytes) -> int:
        """Number of pieces, or -1 if longest match gets stuck, which makes the word unknown."""
        node = total = 0
        child, fail, popped = self.child, self.fail, self.popped
        for byte in word:
            while (after := child.get(node << 8 | byte)) is None:
                if fail[node] < 0:
                    return -1
                total += popped[node]
                node = fail[node]
            node = after
        while node:
            if fail[node] < 0:
                return -1
            total += popped[node]
            node = fail[node]
        return total


class WordCounts(dict):
    """Pieces per word, remembered for a bounded number of words; an unknown word is one token."""

    LIMIT = 500_000

    def __init__(self, automaton: LongestMatch):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        count = self[word] = abs(self.automaton.count(WORD_START + word))
        return count


def read_ranks(path: str) -> list[bytes]:
    """Pieces of a vocabulary file with one base64-coded piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def token_counts(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text; both are 0 for null or empty text.

    Words are cut at ASCII white space. The automaton's size is that of the vocabulary, so it is
    broadcast. Rows are independent: repeated rows and ids each get their own counts, and other
    columns of ``docs`` are not read.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(LongestMatch(pieces))
    known: list[WordCounts] = []

    @F.arrow_udf("n_words long, n_tokens long")
    def counts(texts: pa.Array) -> pa.Array:
        if not known:
            known.append(WordCounts(automaton.value))
        of, words, tokens = known[0], [], []
        for text in texts:
            parts = (text.as_py() or b"").split()
            if len(of) > of.LIMIT:
                of.clear()
            words.append(len(parts))
            tokens.append(sum(map(of.__getitem__, parts)))
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["n_words", "n_tokens"])

    return docs.select("doc_id", per_text(counts).alias("c")).select("doc_id", "c.*")

