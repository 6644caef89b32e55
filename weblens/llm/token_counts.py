"""Token counts that follow edits: only the part of a text that an edit touches is encoded again.

A text is split into pre-tokens, the pieces that byte-pair encoding never joins.
Runs of pre-tokens are the leaves of a segment tree, kept with each document as two
arrays: the characters of each leaf, and the token sums of all nodes, in heap order
(node *i* is the sum of nodes *2i* and *2i+1*, the leaves come last, node 1 is the
whole text).

After an edit, splitting restarts at the leaf that holds the context just before it
and goes on until a pre-token ends where an untouched leaf starts. From there on the
rest of the text splits as before. Only the leaves in between are counted again,
and only the sums above them change.

Null and empty texts have no tokens. Null edits and edits of null texts are
skipped. Positions beyond the end of a text mean its end. Repeated rows get equal
answers.
"""

from __future__ import annotations

import base64
from itertools import accumulate

import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the rank files' vocabularies split a text into pre-tokens, the most frequent kind first.
PATTERN = r""" ?\p{L}+| ?\p{N}+|'(?:[sdmt]|ll|re|ve)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pre-token depends on no more than so many characters after it.
CONTEXT = 4
LEAF_PIECES = 64
#: A leaf that has grown to so many times its size makes the tree be built anew.
MOST_GROWTH = 8
CACHED_PIECES = 500_000

TREE = "leaf_chars array<int>, token_sums array<int>"


class TokenTrees:
    """Builds and edits token trees under one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._prepare()

    def _prepare(self) -> None:
        self.split = regex.compile(self.pattern)
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )
        self.known: dict[str, int] = {}

    def __reduce__(self):
        return TokenTrees, (self.ranks, self.pattern)

    def tokens(self, pieces: list[str]) -> list[int]:
        """Tokens of each pre-token."""
        counts = list(map(self.known.get, pieces))
        if None in counts:
            if len(self.known) >= CACHED_PIECES:
                self.known.clear()
            for i, count in enumerate(counts):
                if count is None:
                    counts[i] = self.known[pieces[i]] = len(self.encoding.encode_ordinary(pieces[i]))
        return counts

    def build(self, text: str | None) -> tuple[list[int], list[int]]:
        """``(leaf_chars, token_sums)`` of a text."""
        pieces = self.split.findall(text or "")
        tokens, chars = self.tokens(pieces), list(map(len, pieces))
        starts = range(0, max(len(pieces), 1), LEAF_PIECES)
        sums = [0] * len(starts) + [sum(tokens[i : i + LEAF_PIECES]) for i in starts]
        for node in range(len(starts) - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return [sum(chars[i : i + LEAF_PIECES]) for i in starts], sums

    def edit(
        self, text: str, leaf_chars: list[int], sums: list[int], start: int, stop: int, insert: str
    ) -> tuple[str, list[int], list[int], int]:
        """The text with ``text[start:stop]`` replaced, its tree, and how many characters were encoded again."""
        start = min(max(start, 0), len(text))
        stop = min(max(stop, start), len(text))
        edited = text[:start] + insert + text[stop:]
        moved = len(edited) - len(text)
        starts = [0, *accumulate(leaf_chars)]
        n = len(leaf_chars)
        first = max((i for i in range(n) if starts[i] <= max(0, start - CONTEXT)), default=0)
        joints = {starts[i] + moved: i for i in range(first + 1, n) if starts[i] >= stop}
        pieces, position, last = [], starts[first], n
        for match in self.split.finditer(edited, position):
            if match.start() in joints and match.start() >= start + len(insert):
                last = joints[match.start()]
                break
            pieces.append(match[0])
            position = match.end()
        width = last - first
        share = -(-len(pieces) // width)
        if share > MOST_GROWTH * LEAF_PIECES:
            return edited, *self.build(edited), len(edited)
        leaf_chars, sums = list(leaf_chars), list(sums)
        for i in range(width):
            leaf = pieces[i * share : (i + 1) * share]
            leaf_chars[first + i] = sum(map(len, leaf))
            sums[n + first + i] = sum(self.tokens(leaf))
        above = {(n + leaf) // 2 for leaf in range(first, last)}
        while above := above - {0}:
            for node in above:
                sums[node] = sums[2 * node] + sums[2 * node + 1]
            above = {node // 2 for node in above}
        return edited, leaf_chars, sums, position - starts[first]


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary in a rank file: a token in base64 and its rank on each line."""
    lines = (row[0].split() for row in spark.read.text(path).collect() if row[0])
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def token_tree(text: Column, trees: TokenTrees) -> Column:
    """The token tree of a text column, as a struct of ``leaf_chars`` and ``token_sums``."""

    def built(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trees.build(t) for t in texts], columns=["leaf_chars", "token_sums"])

    return F.pandas_udf(built, TREE)(text)


def n_tokens(tree: Column) -> Column:
    """Tokens of the whole text of a tree."""
    return F.get(tree["token_sums"], F.lit(1)).cast("long")


def edited_text(text: Column, tree: Column, edits: Column, trees: TokenTrees) -> Column:
    """Text and tree after ``edits``, an array of (start, stop, insert), each on the result of the one before.

    A struct of ``text``, ``leaf_chars``, ``token_sums`` and ``n_encoded``, the
    characters that were encoded again.
    """

    def apply(texts: pd.Series, old: pd.DataFrame, changes: pd.Series) -> pd.DataFrame:
        rows = []
        for now, leaf_chars, sums, todo in zip(texts, old["leaf_chars"], old["token_sums"], changes, strict=True):
            encoded = 0
            for change in todo if now is not None and todo is not None else ():
                if change is None or None in change.values():
                    continue
                now, leaf_chars, sums, again = trees.edit(
                    now, leaf_chars, sums, change["start"], change["stop"], change["insert"]
                )
                encoded += again
            rows.append((now, leaf_chars, sums, encoded))
        return pd.DataFrame(rows, columns=["text", "leaf_chars", "token_sums", "n_encoded"])

    return F.pandas_udf(apply, f"text string, {TREE}, n_encoded bigint")(text, tree, edits)
