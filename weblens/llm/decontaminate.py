"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Texts are compared as words: A-Z lower-cased, every other ASCII character that
is neither a digit nor a letter separates words, all characters beyond ASCII
belong to words. Each benchmark item is cut into its windows of ten
consecutive words; an item of fewer words is one window.

The search reads a document from left to right. A shift table over blocks of
two words tells how far the end of the current position can move without
passing the end of any window; only where the shift is zero are the windows
that end in this block compared word by word.

The windows travel to the executors with the search, so their size is bounded:
items are taken in blocks of at most ``block_bytes`` of text, and each block is
one pass over the documents.

Defined results for unusual rows: a null or word-less document has no words
and no hits; a null or word-less item has no window; an item row without id
still marks words, but names no item; repeated rows of either table give
repeated, equal answers and count an item once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.session import ensure_checkpoint_dir
from weblens.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 32 * 1024 * 1024

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8, A-Z lower-cased."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


class _EqualLengthWindows:
    """Shift and suffix tables for windows that all have ``length`` words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set]):
        self.length = length
        self.block = min(2, length)
        self.longest_shift = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set]] = {}
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                key = window[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.longest_shift), length - end)
            self.ending.setdefault(window[-self.block :], {})[window] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """``(start, items)`` of every window found in ``words``."""
        shift, longest, length, block = self.shift, self.longest_shift, self.length, self.block
        end, n = length, len(words)
        while end <= n:
            step = shift.get(tuple(words[end - block : end]), longest)
            if step:
                end += step
                continue
            found = self.ending[tuple(words[end - block : end])].get(tuple(words[end - length : end]))
            if found is not None:
                yield end - length, found
            end += 1


class WindowSearch:
    """Multi-pattern search for the word windows of ``items`` (pairs of id and text)."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window_words: int = WINDOW_WORDS):
        by_length: dict[int, dict[tuple[bytes, ...], set]] = {}
        for item_id, text in items:
            words = split_words(text)
            length = min(window_words, len(words))
            for start in range(len(words) - length + 1 if length else 0):
                owners = by_length.setdefault(length, {}).setdefault(tuple(words[start : start + length]), set())
                if item_id is not None:
                    owners.add(str(item_id))
        self.groups = [_EqualLengthWindows(length, windows) for length, windows in sorted(by_length.items())]

    def search(self, text: str | None) -> tuple[int, list[int], list[str]]:
        """Number of words, positions of the words inside any occurrence, ids of the items that occur."""
        words = split_words(text)
        hit: set[int] = set()
        items: set[str] = set()
        for group in self.groups:
            for start, owners in group.occurrences(words):
                hit.update(range(start, start + group.length))
                items |= owners
        return len(words), sorted(hit), sorted(items)


_FOUND = "n_words bigint, hit array<int>, items array<string>"


def _search_column(search: WindowSearch, text: Column) -> Column:
    @F.pandas_udf(_FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([search.search(t) for t in texts], columns=["n_words", "hit", "items"])

    return found(text)


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``documents`` as a column ``row``, with ``found``: n_words, hit word positions, items that occur.

    ``benchmark`` needs ``item_id`` and ``text``. One block of items costs one
    pass over the text; with several blocks the rows are checkpointed between
    passes, so that no executor holds more than one block.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // block_bytes + 1
    rows = documents.select(F.struct("*").alias("row"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        search = WindowSearch((item_id, text) for item_id, text in part.toLocalIterator())
        found = _search_column(search, F.col("row.text"))
        if block == 0:
            rows = rows.select("row", found.alias("found"))
            continue
        ensure_checkpoint_dir(documents.sparkSession)
        rows = rows.checkpoint().select("row", "found", found.alias("more"))
        rows = rows.select(
            "row",
            F.struct(
                F.col("found.n_words").alias("n_words"),
                F.array_union("found.hit", "more.hit").alias("hit"),
                F.array_union("found.items", "more.items").alias("items"),
            ).alias("found"),
        )
    return rows


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` in which no benchmark window occurs, columns unchanged."""
    return find_benchmark_passages(documents, benchmark).where(F.size("found.hit") == 0).select("row.*")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and a digest of the items found."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "found.n_words",
        F.size("found.hit").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (F.size("found.hit") > 0).alias("contaminated"),
    )
