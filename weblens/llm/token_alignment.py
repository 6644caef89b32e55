"""Which tokens of two tokenizers stand for the same text, and how often they do so in a corpus.

Both tokenizers cut a text into byte ranges. Where a token of each ends at the same
byte, a group ends: the tokens of a group cover the same bytes in both, and each of
its tokens of one side is linked with each of the other. The ends of many texts in a
row are two ascending lists, whose merge is cut into pieces of equal work: a binary
search along a diagonal of the merge finds how many ends of each list come before it,
so no piece waits for another. A piece numbers the groups that end in it; adding up the
pieces before it joins groups that reach over its borders.

How many documents link a pair of ids tells which translation of a token is usual.
These counts are bounded by the two vocabularies, not by the corpus. They are used in
blocks of first ids, so that no task holds more than ``BLOCK_PAIRS`` and the pairs of
one id.

Defined results for unusual rows: null and empty texts, and texts that the second
tokenizer changes, have no tokens, no links and an empty digest. Rows without id and
repeated rows are answered like all others, each counting as a document. An empty table
gives an empty result. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.token_counts import PATTERN, read_ranks
from weblens.session import fresh_folder
from weblens.sources.tables import read_table

#: Ends that one piece of the merge covers.
PIECE_ENDS = 1 << 16
#: Characters that are aligned together, and links that are spelled out together.
CHUNK_CHARS = 1 << 20
LINK_BLOCK = 1 << 21
#: Id pairs whose counts a task looks up at a time.
BLOCK_PAIRS = 1 << 22

ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "pairs binary, times binary"
)


def diagonal_cuts(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut ascending ``a`` and ``b`` so that each part of their merge has ``piece`` values.

    Equal values of both lists stay in one part, which may so get one more.
    """
    diagonal = np.arange(piece, len(a) + len(b), piece)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(diagonal), bool)
        first[searching] = a[middle[searching]] <= b[(diagonal - 1 - middle)[searching]]
        low, high = np.where(searching & first, middle + 1, low), np.where(searching & ~first, middle, high)
    from_b = diagonal - low
    inside = (low > 0) & (from_b < len(b))
    from_b[inside] += a[low[inside] - 1] == b[from_b[inside]]
    return np.concatenate([[0], low, [len(a)]]), np.concatenate([[0], from_b, [len(b)]])


def group_numbers(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from the ends of the tokens of both sides."""
    of_a, of_b, before = np.empty(len(a), np.int64), np.empty(len(b), np.int64), 0
    cut_a, cut_b = diagonal_cuts(a, b, piece)
    for i, i_end, j, j_end in zip(cut_a, cut_a[1:], cut_b, cut_b[1:], strict=False):
        part_a, part_b = a[i:i_end], b[j:j_end]
        place = np.searchsorted(part_b, part_a)
        shared = part_a[place < len(part_b)]
        shared = shared[part_b[place[: len(shared)]] == shared]
        # What follows the last shared end belongs to the group that the next piece ends.
        of_a[i:i_end] = np.searchsorted(shared, part_a) + before
        of_b[j:j_end] = np.searchsorted(shared, part_b) + before
        before += len(shared)
    return of_a, of_b


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


class TokenizerPair:
    """A byte-level vocabulary, given as ranks, and a piece model that puts a space before each text."""

    def __init__(self, ranks: dict[bytes, int], model: bytes, pattern: str = PATTERN):
        self.given = ranks, model, pattern
        self.a = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        one_byte = re.compile(r"<0x([0-9A-F]{2})>")
        self.b_bytes = [
            bytes.fromhex(code[1]) if (code := one_byte.fullmatch(p)) else p.replace("▁", " ").encode()
            for p in pieces
        ]
        self.size_a, self.size_b = max(ranks.values()) + 1, len(pieces)
        self.a_lengths = np.zeros(self.size_a, np.int64)
        self.a_lengths[list(ranks.values())] = list(map(len, ranks))
        self.b_lengths = np.fromiter(map(len, self.b_bytes), np.int64)
        self.pair_type = np.uint32 if self.size_a * self.size_b <= 1 << 32 else np.uint64
        # Each id as it is written before a comma, a bar, a semicolon and at the end of a text.
        most = max(self.size_a, self.size_b)
        self.written = np.array([b"%d%s" % (i, mark) for mark in (b",", b"|", b";", b"") for i in range(most)], object)
        self.most = most

    def __reduce__(self):
        return TokenizerPair, self.given

    def aligned(self, texts: list[str | None]) -> pd.DataFrame:
        """The columns of ``ALIGNED`` but the id, one row a text."""
        rows = [(0, 0, 0, 0, "", b"", b"")] * len(texts)
        full = [i for i, text in enumerate(texts) if text]
        ids_b = self.b.encode([texts[i] for i in full], num_threads=1) if full else []
        spaced = [" " + texts[i] for i in full]
        same = [b"".join(map(self.b_bytes.__getitem__, ids)) == s.encode() for ids, s in zip(ids_b, spaced, strict=True)]
        full, spaced, ids_b = ([x for x, ok in zip(xs, same, strict=True) if ok] for xs in (full, spaced, ids_b))
        if full:
            for i, row in zip(full, self._rows([self.a.encode_to_numpy(s) for s in spaced], ids_b), strict=True):
                rows[i] = row
        return pd.DataFrame(rows, columns=[c.split()[0] for c in ALIGNED.split(", ")[1:]])

    def _rows(self, of_a: list[np.ndarray], of_b: list[list[int]]) -> Iterator[tuple]:
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (of_a, of_b))
        a = np.concatenate(of_a).astype(np.int64)
        b = np.fromiter(chain.from_iterable(of_b), np.int64, n_b.sum())
        group_a, group_b = group_numbers(self.a_lengths[a].cumsum(), self.b_lengths[b].cumsum())
        groups = group_a[-1] + 1
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        last_group = group_a[n_a.cumsum() - 1]
        n_groups = np.diff(last_group, prepend=-1)
        digests = self._digests(a, b, group_a, group_b, in_a, in_b, last_group, n_a + n_b)
        text_of_group = np.repeat(np.arange(len(n_a)), n_groups)
        links = in_a * in_b
        n_links = np.add.reduceat(links, _starts(n_groups))
        codes, times = self._pairs(a, b, in_a, in_b, text_of_group)
        cuts = np.searchsorted(codes, np.arange(len(n_a) + 1) * (self.size_a * self.size_b))
        codes, times = (codes % (self.size_a * self.size_b)).astype(self.pair_type), times.astype(np.uint32)
        for k, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
            packed = codes[start:stop].tobytes(), times[start:stop].tobytes()
            yield (n_a[k], n_b[k], n_groups[k], n_links[k], digests[k], *packed)

    def _pairs(self, a, b, in_a, in_b, text_of_group) -> tuple[np.ndarray, np.ndarray]:
        """Every linked pair of ids of each text, as one number each, in order, and its links."""
        start_a, start_b, ends = _starts(in_a), _starts(in_b), np.cumsum(in_a * in_b)
        found = []
        for first in range(0, ends[-1], LINK_BLOCK):
            link = np.arange(first, min(first + LINK_BLOCK, ends[-1]))
            group = np.searchsorted(ends, link, "right")
            place = link - (ends - in_a * in_b)[group]
            token_a = a[start_a[group] + place // in_b[group]]
            token_b = b[start_b[group] + place % in_b[group]]
            code = (text_of_group[group] * self.size_a + token_a) * self.size_b + token_b
            found.append(np.unique(code, return_counts=True))
        codes, times = map(np.concatenate, zip(*found, strict=True))
        if len(found) == 1:
            return codes, times
        codes, place = np.unique(codes, return_inverse=True)
        return codes, np.bincount(place, times).astype(np.int64)

    def _digests(self, a, b, group_a, group_b, in_a, in_b, last_group, n_tokens) -> list[str]:
        """SHA-256 of the groups of each text, written as ``a1,a2|b1;a3|b2,b3``."""
        place_a = np.arange(len(a)) + _starts(in_b)[group_a]
        place_b = np.arange(len(b)) + np.cumsum(in_a)[group_b]
        written = np.zeros(len(a) + len(b), np.int64)
        written[place_a], written[place_b] = a, b
        group_ends = np.cumsum(in_a + in_b) - 1
        written[np.cumsum(in_a) + _starts(in_b) - 1] += self.most
        written[group_ends] += 2 * self.most
        written[group_ends[last_group]] += self.most
        words = self.written[written].tolist()
        ends = n_tokens.cumsum()
        return [hashlib.sha256(b"".join(words[e - n : e])).hexdigest() for e, n in zip(ends, n_tokens, strict=True)]


def read_tokenizers(spark: SparkSession, ranks_path: str, model_path: str) -> TokenizerPair:
    """The vocabulary of a rank file and a piece model, read through Spark."""
    model = spark.read.format("binaryFile").load(model_path).select("content").first()
    return TokenizerPair(read_ranks(spark, ranks_path), bytes(model["content"]))


def _align(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chars = batch["text"].str.len().fillna(0).to_numpy().cumsum()
            for _, rows in batch.groupby(chars // CHUNK_CHARS, sort=False):
                found = tokenizers.aligned(rows["text"].where(rows["text"].notna(), None).tolist())
                yield found.assign(doc_id=rows["doc_id"].to_numpy())

    return documents.select("doc_id", "text").mapInPandas(aligned, ALIGNED)


def _pair_counts(aligned: DataFrame, pair_type: type) -> DataFrame:
    """How many texts link each ``pair`` of ids."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, texts = np.unique(np.frombuffer(b"".join(batch["pairs"]), pair_type), return_counts=True)
            yield pd.DataFrame({"pair": pairs.astype(np.int64), "texts": texts})

    counted = aligned.select("pairs").mapInPandas(count, "pair bigint, texts bigint")
    return counted.groupBy("pair").agg(F.sum("texts").alias("texts"))


def _id_blocks(pairs_of_id: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
    """Ranges (first, last) of first ids that have about ``most`` pairs together."""
    blocks, held = [], most
    for token, pairs in sorted(pairs_of_id):
        if held >= most:
            blocks.append((token, token))
            held = 0
        blocks[-1], held = (blocks[-1][0], token), held + pairs
    return blocks


def _looked_up(aligned: DataFrame, counts: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Sums over the links of each row whose pairs are in ``counts``, which has all pairs of its first ids."""
    pair_type, size_b = tokenizers.pair_type, tokenizers.size_b
    table = counts.toPandas().sort_values("pair")
    pairs, texts = table["pair"].to_numpy(), table["texts"].to_numpy()
    first_id = pairs // size_b
    starts = np.flatnonzero(np.diff(first_id, prepend=-1))
    usual = texts == np.repeat(np.maximum.reduceat(texts, starts), np.diff(starts, append=len(pairs)))
    shared = aligned.sparkSession.sparkContext.broadcast((pairs.astype(pair_type), texts, usual))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, texts, usual = shared.value
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), batch["pairs"].str.len() // np.dtype(pair_type).itemsize)
            wanted = np.frombuffer(b"".join(batch["pairs"]), pair_type)
            times = np.frombuffer(b"".join(batch["times"]), np.uint32).astype(np.int64)
            place = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            times = np.where(pairs[place] == wanted, times, 0)
            sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
            np.add.at(sums[0], rows, times * usual[place])
            np.add.at(sums[1], rows, times * texts[place])
            yield pd.DataFrame({"row": batch["row"], "n_best": sums[0], "count_sum": sums[1]})

    return aligned.select("row", "pairs", "times").mapInPandas(look_up, "row bigint, n_best bigint, count_sum bigint")


def align_tokens(documents: DataFrame, tokenizers: TokenizerPair, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Groups and links of the tokens of each row of ``documents`` (doc_id, text).

    ``n_best`` counts the links whose pair more documents have than any other pair of
    the same first id, ``count_sum`` adds up over the links how many documents have
    their pair. ``pairs`` and ``times`` hold the linked pairs, first id times the size
    of the second vocabulary plus second id, and their links.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "token-alignment")
    rows = _align(documents, tokenizers).withColumn("row", F.monotonically_increasing_id())
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    _pair_counts(rows, tokenizers.pair_type).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    first_id = F.floor(F.col("pair") / tokenizers.size_b)
    of_id = counts.groupBy(first_id.alias("id")).count().collect()
    sums = [
        _looked_up(rows, counts.where(first_id.between(*block)), tokenizers)
        for block in _id_blocks([tuple(r) for r in of_id], block_pairs)
    ]
    if not sums:
        return rows.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    total = reduce(DataFrame.union, sums).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return rows.join(total, "row")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer over every document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``; by
    default the environment variable ``TOKENIZER_DIR`` names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = read_tokenizers(spark, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    return align_tokens(read_table(spark, tables_dir, "documents"), tokenizers).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
