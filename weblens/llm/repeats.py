"""Remove byte strings that an earlier document already has, found with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document
with a smaller id. Texts are UTF-8 bytes, and all strings are judged on the input.

No suffix array can hold a whole corpus, so strings that could be equal are brought
together first. A string is assigned to an *anchor*, the smallest hash among its
substrings of ``ANCHOR_BYTES`` bytes. Equal strings have equal anchors. Neighbouring
strings mostly share theirs, and form one *piece* of the text.

1. Anchors are counted over all documents. Only pieces whose anchor occurs in
   several documents go on, which leaves out most of the text.
2. These pieces are gathered by anchor. Equal pieces are kept once, with their
   smallest document. Strings whose hash is alone there are left out; the suffix array
   of the different rest brings equal strings of ``length`` bytes next to each other,
   and so gives the smallest document of each.
3. The strings found go back to their documents, which are cut.

A passage in very many documents does not fill a task: in both steps, a task sends on
one occurrence of what it has met before, and settles the others itself.

Defined results for unusual rows: null and empty texts have no bytes; a document
without id counts as later than all others; documents with equal ids do not cut each
other; repeated rows get equal answers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.suffix_array import sorted_suffixes
from weblens.session import ensure_checkpoint_dir
from weblens.sources.tables import read_table

LENGTH = 50
ANCHOR_BYTES = 20
#: Groups in which anchors and pieces meet.
BUCKETS = 4096
#: Pieces that a task holds before it sends them on.
BLOCK_PIECES = 2_000_000
#: Bytes of different pieces in one suffix array, unless one anchor has more.
ARRAY_BYTES = 50_000
NO_ID = np.iinfo(np.int64).max

_BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash of each substring of ``length`` bytes, from those of substrings whose lengths are powers of two."""
    part, size = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1
    whole, done = None, 0
    while True:
        shift = np.uint64(pow(_BASE, size, 2**64))
        if length & size:
            if whole is None:
                whole = part
            else:
                count = len(data) - done - size + 1
                whole = whole[:count] * shift + part[done : done + count]
            done += size
        if done == length:
            return _mixed(whole)
        part = part[:-size] * shift + part[size:]
        size *= 2


def anchored_pieces(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first string and number of strings of each piece of ``data``."""
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32)
    lowest, size, width = _substring_hashes(data, ANCHOR_BYTES), 1, length - ANCHOR_BYTES + 1
    while 2 * size <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < width:
        lowest = np.minimum(lowest[: size - width], lowest[width - size :])
    starts = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
    return lowest[starts], starts.astype(np.int32), np.diff(starts, append=len(lowest)).astype(np.int32)


#: Facts of a piece that travel without its bytes. Anchors within a bucket are told apart by 32 bits.
_FACTS = {"anchor": np.uint32, "row_key": np.int64, "start": np.int32}
#: Facts of a piece that travels with its bytes, or of a run of strings that are settled.
_PIECE_FACTS = {"anchor": np.uint32, "doc": np.int64, "text_key": np.int64, "start": np.int32, "strings": np.int32}


def _packed(facts: dict[str, np.ndarray], rows: np.ndarray, kinds: dict[str, type] = _FACTS) -> bytes:
    """Columns one after the other, by place of the byte, as the high bytes of most columns are all equal."""
    return b"".join(
        np.ascontiguousarray(facts[name][rows].astype(kind)).view(np.uint8).reshape(len(rows), -1).T.tobytes()
        for name, kind in kinds.items()
    )


def _width(kinds: dict[str, type]) -> int:
    return sum(np.dtype(kind).itemsize for kind in kinds.values())


def _unpacked(blocks: list[bytes], kinds: dict[str, type] = _FACTS) -> dict[str, np.ndarray]:
    columns: dict[str, list] = {name: [] for name in kinds}
    for block in blocks:
        rows, at = len(block) // _width(kinds), 0
        for name, kind in kinds.items():
            size = np.dtype(kind).itemsize
            planes = np.frombuffer(block, np.uint8, rows * size, at).reshape(size, rows)
            columns[name].append(np.ascontiguousarray(planes.T).view(kind).reshape(-1))
            at += rows * size
    return {name: np.concatenate(parts) for name, parts in columns.items()}


def _in_several_documents(anchor: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether several documents have its anchor, and whether it is of the smallest or largest of them."""
    order = np.lexsort((doc, anchor))
    begins = np.flatnonzero(np.concatenate([[True], anchor[order][1:] != anchor[order][:-1]]))
    ends = np.append(begins[1:], len(order)) - 1
    shared, outer = np.empty(len(order), bool), np.zeros(len(order), bool)
    shared[order] = np.repeat(doc[order[begins]] < doc[order[ends]], ends - begins + 1)
    outer[order[begins]] = outer[order[ends]] = True
    return shared, outer


def _send_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of pieces by bucket; ``shared`` ones are known to have anchors that occur in several documents."""

    def blocks(parts: list[tuple]) -> pd.DataFrame:
        anchor, row_key, start = (np.concatenate(column) for column in zip(*parts, strict=True))
        bucket = (anchor >> np.uint64(32)) % np.uint64(BUCKETS)
        facts = {"anchor": anchor, "row_key": row_key, "start": start}
        shared, outer = _in_several_documents(anchor, row_key)
        rows = []
        # Two pieces of each shared anchor also go on to tell the other tasks.
        for known, chosen in ((True, shared), (False, outer | ~shared)):
            chosen = np.flatnonzero(chosen)
            chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
            for part in np.split(chosen, np.flatnonzero(np.diff(bucket[chosen])) + 1) if len(chosen) else ():
                rows.append((int(bucket[part[0]]), known, _packed(facts, part)))
        return pd.DataFrame(rows, columns=["bucket", "shared", "block"])

    parts, held = [], 0
    for batch in batches:
        for row_key, text in zip(batch["row_key"], batch["text"], strict=True):
            anchor, start, _ = anchored_pieces(text.encode())
            if len(anchor):
                parts.append((anchor, np.full(len(anchor), row_key, np.int64), start))
                held += len(anchor)
            if held >= BLOCK_PIECES:
                yield blocks(parts)
                parts, held = [], 0
    if parts:
        yield blocks(parts)


def _in_whole_buckets(
    work: Callable[[pd.DataFrame], pd.DataFrame], least_rows: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Let ``work`` see rows that are sorted by ``bucket`` in parts that hold whole buckets."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            last = batch["bucket"].iloc[-1] if len(batch) else None
            if sum(map(len, held)) >= least_rows and len(batch) and held[-1]["bucket"].iloc[-1] != last:
                open_bucket = batch["bucket"] == held[-1]["bucket"].iloc[-1]
                yield work(pd.concat([*held, batch[open_bucket]], ignore_index=True))
                held, batch = [], batch[~open_bucket]
            if len(batch):
                held.append(batch)
        if held:
            yield work(pd.concat(held, ignore_index=True))

    return run


def _shared_anchors(group: pd.DataFrame) -> pd.DataFrame:
    """The pieces of some buckets whose anchors occur in several documents."""
    found = []
    for known, blocks in group.groupby("shared"):
        facts = _unpacked(list(blocks["block"]))
        if not known:
            bucket = np.repeat(blocks["bucket"].to_numpy(np.uint64), blocks["block"].map(len) // _width(_FACTS))
            shared, _ = _in_several_documents(bucket << np.uint64(32) | facts["anchor"], facts["row_key"])
            facts = {name: values[shared] for name, values in facts.items()}
        found.append(facts)
    return pd.DataFrame({name: np.concatenate([f[name] for f in found]) for name in ("row_key", "start")})


_STRINGS = "doc bigint, text_key bigint, start int, strings int"
_STRING_COLUMNS = ["doc", "text_key", "start", "strings"]
_BLOCK_COLUMNS = ["bucket", "facts", "pieces"]


def _piece_blocks(rows: list[tuple], pieces: list[bytes] | None) -> pd.DataFrame:
    """``rows`` of (doc, text_key, start, strings, anchor) in one block a bucket, with their compressed bytes.

    Settled strings have no ``pieces`` and need not meet, so they stay in one block.
    """
    if not rows:
        return pd.DataFrame(columns=_BLOCK_COLUMNS)
    *columns, anchor = zip(*rows, strict=True)
    doc, text_key, start, strings = map(np.array, columns)
    anchor = np.array(anchor, np.uint64)
    facts = {"anchor": anchor, "doc": doc, "text_key": text_key, "start": start, "strings": strings}
    if pieces is None:
        bucket = int(doc[0] + start[0]) % BUCKETS
        return pd.DataFrame([(bucket, _packed(facts, np.arange(len(rows)), _PIECE_FACTS), None)], columns=_BLOCK_COLUMNS)
    bucket = (anchor >> np.uint64(32)) % np.uint64(BUCKETS)
    # Pieces of one anchor are mostly alike, so they compress well side by side.
    order = np.lexsort((anchor, bucket))
    compressor = zstandard.ZstdCompressor()
    blocks = [
        (int(bucket[part[0]]), _packed(facts, part, _PIECE_FACTS), compressor.compress(b"".join(pieces[i] for i in part)))
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
    ]
    return pd.DataFrame(blocks, columns=_BLOCK_COLUMNS)


def _send_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of each piece whose start is in ``pieces``; without bytes, if a smaller document of this task has the same piece."""
    smallest: dict[bytes, list[tuple]] = {}  # where the smallest document so far has each piece
    for batch in batches:
        settled: list[tuple] = []
        for doc, text_key, text, pieces in zip(
            batch["doc"], batch["text_key"], batch["text"], batch["pieces"], strict=True
        ):
            data = text.encode()
            anchors, starts, lengths = anchored_pieces(data)
            # Rows with equal ids get each other's pieces too.
            own = np.flatnonzero(np.isin(starts, pieces))
            for anchor, start, strings in zip(
                anchors[own].tolist(), starts[own].tolist(), lengths[own].tolist(), strict=True
            ):
                piece, row = data[start : start + strings + LENGTH - 1], (doc, text_key, start, strings, anchor)
                rows = smallest.setdefault(piece, [])
                if rows and doc > rows[0][0]:
                    before = settled[-1] if settled else None
                    if before and before[:2] == row[:2] and before[2] + before[3] == start:
                        settled[-1] = (*before[:3], before[3] + strings, before[4])
                    else:
                        settled.append(row)
                    continue
                if rows and doc < rows[0][0]:
                    settled += rows
                    rows.clear()
                rows.append(row)
        yield _piece_blocks(settled, None)
    sent = [(row, piece) for piece, rows in smallest.items() for row in rows]
    yield _piece_blocks([row for row, _ in sent], [piece for _, piece in sent])


def first_documents(pieces: dict[bytes, int], length: int = LENGTH) -> dict[bytes, np.ndarray]:
    """For each string of ``length`` bytes in each piece, the smallest document among all pieces that contain it.

    ``pieces`` gives the smallest document of each piece. Only runs of strings whose
    hashes occur twice go into the suffix array.
    """
    joined = b"".join(pieces)
    hashes = _substring_hashes(joined, length)
    begins = np.cumsum([0, *map(len, pieces)])
    inside = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(begins, begins[1:], strict=False)])
    order = np.argsort(hashes[inside])
    equal = np.diff(hashes[inside][order]) == 0
    twice = np.zeros(len(joined) + 1, bool)
    twice[inside[order]] = np.concatenate([[False], equal]) | np.concatenate([equal, [False]])
    found = {piece: np.full(len(piece) - length + 1, doc) for piece, doc in pieces.items()}
    places, runs = [], {}
    # No string starts in the last bytes of a piece, so no run reaches into the next one.
    edges = np.flatnonzero(twice[1:] != twice[:-1]) + 1
    if twice[0]:
        edges = np.concatenate([[0], edges])
    edges = edges.reshape(-1, 2)
    own, of_piece = list(pieces), np.searchsorted(begins, edges[:, 0], side="right") - 1
    for i, start, end in zip(of_piece.tolist(), *(edges - begins[of_piece, None]).T.tolist(), strict=True):
        piece, doc = own[i], pieces[own[i]]
        run = piece[start : end + length - 1]
        runs[run] = min(doc, runs.get(run, doc))
        places.append((piece, start, end, run))
    if runs:
        first = _first_in_array(runs, length)
        for piece, start, end, run in places:
            found[piece][start:end] = first[run]
    return found


def _first_in_array(pieces: dict[bytes, int], length: int) -> dict[bytes, np.ndarray]:
    """What ``first_documents`` returns, from the suffix array of all ``pieces``."""
    joined = b"\0".join(pieces)
    lengths = np.array([len(piece) + 1 for piece in pieces])
    ends = np.cumsum(lengths)
    symbols = np.empty(len(joined) + 1, np.int16)
    symbols[:-1] = np.frombuffer(joined, np.uint8)
    symbols += 2
    symbols[ends - 1] = 1
    symbols[-1] = 0
    owner = np.repeat(np.fromiter(pieces.values(), np.int64, len(pieces)), lengths)
    valid = np.arange(len(symbols)) + length < np.repeat(ends, lengths)
    order = sorted_suffixes(symbols)
    order = order[valid[order]]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), length)[order]
    begins = np.flatnonzero(np.concatenate([[True], (strings[1:] != strings[:-1]).any(axis=1)]))
    smallest = np.minimum.reduceat(owner[order], begins)
    owner[order] = np.repeat(smallest, np.diff(begins, append=len(order)))
    found, at = {}, 0
    for piece in pieces:
        found[piece] = owner[at : at + len(piece) - length + 1].copy()
        at += len(piece) + 1
    return found


def _repeated_strings(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of strings of some buckets that a smaller document has."""
    settled = group["pieces"].isna()
    known = _unpacked(list(group.loc[settled, "facts"]), _PIECE_FACTS) if settled.any() else {}
    known = pd.DataFrame(known, columns=_STRING_COLUMNS)
    group = group[~settled]
    if group.empty:
        return known
    facts = _unpacked(list(group["facts"]), _PIECE_FACTS)
    joined = b"".join(map(zstandard.ZstdDecompressor().decompress, group["pieces"]))
    ends = np.cumsum(facts["strings"].astype(np.int64) + LENGTH - 1).tolist()
    own = [joined[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    by_anchor: dict[int, dict[bytes, int]] = {}
    for anchor, piece, doc in zip(facts["anchor"].tolist(), own, facts["doc"].tolist(), strict=True):
        pieces = by_anchor.setdefault(anchor, {})
        pieces[piece] = min(doc, pieces.get(piece, doc))
    found: dict[bytes, np.ndarray] = {}
    waiting: dict[bytes, int] = {}
    size = 0
    for pieces in by_anchor.values():
        if len(pieces) == 1:
            for piece, doc in pieces.items():
                found[piece] = np.full(len(piece) - LENGTH + 1, doc)
            continue
        waiting |= pieces
        size += sum(map(len, pieces))
        if size >= ARRAY_BYTES:
            found |= first_documents(waiting)
            waiting, size = {}, 0
    if waiting:
        found |= first_documents(waiting)
    # The place behind each piece has no string, which keeps the runs of two pieces apart.
    places = facts["strings"].astype(np.int64) + 1
    begins = np.cumsum(places) - places
    first = np.full(places.sum(), NO_ID)
    for piece, at, after in zip(own, begins.tolist(), (begins + places - 1).tolist(), strict=True):
        first[at:after] = found[piece]
    repeated = np.concatenate([[False], first < np.repeat(facts["doc"], places)])
    run, end = np.flatnonzero(repeated[1:] != repeated[:-1]).reshape(-1, 2).T
    of_piece = np.searchsorted(begins, run, side="right") - 1
    rows = pd.DataFrame({name: facts[name][of_piece] for name in _STRING_COLUMNS})
    rows = rows.assign(start=rows["start"] + (run - begins[of_piece]), strings=end - run)
    return rows if known.empty else pd.concat([known, rows])


def _with_row_key(rows: DataFrame) -> DataFrame:
    """``rows`` with the key that their texts are moved by.

    Rows without id are told apart by their texts, so that their pieces do not meet in one group.
    """
    return rows.withColumn("row_key", F.when(F.col("doc") == int(NO_ID), F.col("text_key")).otherwise(F.col("doc")))


def repeated_strings(documents: DataFrame) -> DataFrame:
    """Runs of strings that a smaller document has: doc, text_key, and ``runs`` of (start, strings), one row a text.

    ``documents`` has ``doc``, ``text_key`` and ``text``, without nulls.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = _with_row_key(documents)
    anchors = documents.mapInPandas(_send_anchors, "bucket int, shared boolean, block binary")
    anchors = anchors.repartition("bucket").sortWithinPartitions("bucket")
    shared = anchors.mapInPandas(_in_whole_buckets(_shared_anchors, 2_000), "row_key bigint, start int")
    pieces = shared.groupBy("row_key").agg(F.collect_list("start").alias("pieces"))
    pieces = pieces.checkpoint()
    with_pieces = documents.join(pieces.hint("shuffle_hash"), "row_key")
    sent = with_pieces.mapInPandas(_send_pieces, "bucket int, facts binary, pieces binary")
    sent = sent.repartition("bucket").sortWithinPartitions("bucket")
    repeated = sent.mapInPandas(_in_whole_buckets(_repeated_strings, 200), _STRINGS)
    return repeated.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))


def cut_text(text: str | None, runs: list | None, length: int = LENGTH) -> tuple[bytes, int]:
    """What is left of a text without the strings in ``runs``, and the number of spans removed."""
    data = text.encode() if text else b""
    kept, at, spans, end = [], 0, 0, -1
    for start, strings in sorted((run["start"], run["strings"]) for run in runs) if runs is not None else ():
        if start > end:
            kept.append(data[at:start])
            spans += 1
        end = max(end, start + strings + length - 1)
        at = end
    kept.append(data[at:])
    return b"".join(kept), spans


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""

    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, runs, strict=True):
            kept, spans = cut_text(text, own)
            n_bytes = len(text.encode()) if text else 0
            rows.append((n_bytes, n_bytes - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    text = F.coalesce("text", F.lit(""))
    # All rows without id share a number, so only the key tells them apart; it is longer for them.
    short_key = F.hash(text).cast("long").bitwiseAND(F.lit(2**32 - 1))
    text_key = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(short_key)
    documents = read_table(spark, tables_dir, "documents").select(
        F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc"),
        text_key.alias("text_key"),
        text.alias("text"),
    )
    runs = repeated_strings(documents)
    schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    result = F.pandas_udf(cut, schema)(F.col("text"), F.col("runs"))
    # The texts are moved by the same key as for their pieces, so Spark moves them once for both. An equality
    # of the text keys would be a second key of the join, which needs another order of the texts.
    runs = _with_row_key(runs).select("row_key", F.col("text_key").alias("of_text"), "runs")
    documents = _with_row_key(documents)
    same_text = F.col("text_key").bitwiseXOR(F.col("of_text")) == 0
    same_row = (documents["row_key"] == runs["row_key"]) & same_text
    joined = documents.join(runs.hint("shuffle_hash"), same_row, "left")
    doc_id = F.when(F.col("doc") != int(NO_ID), F.col("doc"))
    return joined.select(doc_id.alias("doc_id"), result.alias("cut")).select("doc_id", "cut.*")
