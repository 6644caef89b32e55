"""Interleave sources so that any prefix of the result holds them at their target weights.

The bytes of each source are cut into blocks of equal size. Pfair scheduling
gives block *i* of a source with weight *w* the release time ``(i-1)/w`` and the
deadline ``i/w``; in each time slot the released block with the earliest
deadline goes next. A source then never runs ahead of its weight, nor behind
it, by a whole block.

Releases and deadlines are computed from the exact weights, so nothing adds up over
a long run. The schedule covers up to ``MOST_SLOTS`` slots, and blocks grow with the data so
that a whole mix needs no more; Spark places all blocks by looking up their number.

No document is left out or repeated. When a source has used up its blocks, the
others go on in their own slots; ``on_target`` is false from the first slot that
any source could no longer fill. Within a source, documents come in the order
of a hash. A null source counts as a source of its own. Null and empty texts
have size 1. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.llm.sharding import record_size
from weblens.sources.tables import read_table

BLOCK_BYTES = 256 * 1024
MOST_SLOTS = 1 << 20
NUMBERING_BUCKETS = 1024


def pfair_schedule(weights: Mapping[str | None, float], slots: int) -> dict[str | None, list[int]]:
    """The slots of each source among the first ``slots``, earliest deadline first among released blocks.

    After any number of slots a source has had its weight's share of them, give or take less than
    one block. A source whose first block is due only later gets a slot after the last one.
    """
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    exact = {source: Fraction(w) for source, w in weights.items()}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    parts = {source: int(w * unit) for source, w in exact.items()}
    total = sum(parts.values())
    placed: dict[str | None, list[int]] = {source: [] for source in weights}
    waiting = [(0, -(-total // n), str(s), s) for s, n in parts.items()]
    heapq.heapify(waiting)
    ready: list[tuple] = []
    for now in range(slots if parts else 0):
        while waiting and waiting[0][0] <= now:
            _, deadline, name, source = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, source))
        _, name, source = heapq.heappop(ready)
        own = placed[source]
        own.append(now)
        n, i = parts[source], len(own)
        heapq.heappush(waiting, (i * total // n, -(-(i + 1) * total // n), name, source))
    for last, source in enumerate([s for s, own in placed.items() if not own], slots):
        placed[source].append(last)
    return placed


def _bytes_before(rows: DataFrame) -> DataFrame:
    """``rows`` (source, size, key, row) with ``before``, the bytes of its source that precede each.

    A running sum over a whole source would put it into one task. Its rows are
    dealt into buckets by ``key`` first; only bucket totals are summed in one place.
    """
    keyed = rows.withColumn("bucket", F.pmod("key", F.lit(NUMBERING_BUCKETS)))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("bytes"))
        .select(
            F.col("source").alias("s"),
            F.col("bucket").alias("b"),
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("offset"),
        )
    )
    within = Window.partitionBy("source", "bucket").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .select("row", "source", "size", "key", (F.col("offset") + F.col("inside")).alias("before"))
    )


def mix_sources(
    rows: DataFrame,
    weights: Mapping[str | None, float],
    size: Column,
    key: Column,
    block_bytes: int = BLOCK_BYTES,
    slots: int = MOST_SLOTS,
) -> DataFrame:
    """``rows`` as column ``row`` with ``source``, ``size``, ``key``, ``block`` and ``mix_slot``.

    ``rows`` needs the column ``source``, and ``weights`` names all its values.
    ``size`` gives the bytes of a row, ``key`` a hash that orders a source. The
    order by ``mix_slot`` and ``key`` is the mixed order. The first ``slots`` slots
    follow the weights; what is left then goes on in the same pattern.
    """
    placed = pfair_schedule(weights, slots)
    length = sum(map(len, placed.values()))
    schedule = rows.sparkSession.createDataFrame(list(placed.items()), "s string, slots array<bigint>")
    keyed = rows.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("source"),
        size.alias("size"),
        key.alias("key"),
    )
    blocks = _bytes_before(keyed).withColumn("block", F.floor(F.col("before") / block_bytes))
    in_cycle = F.get("slots", (F.col("block") % F.size("slots")).cast("int"))
    # The schedule has one row for each source.
    return blocks.join(F.broadcast(schedule), F.col("source").eqNullSafe(F.col("s"))).select(
        "row",
        "source",
        "size",
        "key",
        "block",
        (F.floor(F.col("block") / F.size("slots")) * length + in_cycle).alias("mix_slot"),
    )


def mix_plan(sizes: Mapping[str | None, int], weights: Mapping[str | None, float]) -> tuple[int, int]:
    """Bytes of a block, and how many slots pass until a source has no block left for one of its slots."""
    total = sum(weights.values())

    def slots(block_bytes: int) -> int:
        return min((math.ceil(-(-size // block_bytes) * total / weights[s]) for s, size in sizes.items()), default=0)

    block_bytes = BLOCK_BYTES
    while slots(block_bytes) > MOST_SLOTS:
        block_bytes *= 2
    placed = pfair_schedule(weights, slots(block_bytes) + 1)
    # Each source's first slot that it cannot fill.
    ends = [placed[s][n] for s, size in sizes.items() if len(placed[s]) > (n := -(-size // block_bytes))]
    return block_bytes, min(ends, default=slots(block_bytes))


def source_bytes(documents: DataFrame) -> dict[str | None, int]:
    """Bytes of every source (one row a source reaches the driver)."""
    totals = documents.groupBy(F.col("source").cast("string").alias("source")).agg(F.sum(record_size(F.col("text"))))
    return {source: size for source, size in totals.collect()}


def tempered_weights(sizes: Mapping[str | None, int], power: float = 0.5) -> dict[str | None, float]:
    """Target weights between even (``power`` 0) and proportional to size (1), which lift small sources."""
    return {source: size**power for source, size in sizes.items()}


def in_mixed_order(documents: DataFrame, weights: Mapping[str | None, float]) -> DataFrame:
    """``documents`` with unchanged columns, in the mixed order when saved."""
    text = F.col("text")
    block_bytes, on_target = mix_plan(source_bytes(documents), weights)
    mixed = mix_sources(documents, weights, record_size(text), F.xxhash64("doc_id", text), block_bytes, on_target + 1)
    return mixed.repartitionByRange("mix_slot", "key").sortWithinPartitions("mix_slot", "key").select("row.*")


def stored_order() -> Column:
    """Place of a row in the order in which its Parquet table was saved.

    Spark reads large files first, so rows come back in another order. The
    column can be taken only from a table as ``spark.read.parquet`` returns it.
    """
    name = F.col("_metadata.file_name")
    return F.struct(
        F.regexp_extract(name, r"^part-(\d+)", 1).cast("int").alias("part"),
        # A task that writes several files numbers them.
        F.regexp_extract(name, r"-c(\d+)\.", 1).try_cast("int").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix of all sources, weighted by the square root of their sizes."""
    documents = read_table(spark, tables_dir, "documents")
    sizes = source_bytes(documents)
    weights = tempered_weights(sizes)
    text = F.col("text")
    rows = documents.select(
        "doc_id", "source", record_size(text).alias("n_bytes"), F.xxhash64("doc_id", text).alias("order_key")
    )
    block_bytes, on_target = mix_plan(sizes, weights)
    mixed = mix_sources(rows, weights, F.col("n_bytes"), F.col("order_key"), block_bytes, on_target + 1)
    return mixed.select(
        "row.doc_id",
        "source",
        "row.n_bytes",
        "block",
        "mix_slot",
        (F.col("mix_slot") < on_target).alias("on_target"),
    )
