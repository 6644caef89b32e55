"""Put records into shards through a fixed number of virtual slots.

Every record hashes into one of a few thousand slots. The bytes of each slot
are summed, and a small versioned table maps slots to shards. Rebalancing
edits that table: a slot stays where it is as long as its shard has room, and
moves to the least loaded shard otherwise. Records are never compared with each
other, and only the slot table, whose size is a parameter, meets in one place.

Slots are filled by a hash of the whole identity of a record (id, checksum and
size of its text), so that one frequent id or a null id does not fill one slot.
Identical rows share a slot. Null texts have no bytes and size 1. An empty
table gives an empty result and an even slot map.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.session import ensure_checkpoint_dir, fresh_folder
from weblens.sources.tables import read_table

SLOTS = 4096
SHARDS = 8


def record_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_checksum(text: Column) -> Column:
    """Unsigned CRC-32 of the UTF-8 bytes of a text; a null text has none, so 0."""
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def virtual_slot(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """Slot of a record, from 0 to ``slots - 1``."""
    return F.pmod(F.xxhash64(doc_id, text_checksum(text), record_size(text)), F.lit(slots))


def even_slot_map(spark: SparkSession, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Version 0 of a slot map: slots dealt to the shards in turn."""
    return spark.range(slots).select(
        F.lit(0).cast("long").alias("version"),
        F.col("id").alias("virtual_slot"),
        (F.col("id") % shards).cast("int").alias("shard"),
    )


def rebalance_slot_map(slot_map: DataFrame, slot_bytes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The next version of ``slot_map``, with near equal bytes in each shard.

    ``slot_bytes`` has ``virtual_slot`` and ``bytes``; slots it lacks are
    empty. Slots are taken from the largest to the smallest. No shard ends
    above the mean by more than the last slot it was given.
    """
    sized = slot_map.join(slot_bytes, "virtual_slot", "left").select(
        "version", "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")
    )
    largest_first = F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "shard")), asc=False)
    one_row = sized.agg(
        (F.max("version") + 1).alias("version"),
        F.ceil(F.sum("bytes") / shards).cast("long").alias("room"),
        largest_first.alias("slots"),
    )
    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<struct<virtual_slot:bigint,shard:int>>").alias("placed"),
    )

    def place(done: Column, slot: Column) -> Column:
        loads = done["loads"]
        least = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        stays = (slot["shard"] < shards) & (F.get(loads, slot["shard"]) + slot["bytes"] <= F.col("room"))
        shard = F.when(stays, slot["shard"]).otherwise(least)
        return F.struct(
            F.transform(loads, lambda load, i: load + F.when(i == shard, slot["bytes"]).otherwise(0)).alias("loads"),
            F.concat(
                done["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard")))
            ).alias("placed"),
        )

    placed = one_row.select("version", F.explode(F.aggregate("slots", start, place)["placed"]).alias("slot"))
    return placed.select("version", "slot.virtual_slot", "slot.shard")


def stored_slot_map(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of the slot map under ``path``, or None if there is none yet."""
    try:
        versions = spark.read.schema("virtual_slot bigint, shard int, version bigint").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = versions.agg(F.max("version")).first()[0]
    return None if newest is None else versions.where(F.col("version") == newest)


def balanced_slot_map(spark: SparkSession, slot_bytes: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Edit the slot map under ``path`` until the shards hold near equal bytes, and store it as the next version.

    Without a stored map, the even one is stored and edited. Returns the new version;
    the earlier ones stay readable.
    """
    known = stored_slot_map(spark, path)
    if known is None:
        even_slot_map(spark, shards).write.partitionBy("version").parquet(path)
        known = stored_slot_map(spark, path)
    edited = rebalance_slot_map(known, slot_bytes, shards).checkpoint()
    edited.write.mode("append").partitionBy("version").parquet(path)
    return edited.select("virtual_slot", "shard")


def shard_documents(documents: DataFrame, shards: int = SHARDS, slot_maps: str | None = None) -> DataFrame:
    """``documents`` with the columns ``virtual_slot`` and ``shard`` (existing ones of these names are replaced).

    ``slot_maps`` is the folder of the slot map that earlier runs have left. With it,
    grown documents or another number of shards move only the slots that have to move.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    slotted = documents.select(
        F.struct("*").alias("row"), virtual_slot(F.col("doc_id"), F.col("text")).alias("virtual_slot")
    )
    slot_bytes = slotted.groupBy("virtual_slot").agg(F.sum(record_size(F.col("row.text"))).alias("bytes"))
    slot_map = balanced_slot_map(spark, slot_bytes, slot_maps or fresh_folder(spark, "slot-map"), shards)
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("virtual_slot", "shard")]
    # The slot map has one row for each slot, whatever the size of the documents.
    return slotted.join(F.broadcast(slot_map), "virtual_slot").select(*kept, "virtual_slot", "shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, with near equal bytes in each of the eight shards.

    ``slot`` is the position of the document in its shard, from 0 without
    gaps, in the order of virtual slot, id and checksum.
    """
    ensure_checkpoint_dir(spark)
    text = F.col("text")
    records = (
        read_table(spark, tables_dir, "documents")
        .select(
            "doc_id",
            record_size(text).alias("size"),
            text_checksum(text).alias("text_crc32"),
            virtual_slot(F.col("doc_id"), text).alias("virtual_slot"),
        )
        .checkpoint()
    )
    in_slot = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    slot_map = balanced_slot_map(spark, in_slot, fresh_folder(spark, "slot-map"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = in_slot.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("first_position")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("position", F.row_number().over(within) - 1)
        .join(F.broadcast(slots), "virtual_slot")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first_position") + F.col("position")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            "virtual_slot",
        )
    )
