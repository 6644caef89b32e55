"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find grouping.

Texts are sets of word shingles. SuperMinHash gives each shingle its own
permutation of the signature's places and lets it compete for one place after
the other, with a value that grows by one at each step. A text whose places are
all taken by values below the present step is finished, so large sets stop
after a few steps. As a shingle takes different ranks in different places,
signatures of the same length estimate similarity with less variance than
independent hash functions.

Signatures are cut into bands; texts that share a band are candidates. With 40
bands of 6 places, a pair of similarity 0.8 shares none with a probability of
5 in a million. Candidates are confirmed on their full sets:

1. texts with equal sets become one node;
2. each node is compared with the most central node of its bands, the one that
   shares its bands with the most others. The text that others were copied from is
   such a node, so this links most members of a group, however large, by one
   comparison each;
3. nodes whose bands still hold several components are compared by their rarest
   shingles. In an order that all texts share, similar sets must have a shingle in
   common before more of either has gone by than they may differ in. Far variants of
   a text, each with changes of its own, so tell themselves apart without making
   their pairs. Nodes of one component are never compared again.

Defined results for unusual rows: null, empty and word-less texts have no
shingles and are linked with nothing; rows without id take part, and a component
of such rows alone has no id; different texts of one id are linked only if they
are similar; repeated rows belong to the same component.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.components import connected_components
from weblens.session import ensure_checkpoint_dir
from weblens.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
BANDS = 40
BAND_ROWS = 6
#: A prime, so that every stride from 1 on visits all places.
PLACES = 241
#: Numbers of nodes that no id can stand for start here.
BEYOND_IDS = 1 << 62

#: Counters that estimate how frequent shingles are; they set an order only, so collisions cost no links.
COUNTERS = 1 << 20
#: Ratio of the largest to the smallest set that meet under one key.
SIZE_CLASS = 1.1

_STEP_BITS = np.uint64(48)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; fewer words than a shingle has are one shingle."""
    words = text.encode().lower().split() if text else []
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    if not size:
        return hashes
    shingles = hashes[: len(words) - size + 1]
    for i in range(1, size):
        shingles = _mixed(shingles) + hashes[i : len(words) - size + 1 + i]
    return np.unique(shingles)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signature of each set, one row a set; all sets must have members."""
    taken = np.full((len(sets), PLACES), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    stride = (_mixed(element + np.uint64(1)) % np.uint64(PLACES - 1)).astype(np.int64) + 1
    place = (_mixed(element + np.uint64(2)) % np.uint64(PLACES)).astype(np.int64)
    open_sets = np.arange(len(sets))
    for step in range(PLACES):
        rank = _mixed(element ^ np.uint64(0x9E3779B97F4A7C15 * (step + 1) % 2**64)) >> (np.uint64(64) - _STEP_BITS)
        np.minimum.at(taken.reshape(-1), owner * PLACES + place, (np.uint64(step) << _STEP_BITS) | rank)
        finished = taken[open_sets].max(axis=1) < np.uint64(step + 1) << _STEP_BITS
        if finished.any():
            is_open = np.zeros(len(sets), bool)
            open_sets = open_sets[~finished]
            is_open[open_sets] = True
            left = is_open[owner]
            owner, element, stride, place = owner[left], element[left], stride[left], place[left]
            if not len(open_sets):
                break
        place = (place + stride) % PLACES
    return taken


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Hashes of the bands of each set's signature; a key also tells which band it is."""
    rows = signatures(sets)[:, : BANDS * BAND_ROWS].reshape(len(sets), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_ROWS):
        keys = _mixed(keys) + rows[:, :, i]
    return _mixed(keys).view(np.int64)


def _sketch(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("n_shingles bigint, set_key binary, bands array<bigint>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, shingle_words) for t in texts]
        full = [i for i, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        for at in range(0, len(full), 512):
            part = full[at : at + 512]
            for i, keys in zip(part, band_keys([sets[i] for i in part]), strict=True):
                bands[i] = keys
        digests = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
        return pd.DataFrame({"n_shingles": [len(s) for s in sets], "set_key": digests, "bands": bands})

    return sketched(text)


def _packed_set(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, shingle_words).tobytes() for t in texts], dtype=object)

    return packed(text)


def _in_both(left: Column, right: Column) -> Column:
    @F.pandas_udf("bigint")
    def in_both(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = ((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b, strict=True))
        return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in sets], dtype="int64")

    return in_both(left, right)


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("members").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("of_b"))
    size_a, size_b = F.octet_length("of_a") / 8, F.octet_length("of_b") / 8
    both = pairs.join(left, "a").join(right, "b")
    # Sets whose sizes differ too much can't be similar enough.
    both = both.where(100 * F.least(size_a, size_b) >= least_percent * F.greatest(size_a, size_b))
    shared = both.select("a", "b", (size_a + size_b).alias("total"), _in_both(F.col("of_a"), F.col("of_b")).alias("n"))
    return shared.where(100 * F.col("n") >= least_percent * (F.col("total") - F.col("n"))).select("a", "b")


def _shingle_counters(sets: DataFrame) -> np.ndarray:
    """How many sets have a shingle of each counter, an array of ``COUNTERS`` numbers whatever the input."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for members in batch["members"]:
                np.add.at(totals, _counter(np.frombuffer(members, np.uint64)), 1)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"counter": used.astype(np.int32), "n": totals[used]})

    counted = sets.select("members").mapInPandas(count, "counter int, n bigint")
    rows = counted.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counters = np.zeros(COUNTERS, np.int64)
    counters[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return counters


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def rare_shingles(members: np.ndarray, counters: np.ndarray, least_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a set, and the size of the largest set up to its own that may first meet it in each.

    Two sets are linked if they share at least p / (100 + p) of the sum of their
    sizes, p being ``least_percent``. If the first shingle they share is at
    place i of a set, they share at most what follows it there.
    """
    size, p = len(members), least_percent
    smallest = -(-p * size // 100)
    places = np.arange(size - smallest + 1)
    largest = np.minimum((100 + p) * (size - places) // p - size, size)
    order = np.lexsort((members, counters[_counter(members)]))[: len(places)]
    fits = largest >= smallest
    return members[order][fits], largest[fits]


def _by_rare_shingles(open_sets: DataFrame, least_percent: int) -> DataFrame:
    """Pairs of nodes of one family but different components that may be similar by their rare shingles.

    ``open_sets`` has node, family, component and members.
    """
    counters = open_sets.sparkSession.sparkContext.broadcast(_shingle_counters(open_sets))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.frombuffer(packed, np.uint64) for packed in batch.pop("members")]
            found = [rare_shingles(members, counters.value, least_percent) for members in sets]
            rows = batch.assign(size=[len(members) for members in sets])
            rows = rows.loc[rows.index.repeat([len(shingles) for shingles, _ in found])]
            if len(rows):
                shingles, largest = (np.concatenate(column) for column in zip(*found, strict=True))
                yield rows.assign(shingle=shingles.view(np.int64), largest=largest)

    rare = open_sets.select("node", "family", "component", "members").mapInPandas(
        send, "shingle bigint, largest int, node bigint, family bigint, component bigint, size int"
    )
    rare = rare.checkpoint()

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_CLASS)).cast("int")

    # The smaller set of a pair waits in its size class; the larger one visits all classes that fit it.
    key = ["family", "shingle", "size_class"]
    waiting = rare.where("largest = size").withColumn("size_class", size_class(F.col("size")))
    waiting = waiting.select(
        *key, F.col("component").alias("other"), F.col("node").alias("b"), F.col("size").alias("n")
    )
    smallest = F.ceil(F.col("size") * least_percent / 100)
    visits = rare.withColumn("size_class", F.explode(F.sequence(size_class(smallest), size_class(F.col("largest")))))
    # Visits go to whole components first, so that nodes of one component never meet.
    places = waiting.groupBy(*key, "other").agg(F.min("n").alias("least"))
    visits = visits.join(places, key).where("component <> other and least <= largest")
    pairs = visits.select(*key, "other", "node", "size", "largest").join(waiting, [*key, "other"])
    pairs = pairs.where((F.col("n") <= F.col("largest")) & (F.col("n") >= smallest))
    return pairs.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """The group of each row of ``documents`` (doc_id, text), with ``text_key``, a hash of its text.

    Rows with equal sets of shingles have the same ``node``; ``component`` is
    the smallest node linked with it over any number of links, and
    ``component_id`` the smallest doc_id among its rows. All three are null for
    a text without words.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = texts.select("doc_id", "text_key", _sketch(F.col("text"), shingle_words).alias("sketch")).select(
        "doc_id", "text_key", "sketch.*"
    )
    sketches = sketches.checkpoint()
    nodes = (
        sketches.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min_by(F.struct("doc_id", "text_key", "bands"), F.struct(F.isnull("doc_id"), "doc_id")).alias("first"))
        .select("set_key", "first.*")
    )
    # An id numbers one node. Other texts of the same id, and texts without id, get numbers beyond all ids.
    numbered = nodes.where("doc_id is not null").groupBy("doc_id").agg(F.min("set_key").alias("set_key"))
    nodes = nodes.join(numbered.select("set_key", F.col("doc_id").alias("number")), "set_key", "left")
    other = F.lit(BEYOND_IDS) + F.pmod(F.xxhash64("set_key"), F.lit(BEYOND_IDS - 1))
    nodes = nodes.withColumn("node", F.coalesce("number", other)).checkpoint()

    in_bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count("*").alias("nodes")).where("nodes > 1")
    members = in_bands.join(shared, "band").checkpoint()
    central = members.groupBy("node").agg(F.sum("nodes").alias("shares"))
    members = members.join(central, "node").select("band", "node", "shares").checkpoint()
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select(
        "node", F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_text")
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_text"))
    sets = (
        texts.join(wanted.hint("shuffle_hash"), same_text)
        .select("node", _packed_set(F.col("text"), shingle_words).alias("members"))
        .checkpoint()
    )

    leads = members.groupBy("band").agg(F.max(F.struct("shares", "node")).alias("lead"))
    to_lead = members.join(leads, "band").groupBy("node").agg(F.max("lead")["node"].alias("lead")).where("node <> lead")
    pairs = to_lead.select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct()
    links = _confirmed(pairs, sets, least_percent).checkpoint()
    components = connected_components(links)
    placed = members.join(components, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component")
    )
    mixed = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    mixed = placed.join(mixed.select("band"), "band").join(leads, "band")
    mixed = mixed.groupBy("node", "component").agg(
        F.max("lead")["node"].alias("top"), F.collect_set("lead.node").alias("leads")
    ).checkpoint()
    # Nodes that share bands, over any number of steps, are a family; links cannot leave it.
    # Each node belongs to its most central lead, so only leads have to be connected.
    meetings = mixed.select(F.col("top").alias("a"), F.explode("leads").alias("b")).distinct()
    families = connected_components(meetings).select(F.col("node").alias("top"), F.col("component").alias("family"))
    open_sets = mixed.select("node", "component", "top").join(families, "top").join(sets, "node").checkpoint()
    more = _confirmed(_by_rare_shingles(open_sets, least_percent), sets, least_percent).checkpoint()
    if not more.isEmpty():
        components = connected_components(links.union(more))

    grouped = nodes.join(components, "node", "left").select(
        "set_key", "doc_id", "node", F.coalesce("component", "node").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = grouped.join(names, "component").select("set_key", "node", "component", "component_id")
    return sketches.join(grouped, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", "node", "component", "component_id"
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of near duplicates and every row without words, columns unchanged."""
    groups = near_duplicate_groups(documents).select(
        F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_text"), "node", "component"
    )
    groups = groups.where("node is null or node = component").distinct()
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    same_text = F.col("row.doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_text"))
    kept = rows.join(groups.hint("shuffle_hash"), same_text)
    only_one = F.coalesce("component", -1 - F.monotonically_increasing_id())
    return kept.withColumn("group", only_one).dropDuplicates(["group"]).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by sets of two-word shingles."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=2)
    component_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return groups.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(False)).alias("kept"),
    )
