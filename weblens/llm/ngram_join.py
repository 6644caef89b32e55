"""Join of all documents whose sets of word n-grams are similar, by the prefixes that groups of sets share.

The n-grams of all texts have one order, in which those that many texts repeat come last.
Two similar sets must share an n-gram among the first ones of both, their prefixes; the
later the first shared one comes, the smaller is what they can have in common.

1. Texts with equal sets are one node, and nodes with equal prefix and size one group.
2. The groups of an n-gram are first compared with its lead, the group where it comes
   earliest. The text that others were copied from has no n-grams of its own before the
   shared ones, so it leads, and most of a family is linked by one comparison each.
3. Groups that are still apart meet in each n-gram of their prefixes, unless their sizes
   or the places of the n-gram rule them out, or the parities of their members do: bits
   that each n-gram flips differ in at most as many places as the sets.
4. The pairs that remain are expanded to their members and verified on the full sets.

Members of one component are not compared again: another link between them would change
no component. Every link between components is found.

Defined results for unusual rows: null, empty and word-less texts have no n-grams and are
linked with nothing, each being a component of its own; rows without id take part, and a
component of such rows alone has no id; repeated rows belong to the same component. An
empty table gives an empty result. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weblens.llm.components import connected_components
from weblens.llm.near_duplicates import shingle_set
from weblens.session import fresh_folder
from weblens.sources.tables import read_table

SHINGLE_WORDS = 3
LEAST_PERCENT = 90

#: Counters that tell frequent n-grams; they set an order only, so collisions cost no links.
COUNTERS = 1 << 18
#: N-grams among which a task looks for repeated ones at a time.
COUNTED_TOGETHER = 1 << 22
#: Parities of a set, in 64-bit numbers.
PARITIES = 8
#: Rows of 64 bits that mark wanted texts; a power of two. Collisions move a text too many, they lose none.
MARKED_WORDS = 1 << 19
#: Stands for the id of nodes without one; greater than any other.
NO_ID = (1 << 63) - 1

#: Stores a table under a name and reads it again.
Stored = Callable[[str, Callable[[], DataFrame]], DataFrame]


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _repeated_shingles(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How often the n-grams of each counter are repeated, counted within parts of the table.

    An n-gram that a part has once adds nothing, so the many unique ones don't hide
    the frequent ones, however large the table is.
    """

    def counted(shingles: list[np.ndarray]) -> pd.DataFrame:
        found, times = np.unique(np.concatenate(shingles), return_counts=True)
        totals = np.bincount(_counter(found[times > 1]), times[times > 1], COUNTERS)
        used = np.flatnonzero(totals)
        return pd.DataFrame({"counter": used.astype(np.int32), "n": totals[used].astype(np.int64)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(shingle_set(text, shingle_words))
                size += len(held[-1])
                if size >= COUNTED_TOGETHER:
                    yield counted(held)
                    held, size = [], 0
        if size:
            yield counted(held)

    repeated = texts.select("text").mapInPandas(count, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    rows = repeated.toArrow()
    counters = np.zeros(COUNTERS, np.int64)
    counters[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return counters


def prefix(shingles: np.ndarray, counters: np.ndarray, least_percent: int) -> np.ndarray:
    """The first members of a set in the common order; a similar set shares one of them."""
    length = len(shingles) - -(-least_percent * len(shingles) // 100) + 1
    return shingles[np.lexsort((shingles, counters[_counter(shingles)]))[:length]]


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of members falls on each bit."""
    bits = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % (64 * PARITIES), minlength=64 * PARITIES)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _sketches(documents: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """Size, key, prefix and parities of the set of each row, with a hash of its text."""
    counters = documents.sparkSession.sparkContext.broadcast(_repeated_shingles(documents, shingle_words))
    parity = ", ".join(f"p{i}: bigint" for i in range(PARITIES))

    @F.pandas_udf(f"size bigint, set_key binary, prefix array<bigint>, parity struct<{parity}>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingle_set(text, shingle_words)
            if len(found):
                first = prefix(found, counters.value, least_percent).view(np.int64)
                key = hashlib.blake2b(found, digest_size=16).digest()
                rows.append((len(found), key, first, {f"p{i}": int(p) for i, p in enumerate(parities(found))}))
            else:
                rows.append((0, None, None, None))
        return pd.DataFrame(rows, columns=["size", "set_key", "prefix", "parity"])

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), sketch("text").alias("s")).select(
        "doc_id", "text_key", "s.*"
    )


def _may_share(size_a: Column, size_b: Column, most_shared: Column, least_percent: int) -> Column:
    """Whether sets of these sizes are similar if they share ``most_shared`` members."""
    return (100 + least_percent) * most_shared >= least_percent * (size_a + size_b)


def _with_partners(tokens: DataFrame, least_percent: int) -> DataFrame:
    """``tokens`` with ``has_partner``: whether another group has the n-gram and a size that allows similar sets."""
    by_size = Window.partitionBy("token").orderBy("size", "group")
    size = F.col("size")
    # The smaller set of a pair fits the next larger one, if it fits any.
    fits = _may_share(size, F.col("next_size"), size - F.col("place"), least_percent)
    tokens = tokens.withColumn("next_size", F.lead("size").over(by_size)).withColumn("fits", F.coalesce(fits, F.lit(False)))
    before = F.max(F.when(F.col("fits"), size)).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    tokens = tokens.withColumn("before", before)
    has_partner = F.col("fits") | F.coalesce(100 * F.col("before") >= least_percent * size, F.lit(False))
    return tokens.withColumn("has_partner", has_partner).drop("next_size", "fits", "before")


def _parities_allow(a: str, b: str, least_percent: int) -> Column:
    """Whether the parities of two sets, where known, differ in no more bits than similar sets of their sizes."""
    bits = [F.bit_count(F.col(f"{a}.parity.p{i}").bitwiseXOR(F.col(f"{b}.parity.p{i}"))) for i in range(PARITIES)]
    apart = sum(bits[1:], bits[0])
    allowed = (100 - least_percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))
    return F.coalesce((100 + least_percent) * apart <= allowed, F.lit(True))


def _texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """``row`` (id, text_key) and ``text`` of ``nodes``, and of few other rows of ``documents``.

    A table of bits tells which hashes are wanted, so that other texts are not moved.
    It has ``MARKED_WORDS`` rows at most, whatever the input.
    """
    word = F.col("text_key").bitwiseAND(F.lit(MARKED_WORDS - 1)).alias("word")
    bit = F.shiftrightunsigned("text_key", 58).cast("int").alias("bit")
    marks = nodes.select(word, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("mark"))
    marks = marks.groupBy("word").agg(F.bit_or("mark").alias("marks"))
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_key"), "text")
    wanted = texts.select("*", word, bit).join(F.broadcast(marks), "word").where(F.getbit("marks", F.col("bit")) == 1)
    # Repeated rows have one id and one text.
    return wanted.groupBy(F.struct("id", "text_key").alias("row")).agg(F.first("text").alias("text"))


def _similar_pairs(
    pairs: DataFrame, nodes: DataFrame, texts: DataFrame, shingle_words: int, least_percent: int
) -> DataFrame:
    """Those of ``pairs`` (a, b) of ``nodes`` whose full sets are similar.

    The sets are made where they are compared, as they are larger than the texts.
    """

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        last, b = None, None

        def check(x: str, y: str) -> bool:
            nonlocal last, b
            # Pairs with one ``b`` mostly follow each other.
            if y != last:
                last, b = y, shingle_set(y, shingle_words)
            a = shingle_set(x, shingle_words)
            both = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * both >= least_percent * (len(a) + len(b) - both)

        return pd.Series([check(x, y) for x, y in zip(left, right, strict=True)], dtype=bool)

    rows = nodes.select("node", F.struct("node.id", "text_key").alias("row"))
    pairs = pairs.join(rows.toDF("a", "row_a"), "a").join(rows.toDF("b", "row_b"), "b")
    pairs = pairs.join(texts.toDF("row_a", "of_a"), "row_a").join(texts.toDF("row_b", "of_b"), "row_b")
    return pairs.where(similar("of_a", "of_b")).select("a", "b")


def _first_comparisons(nodes: DataFrame, groups: DataFrame, shared: DataFrame, least_percent: int) -> DataFrame:
    """Each node with the first node of its group, and with that of the group that leads one of its n-grams."""
    leads = shared.where("groups > 1").groupBy("group").agg(F.min("lead")["group"].alias("lead"))
    lead = groups.select(F.col("group").alias("lead"), F.col("first").alias("lead_first"))
    compared = groups.join(leads, "group", "left").where("members > 1 or lead is not null").join(lead, "lead", "left")
    to = F.explode(F.array_compact(F.array("first", "lead_first"))).alias("to")
    pairs = nodes.select("group", F.struct("node", "size", "parity").alias("own")).join(compared.select("group", to), "group")
    pairs = pairs.where((F.col("own.node") != F.col("to.node")) & _parities_allow("own", "to", least_percent))
    return pairs.select(F.col("own.node").alias("a"), F.col("to.node").alias("b"))


def _visits(at: DataFrame, least_percent: int) -> DataFrame:
    """Rows of ``at`` with each other component (``home``) that has their n-gram and may hold a similar set.

    A component is known by the extremes of its members, a single member by its parities too.
    """
    homes = at.groupBy("token", F.col("component").alias("home")).agg(
        F.min("size").alias("size"),
        F.max(F.col("size") - F.col("place")).alias("left"),
        F.max("size").alias("largest"),
        F.when(F.count("*") == 1, F.first("parity")).alias("parity"),
    )
    several = homes.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    a, b = at.join(several, "token", "left_semi").alias("a"), homes.alias("b")
    most_shared = F.least(F.col("a.size") - F.col("a.place"), F.col("b.left"))
    meet = (
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.component") != F.col("b.home"))
        & (F.col("b.size") <= F.col("a.size"))
        & (100 * F.col("b.largest") >= least_percent * F.col("a.size"))
        & _may_share(F.col("a.size"), F.col("b.size"), most_shared, least_percent)
        & _parities_allow("a", "b", least_percent)
    )
    return a.join(b, meet).select("a.token", "a.place", "a.size", "a.cell", "a.parity", "b.home")


def _second_comparisons(
    nodes: DataFrame, shared: DataFrame, components: DataFrame, least_percent: int, stored: Stored
) -> DataFrame:
    """Pairs of nodes of different components that may be similar by their prefixes and parities."""
    # A hash is enough to tell components apart, and shorter.
    component = F.xxhash64(F.coalesce("component", "node")).alias("component")
    placed = nodes.join(components, "node", "left").select("node", "group", "size", "parity", component)
    placed = placed.join(shared.select("group").distinct(), "group", "left_semi")
    # Nodes of a group that are in one component go together; only single ones have known parities.
    cells = placed.groupBy("group", "component").agg(
        F.when(F.count("*") == 1, F.first("parity")).alias("parity"), F.xxhash64("group", "component").alias("cell")
    )
    at = shared.select("token", "place", "size", "group").join(cells, "group")
    # Few rows are left; once their number is known, the others need not be moved to them.
    visits = stored("visits", lambda: _visits(at, least_percent))
    a, b = visits.alias("a"), at.alias("b")
    size_a, size_b = F.col("a.size"), F.col("b.size")
    most_shared = F.least(size_a - F.col("a.place"), size_b - F.col("b.place"))
    meet = (
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.home") == F.col("b.component"))
        & ((size_b < size_a) | ((size_b == size_a) & (F.col("b.cell") < F.col("a.cell"))))
        & _may_share(size_a, size_b, most_shared, least_percent)
        & _parities_allow("a", "b", least_percent)
    )
    cell_pairs = a.join(b, meet).select(F.col("a.cell").alias("cell_a"), F.col("b.cell").alias("cell_b")).distinct()
    members = placed.select(F.xxhash64("group", "component").alias("cell"), "node", "size", "parity")
    a, b = members.alias("a"), members.alias("b")
    pairs = cell_pairs.join(a, F.col("cell_a") == F.col("a.cell")).join(
        b, (F.col("cell_b") == F.col("b.cell")) & _parities_allow("a", "b", least_percent)
    )
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def join_similar(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach from the row, over any
    number of steps. A link joins rows whose sets have at least ``least_percent``
    percent of their union in common.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "ngram-join")

    def stored(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        build().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored("sketches", lambda: _sketches(documents, shingle_words, least_percent))
    same_set = [F.first(c).alias(c) for c in ("size", "prefix", "parity")]
    first_row = F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_key")).alias("row")
    nodes = stored(
        "nodes",
        lambda: sketches.where("size > 0")
        .groupBy("set_key")
        .agg(first_row, *same_set)
        .select(
            # Nodes are ordered by their smallest id, so the first node of a component names it.
            F.struct("row.id", "set_key").alias("node"),
            "row.text_key",
            F.xxhash64("size", "prefix").alias("group"),
            "size",
            "prefix",
            "parity",
        ),
    )
    groups = nodes.groupBy("group").agg(
        F.min(F.struct("node", "size", "parity")).alias("first"),
        F.count("*").alias("members"),
        F.first("size").alias("size"),
        F.first("prefix").alias("prefix"),
    )
    tokens = groups.select("group", "size", "members", F.posexplode("prefix").alias("place", "token"))
    # Members of one group meet in its first n-gram, also if no other group has it. Different sets
    # of equal size differ in two n-grams at least, so those of short texts are not similar.
    meets_itself = (F.col("members") > 1) & (F.col("place") == 0)
    meets_itself &= 100 + least_percent <= (100 - least_percent) * F.col("size")
    of_token = Window.partitionBy("token")
    shared = stored(
        "shared",
        lambda: _with_partners(
            tokens.select(
                "*",
                F.count("*").over(of_token).alias("groups"),
                F.min(F.struct("place", "group")).over(of_token).alias("lead"),
            ),
            least_percent,
        )
        .where(F.col("has_partner") | meets_itself)
        .drop("members", "has_partner"),
    )
    groups = groups.select("group", "first", "members")

    def verified(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        pairs = stored(f"{name}-pairs", build)
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        # Stored first, so that Spark knows how few they are and need not move all texts to them.
        few = stored(f"{name}-nodes", lambda: nodes.select("node", "text_key").join(wanted, "node", "left_semi"))
        return stored(name, lambda: _similar_pairs(pairs, few, _texts(few, documents), shingle_words, least_percent))

    links = verified("first", lambda: _first_comparisons(nodes, groups, shared, least_percent))
    components = connected_components(links)
    more = verified("second", lambda: _second_comparisons(nodes, shared, components, least_percent, stored))
    if not more.isEmpty():
        components = connected_components(links.union(more))

    named = nodes.join(components, "node", "left").select(
        "node.set_key", F.coalesce("component", "node")["id"].alias("component_id")
    )
    own_id = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.nullif("component_id", F.lit(NO_ID)))
    return sketches.select("doc_id", "size", "set_key").join(named, "set_key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), own_id.alias("component_id")
    )


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word sequences."""
    return join_similar(read_table(spark, tables_dir, "documents"))
