"""Draw the documents that look most like a target corpus, by importance weights of hashed word features.

Features are single words and pairs of neighbouring words, counted in a fixed number of
buckets. A bucket that the target fills more than the documents do makes a document
likelier to be drawn, and the reverse. Noise that depends on the id alone turns the
weights into a sample without replacement: the highest sums of weight and noise win.

Texts repeat each other's lines, and no word reaches over a line break. So each distinct
line is cut into features once, whatever the number of its occurrences; these multiply
its counts. Only the pairs that bridge two lines are taken from each document.
A document's weight adds up its lines' sums in the same way.

Defined results for unusual rows: null and word-less texts have no features and weight 0,
and are never drawn; rows without id share one noise and come last among equal scores;
repeated rows are drawn or left one by one. An empty table gives an empty result, and an
empty target counts as one without features. Further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators.common import numbered
from weblens.session import fresh_folder
from weblens.sources.tables import read_table

BUCKETS = 10_000
SEED = 7
LEAST_WORDS = 20
DRAWN_PERCENT = 25

#: Letters A to Z in lower case, and every other ASCII character but digits and line feeds as a space.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or c == 10 or chr(c).isalnum() else 32 for c in range(256)
)


def _crossings(text: str | None) -> list[int]:
    """Checksums of the word pairs that reach over line breaks."""
    lines = [line for line in (text or "").encode().translate(_PLAIN).split(b"\n") if line and not line.isspace()]
    if len(lines) < 2:
        return []
    last = [line.rsplit(None, 1)[-1] for line in lines[:-1]]
    first = [line.split(None, 1)[0] for line in lines[1:]]
    return [crc32(b" ".join(pair)) for pair in zip(last, first, strict=True)]


def line_features(line: str) -> list[int]:
    """Checksums of the words of one line, then of its pairs of neighbouring words."""
    words = line.encode().translate(_PLAIN).split()
    single = list(map(crc32, words))
    return single + list(map(crc32, words[1:], map(crc32, repeat(b" "), single)))


def _packed(features: list[int], buckets: int) -> bytes:
    return (np.array(features, np.int64) % buckets).astype(np.int32 if buckets > 1 << 16 else np.uint16).tobytes()


def _unpacked(packed: bytes, buckets: int) -> np.ndarray:
    return np.frombuffer(packed, np.int32 if buckets > 1 << 16 else np.uint16)


def _line_key(line: Column) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


class LineFeatures:
    """Features of a table of texts: ``lines``, one row for each distinct line, and ``rows``, one for each text."""

    def __init__(self, texts: DataFrame, folder: str, buckets: int = BUCKETS):
        """Store both tables of ``texts`` (doc_id, text) in ``folder``."""
        self.buckets = buckets
        spark = texts.sparkSession

        @F.pandas_udf("binary")
        def crossings(batch: pd.Series) -> pd.Series:
            return pd.Series([_packed(_crossings(t), buckets) for t in batch], dtype=object)

        @F.pandas_udf("n_words bigint, features binary")
        def cut(batch: pd.Series) -> pd.DataFrame:
            found = [line_features(line) for line in batch]
            # n words have n single features and n - 1 pairs.
            return pd.DataFrame(
                {"n_words": [(len(f) + 1) // 2 for f in found], "features": [_packed(f, buckets) for f in found]}
            )

        lines = F.split("text", "\n")
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.transform(lines, _line_key).alias("lines"),
            crossings("text").alias("features"),
        ).write.parquet(f"{folder}/rows")
        distinct = texts.select(F.explode(lines).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
        distinct.select(_line_key(F.col("line")).alias("line"), "times", cut("line").alias("cut")).select(
            "line", "times", "cut.*"
        ).where("n_words > 0").write.parquet(f"{folder}/lines")
        self.rows, self.lines = spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/lines")

    def counts(self) -> np.ndarray:
        """Occurrences of the features of each bucket in all texts."""
        buckets = self.buckets

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(buckets, np.int64)
            for batch in batches:
                features = _unpacked(b"".join(batch["features"]), buckets)
                width = _unpacked(_packed([0], buckets), buckets).itemsize
                times = np.repeat(batch["times"].to_numpy(), batch["features"].str.len() // width)
                np.add.at(total, features, times)
            used = np.flatnonzero(total)
            yield pd.DataFrame({"bucket": used, "n": total[used]})

        parts = self.lines.select("times", "features").union(
            self.rows.select(F.lit(1).cast("long").alias("times"), "features")
        )
        counted = parts.mapInPandas(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
        total = np.zeros(buckets, np.int64)
        for bucket, n in counted.collect():
            total[bucket] = n
        return total

    def sums(self, values: np.ndarray) -> DataFrame:
        """``doc_id``, ``n_words``, ``n_features`` and ``total``, the values of the buckets of all features of a text."""
        buckets = self.buckets

        @F.pandas_udf("bigint")
        def total(batch: pd.Series) -> pd.Series:
            return pd.Series([int(values[_unpacked(packed, buckets)].sum()) for packed in batch], dtype="int64")

        lines = self.lines.select("line", "n_words", total("features").alias("line_total"))
        of_lines = (
            self.rows.select("row", F.explode("lines").alias("line"))
            .join(lines, "line")
            .groupBy("row")
            .agg(F.sum("n_words").alias("n_words"), F.sum("line_total").alias("lines_total"))
        )
        n_words = F.coalesce("n_words", F.lit(0))
        return self.rows.select("row", "doc_id", total("features").alias("bridges")).join(of_lines, "row", "left").select(
            "doc_id",
            n_words.alias("n_words"),
            F.greatest(2 * n_words - 1, F.lit(0)).alias("n_features"),
            (F.coalesce("lines_total", F.lit(0)) + F.col("bridges")).alias("total"),
        )


def bucket_gains(have: np.ndarray, want: np.ndarray) -> np.ndarray:
    """How much likelier the target is to fill each bucket, in thousandths of the natural logarithm."""
    buckets, all_have, all_want = len(have), int(have.sum()), int(want.sum())
    ratios = (
        float((int(t) + 1) * (all_have + buckets)) / float((int(s) + 1) * (all_want + buckets))
        for s, t in zip(have, want, strict=True)
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def draw_like(
    documents: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Score ``documents`` (doc_id, text) by their likeness to ``target`` (text) and draw ``percent`` of them.

    Columns: doc_id, n_words, n_features, weight, score and ``rank``, which is 1 for
    the first document drawn and null for those left. Documents of fewer than
    ``least_words`` words are scored but never drawn.
    """
    folder = fresh_folder(documents.sparkSession, "importance")
    have = LineFeatures(documents.select("doc_id", "text"), f"{folder}/documents", buckets)
    want = LineFeatures(target.select(F.lit(0).alias("doc_id"), "text"), f"{folder}/target", buckets)
    summed = have.sums(bucket_gains(have.counts(), want.counts()))
    weight = F.when(F.col("n_features") > 0, F.expr("(total - pmod(total, n_features)) div n_features")).otherwise(0)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = summed.select("doc_id", "n_words", "n_features", weight.alias("weight")).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))
    )
    long_enough = F.col("n_words") >= least_words
    order = [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = numbered(scored, order, "place", f"{folder}/scored")
    drawn = F.floor(percent * F.lit(placed.where(long_enough).count()) / 100)
    return placed.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts, a quarter of them drawn."""
    drawn = draw_like(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
