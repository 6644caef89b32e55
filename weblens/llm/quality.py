"""Weak supervision of text quality: rules vote or abstain, and their accuracies are estimated from all documents.

Each rule looks at one property of a text and votes good (1), bad (-1) or not at
all (0): one that looks for a fault abstains where it finds none. No single rule
decides. Expectation-maximisation finds how often each
rule is right, without labels: the expectation step gives every combination of
votes a probability of being good under the present accuracies, the maximisation
step recounts the accuracies with these probabilities. There are only so many
combinations of votes as the number of rules allows, whatever the number of
documents, so the estimate runs on their counts.

Words are runs of characters other than ASCII white space. A null or empty text
has no words; all rules abstain, and it is not kept because it is too short.
Repeated rows get equal answers.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.session import ensure_checkpoint_dir
from weblens.sources.tables import read_table

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_POSTERIOR = 0.5

SYMBOLS = "#*$%&|<>"
_WHITE_SPACE = " \t\n\r\x0b\x0c"
_UPPER = str.maketrans("", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")

# Runs of two or more marks such as "***" or "!!", and marks that stand alone such as "|".
_ODD_MARKS = re.compile(r"[!-/:-@\[-`{-~]{2,}|(?<!\S)[!-/:-@\[-`{-~](?!\S)")

_COUNTS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, n_upper bigint, n_exclamations bigint, n_odd_marks bigint"
)


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``window`` words found twice or more in ``words``."""
    windows = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    covered = bytearray(len(words))
    whole = b"\x01" * window
    for start, key in enumerate(windows):
        first = seen.setdefault(key, start)
        if first != start:
            covered[first : first + window] = whole
            covered[start : start + window] = whole
    return sum(covered)


def text_counts(text: str | None) -> tuple[int, ...]:
    """What the rules need to know of a text, in the order of the columns of ``measure``."""
    if not text:
        return (0,) * 9
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, _WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(text) - len(text.translate(_UPPER)),
        text.count("!") + text.count("?"),
        sum(1 for _ in _ODD_MARKS.finditer(text)),
    )


def _measure_batch(texts: pd.Series) -> pd.DataFrame:
    names = [column.split()[0] for column in _COUNTS.split(", ")]
    return pd.DataFrame([text_counts(t) for t in texts], columns=names, dtype="int64")


def measure(text: Column) -> Column:
    """``text_counts`` of a text column, as a struct."""
    # Spark repeats deterministic functions where several expressions use their result.
    return F.pandas_udf(_measure_batch, _COUNTS).asNondeterministic()(text)


def rule_votes(counts: Column) -> dict[str, Column]:
    """The vote of every rule, by name; all abstain on a text without words."""
    words, chars, lines = counts["n_words"], counts["word_chars"], counts["n_lines"]
    odd_marks = counts["n_odd_marks"] / words
    faults = {
        "symbols": counts["n_symbols"] > 0.2 * words,
        "shouting": counts["n_upper"] > 0.4 * chars,
        "exclamations": counts["n_exclamations"] > 0.3 * words,
        "repeated_lines": (counts["n_dup_lines"] > 0.3 * lines) & (lines > 3),
        "repeated_wording": counts["n_repeat_words"] > 0.2 * words,
        "no_words": (chars > 25 * words) | (chars < 2 * words),
    }
    votes = {name: F.when(fault, -1).otherwise(0) for name, fault in faults.items()}
    votes["punctuation"] = F.when(odd_marks > 0.2, -1).when(odd_marks < 0.05, 1).otherwise(0)
    return {name: F.when(words > 0, vote).otherwise(0).cast("tinyint") for name, vote in votes.items()}


def vote_pattern(counts: Column) -> Column:
    """The votes of all rules as an array, in the order of ``rule_votes``."""
    return F.array(*rule_votes(counts).values())


def estimate_posteriors(patterns: Mapping[tuple[int, ...], int], rounds: int = 200) -> dict[tuple[int, ...], float]:
    """Probability that a text is good, for each pattern of votes.

    ``patterns`` counts the documents with each pattern. For good and for bad
    texts, each rule has a probability of each of its three answers. The start
    takes rules to be right in four of five votes. So many imagined documents as
    a hundredth of all, split in this way, keep rules with few votes sensible and
    hold the meaning of the two classes in place.
    """
    if not patterns:
        return {}
    votes = np.array(list(patterns), dtype=int)
    counts = np.array(list(patterns.values()), dtype=float)
    answers = np.stack([votes == -1, votes == 0, votes == 1], axis=2).astype(float)
    voted = (counts[:, None, None] * answers).sum(0) / counts.sum()
    voting = 1 - voted[:, 1]
    start = np.stack(
        [
            np.stack([0.2 * voting, voted[:, 1], 0.8 * voting], 1),
            np.stack([0.8 * voting, voted[:, 1], 0.2 * voting], 1),
        ]
    )
    start = (start + 1e-6) / (start + 1e-6).sum(2, keepdims=True)
    strength = 1 + counts.sum() / 100
    chances, good = start, 0.8
    posterior = np.full(len(counts), good)
    for _ in range(rounds):
        log = np.einsum("pra,cra->pc", answers, np.log(chances)) + np.log([good, 1 - good])
        updated = 1 / (1 + np.exp(np.clip(log[:, 1] - log[:, 0], -500, 500)))
        weights = np.stack([updated, 1 - updated]) * counts
        seen = np.einsum("cp,pra->cra", weights, answers) + strength * start
        chances = seen / seen.sum(2, keepdims=True)
        good = (weights[0].sum() + 0.8 * strength) / (counts.sum() + strength)
        done = np.abs(updated - posterior).max() < 1e-9
        posterior = updated
        if done:
            break
    return {pattern: float(p) for pattern, p in zip(patterns, posterior, strict=True)}


def fit_posteriors(measured: DataFrame, counts: Column) -> DataFrame:
    """One row for each pattern of votes among the rows: ``votes`` and ``posterior``."""
    rows = measured.groupBy(vote_pattern(counts).alias("votes")).count().collect()
    fitted = estimate_posteriors({tuple(r["votes"]): r["count"] for r in rows})
    return measured.sparkSession.createDataFrame(
        [(list(votes), p) for votes, p in fitted.items()], "votes array<tinyint>, posterior double"
    )


def base_failed(counts: Column) -> Column:
    """Too few words to judge, or too many of them in repeated windows."""
    repeated = 100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"]
    return (counts["n_words"] < LEAST_WORDS) | repeated


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text passes, columns unchanged.

    Texts are measured twice, once to fit and once to filter, so that they need
    not be moved or stored in between.
    """
    rows = documents.select(F.struct("*").alias("row"), measure(F.col("text")).alias("counts"))
    posteriors = fit_posteriors(rows.select("counts"), F.col("counts"))
    # One row for each pattern of votes: at most three to the power of the number of rules.
    judged = rows.withColumn("votes", vote_pattern(F.col("counts"))).join(F.broadcast(posteriors), "votes")
    return judged.where((F.col("posterior") >= LEAST_POSTERIOR) & ~base_failed(F.col("counts"))).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, votes, probability of being good and verdict of every document."""
    ensure_checkpoint_dir(spark)
    documents = read_table(spark, tables_dir, "documents")
    measured = documents.select("doc_id", measure(F.col("text")).alias("counts")).checkpoint()
    counts = F.col("counts")
    posteriors = fit_posteriors(measured, counts)
    judged = measured.withColumn("votes", vote_pattern(counts)).join(F.broadcast(posteriors), "votes")
    return judged.select(
        "doc_id",
        *(counts[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed(counts).alias("base_failed"),
        (~base_failed(counts) & (F.col("posterior") >= LEAST_POSTERIOR)).alias("kept"),
        "posterior",
        "votes",
    )
