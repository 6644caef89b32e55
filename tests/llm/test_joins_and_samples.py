"""N-gram join, importance resampling and token alignment against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weblens.llm import importance, ngram_join, token_alignment

SCHEMA = "doc_id bigint, text string, lang string, size int, node string, row string, total int, pairs string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioulmnrst", k=pick.randint(2, 8))) for _ in range(words))


def changed(text: str, seed: int, n: int) -> str:
    """The text with ``n`` words replaced."""
    words, pick = text.split(), random.Random(seed)
    for place in pick.sample(range(len(words)), n):
        words[place] = f"w{seed}x{place}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base, other = prose(1, 300), prose(2, 90)
    texts = [(i, changed(base, i, i % 8)) for i in range(40)]
    # A chain: each text is close to the next, the first far from the last.
    chain = other
    for i in range(50, 60):
        chain = changed(chain, i, 1)
        texts.append((i, chain.upper() if i % 2 else chain))
    texts += [
        (61, None),
        (62, ""),
        (63, " \n\t "),
        (64, "two words"),
        (65, "Two\nWORDS"),
        (66, "one"),
        (67, base),
        (67, other),
        (67, other),
        (None, other),
        (None, "no other text has these words"),
        (68, "é" * 60 + " ÀÉ été été x " + other[:300]),
        (69, "line one\nline two\n\n!!\nline one\r\nline one"),
        (70, "<|endoftext|> <s> </s>  two  spaces\ttab ▁ \x00 end"),
        (71, "日本語のテキスト 😀👍🏽 " * 30),
        (72, " leading and trailing "),
        (73, "a" * 5000 + " " + "7" * 3000),
        (74, prose(3, 20000)),
    ]
    return [(i, t, None, 7, "n", "r", 1, "p") for i, t in texts]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def answers(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


def components(texts, shingle_words, percent):
    """Smallest id that links reach, comparing all pairs of texts."""
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(shingle_words, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = defaultdict(list)
    for (doc_id, _), g in zip(texts, group, strict=True):
        ids[g].append(doc_id)
    least = {g: min((i for i in found if i is not None), default=None) for g, found in ids.items()}
    return [(doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(texts, sets, group, strict=True)]


@pytest.mark.parametrize("percent", [90, 70])
def test_join_equals_a_comparison_of_all_pairs(rows, documents, percent):
    got = answers(ngram_join.join_similar(documents, least_percent=percent), "doc_id", "n_shingles", "component_id")
    assert got == sorted(components([r[:2] for r in rows], 3, percent), key=repr)


def test_only_wanted_texts_are_moved_to_be_compared(spark):
    made_up = spark.range(2000).selectExpr("id AS doc_id", "concat('made up ', id) AS text")
    node = F.struct(F.col("doc_id").alias("id"), F.lit(b"").alias("set_key")).alias("node")
    nodes = made_up.where("doc_id % 500 = 0").select(node, F.xxhash64("text").alias("text_key"))
    texts = {row["text"] for row in ngram_join._texts(nodes, made_up).collect()}
    assert texts >= {"made up 0", "made up 500", "made up 1000", "made up 1500"}
    assert len(texts) < 10


def test_sets_of_one_prefix_are_compared_with_each_other(spark):
    """All texts share their rarest words, and fall into two families by the frequent ones."""
    rare, common = prose(5, 40), [prose(6, 200), prose(7, 200)]
    texts = [(i, f"{rare} {changed(common[i % 2], i, 2)}") for i in range(30)]
    texts += [(100 + i, common[i % 2]) for i in range(60)]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    got = answers(ngram_join.join_similar(frame), "doc_id", "n_shingles", "component_id")
    assert got == sorted(components(texts, 3, 90), key=repr)


def test_texts_meet_in_rare_words_that_no_other_text_has(spark):
    """Three texts share all their rare words; only the last two are similar."""
    rare, start = prose(8, 40), prose(9, 2)
    common = [f"{start} {prose(seed, 200)}" for seed in (10, 11)]
    common.append(f"{start} {changed(prose(11, 200), 12, 1)}")
    texts = [(i, f"{rare} {text}") for i, text in enumerate(common)]
    texts += [(100 + i, common[i % 3]) for i in range(60)]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(1)
    got = answers(ngram_join.join_similar(frame), "doc_id", "n_shingles", "component_id")
    assert got == sorted(components(texts, 3, 90), key=repr)


def test_only_ngrams_that_similar_sizes_share_are_kept(spark):
    """Groups a and b have sizes that similar sets may have; c is too small for them."""
    rows = [(1, "a", 100, 2), (1, "b", 105, 0), (1, "c", 60, 0), (2, "a", 100, 3), (2, "c", 60, 1)]
    tokens = spark.createDataFrame(rows, "token long, group string, size int, place int")
    kept = ngram_join._with_partners(tokens, 90).where("has_partner").select("token", "group")
    assert {tuple(r) for r in kept.collect()} == {(1, "a"), (1, "b")}


def test_parities_differ_in_no_more_bits_than_sets():
    draw = np.random.default_rng(3)
    a = np.unique(draw.integers(0, 1 << 63, 900).astype(np.uint64))
    b = np.union1d(a[40:], draw.integers(0, 1 << 63, 25).astype(np.uint64))
    apart = (ngram_join.parities(a) ^ ngram_join.parities(b)).view(np.uint64)
    assert 0 < np.bitwise_count(apart).sum() <= len(np.setxor1d(a, b))


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_draw(texts, target, percent, least_words, seed, buckets):
    """Every text in features anew; no lines, no sums shared."""

    def features(text):
        words = words_of(text)
        runs = words + [" ".join(pair) for pair in zip(words, words[1:], strict=False)]
        return [zlib.crc32(run.encode()) % buckets for run in runs]

    have = Counter(f for _, text in texts for f in features(text))
    want = Counter(f for text in target for f in features(text))
    s, t = sum(have.values()), sum(want.values())
    out = []
    for doc_id, text in texts:
        found = features(text)
        gains = [math.floor(1000 * math.log((want[f] + 1) * (s + buckets) / ((have[f] + 1) * (t + buckets)))) for f in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, len(found), weight, score, None])
    long_enough = [row for row, (_, text) in zip(out, texts, strict=True) if len(words_of(text)) >= least_words]
    long_enough.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(long_enough[: percent * len(long_enough) // 100], 1):
        row[4] = rank
    return [tuple(row) for row in out]


@pytest.mark.parametrize("buckets", [50, 10_000, 100_000])
def test_drawn_documents_equal_a_plain_count(spark, rows, documents, buckets):
    target = ["Line one", None, "", rows[50][1], "line two\nline one"]
    frame = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    got = importance.draw_like(documents, frame, percent=40, least_words=6, seed=3, buckets=buckets)
    want = plain_draw([r[:2] for r in rows], target, 40, 6, 3, buckets)
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    # Rows that are equal in all but the rank may take each other's.
    assert answers(got, *columns[:4]) == sorted((r[:4] for r in want), key=repr)
    assert answers(got.where("rank is not null"), "rank", "score") == sorted(
        ((r[4], r[3]) for r in want if r[4]), key=repr
    )


@pytest.fixture(scope="module")
def tokenizers(spark):
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.read_tokenizers(spark, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")


def plain_alignment(texts):
    """Groups by walking through both token lists, with the vocabularies' own libraries and files."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # The printable stand-ins of byte-level vocabularies: visible Latin-1 characters mean themselves.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [i for i in range(256) if i not in shown]
    byte_of = {chr(i): i for i in shown} | {chr(256 + n): i for n, i in enumerate(hidden)}

    def piece_bytes(piece):
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        groups, spaced = [], (" " + (text or "")).encode()
        if text:
            left = a.encode(spaced.decode(), add_special_tokens=False)
            right = b.encode(text)
            cut = [
                [(i, bytes(byte_of[c] for c in token)) for i, token in zip(left.ids, left.tokens, strict=True)],
                [(i, piece_bytes(b.id_to_piece(i))) for i in right],
            ]
            if all(b"".join(part for _, part in side) == spaced for side in cut):
                ends = []
                for side in cut:
                    at, of = 0, {}
                    for i, part in side:
                        at += len(part)
                        of[at] = i
                    ends.append(of)
                group = ([], [])
                for end in sorted({*ends[0], *ends[1]}):
                    for side in (0, 1):
                        if end in ends[side]:
                            group[side].append(ends[side][end])
                    if end in ends[0] and end in ends[1]:
                        groups.append(group)
                        group = ([], [])
        found.append(groups)
    counts = Counter(pair for groups in found for pair in {(x, y) for g in groups for x in g[0] for y in g[1]})
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for groups in found:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            sum(len(g[0]) for g in groups),
            sum(len(g[1]) for g in groups),
            len(groups),
            len(links),
            sum(counts[link] == best[link[0]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("block_pairs", [1 << 22, 700])
def test_alignment_equals_a_walk_through_both_token_lists(rows, documents, tokenizers, block_pairs):
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = answers(token_alignment.align_tokens(documents, tokenizers, block_pairs), "doc_id", *columns)
    want = [(r[0], *found) for r, found in zip(rows, plain_alignment([r[1] for r in rows]), strict=True)]
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("piece", [1, 2, 7, 64, 10_000])
def test_pieces_of_the_merge_give_the_groups_of_the_whole(piece):
    draw = np.random.default_rng(piece)
    for _ in range(20):
        a, b = (np.append(np.flatnonzero(draw.random(300) < share), 300) for share in draw.random(2))
        cut_a, cut_b = token_alignment.diagonal_cuts(a, b, piece)
        work = np.diff(cut_a) + np.diff(cut_b)
        assert work.max() <= piece + 1 and work.sum() == len(a) + len(b)
        shared = np.intersect1d(a, b)
        of_a, of_b = token_alignment.group_numbers(a, b, piece)
        assert (of_a == np.searchsorted(shared, a)).all() and (of_b == np.searchsorted(shared, b)).all()


def test_a_long_stretch_without_shared_ends_is_linked_in_blocks(tokenizers, monkeypatch):
    texts = ["many words " * 200, "x"]
    whole = tokenizers.aligned(texts)
    monkeypatch.setattr(token_alignment, "LINK_BLOCK", 13)
    assert tokenizers.aligned(texts).equals(whole)


def test_empty_tables(spark, tokenizers):
    none = spark.createDataFrame([], SCHEMA)
    assert ngram_join.join_similar(none).isEmpty()
    assert importance.draw_like(none, none).isEmpty()
    assert token_alignment.align_tokens(none, tokenizers).isEmpty()
    some = spark.createDataFrame([(1, None)], "doc_id bigint, text string")
    assert importance.draw_like(some, none).select("weight", F.isnull("rank")).first() == (0, True)
