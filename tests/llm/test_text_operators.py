"""The text operators against plain versions of what they compute, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import time
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weblens.llm import (
    decontaminate,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeats,
    sharding,
    token_counts,
    warc,
    wrappers,
)
from weblens.llm.components import connected_components
from weblens.llm.suffix_array import suffix_array

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, band int"


def prose(seed: int, words: int) -> str:
    """Made-up words with a capital and a stop for each ten."""
    pick = random.Random(seed)
    names = ["".join(pick.choices("aeioulmnrst", k=pick.randint(2, 8))) for _ in range(words)]
    return " ".join(n.capitalize() if i % 10 == 0 else n + "." * (i % 10 == 9) for i, n in enumerate(names))


@pytest.fixture(scope="module")
def rows():
    base, other = prose(1, 300), prose(2, 200)
    words = base.split()
    near = " ".join([*words[:100], "changed", *words[101:]])
    texts = [
        (1, base),
        (2, near),
        (3, base),
        (4, other),
        (4, prose(3, 80)),
        (5, None),
        (6, ""),
        (None, other + " tail"),
        (7, "é" * 60 + " word " + other[:400]),
        (8, "x " * 400),
        (8, "x " * 400),
        (9, prose(4, 30) + "\nReleased under the MIT License.\n" + prose(5, 5000)),
        (10, " \n\t "),
    ]
    return [(i, t, None, None if i == 4 else f"s{(i or 0) % 3}", None, "r", 1) for i, t in texts]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("text-tables")
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    items = [(1, " ".join(prose(2, 200).split()[50:75])), (2, "no such words"), (3, None), (1, "changed")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no-rows")
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        quality.document_quality,
        warc.archived_pages,
        sharding.document_shards,
        licenses.document_licenses,
        near_duplicates.document_groups,
        wrappers.page_texts,
        repeats.documents_without_repeats,
        decontaminate.benchmark_overlap,
        mixing.mixed_documents,
    ],
)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_suffix_array_equals_sorted_suffixes():
    pick = random.Random(7)
    for _ in range(2000):
        text = [pick.randint(1, pick.choice([1, 2, 4])) for _ in range(pick.randint(0, 20))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_array_is_faster_than_sorting_the_strings_one_by_one():
    text = "".join(prose(k, 400) for k in range(60)).encode()
    symbols = [byte + 1 for byte in text] + [0]

    def seconds(work):
        times = []
        for _ in range(3):
            began = time.process_time()
            work()
            times.append(time.process_time() - began)
        return min(times)

    one_by_one = seconds(lambda: sorted(range(len(text)), key=lambda i: text[i : i + 50]))
    assert seconds(lambda: suffix_array(symbols)) < one_by_one


def test_repeats_equal_a_search_for_every_string(spark, rows, tables):
    last = 1 << 62
    first: dict[bytes, int] = {}
    data = [(last if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    for doc, text in data:
        for k in range(len(text) - 49):
            first[text[k : k + 50]] = min(doc, first.get(text[k : k + 50], doc))
    wanted = Counter()
    for doc, text in data:
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < doc:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(c for c, out in zip(text, gone, strict=True) if not out)
        spans = sum(1 for k, out in enumerate(gone) if out and not (k and gone[k - 1]))
        wanted[None if doc == last else doc, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeats.documents_without_repeats(spark, tables).collect())) == wanted


def test_repeats_move_the_texts_once(spark, tables):
    cut = repeats.documents_without_repeats(spark, tables)
    cut.collect()
    plan = cut._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan


def test_size_estimates_do_not_grow_with_the_steps_of_a_component_search(spark):
    chain = spark.range(300).selectExpr("id * 7 % 301 AS a", "(id + 1) * 7 % 301 AS b")
    found = connected_components(chain)
    assert {row["component"] for row in found.collect()} == {0}
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, rows, tables):
    sets = []
    for doc, text, *_ in rows:
        words = (text or "").lower().split()
        sets.append((doc, frozenset(zip(words, words[1:], strict=False)) or frozenset(words[:1])))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    wanted = Counter()
    for i, (doc, a) in enumerate(sets):
        ids = [d for (d, _), g in zip(sets, group, strict=True) if g == group[i] and d is not None]
        component = min(ids, default=None) if a else doc
        wanted[doc, len(a), component, doc is not None and doc == component] += 1
    assert Counter(map(tuple, near_duplicates.document_groups(spark, tables).collect())) == wanted


def test_similar_sets_meet_in_their_rare_shingles():
    pick = np.random.default_rng(3)
    counters = pick.integers(1, 50, near_duplicates.COUNTERS)
    linked = 0
    for _ in range(2_000):
        pool = pick.choice(1 << 40, pick.integers(1, 60), replace=False).astype(np.uint64)
        sets = sorted((np.sort(pool[pick.random(len(pool)) < 0.92]) for _ in range(2)), key=len)
        shared, total = len(np.intersect1d(*sets)), len(np.union1d(*sets))
        if not shared or 100 * shared < 80 * total:
            continue
        linked += 1
        (small, fits), (large, largest) = (near_duplicates.rare_shingles(s, counters, 80) for s in sets)
        visited = set(large[largest >= len(sets[0])].tolist())
        assert visited & set(small[fits == len(sets[0])].tolist())
    assert linked > 500


def test_one_row_of_each_near_duplicate_group_stays(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[1] == 1 and ids[2] == ids[3] == 0 and ids[8] == 1 and ids[5] == ids[6] == ids[10] == 1


def test_benchmark_windows(spark, tables):
    found = {(r.doc_id, r.n_words): r for r in decontaminate.benchmark_overlap(spark, tables).collect()}
    assert found[4, 200].n_hit == 25 and found[4, 200].items_sha256 == hashlib.sha256(b"1").hexdigest()
    assert found[2, 300].n_hit == 1 and found[2, 300].contaminated
    assert not found[1, 300].contaminated and found[5, 0].n_words == 0


def test_window_search_equals_plain_search():
    pick = random.Random(3)
    for _ in range(300):
        items = [(i, " ".join(pick.choices("abc", k=pick.randint(0, 14)))) for i in range(4)]
        text = " ".join(pick.choices("abc", k=40))
        words, hit, ids = text.split(), set(), set()
        for item, other in items:
            own = other.split()
            size = min(4, len(own))
            for k in range(len(own) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[k : k + size]:
                        hit |= set(range(at, at + size))
                        ids.add(str(item))
        assert decontaminate.WindowSearch(items, 4).search(text) == (40, sorted(hit), sorted(ids))


def test_shards_are_even_and_positions_have_no_gaps(spark, rows, tables):
    shards = sharding.document_shards(spark, tables).collect()
    sizes = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in shards) == sizes
    for shard in {r.shard for r in shards}:
        places = sorted(r.slot for r in shards if r.shard == shard)
        assert places == list(range(len(places)))
    # No shard is above the mean by more than one slot.
    loads, slots = Counter(), Counter()
    for r in shards:
        loads[r.shard] += r["size"]
        slots[r.virtual_slot] += r["size"]
    assert max(loads.values()) <= sum(loads.values()) / sharding.SHARDS + max(slots.values())


def test_rebalancing_moves_few_slots(spark):
    even = sharding.even_slot_map(spark, 4, 64)
    load = spark.range(64).selectExpr("id AS virtual_slot", "IF(id % 4 = 0, 30L, 10L) AS bytes")
    after = sharding.rebalance_slot_map(even, load, 4)
    moved = after.alias("a").join(even.alias("b"), "virtual_slot").where("a.shard <> b.shard").count()
    loads = [r[0] for r in after.join(load, "virtual_slot").groupBy("shard").agg({"bytes": "sum"}).select("sum(bytes)").collect()]
    assert max(loads) - min(loads) <= 30 and 0 < moved <= 32


def test_later_runs_edit_the_stored_slot_map(spark, tmp_path):
    path = str(tmp_path / "slots")
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('x', 50 + CAST(id % 97 AS INT)) AS text")

    sizes = Counter()

    def shards(rows, count):
        placed = sharding.shard_documents(rows, count, path).collect()
        sizes.clear()
        sizes.update({slot: 0 for slot in {r.virtual_slot for r in placed}})
        for r in placed:
            sizes[r.virtual_slot] += len(r.text) + 1
        return {r.virtual_slot: r.shard for r in placed}

    def moved(before, after):
        return sum(sizes[slot] for slot, shard in before.items() if after[slot] != shard) / sum(sizes.values())

    first = shards(docs.where("doc_id < 5000"), 4)
    grown = shards(docs, 4)
    assert moved(first, grown) < 0.15
    # A fifth shard takes a fifth of the bytes, and hardly any others move.
    wider = shards(docs, 5)
    assert 0.19 < moved(grown, wider) < 0.25
    assert {r.version for r in spark.read.parquet(path).select("version").distinct().collect()} == {0, 1, 2, 3}


@pytest.mark.parametrize(
    "weights",
    [{"a": 5.0, "b": 3.0, None: 1.0, "c": 0.5}, {"a": 0.7183, "b": 0.2814, "c": 0.0003}, {f"s{i}": 1 / (i + 1) for i in range(9)}],
)
def test_no_source_strays_a_block_from_its_weight(weights):
    slots, total = 1_000_000, sum(map(Fraction, weights.values()))
    placed = mixing.pfair_schedule(weights, slots)
    assert sorted(slot for own in placed.values() for slot in own) == list(range(slots))
    for source, own in placed.items():
        share = float(Fraction(weights[source]) / total)
        count, due = np.arange(1, len(own) + 1), np.array(own) * share
        # Just before and just after each slot of the source; in between it only falls behind.
        assert (np.abs(count - 1 - due) < 1).all() and (np.abs(count - due - share) < 1).all()


def test_blocks_follow_the_weights_until_a_source_is_used_up(spark):
    weights = {"a": 3.0, "b": 1.0}
    rows = spark.createDataFrame([("a" if i % 3 else "b", i) for i in range(300)], "source string, n long")
    mixed = mixing.mix_sources(rows, weights, F.lit(1), F.xxhash64("n"), block_bytes=10).collect()
    blocks = {(r.source, r.block): r.mix_slot for r in mixed}
    assert Counter(r.mix_slot for r in mixed) == dict.fromkeys(blocks.values(), 10)
    # 20 blocks of a and 10 of b; a is used up after 27 slots at most.
    for now in range(1, 26):
        assert abs(sum(s == "a" and slot < now for (s, _), slot in blocks.items()) - 0.75 * now) < 1
    block_bytes, on_target = mixing.mix_plan({"a": 20 * mixing.BLOCK_BYTES, "b": 1 << 40}, weights)
    assert block_bytes == mixing.BLOCK_BYTES and 26 <= on_target <= 27
    assert mixing.mix_plan({"a": 1 << 50, "b": 1 << 50}, weights)[0] >= (1 << 50) // mixing.MOST_SLOTS


def test_mixing_keeps_all_rows(spark, rows, tables):
    mixed = mixing.mixed_documents(spark, tables).collect()
    assert Counter(r.doc_id for r in mixed) == Counter(r[0] for r in rows)


def test_shards_keep_the_mixed_order(spark, tmp_path):
    # The second of three files is by far the largest, so it is read first.
    sizes = [1] * 40 + [3000] * 40 + [1] * 40
    rows = [(i, prose(i, n), None, "s", None, "r", 1, 7) for i, n in enumerate(sizes)]
    columns = DOCUMENTS + ", mixed_order int"
    spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), columns).write.parquet(f"{tmp_path}/mixed")
    docs = spark.read.parquet(f"{tmp_path}/mixed")
    assert [r.doc_id for r in docs.select("doc_id").collect()] != list(range(120))
    corpus_pipeline.sharded(spark, docs, "").write.parquet(f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "shard", "mixed_order", mixing.stored_order().alias("at"))
    found = stored.collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r.mixed_order)] == list(range(120))
    assert [(r.shard, r.doc_id) for r in sorted(found, key=lambda r: r["at"])] == sorted((r.shard, r.doc_id) for r in found)


def test_archive_round_trip(spark, tmp_path):
    # Made-up pages; two share a payload, one has no html, one row stands twice.
    pages = [(1, "http://a/", "<p>é</p>"), (5, "http://b/", "<p>é</p>"), (2, None, None), (3, "u", "x"), (3, "u", "x")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.write_archive(frame, str(tmp_path / "archive"))
    records = warc.read_records(spark, str(tmp_path / "archive")).collect()
    assert Counter(bytes(r.payload) for r in records) == Counter((p[2] or "").encode() for p in pages)
    headers = {r.header.split("urn:page:")[1].split(">")[0]: r.header for r in records if "revisit" in r.header}
    assert "WARC-Refers-To: <urn:page:5>" in headers["1"] and set(headers) == {"1", "3"}


def test_records_can_be_read_in_a_row(spark, tmp_path):
    # Made-up pages; three share a payload, which holds an empty line as between headers and block.
    same = "<p>é</p>\r\n\r\nWARC/1.1"
    pages = [(1, "http://a/", same), (2, "http://b/", same), (3, "http://c/", same), (4, None, None), (None, "d", "x")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    frame.write.parquet(f"{tmp_path}/pages.parquet")
    warc.write_archive(frame, f"{tmp_path}/archive")
    rebuilt = warc.read_records(spark, f"{tmp_path}/archive").select(warc.record_bytes(F.col("header"), F.col("payload")))
    file, blocks = b"".join(bytes(r[0]) for r in rebuilt.collect()), []
    while file:
        head, file = file.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        blocks.append((fields["WARC-Type"], file[:size].decode()))
        assert {"WARC-Record-ID", "WARC-Date"} <= set(fields)
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
        assert head.startswith(b"WARC/1.1") and file[size : size + 4] == b"\r\n\r\n"
        file = file[size + 4 :]
    assert Counter(blocks) == Counter([("response", same), ("revisit", ""), ("revisit", ""), ("response", ""), ("response", "x")])
    for r in warc.archived_pages(spark, str(tmp_path)).where("page_id is not null").collect():
        payload = (pages[r.page_id - 1][2] or "").encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    told = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    size = len(same.encode())
    assert told[3] == (size, "response", None) and told[1] == told[2] == (size, "revisit", 3) and told[4][0] == 0


def test_quality_rules_find_junk_and_keep_prose(spark):
    # Made-up junk: shouting, and words with symbols attached.
    good = [(i, prose(i, 120)) for i in range(60)]
    loud = [(100 + i, " ".join(w.upper() + "!!" for w in prose(i, 120).split())) for i in range(6)]
    marked = [(200 + i, " ".join(w + "***" for w in prose(i, 120).split())) for i in range(6)]
    frame = spark.createDataFrame(good + loud + marked, "doc_id bigint, text string")
    assert {r.doc_id for r in quality.keep_good(frame).collect()} == {i for i, _ in good}


def test_repeated_words_counts_both_occurrences():
    words = [b"%d" % i for i in range(10)]
    assert quality.repeated_words(words + [b"-"] + words) == 20
    assert quality.repeated_words(words) == 0


def test_main_text_of_unlike_pages(spark):
    # Made-up pages of two hosts, one without article elements.
    article = "<body><nav>Menu</nav><article><h1>A &amp; b</h1><p>One\n two<p>Three<div class='ad'>Buy</div></article></body>"
    plain = "<body class='has-sidebar'><div id=sidebar>Side</div><div><p>Text {0}</p></div><p>Same</p><footer>F</footer>"
    pages = [(1, "http://a/1", article), (2, None, None)]
    pages += [(10 + i, "http://b/x", plain.format(i)) for i in range(6)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    texts = {r.row.page_id: r.text for r in wrappers.extract_main_text(frame).collect()}
    assert texts == {1: "A & b\nOne two\nThree", 2: ""} | {10 + i: f"Text {i}" for i in range(6)}


def texts_of_host(pages):
    wrapper = wrappers.Wrapper()
    for page in pages:
        wrapper.add_page(page)
    return [wrappers.main_text(page, wrapper.rules()) for page in pages]


@pytest.mark.parametrize(
    "page",
    [
        "<body><article class='post tag-search'><p>Long text {0}</p><div class=ad>Buy</div></article>",
        "<body><main><article class=category-social><p>Long text {0}</p></article></main>",
        "<body><div id=layout-sidebar-right><article><p>Long text {0}</p></article></div>",
        "<body><div id=layout-sidebar-right><p>Long text {0}</p><div class=ad>Buy</div></div>",
        "<body><article><p>Long text {0}</p></article><div id=comments><article class=comment>Nice</article></div>",
    ],
)
def test_names_around_the_main_text_do_not_reject_it(page):
    assert texts_of_host([page.format(i) for i in range(3)]) == [f"Long text {i}" for i in range(3)]


@pytest.mark.parametrize("n", [2, 4, 5, 40])
def test_template_text_is_what_different_pages_share(n):
    page = "<body><div>Home</div><h1>Title {0}</h1><div><p>Text {0}</p></div><p>We use cookies</p>"
    assert texts_of_host([page.format(i) for i in range(n)]) == [f"Title {i}\nText {i}" for i in range(n)]
    copies = texts_of_host([page.format(1)] * n)
    assert copies == ["Home\nTitle 1\nText 1\nWe use cookies"] * n


@pytest.mark.parametrize("element", ["article", "div"])
def test_lines_that_pages_share_stay_in_the_text(element):
    # Made-up recipes with the same subheads, an ingredient that all use and a line that some begin with.
    pages, wanted = [], []
    for i in range(12):
        blocks = [("h1", f"Recipe {i}"), ("h2", "Ingredients"), ("li", "Salt"), ("li", f"Herb {i}")]
        blocks += [("h2", "Steps"), *(("p", f"Step {i} {k}") for k in range(1 + i % 4))]
        if i % 3 == 0:
            blocks.insert(1, ("p", "Sent in by a reader"))
        inner = "".join(f"<{name}>{text}</{name}>" for name, text in blocks)
        pages.append(f"<body><div>Home</div><{element}>{inner}</{element}><div>Imprint</div>")
        wanted.append("\n".join(text for _, text in blocks))
    assert texts_of_host(pages) == wanted


def test_articles_that_hold_little_of_the_text_are_not_the_main_region():
    page = "<body><div><h1>Title {0}</h1><p>A long made-up text number {0}</p></div><article>Teaser {0}</article>"
    texts = texts_of_host([page.format(i) for i in range(4)])
    assert texts == [f"Title {i}\nA long made-up text number {i}\nTeaser {i}" for i in range(4)]


@pytest.mark.parametrize(
    "tag", ["<p title=Bob's>", '<p title="a > b">', "<p title='x>y' class=\"z\">", '<p title="open>', "<p title='open>"]
)
def test_quotes_in_tags_leave_no_markup(tag):
    page = f"<body><article>{tag}Hello</p><p class=\"a\">It's <a href='b'>here</a></p></article>"
    assert texts_of_host([page]) == ["Hello\nIt's here"]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_partial_wrappers_give_the_rules_of_one(parts):
    page = "<body><div>Home</div><h1>Title {0}</h1><div><p>Text {0}</p></div><p>We use cookies</p>"
    whole, merged = wrappers.Wrapper(), wrappers.Wrapper()
    partial = [wrappers.Wrapper() for _ in range(parts)]
    for i in range(20):
        whole.add_page(page.format(i))
        partial[i % parts].add_page(page.format(i))
    for part in partial:
        merged.add_json(part.to_json())
    assert merged.rules() == whole.rules()


def test_wrapper_has_repeated_and_optional_groups():
    wrapper = wrappers.Wrapper()
    wrapper.add_page("<body><h2>a</h2><p>b</p><h2>c</h2><p>d</p><footer>e</footer>")
    wrapper.add_page("<body><h2>a</h2><p>b</p>")
    assert wrapper.pattern() == "(body/h2 body/p)+ (body/footer)?"


def test_license_notices(spark, tables):
    found = licenses.document_licenses(spark, tables).collect()
    assert [(r.doc_id, r.family, r.confirmed, r.paragraph) for r in found] == [(9, "MIT", True, 1)]


def test_license_families_on_unseen_sentences(spark):
    # Made-up sentences around real licence names.
    texts = {
        "This software is released under the MIT license": "MIT",
        "Distributed under the Apache License 2.0, see LICENSE": "Apache-2.0",
        "My licence plate was stolen in Berlin.": licenses.UNKNOWN,
        "released under the GPL version 3": "GPL",
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.text: r.family for r in licenses.find_licenses(frame).collect()} == texts
    key_words = spark.createDataFrame([(t,) for n in licenses.NOTICES.values() for t in n], "text string")
    assert key_words.where(~key_words["text"].rlike(licenses.KEY_WORDS)).count() == 0


def test_short_license_notices_are_found(spark):
    # Made-up notices around real licence names; none is among the known notices.
    texts = {
        "Content is available under CC BY-SA 4.0.": "CC-BY-SA",
        "Creative Commons Attribution 4.0 International": "CC-BY",
        "Released under Apache 2.0.": "Apache-2.0",
        "Source code: MIT": "MIT",
        "Files are covered by the Mozilla Public License 2.0": "MPL-2.0",
        "This text is in the public domain": "public-domain",
    }
    assert not set(texts) & {notice for notices in licenses.NOTICES.values() for notice in notices}
    frame = spark.createDataFrame([*enumerate(texts), (9, "Er kam mit dem Zug.")], "doc_id bigint, text string")
    assert {r.text: r.family for r in licenses.find_licenses(frame).collect()} == texts


def test_edited_trees_count_like_a_new_text():
    ranks = {bytes([b]): b for b in range(256)} | {b"th": 256, b"the": 257, b" the": 258, b"er": 259}
    trees = token_counts.TokenTrees(ranks)
    pick = random.Random(11)
    for _ in range(200):
        text = "".join(pick.choices(["the", " ", "\n", "'s", "é", "12", "!!", "  "], k=pick.choice([0, 3, 700])))
        chars, sums = trees.build(text)
        for _ in range(4):
            start = pick.randint(0, len(text) + 2)
            text, chars, sums, _ = trees.edit(text, chars, sums, start, start + pick.choice([0, 2, 90]), "er 's")
            assert sums[1] == len(trees.encoding.encode_ordinary(text)) and sum(chars) == len(text)
