"""Main text of web pages through wrappers: union-free regular expressions inferred for each host.

A page is read as a stream of slots: one for each run of text blocks, named by the
elements around it, such as ``html/body/article/p``. Streams of the same host are
aligned one after the other. Slots that repeat become repeated groups, slots that
one stream lacks become optional ones, and a slot whose text differs between pages
becomes a text slot. The result is one wrapper a host, without alternatives.

Partial wrappers are inferred where the pages are and then aligned with each other
in two rounds, so a host with most of the pages never meets in one task.

The wrapper tells where the main text of a page lies:

* in its ``article`` or ``main`` elements, if the text slots of the host hold at least
  as much text in such elements as outside them;
* otherwise, and on a page without such elements, from the first text slot of the host
  to the last one. What stands before and after with the same text on every page is
  template text, unless it makes up more than three quarters of the page: then the
  pages are copies of one content.

Every block in this region is kept, also a subhead or a line that many pages share,
except in navigation, headers, footers, asides and forms. Class names only hint
at notices, adverts and reader comments: an element named so is left out if it holds
at most half of the text on the pages that have it.

Defined results for unusual rows: null, empty and text-less html give an empty
text; pages without a host share one wrapper; unclosed elements end with their
parent or with the next element of their kind; repeated rows give equal answers;
an attribute value whose quote never closes ends with its tag; an empty table gives an
empty result.
"""

from __future__ import annotations

import difflib
import hashlib
import html
import itertools
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.sources.tables import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # A quote opens a value only after "=", and closes it only where the tag can go on.
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:=\s*\"[^\"]*\"(?=[\s/>])|=\s*'[^']*'(?=[\s/>])|[^>])*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that format text inside a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that have no content.
VOID = frozenset("area base br col embed hr input link meta param source track".split())
#: Elements that end where the next of the same group starts.
SELF_ENDING = {"p": "p", "li": "li", "dt": "d", "dd": "d", "tr": "tr", "td": "t", "th": "t", "option": "option"}
#: Elements that are never main text, and words in class, id and role that hint at it.
OTHER_ELEMENTS = frozenset("head nav header footer aside form button dialog menu".split())
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promotion related replies reply respond search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: First words of names that mark reader comments, which are often articles of their own.
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
#: Template text makes up at most this share of a page; if more is shared, the pages are copies of one content.
MOST_TEMPLATE = 0.75
#: Page structures of a host that are held before they are aligned.
HELD_STRUCTURES = 64
DIGEST_BITS = 48
LONGEST_GROUP = 12
MERGE_PARTS = 256

#: (slot name or tuple of items, optional, repeated, digest of its text or None for a text slot, characters)
Item = tuple
Run = tuple[str, list[str]]  # slot and the texts of its neighbouring blocks


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """``(slot, text)`` of every block of a page that has text, in page order."""
    blocks: list[tuple[str, str]] = []
    path: list[tuple[str, str]] = []
    text: list[str] = []

    def end_block() -> None:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if joined:
                blocks.append(("/".join(label for _, label in path), joined))

    def leave(depth: int) -> None:
        del path[depth:]

    position = 0
    page = page or ""
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            text.append(page[position : match.start()])
        position = match.end()
        name = (match["name"] or "").lower()
        if not name or name in INLINE:
            continue
        if name == "br":
            text.append(" ")
            continue
        end_block()
        if match["end"]:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == name), None)
            if depth is not None:
                leave(depth)
        elif name not in VOID:
            kind = SELF_ENDING.get(name)
            if kind and path and SELF_ENDING.get(path[-1][0]) == kind:
                leave(len(path) - 1)
            names = " ".join("".join(found) for found in _NAMES.findall(match["rest"])) if match["rest"] else ""
            path.append((name, ".".join([name, *re.sub(r"[/.\d]+", " ", names).split()])))
    text.append(page[position:])
    end_block()
    return blocks


def page_runs(page: str | None) -> list[Run]:
    """Blocks of a page, neighbours of the same slot together."""
    runs = itertools.groupby(page_blocks(page), key=lambda block: block[0])
    return [(slot, [text for _, text in blocks]) for slot, blocks in runs]


def _digest(texts: list[str]) -> int:
    joined = "\n".join(texts).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(joined, digest_size=DIGEST_BITS // 8).digest())


def _size(runs: Iterable[Run]) -> int:
    return sum(len(text) for _, texts in runs for text in texts)


def _shape(item: Item) -> object:
    return item[0] if isinstance(item[0], str) else tuple(map(_shape, item[0]))


def _merge(a: Item, b: Item) -> Item:
    inner = a[0] if isinstance(a[0], str) else tuple(map(_merge, a[0], b[0]))
    return inner, a[1] or b[1], a[2] or b[2], a[3] if a[3] == b[3] else None, a[4] + b[4]


def fold_repeats(items: list[Item]) -> list[Item]:
    """Equal neighbours, alone or in groups, as one repeated item."""
    width = 1
    while width <= min(LONGEST_GROUP, len(items) // 2):
        shapes, folded, at = [_shape(i) for i in items], [], 0
        while at < len(items):
            unit, after = items[at : at + width], at + width
            while after + width <= len(items) and shapes[after : after + width] == shapes[at : at + width]:
                unit = list(map(_merge, unit, items[after : after + width]))
                after += width
            if after == at + width:
                folded.append(items[at])
                at += 1
                continue
            folded.append((*unit[0][:2], True, *unit[0][3:]) if width == 1 else (tuple(unit), False, True, None, 0))
            at = after
        # A fold can bring shorter repeats together.
        width = 1 if len(folded) < len(items) and width > 1 else width + 1
        items = folded
    return items


def _with_groups_of(model: list[Item], items: list[Item]) -> list[Item]:
    """``items``, in which what stands once is a group where ``model`` repeats it as one."""
    for group in {_shape(item): item for item in model if not isinstance(item[0], str)}.values():
        unit, at, grouped = _shape(group), 0, []
        while at < len(items):
            part = items[at : at + len(unit)]
            if tuple(map(_shape, part)) == unit:
                grouped.append((tuple(part), False, False, None, 0))
                at += len(unit)
            else:
                grouped.append(items[at])
                at += 1
        items = grouped
    return items


def align(wrapper: list[Item], other: list[Item]) -> list[Item]:
    """One wrapper for both: what only one of them has becomes optional."""
    wrapper, other = _with_groups_of(other, wrapper), _with_groups_of(wrapper, other)
    matcher = difflib.SequenceMatcher(None, list(map(_shape, wrapper)), list(map(_shape, other)), autojunk=False)
    aligned: list[Item] = []
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            aligned += map(_merge, wrapper[a:b], other[c:d])
        else:
            aligned += [(item[0], True, *item[2:]) for item in wrapper[a:b] + other[c:d]]
    return fold_repeats(aligned)


def _leaves(items: Iterable[Item], optional: bool = False) -> Iterator[Item]:
    """Single slots of a wrapper in order; those in optional groups are optional too."""
    for item in items:
        if isinstance(item[0], str):
            yield (item[0], optional or item[1], *item[2:])
        else:
            yield from _leaves(item[0], optional or item[1])


class Wrapper:
    """The wrapper of the pages seen so far, and how much text the elements with telling names hold."""

    def __init__(self) -> None:
        self._aligned: list[Item] | None = None
        self._held: dict[tuple, list[Item]] = {}  # pages of equal structure, merged slot by slot
        self.hinted: dict[str, list[int]] = {}  # element: [characters in it, characters of the pages that have it]

    def add_page(self, page: str | None) -> None:
        runs = page_runs(page)
        if not runs:
            return
        main = main_runs(runs)
        inside: Counter[str] = Counter()
        for run in main:
            for element in hinted_elements(run[0]) or ():
                inside[element] += _size([run])
        total = _size(main)
        self._add_hinted((element, size, total) for element, size in inside.items())
        self._hold([(run[0], False, len(run[1]) > 1, _digest(run[1]), _size([run])) for run in runs])

    def _hold(self, items: list[Item]) -> None:
        structure = tuple(map(_shape, items))
        known = self._held.get(structure)
        self._held[structure] = items if known is None else list(map(_merge, known, items))
        if len(self._held) > HELD_STRUCTURES:
            self._align_held()

    def _align_held(self) -> None:
        for items in self._held.values():
            folded = fold_repeats(items)
            self._aligned = folded if self._aligned is None else align(self._aligned, folded)
        self._held.clear()

    def _add_hinted(self, elements: Iterable[tuple[str, int, int]]) -> None:
        for element, size, total in elements:
            known = self.hinted.setdefault(element, [0, 0])
            known[0] += size
            known[1] += total

    @property
    def items(self) -> list[Item]:
        self._align_held()
        return self._aligned or []

    def to_json(self) -> str:
        return json.dumps([self.items, [[name, *sizes] for name, sizes in sorted(self.hinted.items())]])

    def add_json(self, stored: str) -> None:
        def restored(item: list) -> Item:
            return (item[0] if isinstance(item[0], str) else tuple(map(restored, item[0])), *item[1:])

        items, hinted = json.loads(stored)
        self._add_hinted(hinted)
        if items:
            other = [restored(item) for item in items]
            self._aligned = align(self.items, other) if self.items else other

    def rules(self) -> str:
        """Where the main text of the host's pages lies, in stored form.

        These are the named elements that are not main text, whether articles are, and
        the template text before the first text slot and after the last one.
        """
        others = {element for element, (size, total) in self.hinted.items() if 2 * size <= total}
        possible = []
        for leaf in _leaves(self.items):
            hinted = hinted_elements(leaf[0])
            if hinted is not None and others.isdisjoint(hinted):
                possible.append(leaf)
        varied = [leaf for leaf in possible if leaf[3] is None]
        in_articles = sum(leaf[4] for leaf in varied if in_article(leaf[0]))
        articles = 2 * in_articles >= sum(leaf[4] for leaf in varied)

        def before_text_slots(leaves: Iterable[Item]) -> list[tuple[str, int]]:
            fixed = itertools.takewhile(lambda leaf: leaf[3] is not None, leaves)
            return [(slot, text) for slot, optional, _, text, _ in fixed if not optional] if varied else []

        return json.dumps([sorted(others), articles, before_text_slots(possible), before_text_slots(reversed(possible))])

    def pattern(self) -> str:
        """The wrapper written as a regular expression over slots."""

        def written(item: Item) -> str:
            inner = item[0] if isinstance(item[0], str) else " ".join(map(written, item[0]))
            # A group that neither repeats nor is missing anywhere needs no brackets.
            mark = {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}[item[1], item[2]]
            return f"({inner}){mark}" if mark else inner

        return " ".join(map(written, self.items))


def in_article(slot: str) -> bool:
    return any(part.split(".")[0] in ("article", "main") for part in slot.split("/"))


@lru_cache(maxsize=65536)
def hinted_elements(slot: str) -> tuple[str, ...] | None:
    """Elements around a slot whose names hint at something other than main text; None in navigation and the like.

    Names of the whole page, and names such as ``with-sidebar``, tell what an
    element contains and not what it is. So do those of an article and of what
    stands around one, unless they begin with a word for reader comments.
    """
    parts = slot.lower().split("/")
    if not OTHER_ELEMENTS.isdisjoint(part.split(".")[0] for part in parts):
        return None
    article = max((i for i, part in enumerate(parts) if in_article(part)), default=-1)
    hinted = []
    for i, part in enumerate(parts):
        name, *names = part.split(".")
        own = [] if name in ("html", "body") else [n for n in names if not re.match("(has|with|no)[-_]", n)]
        words = [re.split("[-_]+", n) for n in own]
        if i <= article:
            found = any(w[0] in COMMENT_WORDS for w in words)
        else:
            found = any(not OTHER_WORDS.isdisjoint(w) for w in words)
        if found:
            hinted.append("/".join(parts[: i + 1]))
    return tuple(hinted)


def main_runs(runs: list[Run], articles: bool = True) -> list[Run]:
    """Runs that can be main text by their elements: those in an article, if ``articles`` count and the page has one."""
    possible = [run for run in runs if hinted_elements(run[0]) is not None]
    return [run for run in possible if articles and in_article(run[0])] or possible


@lru_cache(maxsize=256)
def _restored_rules(rules: str) -> tuple[frozenset[str], bool, list[list], list[list]]:
    others, articles, leading, trailing = json.loads(rules)
    return frozenset(others), articles, leading, trailing


def _without_template(runs: list[Run], leading: list[list], trailing: list[list]) -> list[Run]:
    """``runs`` without the template text of the host around them."""
    slots = [[slot, _digest(texts)] for slot, texts in runs]
    start, end = 0, len(runs)
    template = set()
    for fixed in leading:
        if fixed in slots[start:end]:
            start = slots.index(fixed, start) + 1
            template.add(start - 1)
    for fixed in trailing:
        if fixed in slots[start:end]:
            end = max(i for i in range(start, end) if slots[i] == fixed)
            template.add(end)
    kept = [run for i, run in enumerate(runs) if i not in template]
    return kept if _size(kept) >= (1 - MOST_TEMPLATE) * _size(runs) else runs


def main_text(page: str | None, rules: str) -> str:
    """The main text of a page under the rules of its host's wrapper, one line a block."""
    others, articles, leading, trailing = _restored_rules(rules)
    main = main_runs(page_runs(page), articles)
    kept = [run for run in main if others.isdisjoint(hinted_elements(run[0]) or ())]
    if not (articles and any(in_article(slot) for slot, _ in main)):
        kept = _without_template(kept, leading, trailing)
    return "\n".join(text for _, texts in kept for text in texts)


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _wrap_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    wrappers: dict[str, Wrapper] = {}
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"], strict=True):
            wrappers.setdefault(host, Wrapper()).add_page(page)
    rows = [(host, wrapper.to_json()) for host, wrapper in wrappers.items()]
    yield pd.DataFrame(rows, columns=["host", "wrapper"])


def _aligned(group: pd.DataFrame) -> Wrapper:
    wrapper = Wrapper()
    for stored in sorted(group["wrapper"]):
        wrapper.add_json(stored)
    return wrapper


def _align_group(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [_aligned(group).to_json()]})


def _rules_of_group(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": group["host"].iloc[:1], "rules": [_aligned(group).rules()]})


def infer_rules(pages: DataFrame) -> DataFrame:
    """``host`` and the ``rules`` of its wrapper for all hosts of ``pages`` (url, html)."""
    schema = "host string, wrapper string"
    partial = pages.select(url_host(F.col("url")).alias("host"), "html").mapInPandas(_wrap_pages, schema)
    part = F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_PARTS))
    return (
        partial.groupBy("host", part).applyInPandas(_align_group, schema)
        .groupBy("host").applyInPandas(_rules_of_group, "host string, rules string")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html, others) as column ``row`` with its main ``text``."""

    def texts(htmls: pd.Series, rules: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, r) for h, r in zip(htmls, rules, strict=True)], dtype=object)

    rows = pages.select(F.struct("*").alias("row"), url_host(F.col("url")).alias("host"))
    extracted = F.pandas_udf(texts, "string")(F.col("row.html"), F.col("rules"))
    return rows.join(infer_rules(pages), "host").select("row", extracted.alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    extracted = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return extracted.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
