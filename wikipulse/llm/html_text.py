"""Main text of web pages, without menus, notices and what a site repeats on its pages.

Markup is the first judge: where a page has an article (or main) element, only
text inside it can be the page's own, and elements that are chrome by their
tag, role or class are not.  What is left of every page is compared within its
host.  The token streams of the host's texts are concatenated and sorted into a
suffix array.  Long runs of tokens that most of the host's stories share are the
site's boilerplate, and so are shorter ones that fill a whole block of markup.

A passage that only some pages share belongs to their articles and stays.  Copies
and near copies of a page are one story, so a site that publishes an article
several times does not make it boilerplate.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_RUN = 32  # tokens, a power of two
LEAST_BLOCK = 5
LEAST_STORIES, LEAST_SHARE = 3, 2 / 3
PART_BYTES = 1 << 24
_SKETCH, _ALIKE = 16, 12  # texts are near copies if so many of their smallest hashes agree
# A comment, a tag, or a declaration; a "<" before anything else is text.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*)>|<[!?/][^>]*>", re.S)
_RAW = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe"}
_CHROME = {"nav", "footer", "header", "aside", "form", "button", "select", "menu", "dialog", "head"} | _RAW
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
           "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_NAMES = re.compile(r"(?i)(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
_NAMED = re.compile(
    r"(?i)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|nav\w*|menu|breadcrumbs?|"
    r"sidebar|footer|header|masthead|comments?|replies|respond|share|social|related|newsletter|subscribe|popup|modal|complementary|contentinfo|search)")
# Words that say so as a part of a name, like comment-list, and first parts that make it a description of the page, like has-sidebar.
_NAMED_PART = re.compile(r"(?i)(?:ads?|advert\w*|sponsor\w*|promo|cookies?|consent|nav|navbar|menu|breadcrumbs?|sidebar|comments?|replies|newsletter|popup|modal)")
_DESCRIBED = {"has", "no", "with", "without", "is", "not", "hide", "show"}
_ARTICLE = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<(article|main)(?=[\s/>])")


def _end_of(page: str, name: str, at: int) -> int:
    """Where the element that opened before `at` closes; the page's end if it never does."""
    depth = 1
    tags = re.compile(rf"(?i)<({'/' if name in _RAW else '/?'}){name}(?![a-z0-9-])[^>]*>")
    for m in tags.finditer(page, at):
        depth += -1 if m[1] else 1
        if not depth:
            return m.end()
    return len(page) if name in _RAW else at


def _named_chrome(attributes: str) -> bool:
    """Whether a class name, id or role says that the element is chrome; has-sidebar only describes a layout."""
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            parts = re.split("[-_]+", name)
            if _NAMED.fullmatch(name) or parts[0].lower() not in _DESCRIBED and any(map(_NAMED_PART.fullmatch, parts)):
                return True
    return False


def blocks_of(page: str) -> tuple[list[str], bool]:
    """Text blocks outside chrome, in page order, and whether they come from an article or main element.

    References are decoded, white space inside a block becomes one space, and
    empty blocks are left out.  A chrome element that never closes only loses
    its tag; script, style and the like run to the end of the page.  A form, or
    an element that is chrome by its name only, is entered if an article or main
    element lies in it.
    """
    inside, outside, parts = [], [], []
    depth, at, seen = 0, 0, False

    def close() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            (inside if depth else outside).append(text)
        parts.clear()

    while at < len(page):
        m = _TAG.search(page, at)
        if m is None:
            parts.append(page[at:])
            break
        parts.append(page[at : m.start()])
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if name == "article" and depth and not m[1] and _named_chrome(m[3]):  # a reader's comment
            close()
            at = _end_of(page, name, at)
        elif name in ("article", "main"):
            close()
            depth, seen = max(0, depth + (-1 if m[1] else 1)), True
        elif name not in _INLINE:
            close()
        if not m[1] and name not in _VOID and name not in ("article", "main", "body", "html"):
            tagged = name in _CHROME and not (name == "header" and depth)
            if tagged or _named_chrome(m[3]):
                close()
                end = _end_of(page, name, at)
                if tagged and name != "form" or not any(a[2] for a in _ARTICLE.finditer(page, at, end)):
                    at = end
    close()
    return (inside, True) if seen else (outside, False)


def _ranked(tokens: np.ndarray, depth: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes of an integer sequence, by doubling the sorted length, and the rank of each.

    With a `depth`, a power of two, suffixes that share so many tokens have one rank.
    """
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    order, length = np.argsort(rank, kind="stable"), 1
    while length < min(len(rank), depth or len(rank)):
        key = rank * (len(rank) + 1)
        key[: len(rank) - length] += rank[length:] + 1
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.r_[0, (key[1:] != key[:-1]).cumsum()]
        length *= 2
        if rank[order[-1]] == len(order) - 1:
            break
    return order, rank


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Order of all suffixes of an integer sequence."""
    return _ranked(tokens)[0]


def _stories(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each text of a token stream; near copies, which share most runs of three tokens, have the same."""
    padded = np.r_[tokens, 0, 0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    triples = (padded[:-2] ^ padded[:-2] >> np.uint64(29)) * np.uint64(3) + (padded[1:-1] ^ padded[1:-1] >> np.uint64(31)) * np.uint64(5) + padded[2:]
    sketches = []
    for k in range(_SKETCH):
        mixed = (triples ^ triples >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93 + 2 * k * 0x9E3779B97F4A)
        sketches.append(np.minimum.reduceat(mixed ^ mixed >> np.uint64(32), starts))
    found, story = np.array(sketches), list(range(len(starts)))

    def first(k: int) -> int:
        while story[k] != k:
            story[k] = k = story[story[k]]
        return k

    for hashes in found:
        order = np.argsort(hashes, kind="stable")
        a, b = order[:-1], order[1:]
        alike = (hashes[a] == hashes[b]) & ((found[:, a] == found[:, b]).sum(0) >= _ALIKE)
        for x, y in zip(a[alike].tolist(), b[alike].tolist()):
            story[max(first(x), first(y))] = min(first(x), first(y))
    return np.array([first(k) for k in range(len(story))])


def own_texts(texts: list[tuple[str, ...]]) -> list[str]:
    """The texts of one host, each given as its blocks, without what most of its stories share."""
    words: dict[str, int] = {}
    streams = [[words.setdefault(w, len(words)) for b in t for w in b.split(" ")] for t in texts]
    # A number of its own ends every text, so no run crosses from one to the next.
    tokens = np.concatenate([np.array([*s, -1 - k], np.int64) for k, s in enumerate(streams)])
    lengths = np.array([len(s) + 1 for s in streams], np.int64)
    ends = lengths.cumsum()
    story = _stories(tokens, ends - lengths)
    least = max(LEAST_STORIES, LEAST_SHARE * len(np.unique(story)))

    held: dict[str, set[int]] = {}
    for blocks, number in zip(texts, story.tolist()):
        for block in blocks:
            if block.count(" ") >= LEAST_BLOCK - 1:
                held.setdefault(block, set()).add(number)
    shared = {block for block, numbers in held.items() if len(numbers) >= least}

    rank, text = _ranked(tokens, LEAST_RUN)[1], np.repeat(np.arange(len(texts)), lengths)
    full = np.arange(len(tokens)) + LEAST_RUN < ends[text]
    often = np.flatnonzero(full & (np.bincount(rank)[rank] >= least))
    pairs = np.unique(rank[often] * len(texts) + story[text[often]])
    repeated = np.bincount(pairs // len(texts), minlength=len(tokens)) >= least
    edge, starts = np.zeros(len(tokens) + LEAST_RUN + 1, np.int64), np.flatnonzero(full & repeated[rank])
    edge[starts] += 1
    edge[starts + LEAST_RUN] -= 1
    covered = edge.cumsum() > 0

    own = []
    for blocks, at, end in zip(texts, (ends - lengths).tolist(), ends.tolist()):
        kept, any_run = [], covered[at:end].any()
        for block in blocks:
            n = block.count(" ") + 1
            if block not in shared:
                kept += [w for w, c in zip(block.split(" "), covered[at : at + n].tolist()) if not c] if any_run else [block]
            at += n
        own.append(" ".join(kept))
    return own


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [blocks_of(page or "")[0] for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), batch.column("part"), pa.array(blocks, pa.list_(pa.string()))], ["page_id", "url", "part", "blocks"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The own text of every page, part by part; equal texts are compared once."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, pages in groupby(rows, key=lambda row: row["part"]):
        texts: dict[tuple[str, ...], int] = {}
        places = [(p["page_id"], p["url"], texts.setdefault(tuple(p["blocks"]), len(texts))) for p in pages]
        own = own_texts(list(texts))
        for at in range(0, len(places), 1000):
            ids, urls, numbers = zip(*places[at : at + 1000])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array([own[k] for k in numbers], pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; an empty table gives an empty one.

    Null html gives an empty text.  Pages without a host form a site together.
    Hosts with more than PART_BYTES of html are dealt into parts of thousands of
    pages each.  What most of a host's stories share, most stories of each part
    share too, so a part is judged like the host.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).withColumn("host", host)
    # One row for each host above PART_BYTES, so at most one for every 16 MB of html.
    large = rows.groupBy(F.col("host").alias("site")).agg(F.ceil(F.sum(F.octet_length("html")) / PART_BYTES).alias("parts")).where("parts > 1")
    part = F.concat_ws(" ", "host", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1))))
    dealt = rows.join(F.broadcast(large), F.col("host") == F.col("site"), "left").select("page_id", "url", "html", part.alias("part"))
    parsed = dealt.mapInArrow(_parsed, "page_id long, url string, part string, blocks array<string>")
    compared = parsed.repartition("part").sortWithinPartitions("part").mapInArrow(_compared, "page_id long, url string, text string")
    return compared.withColumn("n_chars", F.char_length("text").cast("long"))
