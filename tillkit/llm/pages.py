"""Main text of web pages by template deduction.

Pages of a host share a template, and a page's text lies in the template's slots. Tokens are
the containers of a page, its layout (all its containers) and its blocks of text. Tokens that
occur equally often on every page of a host form a class. A class that holds a container or
layout is part of the template; its blocks of text, in their usual order, mark where the slot
of their container begins and ends, and all between them is kept. Classes nest as their
containers do. Names of tags and classes only tell what a slot holds: a slot in an article or
main element stands for the whole element, whose text stays however often other pages repeat
it, and slots that hold menus, adverts, forms, comments and the like are left out.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkit.llm.tables import written

LEAST_PAGES = 3  # different pages that show a template; two may be one text and its edited copy

# No alternative gives back what it took or runs past the next tag, so that broken pages take no longer to read.
_TAG = r"<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
_HIDDEN = r"<!--.*?(?:-->|\Z)|<({})\b.*?(?:</\1\s*>|\Z)|"
_PART, _VISIBLE_PART = (re.compile(_HIDDEN.format(names) + _TAG, re.DOTALL | re.IGNORECASE) for names in (
    "script|style|noscript|template|textarea|select|button|svg|iframe|title", "script|style|template|svg|iframe"))
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
CONTAINERS = frozenset("article aside body details dialog div dl fieldset figure footer form header html main menu nav "
                       "ol section table ul".split())
BLOCKS = CONTAINERS | frozenset("address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre "
                                "option select summary tbody td textarea tfoot th thead title tr".split())
#: Containers that hold no main text, by tag and by whole names in their class, id and role.
ASIDE_TAGS = frozenset("aside footer menu nav".split())
#: Those that hold articles of their own, which are not the page's.
REPLY_NAMES = frozenset("comment comments comment-list comments-area disqus recommended related related-posts replies "
                        "reply".split())
#: Parts of a page's frame; in an article they hold its heading.
FRAME_NAMES = frozenset("banner header masthead page-header site-header".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookie-banner cookie-consent cookie-notice cookies footer gdpr login main-menu main-nav menu modal nav navbar "
    "navigation newsletter notice notices popup promo search share share-buttons sharing sidebar signup site-footer "
    "site-nav social social-links sponsored subscribe widget widget-area".split())


def _is_aside(tag: str, names: set[str], inside: bool) -> bool:
    """Whether a container holds no main text, whatever else is in it."""
    if tag in ("html", "body", "main"):
        return False
    return tag in ASIDE_TAGS or (tag == "header" and not inside) or bool(names & REPLY_NAMES)


def _is_named_aside(tag: str, names: set[str], inside: bool) -> bool:
    """Whether a container holds no main text unless the main element or its heading is in it."""
    if tag in ("html", "body", "main", "article"):
        return False
    return tag in ("dialog", "form") or bool(names & ASIDE_NAMES) or (not inside and bool(names & FRAME_NAMES))


def _hash(*parts: object) -> int:
    data = "\0".join(map(str, parts)).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True)


class Block(NamedTuple):
    """A block of text that may be main text."""

    box: tuple[int, int]  # (path, number) of its container
    text: str
    main: int             # number of the article or main element it is in, or 0


class _Box(NamedTuple):
    """An open container."""

    tag: str
    path: int     # hash of its and its parents' tags and names
    parent: int   # numbers of boxes; that of the page is 0
    main: int     # the article or main element it is in, or 0
    aside: bool   # holds no main text, whatever is in it
    named: bool   # holds none by its name, unless the main element or its heading is in it


def text_runs(page: str, visible: bool = False) -> list[tuple[tuple[int, int], str, int, bool]]:
    """((path, number) of its container, text, number of its main element or 0, aside) of each block of a page.

    White space in a block is one space; blocks without text are left out. With ``visible``
    the page's title and the texts of its controls are blocks too.
    """
    boxes, stack, open_tags = [_Box("", 0, 0, 0, False, False)], [0], Counter()
    runs, held, at, block = [], [], 0, ""
    headed, excused = set(), set()

    def excuse(box: int, end: int) -> None:
        while box != end and box not in excused:
            excused.add(box)
            box = boxes[box].parent

    def close_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            runs.append((stack[-1], text))
            main = boxes[stack[-1]].main
            if block == "h1" and main and main not in headed:
                headed.add(main)
                excuse(stack[-1], main)

    for part in (_VISIBLE_PART if visible else _PART).finditer(page):
        held.append(page[at:part.start()])
        at = part.end()
        tag = (part[3] or "").lower()
        if tag not in BLOCKS:
            continue
        close_block()
        block = "" if part[2] else tag
        if tag not in CONTAINERS:
            continue
        if part[2]:
            while open_tags[tag]:
                last = boxes[stack.pop()].tag
                open_tags[last] -= 1
                if last == tag:
                    break
        elif not part[4].endswith("/"):
            names = " ".join(x.strip("\"'") for x in _NAMES.findall(part[4]))
            words, parent = set(names.lower().split()), boxes[stack[-1]]
            main = parent.main or (len(boxes) if tag in ("article", "main") else 0)
            # Numbers in names count pages, not kinds of containers.
            boxes.append(_Box(tag, _hash(parent.path, tag, re.sub(r"[0-9]+", "0", names)), stack[-1], main,
                              parent.aside or _is_aside(tag, words, parent.main > 0),
                              _is_named_aside(tag, words, parent.main > 0)))
            stack.append(len(boxes) - 1)
            open_tags[tag] += 1
    held.append(page[at:])
    close_block()

    def named_aside(ignored: set[int]) -> list[bool]:
        found = [False]
        for k, box in enumerate(boxes[1:], 1):
            found.append(found[box.parent] or (box.named and k not in ignored))
        return found

    mains = {boxes[k].main for k, _ in runs if boxes[k].main and not boxes[k].aside}
    around = named_aside(set())
    if all(around[boxes[k].parent] for k in mains):  # every main element is in a named aside
        for k in mains:
            excuse(boxes[k].parent, 0)
    hidden = named_aside(excused)
    return [((boxes[k].path, k), text, boxes[k].main, boxes[k].aside or hidden[k]) for k, text in runs]


def _blocks(page: str) -> list[Block]:
    return [Block(box, run, main) for box, run, main, aside in text_runs(page) if not aside]


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs on a page, and its first place there; blocks of text are told from containers."""
    for batch in batches:
        out = []
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            blocks = _blocks(page or "")
            if not blocks:
                continue
            copy = _hash(*(x for (path, _), run, _ in blocks for x in (path, run)))
            texts = [_hash(path, run) for (path, _), run, _ in blocks]
            first = {token: k for k, token in reversed(list(enumerate(texts)))}
            frame = Counter(path for path, _ in {block.box for block in blocks})
            frame[_hash("layout", *sorted(frame))] = 1
            out.extend((host, copy, token, True, times, first[token]) for token, times in Counter(texts).items())
            out.extend((host, copy, token, False, times, 0) for token, times in frame.items())
        columns = list(zip(*out)) or [()] * 6
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                         ["host", "copy", "token", "is_text", "times", "place"])


def templates(pages: DataFrame) -> DataFrame:
    """(host, fixed): the blocks of text in the template of each host, as (token, class, place in the class).

    ``pages`` holds host and html. Pages of the same text count once. The vector of a token's
    occurrences on all pages is compared by a hash.
    """
    tokens = pages.mapInArrow(_tokens, "host string, copy long, token long, is_text boolean, times long, place long")
    vectors = written(
        tokens.distinct().groupBy("host", "token", "is_text")
        .agg(F.bit_xor(F.xxhash64("copy", "times")).alias("vector"), F.count("*").alias("pages"), F.sum("place").alias("place"))
        .where(F.col("pages") >= LEAST_PAGES), "page-tokens")
    frames = vectors.where("not is_text").select("host", "vector", "pages").distinct()
    return (vectors.where("is_text").join(frames, ["host", "vector", "pages"], "left_semi")
            .groupBy("host").agg(F.collect_list(F.struct("token", "vector", "place")).alias("fixed")))


def in_slots(blocks: list[tuple[tuple[int, int], str]], fixed: dict[int, tuple[int, int]]) -> list[bool]:
    """Whether each block stands between the first and the last of its container that are not the template's.

    ``fixed`` gives the class of each of the template's blocks and its place in the class. A
    block that stands before one it usually follows is the page's own.
    """
    first, last, reached = {}, {}, {}
    for k, ((path, _), run) in enumerate(blocks):
        group, place = fixed.get(_hash(path, run), (None, 0))
        if group is not None and place >= reached.get(group, place):
            reached[group] = place
            continue
        first.setdefault(path, k)
        last[path] = k
    return [path in first and first[path] <= k <= last[path] for k, ((path, _), _) in enumerate(blocks)]


def slot_text(blocks: list[tuple[tuple[int, int], str]], fixed: dict[int, tuple[int, int]]) -> str:
    """The text of a page's slots, whatever they are named."""
    return "\n".join(run for (_, run), own in zip(blocks, in_slots(blocks, fixed)) if own)


def main_slot_text(blocks: list[Block], fixed: dict[int, tuple[int, int]]) -> str:
    """The text of the main elements that hold slots, or of all slots on a page without main elements.

    Where other pages repeat all main elements word for word, each of them is the page's text.
    """
    mains = {block.main for block in blocks} - {0}
    if not mains:
        return slot_text([block[:2] for block in blocks], fixed)
    held = {block.main for block, own in zip(blocks, in_slots([block[:2] for block in blocks], fixed)) if own}
    chosen = (held & mains) or mains
    return "\n".join(block.text for block in blocks if block.main in chosen)


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, known = [], {}
        for k, (host, page) in enumerate(zip(batch["host"].to_pylist(), batch["html"].to_pylist())):
            if host not in known:
                known[host] = {x["token"]: (x["vector"], x["place"]) for x in batch["fixed"][k].as_py() or ()}
            texts.append(main_slot_text(_blocks(page or ""), known[host]))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of each row of ``pages`` (page_id, url, html).

    Blocks are joined by newlines. Null and empty pages, and pages without main text, have
    an empty text. Pages with a null url form one host. Repeated rows count as one page of
    their host, and each gets its text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    # Written, so that its measured size decides whether the texts must be shuffled to meet it.
    known = written(templates(rows.select("host", "html")), "page-templates")
    return rows.join(known, "host", "left").mapInArrow(_main_text, "page_id long, url string, text string")
