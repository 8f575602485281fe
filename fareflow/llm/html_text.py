"""Main text of web pages by a style tree per site.

The pages of a host are merged into one tree whose nodes are elements with their class
or id, by path.  A node whose content differs from page to page is important; one that
repeats a few variants is part of the site's frame.  Importance is the entropy of the
node's contents over the pages that have it, as a share of the most it could be; pages
that are copies of each other count as one.
Branches of low importance are cut from each page, together with elements whose tag or
name states that they are no content.  Text directly in an article or main element is always
content; named parts of it are cut if nearly all pages have the same there.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import read_table, written

#: Branches below this importance are frame, on hosts with enough pages to tell.
LEAST_IMPORTANCE = 0.75
#: The same for named parts of articles: an author or a subject may well recur.
LEAST_IMPORTANCE_INSIDE = 0.25
LEAST_PAGES = 5
RAW_TAGS = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
FRAME_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
CONTENT_TAGS = {"article", "main"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
             "track", "wbr"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em",
               "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
               "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end an open paragraph.
BLOCKS = HEADINGS | {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre",
    "section", "table", "td", "th", "ul"}
#: Other elements whose end tag may be missing: which tags end them, and in which parent they are looked for.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}
#: Words that name what is added to an article, and those that name the frame or, as an anchor, a subject.
_ADDED = r"ads?|advert[^\W_]*|sponsor[^\W_]*|promo[^\W_]*|related|comments?|disqus"
_FRAME = (r"banner|nav[^\W_]*|menu|breadcrumbs?|footer|sidebar|cookies?|consent|notice|popup|modal|newsletter|"
          r"subscribe|social|share|login|search")
#: Words that say nothing by themselves.
_PLAIN = r"site|page|top|bottom|left|right|box|bar|list|posts?|slot|unit|block|area|section|wrapper|container|widget|links"


def _names(words: str) -> re.Pattern:
    """A whole class name, id or role made up of ``words`` and plain ones."""
    return re.compile(rf"(?<!\S)(?:(?:{_PLAIN})[_-]+)*(?:{words})(?:[_-]+(?:{words}|{_PLAIN}))*(?!\S)", re.IGNORECASE)


ADDED_NAMES, INSIDE_NAMES = _names(_ADDED), _names(f"{_ADDED}|{_FRAME}")
FRAME_NAMES = _names(f"{_ADDED}|{_FRAME}|header")
#: Elements that are part of the text whatever their names.
QUOTED = {"blockquote", "pre"}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
_NAMES = re.compile(r"\b(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)


#: Start of the branches inside an article or main element.
INSIDE = "article"


@dataclass(slots=True)
class _Element:
    """An element of a page; ``frame`` if its tag or name states that it is no content."""

    tag: str
    parent: _Element | None
    path: str
    content: bool
    frame: bool
    holds_content: bool = False
    cut: bool = False


def _named_frame(tag: str, classes: str, ids: str, inside: bool) -> bool:
    """Whether the names of an element, ``inside`` an article or not, state that it is no content."""
    if tag in QUOTED or tag in CONTENT_TAGS or tag in ("html", "body"):
        return False
    if (INSIDE_NAMES if inside else FRAME_NAMES).search(classes):
        return True
    if tag in HEADINGS:
        return False
    # Sections of an article have ids to link to, which name their subjects.
    return bool((ADDED_NAMES if inside and tag == "section" else INSIDE_NAMES if inside else FRAME_NAMES).search(ids))


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """(branch, text) of each block of text outside frame elements, in page order.

    ``branch`` is the path of named containers around the block, from the article or main
    element on if there is one, and empty directly inside that.  An element around an article
    or main element is never frame.
    """
    root = _Element("", None, "", False, False)
    blocks: list[tuple[_Element, str]] = []
    words: list[str] = []
    stack, elements = [root], []
    position, page = 0, page or ""

    def close() -> None:
        text = " ".join(html.unescape("".join(words)).split()) if words else ""
        if text:
            blocks.append((stack[-1], text))
        words.clear()

    def leave(depth: int) -> None:
        for element in reversed(stack[depth:]):
            element.parent.holds_content |= element.holds_content or element.tag in CONTENT_TAGS
        del stack[depth:]

    def innermost(tags: set[str], within: set[str] = frozenset()) -> int:
        """Depth of the innermost open element of ``tags``, 0 if there is none ``within`` the parent."""
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                return depth
            if stack[depth].tag in within:
                break
        return 0

    while position < len(page):
        match = _MARKUP.search(page, position)
        if match is None:
            words.append(page[position:])
            break
        if match.start() > position:
            words.append(page[position:match.start()])
        position = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            if tag not in INLINE_TAGS:
                close()
                if depth := innermost({tag}):
                    leave(depth)
            continue
        if tag in INLINE_TAGS:
            if tag == "br":
                words.append(" ")
            continue
        close()
        if tag in BLOCKS and (depth := innermost({"p"}, BLOCKS)):
            leave(depth)
        if tag in VOID_TAGS:
            continue
        if tag in RAW_TAGS:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, position)
            position = end.end() if end else len(page)
            continue
        if tag in ENDED_BY and (depth := innermost(*ENDED_BY[tag])):
            leave(depth)
        found = [(kind.lower(), next(filter(None, values), kind))
                 for kind, *values in _NAMES.findall(match[3])] if match[3] else []
        names = " ".join(name for _, name in found)
        parent = stack[-1]
        path = parent.path
        if tag in CONTENT_TAGS and not parent.content:
            path = INSIDE
        elif names or not parent.content and tag in ("div", "section", "table", "ul", "ol", "dl"):
            path = f"{path}/{tag}.{names}"
        frame = tag in FRAME_TAGS and not (tag == "header" and parent.content) or bool(names) and _named_frame(
            tag, " ".join(name for kind, name in found if kind != "id"),
            " ".join(name for kind, name in found if kind == "id"), parent.content)
        stack.append(_Element(tag, parent, path, parent.content or tag in CONTENT_TAGS, frame))
        elements.append(stack[-1])
    close()
    leave(1)
    for element in elements:
        element.cut = element.parent.cut or element.frame and not element.holds_content
    return [("" if element.path == INSIDE else element.path or "/", text) for element, text in blocks if not element.cut]


def _host() -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))


def frame_branches(pages: DataFrame) -> DataFrame:
    """(host, branches): the branches of low importance of each host's style tree."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(batch.column("host"), batch.column("html")):
                contents: dict[str, xxhash.xxh64] = {}
                whole = xxhash.xxh64()
                for branch, text in page_blocks(page.as_py()):
                    whole.update(f"{branch}\n{text}\n".encode())
                    if branch:
                        contents.setdefault(branch, xxhash.xxh64()).update(text.encode() + b"\n")
                rows += [(host.as_py(), branch, seen.intdigest() - (1 << 63), whole.intdigest() - (1 << 63))
                         for branch, seen in contents.items()]
            hosts, branches, digests, wholes = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(branches, pa.string()),
                 pa.array(digests, pa.int64()), pa.array(wholes, pa.int64())], ["host", "branch", "content", "page"])

    variants = (pages.select(_host().alias("host"), "html")
                .mapInArrow(hashed, "host string, branch string, content bigint, page bigint")
                .distinct().groupBy("host", "branch", "content").count())
    nodes = variants.groupBy("host", "branch").agg(
        F.sum("count").alias("pages"), F.sum(F.expr("count * ln(count)")).alias("repeated"))
    importance = F.expr("(ln(pages) - repeated / pages) / ln(pages)")
    least = F.when(F.col("branch").startswith(f"{INSIDE}/"), LEAST_IMPORTANCE_INSIDE).otherwise(LEAST_IMPORTANCE)
    return (nodes.where(F.col("pages") >= LEAST_PAGES).where(importance < least)
            .groupBy("host").agg(F.collect_list("branch").alias("branches")))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; rows and other columns as they come.

    Blocks are joined by a line break, white space inside a block is one space and
    character references are decoded.  A null or empty page gives an empty text; pages
    without a host in their url share one style tree.
    """
    frames = written(frame_branches(pages), "site-frames")

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, branches in zip(batch.column("html"), batch.column("branches")):
                cut = tuple(branches.as_py() or ())
                texts.append("\n".join(
                    text for branch, text in page_blocks(page.as_py())
                    if not (branch and cut and any(branch == low or branch.startswith(low + "/")
                                                   for low in cut))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html", _host().alias("host")).join(frames, "host", "left")
    schema = rows.select("page_id", "url").schema.add("text", "string")
    return rows.select("page_id", "url", "html", "branches").mapInArrow(extracted, schema).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the pages table."""
    return main_text(read_table(spark, folder, "pages"))
