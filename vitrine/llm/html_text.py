"""Main text of web pages by scoring the element tree.

Every text block passes points for its length and commas to its ancestors, less with each step
up, and an element's score is discounted by the share of its text that is links. The best
container is kept with those siblings that belong to it; menus, adverts, forms and the like
are left out wherever they stand.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import bound_batches

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
#: Elements that never hold main text.
LEFT_OUT = RAW | set("head nav footer aside form button select noscript template svg object dialog menu canvas audio video".split())
#: Elements within which words run on; all others start a new block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Words of class, id and role attributes that mark what is not the article.
SIDE_WORDS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice notices notification pagination pager popup promo promoted
    recommended related replies reply respond share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split())
#: Words that make a name say how an element is shown, such as "no-comments" or "share-enabled".
SETTINGS = {"no", "not", "without", "with", "has", "enabled", "disabled"}
#: An open element ends where one of these begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "p": set("""address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header
        hr main nav ol p pre section table ul""".split()),
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE = {"article", "main"}


@dataclass
class Element:
    tag: str
    parent: int
    out: bool  # never part of the article
    side: bool = False  # marked as something else than the article by its attributes
    article: bool = False  # holds an article element or a top heading
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0


@dataclass
class Page:
    """Elements of a page in order of their start, and its blocks as (element, text)."""

    elements: list[Element] = field(default_factory=lambda: [Element("", 0, False)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _is_side(attributes: str) -> bool:
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id", "role"):
            names = [set(re.split(r"[^a-z]+", n)) for n in value.split()]
            if any(words & SIDE_WORDS and not words & SETTINGS for words in names):
                return True
        if name == "hidden" or name == "aria-hidden" and value == "true" or (
                name == "style" and "display:none" in value.replace(" ", "")):
            return True
    return False


def read_page(source: str) -> Page:
    """Build the tree of a page; missing and stray end tags are put right as browsers do."""
    page, stack, run = Page(), [0], []
    elements, links = page.elements, 0

    def end_block() -> None:
        nonlocal links
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            node = next(n for n in reversed(stack) if elements[n].tag not in INLINE)
            page.blocks.append((node, text))
            elements[node].chars += len(text)
            elements[node].link_chars += min(links, len(text))
        links = 0

    def add_text(text: str) -> None:
        nonlocal links
        if text and not elements[stack[-1]].out:
            text = html.unescape(text)
            run.append(text)
            if any(elements[n].tag == "a" for n in stack[-4:]):
                links += len(text)

    at = 0
    while match := _TOKEN.search(source, at):
        add_text(source[at:match.start()])
        at = match.end()
        closes, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            run.append(" ")
        if closes:
            place = next((i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag), 0)
            if place:
                del stack[place:]
            continue
        if tag in VOID:
            continue
        for i in range(len(stack) - 1, 0, -1):
            open_tag = elements[stack[i]].tag
            if tag in ENDED_BY.get(open_tag, ()):
                del stack[i:]
                break
            if open_tag not in INLINE:
                break
        if attributes.endswith("/") and tag not in INLINE and tag not in RAW and tag in ("svg", "path"):
            continue
        parent = stack[-1]
        if tag == "h1" or tag in ARTICLE:
            for node in stack:
                elements[node].article = True
        elements.append(Element(tag, parent, elements[parent].out or tag in LEFT_OUT,
                                tag == "header" or bool(attributes) and tag not in ("html", "body", *ARTICLE)
                                and _is_side(attributes)))
        stack.append(len(elements) - 1)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            stack.pop()
    add_text(source[at:])
    end_block()
    return page


def _leave_out_sides(page: Page) -> list[tuple[int, str]]:
    """Leave out the elements marked as something else; the blocks that may belong to the article.

    Where that leaves no text but headings, the marks of elements with most of the text don't count.
    """
    elements = page.elements
    never, chars = [e.out for e in elements], [0] * len(elements)
    for node, text in page.blocks:
        chars[node] += len(text) if elements[node].tag not in HEADINGS else 0
    for n in range(len(elements) - 1, 0, -1):
        chars[elements[n].parent] += chars[n]
    for most in (chars[0], chars[0] // 2):
        for n, element in enumerate(elements[1:], 1):
            element.out = never[n] or elements[element.parent].out or (
                element.side and not element.article and chars[n] <= most)
        blocks = [(node, text) for node, text in page.blocks if not elements[node].out]
        if any(elements[node].tag not in HEADINGS for node, _ in blocks):
            break
    return blocks


def _score(page: Page) -> list[tuple[int, str]]:
    """Give every element its points; the blocks that may belong to the article."""
    elements = page.elements
    blocks = _leave_out_sides(page)
    for node, text in blocks:
        points = min(len(text) / 100, 3) + text.count(",") + text.count("،") + text.count("、") + (len(text) >= 25)
        share = 1.0
        up = node if elements[node].tag not in ENDED_BY["p"] - {"div", "section", "article", "main"} else elements[node].parent
        while share > 0.05:
            elements[up].points += points * share
            if not up:
                break
            up, share = elements[up].parent, share / 2
    for element in reversed(elements[1:]):
        elements[element.parent].chars += element.chars
        elements[element.parent].link_chars += element.link_chars
    for element in elements:
        element.points *= 1 - element.link_chars / max(element.chars, 1)
    return blocks


def main_text(source: str | None) -> str:
    """The blocks of a page's article in page order, parted by blank lines.

    White space within a block is one blank. A page that is null, empty or has no text outside
    menus and the like gives an empty string.
    """
    page = read_page(source or "")
    blocks, elements = _score(page), page.elements
    if not blocks:
        return ""
    best = max(range(len(elements)), key=lambda n: (elements[n].points, -n))
    up = best
    while up:  # an article element says itself how far it reaches
        if elements[up].tag in ARTICLE:
            best = up
        up = elements[up].parent
    kept = {best}
    if elements[best].tag not in ARTICLE:
        enough = elements[best].points / 5
        kept |= {n for n, e in enumerate(elements[1:], 1) if e.parent == elements[best].parent and (
            e.points >= enough or e.tag in HEADINGS or e.article
            or e.tag == "p" and e.link_chars < e.chars / 4)}
    inside = np.zeros(len(elements), bool)
    for n, element in enumerate(elements):
        inside[n] = n in kept or n > 0 and inside[element.parent]
    return "\n\n".join(text for node, text in blocks if inside[node])


def extract_text(pages: DataFrame, source: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each page, to the columns ``keep`` (all but the html by default).

    Pages are read one by one, so repeated rows get the same text.
    """
    keep = [c for c in (pages.columns if keep is None else keep) if c not in ("text", source)]

    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(source)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(texts, pa.string())],
                                             names=[*keep, "text"])

    schema = pages.select(*keep, F.lit("").alias("text")).schema
    return bound_batches(pages).select(*keep, source).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_text(pages, keep=["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))
