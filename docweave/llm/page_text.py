"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root.  Per path, the mean text
length and the mean punctuation of its blocks are taken, smoothed along the
page and multiplied.  Paths above a threshold are content.  The article is the
``article`` or ``main`` element that holds most of their text, else the smallest
element around all of it, and all its blocks are kept in page order.  Menus,
forms and the like are left out before, and so are parts whose class, id or role
names something else (adverts, reader comments and so on), unless they hold most
of the content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.common import read_table, slices

TAG = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)"
    r"|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?:>|\Z)|[^>]*(?:>|\Z)))", re.S)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that stay inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr br".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements that are never part of an article; a header counts only outside of one.
OUTSIDE = frozenset("nav footer aside form button select dialog head svg object menu header".split())
ARTICLE = frozenset("article main".split())
#: Elements that are parts of a text and never hold all of it.
TEXT_PARTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr".split())
#: Names of other texts, which can be longer than the article.
OTHER_TEXT = r"ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|replies|responses|respond|related|recommend\w*|cookie\w*|consent"
#: Names of anything else beside the article.
OTHER_PART = (
    r"banner\w*|notices?|alerts?|popup|modal|sidebar\w*|side-bar|widgets?|menus?|nav|navbar|navigation|"
    r"breadcrumbs?|footer|site-?header|masthead|complementary|contentinfo|search|login|share|sharing|social|newsletter|subscribe|"
    r"subscription|copyright|pagination|pager|skip-?link|tags|toolbar")
#: What may stand beside them in a name: ``site-footer`` is a footer, but ``has-sidebar`` is no sidebar.
FILLER = (
    r"site|page|post|entry|article|main|top|bottom|primary|secondary|area|bar|block|box|buttons?|container|form|inner|items?|links?|list|"
    r"section|slot|wrap|wrapper|\d+")
#: Words so plain that any others may stand beside them: ``reader-comments``, ``related-posts``, ``newsletter-signup``.
MAIN_WORD = r"comments|related|recommended|sponsored|advertisements?|newsletter"
#: What turns a name into a statement about the article around it: ``no-comments``, ``category-newsletter``, ``comments-open``.
STATEMENT = r"(?:has|have|with|no|not|without|is|category|tag|type|format|status)[_-]|\S*[_-](?:open|closed|on|off|enabled|disabled)(?!\S)"
#: A whole name in class, id or role that stands for something other than the article.
OTHER_NAME = re.compile(
    rf"(?<!\S)(?:(?:(?:{FILLER})[_-]+)*(?:(?P<text>{OTHER_TEXT})|(?P<part>{OTHER_PART}))(?:[_-]+(?:{FILLER}|{OTHER_TEXT}|{OTHER_PART}))*"
    rf"|(?!{STATEMENT})(?:[a-z0-9]+[_-]+)*(?P<main>{MAIN_WORD})(?:[_-]+[a-z0-9]+)*)(?!\S)", re.I)
#: An opening tag ends these open ones first.
CLOSES = {"li": {"li"}, "p": {"p"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"},
          "dd": {"dt", "dd"}, "option": {"option"}} | {t: {"p"} for t in (
              "div ul ol h1 h2 h3 h4 h5 h6 table section article header footer nav aside blockquote pre form hr figure main dl".split())}
#: What a paragraph or cell to be closed lies within.
SCOPE = frozenset("div section article table ul ol dl body blockquote main aside td th li".split())
PUNCTUATION = re.compile(r"[,.;:!?…。、，！？¿¡]")
#: Weights of a block and its neighbours on the page when ratios are smoothed.
SMOOTHING = (0.25, 0.5, 0.25)
#: A path is content from this part of the page's mean fused ratio on.
LEAST_RATIO = 0.5
#: An ``article`` or ``main`` element is the article from this part of all content text on.
HOLDS = 0.8

#: Text, tag path, numbers of the elements around it, and names of other parts that it lies in, each with whether it is another text.
Block = tuple[str, str, tuple[int, ...], frozenset[tuple[str, bool]]]


def page_blocks(html: str) -> list[Block]:
    """Text blocks outside of menus, forms and the like.

    Elements are numbered in page order; the numbers of ``article`` and
    ``main`` are negative.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, int, bool, list[tuple[str, bool]]]] = []
    held: list[str] = []
    at, count, skipped = 0, 0, 0

    def end_block() -> None:
        if held:
            text = " ".join(unescape("".join(held)).split())
            held.clear()
            if text and not skipped:
                around = [s for s in stack if s[0] not in INLINE]
                blocks.append((text, "/".join(s[0] for s in around), tuple(s[1] for s in around), frozenset(n for s in stack for n in s[3])))

    def close(depth: int) -> None:
        nonlocal skipped
        while len(stack) > depth:
            skipped -= stack.pop()[2]

    while True:
        tag = TAG.search(html, at)
        if tag is None:
            held.append(html[at:])
            end_block()
            return blocks
        if tag.start() > at:
            held.append(html[at : tag.start()])
        at = tag.end()
        name = tag[2]
        if name is None:
            continue
        name = name.lower()
        if name not in INLINE:
            end_block()
        elif name == "br":
            held.append(" ")
        if tag[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    close(i)
                    break
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in CLOSES:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in CLOSES[name]:
                    close(i)
                    break
                if stack[i][0] in SCOPE:
                    break
        if name in EMPTY or tag[3].endswith("/>") and name in ("svg", "path"):
            continue
        count += 1
        other = name in OUTSIDE and not (name == "header" and any(s[1] < 0 for s in stack))
        names = []
        if not other and "=" in tag[3] and name not in ARTICLE and name not in ("html", "body"):
            names = [((m["text"] or m["part"] or m["main"]).lower(), not m["part"]) for a, b, c in NAMED.findall(tag[3]) for m in OTHER_NAME.finditer(a or b or c)]
        stack.append((name, -count if name in ARTICLE else count, other, names))
        skipped += other


def content_blocks(blocks: list[Block]) -> list[bool]:
    """Which blocks have a path whose smoothed and fused ratios reach the threshold."""
    totals: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for text, path, *_ in blocks:
        total = totals[path]
        total[0] += len(text)
        total[1] += len(PUNCTUATION.findall(text))
        total[2] += 1
    ratios = [(totals[p][0] / totals[p][2], 1 + totals[p][1] / totals[p][2]) for _, p, *_ in blocks]
    padded = [ratios[0], *ratios, ratios[-1]]
    fused: dict[str, float] = defaultdict(float)
    for i, (_, path, *_) in enumerate(blocks):
        near = padded[i : i + 3]
        fused[path] += sum(w * r[0] for w, r in zip(SMOOTHING, near)) * sum(w * r[1] for w, r in zip(SMOOTHING, near))
    mean = {p: v / totals[p][2] for p, v in fused.items()}
    least = LEAST_RATIO * sum(fused.values()) / len(blocks)
    return [mean[p] >= least for _, p, *_ in blocks]


def in_article(block: Block) -> bool:
    """Whether an ``article`` or ``main`` element is around the block."""
    return any(n < 0 for n in block[2])


def own_blocks(blocks: list[Block]) -> list[Block]:
    """Blocks outside of parts named as something else; a name that holds most of the content is that of the article."""
    names = {n for b in blocks for n in b[3]}
    if not names:
        return blocks
    content = [b for b, good in zip(blocks, content_blocks(blocks)) if good]
    total = sum(len(b[0]) for b in content)
    kept = {n for n in names if 2 * sum(len(b[0]) for b in content if n in b[3]) > total}
    # Adverts, comments and the like can be longer than the article: they are it only if nothing else is.
    parts = {n for n in kept if not n[1]}
    beside = any(in_article(b) for b in blocks if b[3] <= parts) and not any(map(in_article, content))
    if beside or any(b[3] <= parts for b in content):
        kept = parts
    return [b for b in blocks if b[3] <= kept]


def container(blocks: list[Block]) -> int | None:
    """The smallest element around all of the blocks that can hold a whole article; None if that is the page."""
    around = commonprefix([b[2] for b in blocks])
    names = blocks[0][1].split("/")
    if len(blocks) == 1:
        # The article of a single paragraph is around that, not in it.
        around = around[:-1]
    while around and names[len(around) - 1] in TEXT_PARTS:
        around = around[:-1]
    return around[-1] if around else None


def main_text(html: str | None) -> str:
    """Blocks of the article, joined by an empty line; empty if the page has none."""
    blocks = own_blocks(page_blocks(html)) if html else []
    if not blocks:
        return ""
    chosen = content_blocks(blocks)
    inside: dict[int, int] = defaultdict(int)
    total = 0
    for (text, _, around, _), good in zip(blocks, chosen):
        if good:
            # Text in an article element weighs more than text beside it.
            weight = len(text) * (4 if any(n < 0 for n in around) else 1)
            total += weight
            for n in around:
                inside[n] += weight
    marked = [n for n, size in inside.items() if n < 0 and size >= HOLDS * total]
    article = max(marked, key=abs) if marked else container([b for b, good in zip(blocks, chosen) if good])
    return "\n\n".join(text for text, _, around, _ in blocks if article is None or article in around)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.

    Null and empty pages and pages without an article give an empty text.
    Only ``page_id``, ``url`` and ``html`` are read; repeated rows give
    repeated results.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(read_table(spark, root, "pages"))
