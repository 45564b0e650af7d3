"""Main text of web pages by tag-path ratios.

Each block of text has a path: the block elements that it stands in, from
the root on. Pages use few paths and fill each with one kind of content, so
text length, punctuation and link text are added up per path. The sums per
block are smoothed over paths that follow each other on the page and
compared with the page's own average. That figure decides together with what the page
says about a path: whether it is in an ``article``, whether a class names it as
something else, and how much of it is links. Elements that never hold the
article, such as ``nav`` and ``form``, are left out beforehand.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content isn't markup; it is skipped up to their end tag.
RAW = ("script", "style", "noscript", "template", "iframe", "svg", "math", "textarea", "title", "object", "canvas", "select", "xmp")
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/<>]*)(?P<more>(?:[^<>"']+|"[^"]*+"|'[^']*+'|["'])*+)>""",
    re.S,
)
RAW_END = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in RAW}
BLOCKS = frozenset(
    "html body address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Start tags that end an open element of their group, unless one of the second group is opened in between.
ENDS = {
    **dict.fromkeys(["li"], (frozenset(["li"]), frozenset(["ul", "ol", "menu"]))),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(["td", "th"], (frozenset(["td", "th"]), frozenset(["table"]))),
    **dict.fromkeys(["tr"], (frozenset(["tr"]), frozenset(["table"]))),
}
SKIPPED = frozenset("nav footer aside form menu dialog button head".split())
NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.I)
#: Words of a class, id or role that say what isn't part of the article,
FOREIGN = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|popup|modal|overlay|newsletter|subscri\w+|"
    r"nav|navbar|navigation|menu\w*|breadcrumbs?|sidebar|complementary|toolbar|pagination|pager|footer|contentinfo|masthead|"
    r"comments?|replies|disqus|respond|share|sharing|social|widgets?|login|signup|copyright)(?![a-z])",
    re.I,
)
#: and those that may also stand in an article of that subject.
DOUBTFUL = re.compile(
    r"(?<![a-z])(?:banner|notice|alert|side|aside|foot|header|discussion|related|recommend\w*|search|skip)(?![a-z])", re.I
)
ARTICLE = re.compile(r"article-?body|(?<![a-z])(?:main|article)(?![a-z])", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: What the path of a named section has behind its element.
IS_FOREIGN, IS_DOUBTFUL = "!", "?"
#: A path is chosen from this many points. Its text gives from 0 to 1, and half a point if it is like the page's average.
ENOUGH = 0.35
#: Points for being inside the article, and outside it on a page that has one.
INSIDE, OUTSIDE = 0.5, -0.3
#: Points for a foreign and for a doubtful name.
FOREIGN_POINTS, DOUBTFUL_POINTS = -0.9, -0.3
#: Points for being all links, outside and inside the article.
LINKS, LINKS_INSIDE = -0.5, -0.15
MARKS = re.compile(r"[.,;:!?…。，、！？]")


@dataclass
class _Path:
    """What a path holds on one page."""

    blocks: int = 0
    length: int = 0
    marks: int = 0
    linked: int = 0
    figure: float = field(default=0.0)


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Path, text and length of link text of each block outside boilerplate sections, in page order."""
    found: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, str, bool]] = []  # open block elements, their steps of the path, and whether their content is skipped
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text and not (stack and stack[-1][2]):
                found.append((tuple(step for _, step, _ in stack), text, min(linked, len(text))))
            parts.clear()
        linked = 0

    while True:
        tag = TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            linked += len(text.strip()) if in_link else 0
        if not tag:
            close_block()
            return found
        at = tag.end()
        if not tag["name"]:
            continue
        name, ends = tag["name"].lower(), bool(tag["end"])
        if name in RAW_END and not ends:
            end = RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            in_link = not ends
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS or name in SKIPPED:
            close_block()
            names = [x for x, _, _ in stack]
            if ends:
                if name in names:
                    del stack[len(names) - 1 - names[::-1].index(name) :]
                continue
            if "p" in names:  # a paragraph holds no other block
                del stack[names.index("p") :]
            group, limit = ENDS.get(name, (frozenset(), frozenset()))
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in limit:
                    break
                if stack[k][0] in group:
                    del stack[k:]
                    break
            if name != "hr":
                stack.append((name, *_opened(name, tag["more"], stack)))


def _opened(name: str, attributes: str, stack: list[tuple[str, str, bool]]) -> tuple[str, bool]:
    """The path step of a start tag, and whether its content is left out."""
    inside = any(step in ("article", "main") for _, step, _ in stack)
    said = " ".join(m.strip("\"'") for m in NAMED.findall(attributes)) if attributes else ""
    if name not in ("article", "main", "p") and ARTICLE.search(said) and not FOREIGN.search(said) and not DOUBTFUL.search(said):
        name = "article"
    skipped = (
        bool(stack and stack[-1][2])
        or name in SKIPPED
        or (name == "header" and not inside)
        or (bool(attributes) and bool(HIDDEN.search(attributes)))
    )
    if said and name not in ("html", "body") and name not in HEADINGS:
        name += IS_FOREIGN if FOREIGN.search(said) else IS_DOUBTFUL if DOUBTFUL.search(said) else ""
    return name, skipped


def _figures(blocks: list[tuple[tuple[str, ...], str, int]]) -> dict[tuple[str, ...], _Path]:
    """Sums per path and their fused, smoothed ratio."""
    paths: dict[tuple[str, ...], _Path] = {}
    for path, text, linked in blocks:
        p = paths.setdefault(path, _Path())
        p.blocks, p.length, p.linked = p.blocks + 1, p.length + len(text), p.linked + linked
        p.marks += len(MARKS.findall(text))
    rows = list(paths.values())
    raw = [((p.length - p.linked) / p.blocks, (p.marks + 0.5) / p.blocks) for p in rows]
    for k, p in enumerate(rows):
        near = raw[max(0, k - 1) : k + 2]
        length, marks = (0.75 * raw[k][i] + 0.25 * sum(x[i] for x in near) / len(near) for i in (0, 1))
        p.figure = (length * marks) ** 0.5
    return paths


def main_text(page: str | None) -> str:
    """The article of a page: one line per block, character references decoded, white space as one space.

    Empty if there is none; a null page counts as empty.
    """
    blocks = text_blocks(page or "")
    paths = _figures(blocks)
    if not paths:
        return ""
    average = sum(p.figure * p.length for p in paths.values()) / sum(p.length for p in paths.values())
    homes = {path for path in paths if "article" in path} or {path for path in paths if "main" in path}

    def points(path: tuple[str, ...], p: _Path) -> float:
        inside = path in homes
        found = p.figure / (p.figure + average) + (LINKS_INSIDE if inside else LINKS) * p.linked / p.length
        if homes:
            found += INSIDE if inside else OUTSIDE
        marks = {step[-1] for step in path}
        return found + (FOREIGN_POINTS if IS_FOREIGN in marks else DOUBTFUL_POINTS if IS_DOUBTFUL in marks else 0)

    chosen = {path for path, p in paths.items() if points(path, p) >= ENOUGH}
    # Headings stand beside the paragraphs that they belong to.
    beside = {path[:-1] for path in chosen}
    chosen |= {path for path, p in paths.items() if path and path[-1] in HEADINGS and path[:-1] in beside and p.linked * 2 <= p.length}
    return "\n".join(text for path, text, _ in blocks if path in chosen)


def with_main_text(pages: DataFrame, column: str = "main_text") -> DataFrame:
    """Add the main text of the column ``html``; a null or empty page has an empty one."""
    return pages.withColumn(column, F.udf(main_text, "string", useArrow=True)("html"))
