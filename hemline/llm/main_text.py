"""Extract the main text of a web page using composite text density.

See Sun, Song and Liao, "DOM based content extraction via text density" (SIGIR 2011). Articles
have many characters per tag and little link text. Each node gets a density score, and the
container with the highest sum of child densities is the core of the article. The minimum density
on the path from the body to the core is the threshold for including other nodes.

Text that the markup identifies as boilerplate is counted as link text and always excluded from
the article. Comment threads, detected as sequences of posts with bylines, are treated the same way.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from hemline.llm.tasks import annotate

# Match comments, raw text elements, tags and declarations. Unclosed markup extends to the end of
# the input, as in a browser. Python's built-in parser takes quadratic time on such pages.
_ATTRIBUTE_VALUE_PATTERN = r""""[^"]*"?|'[^']*'?|[^\s>]*"""
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)[^>]*>?|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:{_ATTRIBUTE_VALUE_PATTERN}))*)>?"
    r"|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(rf"([^\s=/]+)(?:\s*=\s*({_ATTRIBUTE_VALUE_PATTERN}))?")

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set("article body center div form main section td".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "a": ({"a"}, set()),
}

# Class, id or role tokens that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar social sponsor "
    "sponsored subscribe".split()
)

# Class, id or role tokens that indicate an article wrapper.
_ARTICLE_KEYWORDS = set("article entry post story".split())

# Classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)

# Eight digits already exceed the Unicode range, and int() rejects strings of thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Multiplier for the density sum of an article-like element.
_ARTICLE_WEIGHT = 4

# Minimum fraction of the core's density sum required of a part, unless it is a prose sibling.
_MIN_PART_RATIO = 0.5

# A div or list with at least this fraction of link text is treated as a menu or an ad.
_MIN_MENU_LINK_DENSITY = 0.8

# Maximum fraction of link text in prose.
_MAX_PROSE_LINK_DENSITY = 0.25

# Maximum length of a comment's byline (author and date).
_MAX_BYLINE_CHARS = 60


@dataclass(eq=False, slots=True)
class Node:
    """A DOM element, or a text node if ``tag`` is empty. Counts include all descendants."""

    tag: str
    parent: "Node | None"
    names: frozenset[str] = frozenset()
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    unseen: bool = False
    furniture: bool = False
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    densest: "Node | None" = None

    @property
    def is_link(self) -> bool:
        return self.tag == "a" or self.furniture

    @property
    def is_article(self) -> bool:
        """Whether this is an ``<article>``, or a container with ``<h1>`` and paragraph children."""
        has_h1 = self.tag in _CONTAINER_TAGS and any(
            child.tag == "h1" for child in self.children
        )
        return self.tag == "article" or (
            has_h1 and any(map(_is_paragraph, self.children))
        )

    @property
    def filled_children(self) -> list["Node"]:
        return [child for child in self.children if child.chars]

    def path(self) -> Iterator["Node"]:
        """Yield this node and its ancestors."""
        node = self
        while node:
            yield node
            node = node.parent


class _DomTree:
    """A page's visible nodes in document order. Unclosed elements are closed implicitly."""

    def __init__(self, html: str) -> None:
        self.nodes = [Node("body", None)]
        self._open = self.nodes[:]
        self._open_tags = defaultdict(int)
        offset = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end(tag)
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, markup["attributes"].lower())
        self._add_text(html[offset:])

    def _start(self, tag: str, attributes: str) -> None:
        open_counts = self._open_tags
        if (
            tag not in _INLINE_TAGS
            and tag not in _VOID_TAGS
            and tag not in _IGNORED_TAGS
        ):
            self._end("p")
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end_sibling(*_IMPLICIT_CLOSE_RULES[tag])
        names, hidden = _parse_attributes(attributes)
        node = Node(tag, self._open[-1], names)
        node.unseen = node.parent.unseen or hidden or tag in _IGNORED_TAGS
        if tag in _BOILERPLATE_TAGS:
            node.furniture = tag != "header" or not (
                open_counts["article"] or open_counts["main"]
            )
        # Skip headings and highlighted code: their classes and ids describe a topic or syntax.
        if names and not (
            tag in _HEADING_TAGS or open_counts["pre"] or open_counts["code"]
        ):
            node.furniture |= not names.isdisjoint(_BOILERPLATE_KEYWORDS)
        self._add(node)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(("'/", '"/', " /"))
            and attributes != "/"
        ):
            self._open.append(node)
            open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1

    def _end_sibling(self, sibling_tags: set[str], scope_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in sibling_tags):
            tags = (node.tag for node in reversed(self._open))
            nearest = next(
                tag for tag in tags if tag in sibling_tags or tag in scope_tags
            )
            if nearest in sibling_tags:
                self._end(nearest)

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            text, parent = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", raw_text)),
                self._open[-1],
            )
            self._add(
                Node(
                    "", parent, text=text, unseen=parent.unseen, chars=len(text.strip())
                )
            )

    def _add(self, node: Node) -> None:
        if not node.unseen:
            node.parent.children.append(node)
            self.nodes.append(node)


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, id and role tokens, and whether it is hidden."""
    if not attributes:
        return frozenset(), False
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _IGNORED_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return frozenset(re.findall("[a-z]+", names)), hidden


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add or replace the ``text`` column with the article's blocks in order, one per line.

    Each page is parsed in full, even if malformed or deeply nested. Character references are
    decoded, whitespace within a block is collapsed, and ``<br>`` ends a block. Null pages and pages
    without an article yield an empty string. Density ties for the core go to the first candidate.
    """
    return annotate(pages, html, _extract_text_batch, "text string")


def _extract_text_batch(pages: pa.Array) -> dict:
    return {"text": pa.array(map(main_text, pages.to_pylist()), pa.string())}


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    body = measure(html)[0]
    blocks = [[]]
    stack = _find_article_parts(body)[::-1]
    while stack:
        node = stack.pop()
        if node is None:
            blocks.append([])
        elif not node.tag:
            blocks[-1].append(node.text)
        else:
            children = [] if node.furniture or _is_menu(node) else node.children[::-1]
            stack += children if node.tag in _INLINE_TAGS else [None, *children, None]
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def measure(html: str) -> list[Node]:
    """Parse a page and return its nodes with counts and densities, starting with the body."""
    tree = _DomTree(html)
    body, *nodes = tree.nodes
    for node in reversed(nodes):
        node.parent.chars += node.chars
        node.parent.tags += node.tags + bool(node.tag)
    _mark_comment_threads(body)
    _unmark_article_wrappers(tree.nodes)
    for node in reversed(nodes):
        if node.is_link:
            node.link_chars, node.link_tags = node.chars, node.tags
        node.parent.link_chars += node.link_chars
        node.parent.link_tags += node.link_tags + node.is_link
    for node in reversed(tree.nodes):
        node.density = composite_density(node, body)
        if node.is_article:
            node.density_sum *= _ARTICLE_WEIGHT
        if node.is_link:
            node.densest = None
        elif node.tag in _CONTAINER_TAGS and node.density_sum > _max_density_sum(node):
            node.densest = node
        if parent := node.parent:
            parent.density_sum += node.density
            if node.densest and _max_density_sum(node) >= _max_density_sum(parent):
                parent.densest = node.densest
    return tree.nodes


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled by a log factor that falls to 0 as link density rises."""
    if not node.chars:
        return 0.0
    chars, tags = node.chars, max(node.tags, 1)
    link_penalty = chars / max(chars - node.link_chars, 1) * node.link_chars
    link_baseline = max(body.link_chars, 1) / body.chars * chars
    inv_link_ratio = chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    return (
        chars
        / tags
        * math.log(inv_link_ratio, math.log(link_penalty + link_baseline + math.e))
    )


def _max_density_sum(node: Node) -> float:
    return node.densest.density_sum if node.densest else 0.0


def _is_paragraph(node: Node) -> bool:
    has_direct_text = any(child.chars and not child.tag for child in node.children)
    return node.tag == "p" or (node.tag == "div" and has_direct_text)


def _mark_comment_threads(body: Node) -> None:
    """Mark comment threads that follow a paragraph as boilerplate, unless inside an article."""
    stack, seen_text = [body], False
    while stack:
        node = stack.pop()
        if seen_text and _is_comment_thread(node):
            node.furniture = True
        if node.is_link:
            continue
        if _is_paragraph(node) or (node.is_article and node is not body):
            seen_text = True
        else:
            stack += node.children[::-1]


def _is_comment_thread(node: Node) -> bool:
    """Check for multiple posts, all with one structure and a byline, ignoring headings."""
    posts = [
        child
        for child in node.filled_children
        if child.tag not in _HEADING_TAGS and not child.is_link
    ]
    signatures = {
        (post.tag, post.names, *(part.tag for part in post.filled_children[:2]))
        for post in posts
    }
    return len(posts) > 1 and len(signatures) == 1 and all(map(_has_byline, posts))


def _has_byline(post: Node) -> bool:
    """Check for a short first line with a link or timestamp, followed by a text block."""
    if len(parts := post.filled_children) < 2 or parts[0].tag in _HEADING_TAGS:
        return False
    byline, *rest = parts
    has_byline_tag = any(
        part.tag in ("a", "cite", "time") for part in (byline, *byline.children)
    )
    has_block = any(part.tag in ("p", "div") for part in rest)
    return has_byline_tag and has_block and byline.chars <= _MAX_BYLINE_CHARS


def _unmark_article_wrappers(nodes: list[Node]) -> None:
    """Clear the boilerplate flag on article wrappers, such as a form or "sidebar-layout" div."""
    for tag, min_chars in (("main", 0), ("h1", nodes[0].chars / 2)):
        landmark = next((node for node in nodes if node.tag == tag), None)
        for node in landmark.path() if landmark else ():
            if node.tag in _CONTAINER_TAGS and node.chars >= min_chars:
                node.furniture = False


def _find_article_parts(body: Node) -> list[Node]:
    """Return the subtrees that make up the article, in document order."""
    core = body.densest
    if core is None:
        return []
    enclosing_articles = [node for node in core.path() if node.is_article][:1]
    child_articles = [
        node for node in core.children if node.is_article or node.tag == "main"
    ]
    if (
        len(
            roots := enclosing_articles
            or [node for node in child_articles if node.densest]
        )
        == 1
    ):
        return roots
    path = set(core.path())
    threshold = min(node.density for node in path)
    siblings = {
        node
        for node in _find_siblings(core)
        if node.density >= threshold and _is_prose(node)
    }
    parts = []
    stack = [body]
    sections = _find_sections(core) | siblings
    while stack:
        node = stack.pop()
        if node in sections or node.tag == "h1":
            parts.append(node)
        elif node in path:
            stack += node.children[::-1]
        elif (
            node.density >= threshold
            and _max_density_sum(node) >= _MIN_PART_RATIO * core.density_sum
        ):
            parts.append(node.densest)
    return parts


def _find_siblings(core: Node) -> list[Node]:
    """Return the siblings of the core, or of its outermost wrapper that has no other text."""
    while core.parent and core.parent.chars == core.chars:
        core = core.parent
    return (
        [node for node in core.parent.filled_children if node is not core]
        if core.parent
        else []
    )


def _is_prose(node: Node) -> bool:
    return node.link_chars <= _MAX_PROSE_LINK_DENSITY * node.chars


def _find_sections(core: Node) -> set[Node]:
    """Return the core and its siblings that are headings or sections of the same article.

    A sibling is a section if its tag and class match the core's. If the parent starts with a
    heading or has an article keyword, every prose sibling is also a section.
    """
    wrapper = core.parent
    if wrapper is None:
        return {core}
    has_title = wrapper.parent and wrapper.filled_children[0].tag in _HEADING_TAGS
    is_article_wrapper = has_title or not wrapper.names.isdisjoint(_ARTICLE_KEYWORDS)
    is_distinctive = core.names or core.tag != "div"

    def is_section(node: Node) -> bool:
        matches_core = is_distinctive and (node.tag, node.names) == (
            core.tag,
            core.names,
        )
        is_article_prose = is_article_wrapper and _is_prose(node)
        return matches_core or is_article_prose or node.tag in _HEADING_TAGS

    return {core, *filter(is_section, wrapper.children)}


def _is_menu(node: Node) -> bool:
    is_link_list = node.tag in ("ul", "ol") and node.link_tags > 1
    is_link_div = (
        node.tag == "div" and node.densest in (None, node) and node.link_tags > 0
    )
    return (
        is_link_list or is_link_div
    ) and node.link_chars >= _MIN_MENU_LINK_DENSITY * node.chars
