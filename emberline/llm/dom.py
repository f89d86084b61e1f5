"""Parse an HTML page into a tree of block elements and text nodes."""

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

from xxhash import xxh64_intdigest

TEXT = "#text"

# Elements whose content browsers do not render as text.
NON_CONTENT_TAGS = frozenset(
    "script style title template noscript svg iframe object select textarea".split()
)
# Paragraph-level elements, and the containers that group them.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre address figure figcaption hgroup"
    " table caption thead tbody tfoot tr th td details summary".split()
)
CONTAINER_TAGS = frozenset(
    "div section article main center header form fieldset".split()
)
# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog button label".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination"
    " header masthead footer contentinfo sidebar complementary widget related"
    " cookie cookies consent notice popup modal newsletter subscribe share social"
    " comment comments replies".split()
)
# Words that mark the rest of a name as a state or topic, as in "has-sidebar" or "tag-social".
QUALIFIERS = frozenset("has with without no tag category".split())
# Words that distinguish an article header from a site header, as in "entry-header".
ARTICLE_WORDS = frozenset("article entry post story".split())

# A menu has at least this many links, consists mostly of link text, and has little other text.
MENU_LINKS = 3
MENU_PLAIN_CHARS = 80

# Deeper elements are merged into their ancestor at this depth, except for the outermost
# boilerplate elements. Their text is preserved.
MAX_DEPTH = 100

_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"\d{3,}")
_INVISIBLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# The open elements that a start tag implicitly closes. Other blocks close only an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}


class Tree(NamedTuple):
    """Blocks and text nodes in document order, rooted at index 0. Inline markup is flattened.

    A label is a tag with its first class or id. A text node has a non-zero digest, and its size is
    its non-link character count. `furniture` flags boilerplate: marked elements and link lists.
    """

    labels: list[str]
    parents: list[int]
    digests: list[int]
    sizes: list[int]
    furniture: list[bool]

    def tag(self, node: int) -> str:
        return self.labels[node].partition(".")[0]

    def children(self) -> list[list[int]]:
        child_nodes = [[] for _ in self.labels]
        for node in range(1, len(child_nodes)):
            child_nodes[self.parents[node]].append(node)
        return child_nodes

    def ancestors(self, node: int) -> list[int]:
        """Return the node and its ancestors, nearest first."""
        path = [node]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path

    def prose(self) -> list[int]:
        """Return the text nodes that are not boilerplate."""
        text_nodes = (node for node, digest in enumerate(self.digests) if digest)
        return [node for node in text_nodes if not self.furniture[node]]


def parse(html: str | None) -> tuple[Tree, dict[int, str]]:
    """Parse possibly malformed HTML into a tree and the normalised text of each text node."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.finish(), builder.texts


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str,
    classes: str | None,
    element_id: str | None,
    role: str | None,
    in_article: bool,
) -> tuple[str, bool]:
    """Return an element's label and whether its tag or attributes suggest boilerplate.

    Short numbers in a class are kept because they distinguish blocks, as in "col-8". Longer ones,
    and all digits in an id, are stripped: they are usually post IDs, which would prevent pages
    with the same layout from matching.
    """
    stripped_id = re.sub(r"\d", "", element_id or "")
    names = (
        f"{_SERIAL_NUMBER.sub('', classes or '')} {stripped_id} {role or ''}".split()
    )
    hints = {tag}
    for name in f"{classes or ''} {element_id or ''} {role or ''}".split():
        tokens = map(str.lower, _NAME_WORD.findall(name))
        words = set(takewhile(lambda word: word not in QUALIFIERS, tokens))
        hints |= words - {"header"} if words & ARTICLE_WORDS else words
    if in_article:
        hints.discard("header")
    label = f"{tag}.{names[0].lower()}" if names else tag
    return label, tag == "form" or bool(hints & BOILERPLATE_WORDS)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.texts: dict[int, str] = {}
        self._nodes = [("root", 0, 0, 0, False)]
        self._open = [("root", 0)]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._hinted: list[int] = []
        self._titles: list[int] = []
        self._link_parents: list[int] = []
        self._unseen: list[str] = []
        self._pieces: list[str] = []
        self._in_link, self._plain_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in NON_CONTENT_TAGS:
            self._unseen.append(tag)
        if self._unseen or tag in ("html", "head", "body"):
            return
        if tag in VOID_TAGS:
            self._pieces.append(" " * (tag in ("br", "hr")))
            return
        attr_map = dict(attrs)
        in_article = bool(self._open_tags["article"] or self._open_tags["main"])
        label, has_hint = _classify_element(
            tag, *map(attr_map.get, ("class", "id", "role")), in_article
        )
        is_invisible = "hidden" in attr_map or bool(
            _INVISIBLE.search(attr_map.get("style") or "")
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or is_invisible
        if tag in _BLOCK_TAGS or has_hint or is_boilerplate or self._open_tags[tag]:
            self._end_text()
            while tag in _BLOCK_TAGS and self._open[-1][0] in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._pop()
            node = self._open[-1][1]
            is_shallow = len(self._open) < MAX_DEPTH
            if (
                is_shallow
                or (is_boilerplate or has_hint)
                and node == self._open[MAX_DEPTH - 1][1]
            ):
                self._nodes.append((label, node, 0, 0, is_boilerplate))
                node = len(self._nodes) - 1
                if has_hint:
                    self._hinted.append(node)
            if tag in ("h1", "main"):
                self._titles.append(node)
            self._open.append((tag, node))
            self._open_tags[tag] += 1
        if tag == "a" and "href" in attr_map:
            self._in_link = True
            self._link_parents.append(self._open[-1][1])

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                continue
        elif not self._unseen:
            if self._open_tags[tag] or tag in PARAGRAPH_TAGS:
                self._end_text()
                self._in_link = False
                while self._open_tags[tag] and self._pop() != tag:
                    continue
            self._in_link &= tag != "a"

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._plain_chars += 0 if self._in_link else len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat `<![...>` as a comment, as browsers do. Some versions of the base class raise."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> Tree:
        """Build the tree and flag boilerplate, ignoring hints on elements that wrap the article."""
        self._end_text()
        tree = Tree(*map(list, zip(*self._nodes, strict=True)))
        parents = tree.parents
        boilerplate = tree.furniture
        plain_chars = list(tree.sizes)
        chars, links, titles = ([0] * len(plain_chars) for _ in range(3))
        for node, text in self.texts.items():
            chars[node] = len(text)
        for counts, nodes in ((links, self._link_parents), (titles, self._titles)):
            for node in nodes:
                counts[node] += 1
        for node in range(len(plain_chars) - 1, 0, -1):
            parent = parents[node]
            plain_chars[parent] += plain_chars[node]
            chars[parent] += chars[node]
            links[parent] += links[node]
            titles[parent] += titles[node]
        for node in self._hinted:
            is_wrapper = (
                titles[node] > 1
                or titles[node]
                and 2 * plain_chars[node] > plain_chars[0]
            )
            boilerplate[node] |= not is_wrapper
        for node in range(1, len(plain_chars)):
            if boilerplate[parents[node]]:
                boilerplate[node] = True
            elif links[node] >= MENU_LINKS and plain_chars[node] < min(
                chars[node] / 5, MENU_PLAIN_CHARS
            ):
                boilerplate[node] |= not titles[node] and tree.tag(node) in (
                    "ul",
                    "ol",
                    "div",
                    "td",
                )
        return tree

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.texts[len(self._nodes)] = text
                digest = xxh64_intdigest(text.encode()) >> 1 | 1
                self._nodes.append(
                    (TEXT, self._open[-1][1], digest, self._plain_chars, False)
                )
            self._pieces, self._plain_chars = [], 0
