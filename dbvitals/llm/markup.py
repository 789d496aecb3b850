"""Parse HTML, including malformed markup, into a sequence of tokens and text blocks.

A token is a hash of an opening tag, a closing tag or a block's text, combined with its role (its
DOM path). Identical markup in a menu and in an article therefore produces different tokens.
"""

import html
import re
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>])
        (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<!\S)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display\s*:\s*none"""
)
_LETTER_OR_DIGIT = re.compile(r"[^\W_]")

# Tags by category: text flow, layout containers, and boilerplate that is never article content.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre table tbody tfoot th thead "
    "tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select".split()
)
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article body center details div fieldset form main section summary td".split()
)
# Maps each opening tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
}
_IMPLIED_END_TAGS |= {
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Words in an element's label that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup "
    "promo related share sidebar social sponsor sponsored subscribe widget".split()
)
_DISCUSSION_WORDS = frozenset("comment comments replies reply".split())
# A word after one of these is ignored: "has-sidebar" does not mean the element is a sidebar.
_QUALIFIERS = frozenset("category has no tag with without".split())


def _hash_token(content: str, seed: int) -> int:
    """Return an even hash that fits a bigint. The next odd value is reserved for the closing tag."""
    return xxhash.xxh3_64_intdigest(content.encode("utf-8", "replace"), seed) >> 2 << 1


class Role:
    """A position in the page structure, shared by all elements with the same DOM path.

    Three attributes point to the nearest matching ancestor, including the role itself: `box` to a
    container, `article` to an element marked up as an article, and `furniture` to likely
    boilerplate. Page-level wrappers can have boilerplate-like labels too, so only a role with
    `ruled_out` set is definitely boilerplate.
    """

    def __init__(self, parent: "Role | None" = None, tag: str = "", label: str = ""):
        self.parent, self.tag = parent, tag
        self.children: dict[tuple[str, str], Role] = {}
        if parent is None:
            self.token, self.depth, self.box = 0, 0, self
            self.article = None
            self.furniture = None
            self.ruled_out = False
            return
        self.token = _hash_token(f"<{tag} {label}>", parent.token)
        self.depth = parent.depth + 1
        self.box = parent.box if tag in _FLOW_TAGS else self
        bigrams = pairwise(["", *label.split()])
        words = {word for prev_word, word in bigrams if prev_word not in _QUALIFIERS}
        is_article = tag == "article" or "article body" in label
        self.article = self if is_article else parent.article
        # A headline in an article's own header is content, so it skips the header's boilerplate flags.
        is_headline = (
            tag == "h1" and parent.tag == "header" and parent.article is not None
        )
        ancestor = parent.parent if is_headline else parent
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or "hidden" in words
            or not _DISCUSSION_WORDS.isdisjoint(words)
        )
        is_likely_boilerplate = (
            is_boilerplate or tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        self.furniture = self if is_likely_boilerplate else ancestor.furniture
        self.ruled_out = is_boilerplate or ancestor.ruled_out

    def child(self, tag: str, label: str) -> "Role":
        """Get or create the child role with the given tag and label."""
        role = self.children.get((tag, label))
        if role is None:
            role = self.children[tag, label] = Role(self, tag, label)
        return role


class Block(NamedTuple):
    """A run of text between block-level tags. `prose` counts its characters outside links."""

    role: Role
    token: int
    text: str
    prose: int


class Page(NamedTuple):
    """A parsed page: tokens and blocks in document order, and the element count per role."""

    tokens: list[int]
    blocks: list[Block]
    roles: Counter


class PageParser:
    """A lenient HTML parser that caches roles and attribute labels across pages."""

    def __init__(self) -> None:
        self._root = Role()
        self._labels: dict[str, str] = {}

    def read(self, source: str) -> Page:
        """Parse a page, inferring missing closing tags and ignoring unmatched ones."""
        self._page = Page([], [], Counter([self._root]))
        self._role, self._open, self._unnamed = self._root, Counter(), [0]
        self._pieces, self._unlinked, in_link = [], [], False
        parts = iter([*_MARKUP_PATTERN.split(source), None, None, None, None])
        for text, _, closing, tag, attributes in zip(*[parts] * 5, strict=True):
            if text:
                self._pieces.append(html.unescape(text))
                if not in_link:
                    self._unlinked.append(self._pieces[-1])
            tag = tag and tag.lower()
            if tag in _FLOW_TAGS or tag in _CONTAINER_TAGS:
                if closing:
                    self._close(tag)
                else:
                    self._begin(tag, attributes)
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                self._pieces.append(" ")
            elif tag == "hr":
                self._end_block()
            if closing and tag in _CONTAINER_TAGS:
                in_link = False
        self._end_block()
        while self._role is not self._root:
            self._leave()
        return self._page

    def _begin(self, tag: str, attributes: str) -> None:
        self._end_block()
        if self._role.tag == "p":
            self._leave()
        while self._role.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._leave()
        label = self._label(attributes) if attributes and tag != "body" else ""
        if not label and tag in ("div", "td"):
            self._unnamed[-1] += 1
            label = str(self._unnamed[-1])
        self._role = self._role.child(tag, label)
        self._page.tokens.append(self._role.token)
        self._page.roles[self._role] += 1
        self._open[tag] += 1
        self._unnamed.append(0)

    def _close(self, tag: str) -> None:
        self._end_block()
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            self._leave()

    def _leave(self) -> None:
        self._page.tokens.append(self._role.token + 1)
        self._open[self._role.tag] -= 1
        self._unnamed.pop()
        self._role = self._role.parent

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        non_link_text = "".join(self._unlinked)
        self._pieces, self._unlinked = [], []
        if text:
            is_link_only = _LETTER_OR_DIGIT.search(
                text
            ) and not _LETTER_OR_DIGIT.search(non_link_text)
            non_link_chars = 0 if is_link_only else min(len(non_link_text), len(text))
            block = Block(
                self._role, _hash_token(text, self._role.token), text, non_link_chars
            )
            self._page.blocks.append(block)
            self._page.tokens.append(block.token)

    def _label(self, attributes: str) -> str:
        """Build a label from the naming attributes. Digits are dropped, as they vary by page or post."""
        label = self._labels.get(attributes)
        if label is None:
            words = _NAME_WORD.findall(
                " ".join(_NAMING_ATTRIBUTE_PATTERN.findall(attributes))
            )
            words = [word for word in map(str.lower, words) if word != "hidden"]
            hidden_marker = ["hidden"] if _HIDDEN_PATTERN.search(attributes) else []
            label = self._labels[attributes] = " ".join(words + hidden_marker)
        return label
