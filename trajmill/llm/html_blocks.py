"""Segment an HTML page into blocks of visible text, each with its position in the element tree.

Pages are often malformed, so missing and unmatched end tags are tolerated, as in a browser. Parsing takes linear time.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum

RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
WIDGET_TAGS = frozenset("svg select button object canvas audio video datalist".split())
NON_CONTENT_TAGS = WIDGET_TAGS | {"template"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog search".split())
BLOCK_TAGS = HEADING_TAGS.union(
    BOILERPLATE_TAGS,
    """address article blockquote body caption center dd details div dl dt fieldset figcaption figure form hgroup hr
    html legend li main ol p pre section summary table tbody td tfoot th thead tr ul""".split(),
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords matched against an element's class, id, role and itemprop attributes.
ADVERT_WORDS = frozenset(
    """ad ads adsbygoogle adv advert adverts advertisement advertising outbrain promo promoted sponsor sponsored
    taboola""".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    """alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead menu menubar modal nav navbar
    navigation newsletter notice notification overlay pager pagination popup recommended related replies reply respond
    search share sharing side sidebar signup social subscribe toolbar topbar trending widget""".split()
)
# Boilerplate keywords that are still unambiguous inside a compound word, such as "commentlist" or "topnav".
BOILERPLATE_COMPOUND = re.compile(
    r"advert|breadcrumb|comment(?!a)|cookie|footer|newsletter|sidebar|(?:menu|nav)$"
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Names such as "has-sidebar" or "tag-social" describe the page, not the element they are set on.
STATE_WORDS = frozenset("has no with without is tag category".split())

_MARKUP = re.compile(
    r"""<(?:
        (?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_SCRIPT_DELIMITER = re.compile(
    r"<!(?=--)|-->|</?script(?=[\s/>])", re.IGNORECASE | re.ASCII
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Role(IntEnum):
    """An element's classification based on its own markup.

    Higher values are stronger signals of main content. The ``FURNITURE`` roles denote boilerplate.
    """

    FURNITURE = -2
    LIKELY_FURNITURE = -1
    PLAIN = 0
    NAMED_AS_CONTENT = 1
    MAIN = 2
    ARTICLE = 3


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's blocks from ``start`` (inclusive) to ``stop`` (exclusive).

    ``box`` is the nearest block-level ancestor or the element itself. ``is_unclosed`` means its end tag is missing.
    """

    tag: str
    parent: "Element | None" = None
    role: Role = Role.PLAIN
    is_unseen: bool = False
    is_link: bool = False
    is_header: bool = False
    is_unclosed: bool = False
    box: "Element | None" = None
    start: int = 0
    stop: int = 0


@dataclass(slots=True)
class Block:
    """The whitespace-normalized text between two block tags, with its link density (``link_share``)."""

    text: str
    link_share: float
    box: Element

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class Page:
    """A parsed page: its ``blocks`` in reading order and its visible block ``elements``, parents before children."""

    def __init__(self, markup: str) -> None:
        root = Element("")
        root.box = root
        self.blocks: list[Block] = []
        self.elements = [root]
        self._open = [root]
        self._n_open = Counter([root.tag])
        self._texts, self._link_chars = [], 0

        position = 0
        while match := _MARKUP.search(markup, position):
            if match.start() > position:
                self._text(markup[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if match["closing"]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                if not _is_self_closing(match["attributes"]):
                    position = _find_raw_text_end(tag, markup, position)
            elif tag:
                self._start(tag, match["attributes"])
        self._text(markup[position:])
        self._end(root.tag)

    def _text(self, text: str) -> None:
        if not self._open[-1].is_unseen and (self._texts or not text.isspace()):
            # Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands.
            text = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            self._link_chars += (
                len(" ".join(text.split())) if self._open[-1].is_link else 0
            )

    def _start(self, tag: str, attributes: str) -> None:
        self._end_implied(tag)
        if tag == "br":
            self._text(" ")
        if tag in VOID_TAGS or _is_self_closing(attributes):
            return

        attrs = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(attributes)
        }
        words = _extract_name_words(tag, attrs)
        role = _classify_role(tag, attrs, words, in_article=self._n_open["article"] > 0)
        is_hidden = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attrs
            or _INVISIBLE_STYLE.search(attrs.get("style", ""))
        )
        is_block = tag in BLOCK_TAGS or role < Role.PLAIN and self._stands_apart(words)
        # Formatting-only elements are not tracked, so their misplaced end tags cannot close a block.
        if not (is_block or is_hidden or tag in ("a", "code") or self._n_open[tag]):
            return

        parent = self._open[-1]
        element = Element(tag, parent.box, role, box=parent.box)
        element.is_unseen = (
            parent.is_unseen or bool(is_hidden) and tag not in ("html", "body")
        )
        element.is_link = parent.is_link or tag == "a" and "href" in attrs
        if is_block:
            if not parent.is_unseen:
                self._finish_block()
            element.box, element.start, element.is_header = (
                element,
                len(self.blocks),
                "header" in {tag, *words},
            )
            if not element.is_unseen:
                self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def _stands_apart(self, words: set[str]) -> bool:
        """Return whether an inline element with a boilerplate name should form its own block.

        It never does inside a code listing, and in the middle of text it does only if it is an advert.
        """
        if self._n_open["pre"] or self._n_open["code"]:
            return False
        return not self._texts or not words.isdisjoint(ADVERT_WORDS)

    def _end_implied(self, tag: str) -> None:
        if tag in ("main", "article"):
            for widget in WIDGET_TAGS:
                self._end(widget)
        if tag in BLOCK_TAGS and (
            not self._open[-1].is_unseen or self._open[-1].box.is_unseen
        ):
            if not self._open[-1].is_unseen:
                self._finish_block()
            while (
                container := self._open[-1].box
            ).tag == "p" or container.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(container.tag)
        elif tag == "a" == self._open[-1].tag:
            self._end("a")

    def _end(self, tag: str) -> None:
        if not self._n_open[tag] and tag in ("p", "br"):
            self._text(" ")
        target_depth = self._n_open[tag] - 1
        while 0 <= target_depth < self._n_open[tag]:
            element = self._open[-1]
            if element.box is element and not element.is_unseen:
                self._finish_block()
            element.stop = len(self.blocks)
            element.is_unclosed = element.tag not in (tag, "p", *IMPLIED_END_TAGS)
            self._n_open[self._open.pop().tag] -= 1

    def _finish_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(
                        text, min(1.0, self._link_chars / len(text)), self._open[-1].box
                    )
                )
            self._texts, self._link_chars = [], 0


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag has a trailing slash that is not part of an unquoted value such as ``href=/news/``."""
    return attributes.endswith("/") and attributes[-2:-1] in "\"' \t\r\n"


def _find_raw_text_end(tag: str, markup: str, position: int) -> int:
    """Return the offset where a raw text element ends, skipping the end tags of scripts nested in a script comment."""
    if tag != "script":
        return _RAW_TEXT_END[tag].search(markup, position).start()
    in_comment = in_inner_script = False
    for match in _SCRIPT_DELIMITER.finditer(markup, position):
        delimiter = match[0].lower()
        if delimiter == "</script" and not in_inner_script:
            return match.start()
        in_comment = delimiter == "<!" or in_comment and delimiter != "-->"
        in_inner_script = in_comment and delimiter == "<script"
    return len(markup)


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    words = set()
    if attributes and tag not in ("html", "body"):
        # Ignore heading ids, which are usually generated from the heading text.
        keys = (
            ("class", "role", "itemprop")
            if tag in HEADING_TAGS
            else ("class", "id", "role", "itemprop")
        )
        for name in " ".join(attributes.get(key, "") for key in keys).split():
            parts = [word.lower() for word in _NAME_WORD.findall(name)]
            if STATE_WORDS.isdisjoint(parts):
                words.update(parts)
    return words


def _classify_role(
    tag: str, attributes: dict[str, str], words: set[str], in_article: bool
) -> Role:
    """Classify an element by its tag, attributes and name keywords.

    Names made up entirely of boilerplate keywords are as strong a signal as a boilerplate tag. An article nested
    in another article is usually a reader comment.
    """
    tag_and_role = (tag, attributes.get("role"))
    if tag in BOILERPLATE_TAGS:
        return Role.FURNITURE
    if "main" in tag_and_role:
        return Role.MAIN
    boilerplate_flags = [
        word in BOILERPLATE_WORDS or bool(BOILERPLATE_COMPOUND.search(word))
        for word in words
    ]
    if any(boilerplate_flags):
        return Role.FURNITURE if all(boilerplate_flags) else Role.LIKELY_FURNITURE
    if tag == "form" or tag in BLOCK_TAGS and attributes.get("aria-hidden") == "true":
        return Role.LIKELY_FURNITURE
    if "article" in tag_and_role:
        return Role.LIKELY_FURNITURE if in_article else Role.ARTICLE
    return Role.NAMED_AS_CONTENT if words & CONTENT_WORDS else Role.PLAIN
