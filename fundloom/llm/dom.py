"""Parse web pages into a block-level DOM, tolerating malformed HTML as a browser does.

A node is either a block element or a text run with its inline markup. Content that a browser does
not render as text, such as scripts, styles, form controls and hidden elements, is excluded.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache, partial
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from fundloom.llm.element_names import NameModel

# On labelled pages, this attribute marks the elements that contain article text.
LABEL_ATTRIBUTE = "data-main-text"

TAG_KINDS = {
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "quotation": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "margin": "nav footer aside dialog",
    "form": "form fieldset search",
    "box": "div section center address details summary hgroup legend",
}
# Common tokens in class, id, role and itemprop attributes, grouped by the kind of element.
TOKEN_KINDS = {
    "named_content": "content article post entry story main body text prose",
    "named_header": "header masthead",
    "named_menu": "nav navbar navigation menu topbar toolbar breadcrumb pagination pager skip",
    "named_margin": "footer foot contentinfo copyright legal sidebar side aside rail widget "
    "complementary",
    "named_notice": "cookie consent gdpr notice banner alert popup modal dialog overlay disclaimer",
    "named_advert": "ad advert advertisement advertising adsbygoogle sponsor sponsored promo",
    "named_extra": "share sharing social related recommended popular trending teaser newsletter "
    "subscribe signup login search",
    "named_comment": "comment reply replies respond response discussion disqus thread feedback",
}
# Tokens that carry no signal alone but form compounds with those above, as in "topnav".
_NEUTRAL_TOKENS = (
    "top bottom left right site page sub user reader bar box list area block slot unit wrap "
    "wrapper container section col link"
).split()
# English, German, French and Spanish headings that classify their container as a class name would.
CAPTION_KINDS = {
    "named_comment": "comment|comments|reader comments|user comments|replies|leave a reply|"
    "leave a comment|kommentare|commentaires|comentarios",
    "named_advert": "advertisement|sponsored|anzeige|publicité|publicidad",
    "named_extra": "related|related articles|related posts|related stories|most read|share this|"
    "mehr zum thema|à lire aussi|te puede interesar",
}
# A text run that matches one of these captions gets the flag "says_<kind>". An element is
# "anchored" if every token of its id appears in its heading.
_OTHER_FLAGS = (
    *(f"says_{kind}" for kind in CAPTION_KINDS),
    "anchored",
    "text",
    "root",
    "labelled",
)
FLAGS = {
    name: 1 << bit for bit, name in enumerate([*TAG_KINDS, *TOKEN_KINDS, *_OTHER_FLAGS])
}

_TAG_FLAGS = {
    tag: FLAGS[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
_TOKEN_FLAGS = {
    word: FLAGS[kind] for kind, words in TOKEN_KINDS.items() for word in words.split()
}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NAME_PART_PATTERN = (
    f"(?:({'|'.join(sorted([*_TOKEN_FLAGS, *_NEUTRAL_TOKENS], reverse=True))})s?)"
)
_COMPOUND_NAME = re.compile(
    f"{_NAME_PART_PATTERN}{_NAME_PART_PATTERN}?{_NAME_PART_PATTERN}?"
)
_CAPTION_TO_KIND = {
    caption: kind
    for kind, captions in CAPTION_KINDS.items()
    for caption in captions.split("|")
}
_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop", LABEL_ATTRIBUTE}
_NON_BOILERPLATE_KINDS = ("named_content", "named_header")
_BOILERPLATE_NAME_MASK = sum(
    FLAGS[kind] for kind in TOKEN_KINDS if kind not in _NON_BOILERPLATE_KINDS
)
_PROSE_MASK = sum(
    FLAGS[kind] for kind in ("paragraph", "headline", "heading", "quotation")
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WHITE_SPACE = re.compile(r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,}")
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = {"input", "button", "select", "textarea"}
_RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "noscript", "iframe")
_INVISIBLE_TAGS = {
    *_RAW_TEXT_TAGS,
    *_CONTROL_TAGS,
    "template",
    "svg",
    "canvas",
    "object",
    "audio",
    "video",
}
_IMPLIED_TAGS = {"html", "head", "body"}
# Start tag -> (sibling tags it implicitly closes, container tags that limit the search for them).
_AUTO_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}


class ElementNameInfo(NamedTuple):
    """An element's tokenized names, their flags and min/max log-odds, and the tokens of its id."""

    names: tuple[tuple[str, ...], ...] = ()
    flags: int = 0
    least_odds: float = 0
    greatest_odds: float = 0
    anchor: frozenset[str] = frozenset()


class DomForest:
    """The DOM nodes of a batch of pages, stored in document order.

    Node ``i`` has the descendants ``i + 1 .. ends[i] - 1``, and a page's root is its own parent.
    ``texts`` holds the whitespace-collapsed text of each text run and is empty for other nodes. If
    ``name_model`` is given, a name sets boilerplate flags only when the model agrees.
    """

    def __init__(self, pages: Iterable[str], name_model: NameModel | None = None):
        nodes: list[list] = []
        read_names = cache(partial(_read_names, name_model))
        for html in pages:
            _DomParser(nodes, read_names).read(html)
        self.texts, self.namings = ([node.pop() for node in nodes] for _ in range(2))
        columns = np.array(nodes, np.int64).reshape(-1, 5).T
        self.parents, self.ends, self.flags, self.link_chars, self.controls = columns

    def has(self, *flag_names: str) -> np.ndarray:
        """Return a mask of the nodes that have any of the given ``FLAGS``."""
        return self.flags & sum(FLAGS[name] for name in flag_names) > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate(([0], np.cumsum(values)))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def nearest(self, wanted: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in the ``wanted`` mask, or else its root."""
        ancestors = np.where(wanted, np.arange(len(wanted)), self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors


class _DomParser(HTMLParser):
    """Appends a page's nodes as [parent, end, flags, link chars, controls, name info, text]."""

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(
        self, nodes: list[list], read_names: Callable[[tuple], ElementNameInfo]
    ):
        super().__init__()
        self._nodes = nodes
        self._block = len(nodes)
        self._read_names = read_names
        self._open: list[tuple[str, bool, bool]] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run, self._linked, self._hiding = [], 0, 0

    def read(self, html: str) -> None:
        root = self._add(FLAGS["root"])
        self.feed(_OVERLONG_CHAR_REF.sub("&#0", html.removeprefix("\ufeff")))
        # Don't flush an unterminated trailing tag or comment as text.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._close_from(0)
        self._end_run()
        self._nodes[root][1] = len(self._nodes)

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        return self.parse_bogus_comment(position)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _CONTROL_TAGS:
            self._nodes[self._block][4] += 1
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag == "a":
            self.handle_endtag(tag)
        elif tag in _AUTO_CLOSE_RULES:
            sibling_depth, container_depth = (
                max(map(self._depth, tags), default=-1)
                for tags in _AUTO_CLOSE_RULES[tag]
            )
            if sibling_depth > container_depth:
                self._close_from(sibling_depth)
        if tag in _TAG_FLAGS and self._depths["p"] and not self._hiding:
            self._close_from(self._depth("p"))
        elif tag == "p" and self._open and self._open[-1][0] == "p":
            self._close_from(self._depth("p"))
        naming = self._read_names(
            tuple(attr for attr in attributes if attr[0] in _NAMING_ATTRIBUTES)
        )
        is_hidden = tag in _INVISIBLE_TAGS or any(map(_is_hiding_attribute, attributes))
        is_block = tag in _TAG_FLAGS or "-" in tag or self._stands_apart(naming)
        is_block = is_block and not is_hidden and not self._hiding
        if is_block:
            self._end_run()
            self._block = self._add(
                naming.flags | _TAG_FLAGS.get(tag, FLAGS["box"]), naming=naming
            )
        self._hiding += is_hidden
        self._depths[tag].append(len(self._open))
        self._open.append((tag, is_block, is_hidden))

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            self.handle_data(" " if tag in _TAG_FLAGS or tag == "br" else "")
        elif self._open[self._depth(tag)] == (tag, False, False):
            # Close the inline element but leave any blocks it overlaps open.
            self._open[self._depths[tag].pop()] = ("", False, False)
        else:
            self._close_from(self._depth(tag))

    def handle_data(self, text: str) -> None:
        if not self._hiding:
            self._run.append(text)
            self._linked += len(text.strip()) if self._depths["a"] else 0

    def _depth(self, tag: str) -> int:
        return self._depths[tag][-1] if self._depths[tag] else -1

    def _stands_apart(self, naming: ElementNameInfo) -> bool:
        """Return whether an inline element is its own node: an ad, or boilerplate outside prose."""
        if not naming.flags & _BOILERPLATE_NAME_MASK:
            return False
        in_prose = (
            self._nodes[self._block][2] & _PROSE_MASK or "".join(self._run[-2:]).strip()
        )
        return bool(naming.flags & FLAGS["named_advert"]) or not in_prose

    def _add(
        self,
        flags: int,
        link_chars: int = 0,
        text: str = "",
        naming: ElementNameInfo = ElementNameInfo(),
    ) -> int:
        self._nodes.append(
            [self._block, len(self._nodes) + 1, flags, link_chars, 0, naming, text]
        )
        return len(self._nodes) - 1

    def _end_run(self) -> None:
        if self._run:
            if text := _WHITE_SPACE.sub(" ", "".join(self._run)).strip(" "):
                self._read_as_title(
                    self._add(FLAGS["text"], min(self._linked, len(text)), text)
                )
            self._run, self._linked = [], 0

    def _read_as_title(self, run_index: int) -> None:
        """Set anchor and caption flags on a text run, its heading and the container they start."""
        nodes = self._nodes
        text = self._nodes[run_index][-1]
        title_node, container = run_index, self._block
        if nodes[container][2] & FLAGS["heading"]:
            title_node = container
            container = nodes[container][0]
            for index in (
                (title_node, container)
                if title_node == container + 1
                else (title_node,)
            ):
                if (anchor := nodes[index][-2].anchor) and anchor <= set(_words(text)):
                    nodes[index][2] |= FLAGS["anchored"]
        if kind := _CAPTION_TO_KIND.get(text.strip("0123456789():, ").lower()):
            nodes[run_index][2] |= FLAGS[f"says_{kind}"]
            if title_node == container + 1 and nodes[container][2] & FLAGS["box"]:
                nodes[container][2] |= FLAGS[kind]

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, is_block, is_hidden = self._open.pop()
            del self._depths[tag][-1:]
            self._hiding -= is_hidden
            if is_block:
                self._end_run()
                self._nodes[self._block][1] = len(self._nodes)
                self._block = self._nodes[self._block][0]


def _read_names(
    model: NameModel | None, attributes: tuple[tuple[str, str | None], ...]
) -> ElementNameInfo:
    values = {attribute: value or "" for attribute, value in attributes}
    flags = 0 if values.pop(LABEL_ATTRIBUTE, None) is None else FLAGS["labelled"]
    names = tuple(
        (attribute, *_words(name))
        for attribute, value in values.items()
        for name in value.split()
    )
    log_odds = [model.log_odds(name) if model else 0.0 for name in names]
    for (_, *words), name_log_odds in zip(names, log_odds):
        for word in words:
            flags |= _TOKEN_FLAGS.get(word, 0) & ~(
                _BOILERPLATE_NAME_MASK if name_log_odds > 0 else 0
            )
    anchor = frozenset(_words(values.get("id", "")))
    return ElementNameInfo(
        names, flags, min(log_odds, default=0), max(log_odds, default=0), anchor
    )


def _words(text: str) -> list[str]:
    """Tokenize text into lowercase words, splitting known compounds and stemming known plurals."""
    words = []
    for token in map(str.lower, _TOKEN.findall(text)):
        match = _COMPOUND_NAME.fullmatch(token)
        words += filter(None, match.groups()) if match else [token]
    return words


def _is_hiding_attribute(attribute: tuple[str, str | None]) -> bool:
    name, value = attribute
    return name == "hidden" or (
        name == "style" and bool(_HIDDEN_STYLE.search(value or ""))
    )
