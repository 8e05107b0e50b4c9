"""Generate the extractor's default training set: synthetic pages in common website layouts.

Layouts use semantic tags, containers with descriptive classes or ids, or containers with no hints,
so the trees learn to rely on markup when present and on text density and position otherwise. Many
names are deliberately misleading, as on real sites, where a boilerplate keyword can also describe an
article or name a topic.
"""

import random
import string

from fundloom.llm.dom import CAPTION_KINDS, LABEL_ATTRIBUTE, TOKEN_KINDS

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut ".split()

_BOILERPLATE_WORDS = " ".join(list(TOKEN_KINDS.values())[2:]).split()
# Modifier classes, which describe an element's features, state or category rather than its role.
_MODIFIER_TEMPLATES = (
    "has-{} has-{} with-{} with-{} no-{} without-{} allow-{} show-{} hide-{} tag-{} category-{} "
    "topic-{} layout-{} {}-layout {}-open {}-closed {}-enabled {}-disabled {}-free"
).split()
# Boilerplate keywords that are also common words, so they appear in headings and heading anchors.
_TOPIC_WORDS = (
    "advertising alert banner complementary consent cookie copyright dialog discussion feedback "
    "foot legal menu navigation notice popular rail recommended related response search share "
    "sharing side social sponsor thread"
).split()
# Prefixes and suffixes that sites add to a class or id without changing its meaning.
_AFFIX_TEMPLATES = (
    "site-{} page-{} post-{} article-{} main-{} top-{} bottom-{} left-{} right-{} user-{} {}-area "
    "{}-bar {}-block {}-box {}-container {}-content {}-list {}-section {}-slot {}-wrapper"
).split()


def generate_labelled_page(seed: int) -> str:
    """Generate an HTML page whose article text is labelled with ``LABEL_ATTRIBUTE``."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._tag_chance = self._random.choice((0, 0.6, 1, 1))
        self._name_chance = self._random.choice((0, 0.7, 1, 1))
        self._paragraph_words = self._random.choice((8, 30, 60, 60, 120, 300))
        self._title_tag = self._random.choice(("h1", "h1", "h1", "h1", "h2"))
        self._linked_share = self._random.choice((0, 0, 0, 0.1, 0.35))
        self._paragraph_wrappers = self._random.choice((0, 0, 0, 0, 0, 0, 1, 2))
        self._misleading = self._random.choice((0, 0, 0.3, 0.7))

    def page(self) -> str:
        nest_in_article = self._chance(0.35)
        trailing_html = self._some(0.45, self._comments, self._extra)
        trailing_html += self._bare_comments() * self._chance(0.15)
        main_column = self._article(trailing_html if nest_in_article else "") + (
            "" if nest_in_article else trailing_html
        )
        if self._chance(0.12):
            return (
                self._some(0.6, self._menu)
                + main_column
                + self._some(0.6, self._footer)
            )
        main_column = (
            self._some(0.2, self._menu, self._advert, self._notice) + main_column
        )
        if self._chance(0.5):
            main_column = self._box(main_column, "main", "named_content")
        columns = self._random.sample([main_column, self._some(0.55, self._sidebar)], 2)
        if self._chance(0.1):
            rows = (self._words(5), "</td><td>".join(columns), self._words(12))
            rows = rows if self._chance(0.5) else rows[1:2]
            columns = [
                "<table>",
                *(f"<tr><td>{row}</td></tr>" for row in rows),
                "</table>",
            ]
        top = self._some(0.55, self._header, self._menu, self._notice, self._advert)
        bottom = self._some(0.2, self._advert, self._form, self._notice, self._comments)
        body = (
            top
            + self._wrapped("".join(columns))
            + bottom
            + self._some(0.9, self._footer)
        )
        return f"<html><body>{self._wrapped(body)}{self._some(0.2, self._notice)}</body></html>"

    def _article(self, trailing_html: str) -> str:
        if not self._tag_chance and self._chance(0.15):
            return (
                self._kept("div", self._prose(5 * self._paragraph_words))
                + trailing_html
            )
        title = self._kept(self._title_tag, self._words(12))
        title = title * self._chance(0.9) + self._kept(
            "p", self._words(6)
        ) * self._chance(0.15)
        if self._chance(0.2):
            title = self._box(title, "header", "named_header")
        tag = self._random.choice("p p p p div".split())
        boilerplate_rate = self._random.random() ** 3
        parts = []
        for _ in range(self._random.choice((1, 1, 2, 3, 5, 8, 14))):
            part = self._paragraph(tag) + self._some(0.2, self._inset)
            if self._chance(self._misleading / 3):
                part = self._topic(part)
            parts.append(self._box(part, "section") if self._chance(0.1) else part)
            parts.append(self._some(0.1 * boilerplate_rate, self._bare_break))
            if self._name_chance:
                builders = (
                    self._advert,
                    self._advert,
                    self._extra,
                    self._notice,
                    self._sidebar,
                )
                parts.append(self._some(0.15 * boilerplate_rate, *builders, self._form))
        body = "".join(parts) + self._some(
            0.1 * bool(self._name_chance), self._inline_margin
        )
        body = self._box(body, "div", "named_content") if self._chance(0.35) else body
        if self._tag_chance + self._name_chance >= 1 and self._chance(
            self._misleading / 3
        ):
            sidebar = self._some(0.8, self._sidebar)
            body = f'<div class="{self._invented()} {self._description()}">{body}{sidebar}</div>'
        if self._chance(0.1):
            return title + self._box(body + trailing_html, "article", "named_content")
        if self._chance(0.15 if self._tag_chance else 0.25):
            return title + body + trailing_html
        return self._box(
            title + body + self._some(0.1, self._footer) + trailing_html,
            "article",
            "named_content",
        )

    def _paragraph(self, tag: str) -> str:
        words = self._prose(self._paragraph_words).split()
        with_links = (
            f"<a>{word}</a>" if self._chance(self._linked_share) else word
            for word in words
        )
        depth = self._paragraph_wrappers
        return (
            "<div>" * depth + self._kept(tag, " ".join(with_links)) + "</div>" * depth
        )

    def _topic(self, paragraphs: str) -> str:
        """Build an article section whose title-derived anchor id contains a boilerplate keyword."""
        words = [
            self._invented() for _ in range(self._random.choice((0, 1, 1, 1, 2, 3)))
        ]
        words.insert(
            self._random.randint(0, len(words)), self._random.choice(_TOPIC_WORDS)
        )
        anchor = "-".join(words)
        title = " ".join(words).capitalize()
        if len(words) > 1 and self._chance(0.3):
            title = self._words(5) * self._chance(0.6)
        if title and self._chance(0.5):
            return f'<h2 id="{anchor}" {LABEL_ATTRIBUTE}>{title}</h2>{paragraphs}'
        return f'<section id="{anchor}">{title and self._kept("h2", title)}{paragraphs}</section>'

    def _inset(self) -> str:
        tag = self._random.choice(
            ("h2", "h2", "h3", "blockquote", "pre", "ul", "table", "figure")
        )
        if tag == "ul":
            inner_html = self._repeated(5, lambda: f"<li>{self._words(15)}</li>")
        elif tag == "table":
            inner_html = self._repeated(
                3, lambda: f"<tr><td>{self._words(4)}<td>{self._words(3)}</tr>"
            )
        elif tag == "figure":
            inner_html = f"<img><figcaption>{self._words(12)}</figcaption>"
        elif tag == "blockquote" and self._chance(0.5):
            inner_html = f"<p>{self._prose(50)}</p>"
        else:
            inner_html = self._words(8) if tag[0] == "h" else self._prose(50)
        return self._kept(tag, inner_html)

    def _header(self) -> str:
        tag = (
            self._random.choice(("h1", "div", "div", "p"))
            if self._title_tag == "h1"
            else "h1"
        )
        site_name = (
            f"<{tag}>{self._link(3) if self._chance(0.6) else self._words(4)}</{tag}>"
        )
        widgets = self._some(0.4, self._menu, self._form, lambda: self._note(12))
        return self._box(
            site_name + widgets, "header", "named_header" if self._chance(0.6) else None
        )

    def _menu(self) -> str:
        return self._box(self._links(2), "nav", "named_menu")

    def _footer(self) -> str:
        return self._box(
            self._some(0.4, self._menu) + self._note(40), "footer", "named_margin"
        )

    def _sidebar(self) -> str:
        widgets = self._some(
            0.5, self._extra, self._advert, self._form, lambda: self._note(80)
        )
        return self._box(
            widgets + self._links(7) * self._chance(0.7), "aside", "named_margin"
        )

    def _notice(self) -> str:
        controls = self._some(0.4, lambda: "<button>ok</button>", lambda: self._link(3))
        return self._box(self._note(60) + controls, "div", "named_notice")

    def _advert(self) -> str:
        text = self._link(12) if self._chance(0.3) else self._note(50)
        return self._box(
            text, self._random.choice(("div", "div", "aside")), "named_advert", True
        )

    def _extra(self) -> str:
        teasers = self._repeated(
            3, lambda: f"<div><h4>{self._link(8)}</h4>{self._note(25)}</div>"
        )
        links = self._links(8) if self._chance(0.7) else teasers
        return self._box(self._heading() + links, "section", "named_extra")

    def _form(self) -> str:
        return (
            f"<form>{self._heading()}{self._note(25)}<input><button>go</button></form>"
        )

    def _inline_margin(self) -> str:
        class_name = self._name(
            self._random.choice(("named_notice", "named_advert", "named_extra"))
        )
        return f'<span class="{class_name}">{self._prose(25)}</span>'

    def _bare_break(self) -> str:
        """Build an in-article boilerplate block identifiable only by its caption."""
        if self._chance(0.5):
            return f"<p>{self._caption('named_advert')}</p>"
        return f"<h3>{self._caption('named_extra')}</h3><div>{self._links(8)}</div>"

    def _comments(self) -> str:
        caption = f"<h3>{self._caption('named_comment')}</h3>"
        heading = caption if self._chance(0.3) else self._heading()
        return self._box(heading + self._thread(), "section", "named_comment", True)

    def _bare_comments(self) -> str:
        """Build a comment thread with no container element, identifiable only by its caption."""
        tag = self._random.choice(("h2", "h3", "h3", "p"))
        paragraphs = self._repeated(
            5, lambda: f"<p>{self._prose(self._paragraph_words)}</p>"
        )
        thread = paragraphs if self._chance(0.5) else self._thread()
        return f"<{tag}>{self._caption('named_comment')}</{tag}>{thread}"

    def _thread(self) -> str:
        tag = self._random.choice(("div", "article", "li"))
        word_budget = self._random.choice((20, 60, 150))
        has_author = self._chance(0.7) or not self._name_chance
        kind = self._random.choice(("named_comment", None))
        text_kind = self._random.choice(("named_content", None, None))

        def build_comment() -> str:
            author = f"<div>{self._link(2)} {self._words(3)}</div>" * has_author
            text = self._note(word_budget)
            text = self._box(text, "div", text_kind) if text_kind else text
            return self._box(author + text, tag, kind)

        return self._repeated(6, build_comment) + self._some(0.3, self._form)

    def _box(
        self,
        inner_html: str,
        tag: str,
        kind: str | None = None,
        always_named: bool = False,
    ) -> str:
        tag = tag if self._chance(self._tag_chance) else "div"
        is_named = kind and self._chance(
            bool(self._name_chance) if always_named else self._name_chance
        )
        name = self._name(kind) if is_named else ""
        extra_class = ""
        if kind == "named_content" and self._chance(self._misleading):
            extra_class = self._description()
        elif self._chance(0.1):
            extra_class = self._invented()
        if name and self._chance(0.25):
            return f'<{tag} id="{name}" class="{extra_class}">{inner_html}</{tag}>'
        if name and self._chance(0.15):
            name = "-".join(self._random.sample((name, self._invented()), 2))
        return f'<{tag} class="{name} {extra_class}">{inner_html}</{tag}>'

    def _name(self, kind: str) -> str:
        word, suffix = self._random.choices(TOKEN_KINDS[kind].split(), k=2)
        templates = [
            "{}",
            "{}",
            "{}",
            f"{{}}-{suffix}",
            *self._random.choices(_AFFIX_TEMPLATES, k=2),
        ]
        if word not in _TOPIC_WORDS:
            templates += [f"{self._invented()}-{{}}", f"{{}}-{self._invented()}"]
        return self._random.choice(templates).format(word)

    def _description(self) -> str:
        word = self._random.choice(
            self._random.choice((["sidebar", "comments"], _BOILERPLATE_WORDS))
        )
        return self._random.choice(_MODIFIER_TEMPLATES).format(word)

    def _invented(self) -> str:
        return "".join(self._random.choices(string.ascii_lowercase, k=7))

    def _caption(self, kind: str) -> str:
        return self._random.choice(CAPTION_KINDS[kind].split("|"))

    def _wrapped(self, inner_html: str) -> str:
        for _ in range(self._random.choice((0, 0, 1, 2))):
            class_name = self._random.choice(
                ("", "", "", "", "content", "content", self._description())
            )
            class_name = (
                self._name("named_margin")
                if self._chance(self._misleading / 8)
                else class_name
            )
            tag = "form" if self._chance(0.03) else "div"
            inner_html = f'<{tag} class="{class_name}">{inner_html}</{tag}>'
        return inner_html

    def _links(self, max_words: int) -> str:
        if self._chance(0.6):
            return f"<ul>{self._repeated(6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        return self._repeated(6, lambda: self._link(max_words) + " | ")

    def _link(self, max_words: int) -> str:
        return f"<a>{self._words(max_words)}</a>"

    def _heading(self) -> str:
        return f"<h3>{self._words(3)}</h3>" * self._chance(0.5)

    def _note(self, word_budget: int) -> str:
        return (
            f"<p>{self._prose(word_budget)}</p>"
            if self._chance(0.6)
            else self._prose(word_budget)
        )

    def _prose(self, word_budget: int) -> str:
        separator = ". " if self._chance(0.9) else " "
        text = self._repeated(
            word_budget // 8 + 1, lambda: self._words(min(word_budget, 16)) + separator
        )
        return text + self._link(3) * (len(text) > 60 and self._chance(0.2))

    def _words(self, max_words: int) -> str:
        return " ".join(
            self._random.choices(_FILLER_WORDS, k=self._random.randint(1, max_words))
        )

    def _kept(self, tag: str, inner_html: str) -> str:
        return f"<{tag} {LABEL_ATTRIBUTE}>{inner_html}</{tag}>"

    def _repeated(self, max_count: int, builder) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            builder()
            for builder in self._random.sample(builders, len(builders))
            if self._chance(probability)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
