"""Transducers that deobfuscate text while tracking each character's source offset."""

import bisect
import html
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

Edit = tuple[int, int, str]

# Maps Cyrillic and Greek letters, and Unicode punctuation, to their ASCII look-alikes.
_HOMOGLYPH_MAP = dict(
    zip(
        "аеорсухіјѕһԁԛԝАВЕКМНОРСТХІЈЅαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−。",
        "aeopcyxijshdqwABEKMHOPCTXIJSaikvopuABEZHIKMNOPTYX------.",
        strict=True,
    )
)

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_WORD_TO_DIGIT["oh"] = "0"
_REPEAT_COUNTS = {"double": 2, "triple": 3}
_DIGIT_HOMOGLYPHS = {"O": "0", "o": "0", "I": "1", "l": "1"}
_AT_NAMES = ("at", "ät", "arobase", "arroba")
_DOT_NAMES = ("dot", "punkt", "point", "punto")
_WORD_TO_SYMBOL = {"plus": "+", "dash": "-", **dict.fromkeys(_DOT_NAMES, ".")}
_COMMON_TLDS = "com|org|net|edu|gov|info|biz|io|co|uk|us|eu|de|fr|es|example"

_AT_WORD = "|".join(_AT_NAMES)
_DOT_WORD = "|".join(_DOT_NAMES)
_DIGIT_WORD = "|".join(_WORD_TO_DIGIT)
_REPEAT_WORD = "|".join(_REPEAT_COUNTS)
_NUMBER_WORD = "|".join([*_WORD_TO_DIGIT, *_WORD_TO_SYMBOL])

_ESCAPE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus);|%(?:40|2[BDEbde])"
)
_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7f\xc0-ɏ]")
_BRACKETED_SEPARATOR = rf"[\[({{<] ?({_AT_WORD}|@|{_DOT_WORD}|\.) ?[\])}}>]"
_PADDED_BRACKETED_SEPARATOR = re.compile(
    rf" {{0,3}}{_BRACKETED_SEPARATOR} {{0,3}}", re.IGNORECASE
)

_MIXED_DIGITS = re.compile(r"\b[OoIl]*+[0-9][0-9OoIl]*+\b")
_REPEATED_DIGIT = re.compile(
    rf"\b({_REPEAT_WORD})[ -]({_DIGIT_WORD}|[0-9])\b", re.IGNORECASE
)
_NUMBER_PART = rf"(?:(?:{_NUMBER_WORD})\b|[0-9]++\b)"
_SPELLED_NUMBER = re.compile(
    rf"\b{_NUMBER_PART}(?:[ ,.()-]{{1,3}}{_NUMBER_PART})++", re.IGNORECASE
)
_SPELLED_NUMBER_TOKEN = re.compile(r"([^\W\d]+)|(?<=[^\W\d])[ ,]+|[ ,]+(?=[^\W\d])")
_NONSTANDARD_GROUPING = re.compile(
    r"\b(?:(?P<ip>[0-9]{1,3}(?: \. [0-9]{1,3}){3})|[0-9]{4}(?:(?:[./_]| [./-] )[0-9]{4}){3})\b"
)
_NON_DIGITS = re.compile("[^0-9]+")

_SPACED_OUT = re.compile(r"(?<![\w.@+-])[\w.@+-](?: [\w.@+-](?!\w)){6,}+", re.ASCII)
_JOINED_EMAIL = re.compile(
    rf"([_-])at\1(?:[a-z0-9]{{1,64}}+\1dot\1){{1,8}}(?:{_COMMON_TLDS})(?![\w-])",
    re.IGNORECASE,
)
_JOINED_SEPARATOR = re.compile("[_-](at|dot)[_-]", re.IGNORECASE)
_GAP = r"[ \t\r\n]{1,3}"
_LABEL = r"[a-z0-9_%+-]{1,64}+"
_DOT = rf"(?:{_GAP}(?:{_DOT_WORD}){_GAP}| \. |\.)"
_SPELLED_EMAIL = re.compile(
    rf"(?<![\w.%+@-])(?P<name>{_LABEL}(?:{_DOT}{_LABEL}){{0,8}}+)"
    rf"(?:{_GAP}(?P<at>{_AT_WORD}){_GAP}| ?@ ?)"
    rf"(?P<host>(?:{_LABEL}{_DOT}){{1,8}}(?:{_COMMON_TLDS}|(?<= dot )[a-z]{{2,6}}))(?![\w@-])",
    re.IGNORECASE,
)
_SPELLED_SEPARATOR = re.compile(
    rf"{_GAP}({_AT_WORD}|{_DOT_WORD}|\.){_GAP}| ?(@) ?", re.IGNORECASE
)


class EditedText:
    """Text with edits applied, which can map its spans back to the source text."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self._old, self._new = [(0, 0)], [(0, 0)]
        parts = []
        for start, end, replacement in edits:
            unchanged = source[self._old[-1][1] : start]
            position = self._new[-1][1] + len(unchanged)
            parts += [unchanged, replacement]
            self._old.append((start, end))
            self._new.append((position, position + len(replacement)))
        self.text = "".join(parts) + source[self._old[-1][1] :]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the edited text to the corresponding source span."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        edit_index = (
            bisect.bisect_right(self._new, position, key=lambda span: span[0]) - 1
        )
        offset = position - self._new[edit_index][1]
        if offset < 0:
            return self._old[edit_index]
        return self._old[edit_index][1] + offset, self._old[edit_index][1] + offset + 1


def escapes(text: str) -> Iterator[Edit]:
    """Decode HTML entities and percent escapes such as ``&#64;``, ``&commat;`` and ``%40``."""
    for match in _ESCAPE.finditer(text):
        yield *match.span(), html.unescape(unquote(match[0]))


def homoglyphs(text: str) -> Iterator[Edit]:
    """Normalize homoglyphs, full-width and styled characters to ASCII, and drop invisible ones."""
    for match in _NON_LATIN_CHAR.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            normalized = ""
        elif character.isdecimal():
            normalized = str(unicodedata.decimal(character))
        else:
            normalized = _HOMOGLYPH_MAP.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if normalized.isascii():
            yield *match.span(), normalized


def bracketed_marks(text: str) -> Iterator[Edit]:
    """Replace bracketed separators such as ``[at]`` and ``(dot)`` with ``@`` and ``.``."""
    for match in _PADDED_BRACKETED_SEPARATOR.finditer(text):
        yield *match.span(), _decode_separator(match[1])


def letters_as_digits(text: str) -> Iterator[Edit]:
    """Replace look-alike letters with digits in tokens such as ``2O`` and ``4lll``.

    Tokens with no digit, or with any other letter, are left unchanged.
    """
    for match in _MIXED_DIGITS.finditer(text):
        for position, character in enumerate(match[0], match.start()):
            if character in _DIGIT_HOMOGLYPHS:
                yield position, position + 1, _DIGIT_HOMOGLYPHS[character]


def repeated_digits(text: str) -> Iterator[Edit]:
    """Expand ``double seven`` to ``seven seven``."""
    for match in _REPEATED_DIGIT.finditer(text):
        yield *match.span(), " ".join(
            [match[2]] * _REPEAT_COUNTS.get(match[1].lower(), 1)
        )


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert runs such as ``plus four four 20 seven`` to digits, ignoring isolated number words."""
    for match in _SPELLED_NUMBER.finditer(text):
        for token in _SPELLED_NUMBER_TOKEN.finditer(text, *match.span()):
            word = (token[1] or "").lower()
            yield *token.span(), _WORD_TO_DIGIT.get(word) or _WORD_TO_SYMBOL.get(
                word, word
            )


def odd_separators(text: str) -> Iterator[Edit]:
    """Remove spaces from ``192 . 0 . 2 . 17``, and normalize card number separators to spaces."""
    for number in _NONSTANDARD_GROUPING.finditer(text):
        for separator in _NON_DIGITS.finditer(text, *number.span()):
            yield *separator.span(), "." if number["ip"] else " "


def spaced_addresses(text: str) -> Iterator[Edit]:
    """Remove the spaces from an email address written with a space after each character."""
    for match in _SPACED_OUT.finditer(text):
        if " @ " in match[0]:
            yield from (
                (position, position + 1, "")
                for position in range(match.start() + 1, match.end(), 2)
            )


def joined_addresses(text: str) -> Iterator[Edit]:
    """Convert ``jo_at_example_dot_com`` and ``jo-at-example-dot-com`` to email addresses."""
    for address in _JOINED_EMAIL.finditer(text):
        for separator in _JOINED_SEPARATOR.finditer(text, *address.span()):
            yield *separator.span(), _decode_separator(separator[1])


def spoken_addresses(text: str) -> Iterator[Edit]:
    """Turn ``jo at example dot com`` into an address, but not ``sold at example.com``."""
    for address in _SPELLED_EMAIL.finditer(text):
        if not _is_likely_prose(address):
            for separator in _SPELLED_SEPARATOR.finditer(text, *address.span()):
                yield *separator.span(), _decode_separator(separator[1] or separator[2])


def _is_likely_prose(address: re.Match) -> bool:
    """Return whether "at" or "point" is likely an ordinary word here rather than a separator."""
    local_part, at_word, host = address.group("name", "at", "host")
    if "point" in address[0].lower().split()[1:-1]:
        return (at_word or "").lower() != "arobase"
    is_username = local_part[0].isalpha() and not local_part.replace("-", "").isalpha()
    return at_word == "at" and len(host.split()) == 1 and not is_username


def _decode_separator(token: str) -> str:
    return "@" if token.lower() in (*_AT_NAMES, "@") else "."


# Transducers in application order, each with an RE2 prefilter that a text must match for the
# transducer to change it. RE2 rules out a whole batch of texts far faster than Python could.
TRANSDUCERS: dict[Callable[[str], Iterator[Edit]], str] = {
    escapes: _ESCAPE.pattern,
    homoglyphs: r"[^\x00-\x7f\x{c0}-\x{24f}]",
    bracketed_marks: f"(?i){_BRACKETED_SEPARATOR}",
    letters_as_digits: r"\b[0-9OoIl]*([0-9][OoIl]|[OoIl][0-9])[0-9OoIl]*\b",
    repeated_digits: rf"(?i)({_REPEAT_WORD})[ -]({_DIGIT_WORD}|[0-9])",
    spelled_digits: (
        rf"(?i)\b({_NUMBER_WORD})[ ,.()-]+([0-9]|({_NUMBER_WORD})\b)"
        rf"|[0-9][ ,.()-]+({_NUMBER_WORD})\b"
    ),
    odd_separators: _NONSTANDARD_GROUPING.pattern,
    spaced_addresses: " @ ",
    joined_addresses: "(?i)[_-]dot[_-]",
    spoken_addresses: (
        rf"(?i){_GAP}({_DOT_WORD}){_GAP}| \. | @|@ "
        rf"|{_GAP}({_AT_WORD}){_GAP}[a-z0-9_%+-]+\.[a-z0-9_%+-]"
    ),
}
