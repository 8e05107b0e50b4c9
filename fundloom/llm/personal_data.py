"""Detect PII (email addresses, IP addresses, card numbers and phone numbers), even if obfuscated.

The detectors run on the raw text, and again after the transducers in ``disguises`` have normalised
it. Spans in the normalised text are mapped back through each transducer, so they cover exactly the
obfuscated characters in the source. Every step runs in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.disguises import TRANSDUCERS, EditedText
from fundloom.llm.tasks import apply_text_udf

PII_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, plain: boolean>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "plain": pa.bool_(),
}

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_RUN = re.compile(r"[+0-9][ ().0-9-]{6,}")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# The greedy patterns above can consume an adjacent number and then fail validation. These fallback
# patterns find common formats within such a match.
_FORMAT_PATTERNS = {
    "card": re.compile(
        r"(?<![0-9])(?:[0-9]{16,19}|[0-9]{4}(?:-[0-9]{4}){3}"
        r"|(?<!\b[0-9]{4} )[0-9]{4}(?: [0-9]{4}){3}(?! [0-9]{4}\b))(?![0-9])"
    ),
    "phone": re.compile(
        r"\+(?:[0-9]{8,15}|[0-9]{1,3}(?:[ .()-]{1,2}[0-9]{2,4}+){3})(?![0-9]|\.[0-9])"
    ),
}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return doc_id and ``spans`` per row: a list of (kind, start, end, plain) by kind, then start.

    Offsets are in code points and ends are exclusive. ``plain`` spans are direct matches: the
    leftmost matches of their kind's pattern in the raw text that pass validation. Other spans were
    obfuscated or adjacent to another number. Null or empty texts have no spans, and texts are not
    truncated. Duplicate rows and null ids are preserved, other columns are ignored, and empty input
    gives empty output.
    """

    def extract_spans(texts: pa.Array) -> pa.Array:
        spans = [
            [(*span, is_plain) for span, is_plain in matches.items()]
            for matches in _scan_texts(texts)
        ]
        return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))

    return docs.select(
        "doc_id", apply_text_udf("text", extract_spans, _SPANS_TYPE).alias("spans")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span found by ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null, and all
    rows and other columns are preserved.
    """

    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(_redact, texts.to_pylist(), _scan_texts(texts)), texts.type)

    redacted_text = F.when(
        F.col("text").isNotNull(), apply_text_udf("text", redact_texts, "string")
    )
    return docs.withColumn("text", redacted_text)


def _scan_texts(texts: pa.Array) -> Iterator[dict[Span, bool]]:
    """Yield each text's sorted spans, mapped to whether each is a direct (``plain``) match."""
    patterns = ["[@0-9]", *TRANSDUCERS.values()]
    prefilter_masks = (
        pc.match_substring_regex(texts, pattern).to_pylist() for pattern in patterns
    )
    for text, has_at_or_digit, *obfuscation_flags in zip(texts, *prefilter_masks):
        yield (
            _find_spans(text.as_py(), obfuscation_flags)
            if has_at_or_digit or any(obfuscation_flags)
            else {}
        )


def _find_spans(text: str, obfuscation_flags: list[bool]) -> dict[Span, bool]:
    spans = dict(_detect(text))
    for kind, start, end in _find_obfuscated_spans(text, obfuscation_flags):
        # Do not extend an already valid number to include an adjacent word such as "one".
        first_space = text.find(" ", start, end)
        last_space = text.rfind(" ", start, end)
        trimmed_spans = (kind, first_space + 1, end), (kind, start, last_space)
        if kind == "email" or spans.keys().isdisjoint(trimmed_spans):
            spans.setdefault((kind, start, end), False)
    return dict(
        sorted(spans.items(), key=lambda item: (PII_KINDS.index(item[0][0]), item[0]))
    )


def _find_obfuscated_spans(text: str, obfuscation_flags: list[bool]) -> Iterator[Span]:
    """Run the detectors on the deobfuscated text and yield the spans in source offsets."""
    revisions = []
    for transducer, is_flagged in zip(TRANSDUCERS, obfuscation_flags):
        if (is_flagged or revisions) and (edits := list(transducer(text))):
            revisions.append(EditedText(text, edits))
            text = revisions[-1].text
    for (kind, start, end), _ in _detect(text) if revisions else ():
        for revision in reversed(revisions):
            start, end = revision.source_span(start, end)
        yield kind, start, end


def _detect(text: str) -> Iterator[tuple[Span, bool]]:
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield ("email", start, domain.end()), True
    for numeric_run in _NUMERIC_RUN.finditer(text):
        for kind, pattern in _NUMBER_PATTERNS.items():
            for match in pattern.finditer(text, *numeric_run.span()):
                if _is_valid(kind, match[0]):
                    yield (kind, *match.span()), True
                elif kind in _FORMAT_PATTERNS:
                    submatches = _FORMAT_PATTERNS[kind].finditer(text, *match.span())
                    yield from (
                        ((kind, *m.span()), False)
                        for m in submatches
                        if _is_valid(kind, m[0])
                    )


def _is_valid(kind: str, number: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in number.split("."))
        return all(
            len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
        )
    digits = [int(character) for character in number if character.isdigit()]
    if kind == "phone":
        return 8 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _redact(text: str, spans: dict[Span, bool]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]
