"""Tests for detecting and redacting plain and obfuscated PII. All test data is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fundloom.llm.disguises import TRANSDUCERS, EditedText
from fundloom.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    records,
    with_clashing_columns,
)

CARD_NUMBER = "4111111111111111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo(AT)mail(DOT)example(dot)org"),
    ("email", "jo dot doe at example dot com"),
    ("email", "jo.doe at example.com"),
    ("email", "jo @ example . com"),
    ("email", "jо\u200b@еxample.com"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "jo [аt] example dоt com"),
    ("email", "&#106;o&#x40;example&period;com"),
    ("email", "jo%40example.com"),
    ("email", "jo_at_example_dot_com"),
    ("email", "jo-AT-mail-DOT-example-DOT-org"),
    ("email", "j o @ e x a m p l e . c o m"),
    ("email", "jo  at\nexample  dot  com"),
    ("email", "jo (ät) example (punkt) org"),
    ("email", "jo arobase example point org"),
    ("email", "jo arroba example punto com"),
    ("ip", "192 . 0 . 2 . 17"),
    ("ip", "l92.O0.2.l7"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "192 dot 0 dot 2 dot 17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four " + "one " * 14 + "One"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "4111–1111–1111–1111"),
    ("card", "4111.1111.1111.1111"),
    ("card", "4lll 1111 1I11 111l"),
    ("phone", "+1 555 555 O142"),
    ("phone", "plus one triple five, double five five, oh one four two"),
    ("phone", "plus one five five five, five five five, zero one four two"),
    ("phone", "+49 drei null 5550 1234"),
    ("phone", "+1 (five five five) 555-0142"),
]


def plain_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_digits = (
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
        )
        return {
            "email": lambda: True,
            "ip": lambda: all(int(octet) <= 255 for octet in match.split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0,
            "phone": lambda: 8 <= len(digits) <= 15,
        }[kind]()

    matches = (
        (kind, m) for kind in PATTERNS for m in re.finditer(PATTERNS[kind], text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def random_texts(fragments, count):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


def detect_spans(spark, texts, plain_only=False):
    rows = records(find_personal_data(create_documents_df(spark, texts)))
    spans_per_doc = (
        [s for s in row["spans"] if s["plain"] or not plain_only] for row in rows
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_per_doc
    ]


def test_plain_spans_match_reference_regexes(spark):
    fragments = [
        *"@@...+- ()😀a",
        "b.c",
        "a@b.c",
        "1",
        "007",
        "255",
        "256",
        "1.2.",
        CARD_NUMBER,
        "+1 555",
    ]
    texts = [*EDGE_CASE_TEXTS[:-1], *random_texts(fragments, 5000)]
    expected = list(map(plain_spans, texts))
    assert {kind for spans in expected for kind, *_ in spans} == set(PATTERNS)
    assert detect_spans(spark, texts, plain_only=True) == expected


def test_obfuscated_spans_map_to_original_offsets(spark):
    prefix = "😀 Ｓee\u200b also: "
    actual = detect_spans(
        spark, [f"{prefix}{text}; thanks" for _, text in OBFUSCATED_PII]
    )
    assert actual == [
        [(kind, len(prefix), len(prefix + text))] for kind, text in OBFUSCATED_PII
    ]


def test_redacts_adjacent_numbers(spark):
    adjacent_numbers = [
        f"{CARD_NUMBER} {CARD_NUMBER}",
        "+1 (555) 555-0142 192.168.100.200",
        "+1 555 555 0142 one day",
    ]
    docs = create_documents_df(spark, adjacent_numbers)
    redacted_texts = [row["text"] for row in records(redact_personal_data(docs))]
    assert redacted_texts == ["[CARD] [CARD]", "[PHONE] [IP]", "[PHONE] one day"]


def test_clean_and_edge_case_rows_are_unchanged(spark):
    clean_texts = [
        "Sold at example.com since one or two years.",
        "Meet at noon. Version 1.2.3, 4 point 5",
        "Prices at this point net of tax rose 5%40 times. Oh, double one, 10l of oil.",
        "See /a-look-at-the-dot-com-bubble, or x = a @ b + c - d.",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *clean_texts,
        "4111111111111112",
        "1.2.3.256",
        prose(0),
        prose(0),
    ]
    docs = create_documents_df(spark, texts, ids=[None, *range(len(texts) - 3), 99, 99])
    docs = with_clashing_columns(docs, "spans", "kind")
    assert records(redact_personal_data(docs)) == records(docs)
    assert [row["spans"] for row in records(find_personal_data(docs))] == [[]] * len(
        texts
    )


def test_detects_pii_after_long_repetitive_prefix(spark):
    fragments = ("a", "7", "l", "a@", "1 ", "a at ", "x . ", "@ ", "_at_x_dot_")
    texts = [fragment * 200_000 + "; jo@example.com" for fragment in fragments]
    assert detect_spans(spark, texts) == [
        [("email", len(text) - 14, len(text))] for text in texts
    ]


@pytest.mark.parametrize("transducer", TRANSDUCERS)
def test_transducer_prefilter_has_no_false_negatives(transducer):
    fragments = [
        " ",
        " ",
        " at ",
        "dot",
        "@",
        ".",
        "one",
        "fünf",
        "7",
        "(",
        ")",
        "jo2",
        "com",
        "а",
    ]
    fragments += [
        "l",
        "%40",
        "double ",
        "\n",
        " punto ",
        "1 . 2 . 3 . 4",
        "a @ b . c d",
        "_at_x_dot_",
    ]
    texts = [
        t
        for t in random_texts(fragments, 20_000)
        if EditedText(t, transducer(t)).text != t
    ]
    assert (
        texts
        and pc.all(
            pc.match_substring_regex(pa.array(texts), TRANSDUCERS[transducer])
        ).as_py()
    )


def test_empty_input_returns_no_rows(spark):
    assert detect_spans(spark, []) == []
