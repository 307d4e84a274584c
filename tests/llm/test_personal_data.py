"""All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from tallyhouse.llm.personal_data import PII_KINDS, personal_data_spans, redact
from tests.llm.corpus import BLANK_TEXTS, apply_to_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

OBFUSCATED_CASES = [
    ("email", "jo.doe [at] example (dot) com"),
    ("email", "jo dot doe AT mail dot example DOT org"),
    ("email", "jо.dоe@exаmple.com"),
    ("email", "jo\u200b@\u200bexample．com"),
    ("ip", "10[.]0[.]0[.]17"),
    ("ip", "one nine two dot zero dot two dot four four"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "four one one one 1111 1111 111 one"),
    ("phone", "plus vier neun drei null fünf fünf fünf null eins zwei"),
    ("phone", "+1\xa0(202)\xa0555–٠١٤٣"),
]


def is_valid_match(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return {
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }.get(kind, True)


def plain_spans(text):
    spans = [
        (k, *m.span())
        for k, p in PATTERNS.items()
        for m in re.finditer(p, text or "")
        if is_valid_match(k, m[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def test_plain_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@.. -+(a_1🙂\n",
        "x@y.z",
        "4111111111111111",
        "1.2.3",
        "256",
        "0007",
        "+1 (202) 555",
        " dot ",
    ]
    texts = BLANK_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    actual = apply_to_texts(spark, texts, personal_data_spans)
    assert {span.kind for spans in actual for span in spans} == set(PII_KINDS)
    assert [
        [span[:3] for span in spans if span.form == "plain"] for spans in actual
    ] == list(map(plain_spans, texts))


def test_obfuscated_spans_map_to_original_offsets(spark):
    texts = [
        f"🙂 so\u200bft one two three, write {obfuscated}; bye"
        for _, obfuscated in OBFUSCATED_CASES
    ]
    for text, spans, expected in zip(
        texts, apply_to_texts(spark, texts, personal_data_spans), OBFUSCATED_CASES
    ):
        assert [
            (span.kind, text[span.start : span.end])
            for span in spans
            if span.form != "plain"
        ] == [expected]
    assert apply_to_texts(spark, texts, redact) == [
        f"🙂 so\u200bft one two three, write <{kind.upper()}>; bye"
        for kind, _ in OBFUSCATED_CASES
    ]


def test_text_without_pii_is_unchanged(spark):
    texts = [
        *BLANK_TEXTS,
        "look at the dot product",
        "see us at example.com",
        "one, two, three",
        "v1.2.3 привет",
    ]
    assert apply_to_texts(spark, texts, redact) == texts


def test_digit_word_adjacent_to_plain_number_is_not_redacted(spark):
    assert apply_to_texts(spark, ["zero 4111 1111 1111 1111"], redact) == [
        "zero <CARD>"
    ]


def test_adjacent_numbers_are_redacted_separately(spark):
    expected = {
        "+1 (202) 555-0143 192.0.2.144": "<PHONE> <IP>",
        "+1 202-555-0143. 12345 people": "<PHONE>. 12345 people",
        "4111111111111111 5555555555554444": "<CARD> <CARD>",
        "4111 1111 1111 1111 12 2031 737": "<CARD> 12 2031 737",
        "order 20240116 3782-822463-10005": "order 20240116 <CARD>",
        "4111111111111112 ４１１１１１１１１１１１１１１１": "4111111111111112 <CARD>",
        "call (202) 555-0143 or 202-555-0144": "call <PHONE> or <PHONE>",
    }
    assert apply_to_texts(spark, list(expected), redact) == list(expected.values())


def test_non_pii_number_sequences_are_unchanged(spark):
    texts = [
        " ".join(map(str, range(1900, 2100))),
        " ".join(map(str, range(1000))),
        "part 978-202-555-0143-7",
    ]
    assert apply_to_texts(spark, texts, redact) == texts


def test_handles_long_adversarial_input(spark):
    texts = [
        filler * 300_000 + " ! a@b.co"
        for filler in ("x", "1", "1.", "+1", "@", "a at ", "un ")
    ]
    actual = apply_to_texts(spark, texts, personal_data_spans)
    assert [spans[-1] for spans in actual] == [
        ("email", len(text) - 6, len(text), "plain") for text in texts
    ]
    # Every four repetitions of "1." form a valid IP address.
    assert [len(spans) - 1 for spans in actual] == [0, 0, 75_000, 0, 0, 0, 0]


def test_handles_empty_input(spark):
    assert (
        apply_to_texts(spark, [], personal_data_spans)
        == apply_to_texts(spark, [], redact)
        == []
    )
