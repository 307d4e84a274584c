"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The raw text is scanned first. Homoglyphs, spelled-out digits and at/dot obfuscations are then
normalized, the text is scanned again, and matches are mapped back to their original offsets.
This is a projection: it requires no shuffle, and each row's result depends only on its text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.deobfuscation import (
    HOMOGLYPH_CANDIDATE_PATTERN,
    TRANSDUCERS,
    Transducer,
    homoglyph_table,
)
from tallyhouse.llm.steps import make_text_udf

PII_KINDS = ("email", "ip", "card", "phone")

# How a span was detected: by the pattern for its kind, by digit grouping, or after normalization.
PLAIN = "plain"
GROUPED = "grouped"
DISGUISED = "disguised"

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, form: string>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "form": pa.string(),
        }
    )
)

_MAILBOX_CHARACTERS = "".join(
    re.findall("[A-Za-z0-9._%+-]", bytes(range(128)).decode())
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER = re.compile(r"[(+0-9][ ().+0-9-]{5,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Common digit groupings. These use lookaheads so that an invalid match cannot hide an overlapping one.
_GROUPED_CARD = re.compile(
    r"""(?<![0-9]) (?=[3-6]|2[2-7])                            # the major networks
    (?=( [0-9]{14,19}
       | [0-9]{4} ([ -]) [0-9]{4} \2 [0-9]{4} \2 [0-9]{4}
       | [0-9]{4} ([ -]) [0-9]{6} \3 [0-9]{4,5}
    ) (?![0-9]))""",
    re.VERBOSE,
)
_GROUPED_PHONE = re.compile(
    r"""(?<![0-9-])
    (?=( \+[0-9] (?:[ ().-]{0,3}[0-9]){9,14}
       | (?:\([2-9][0-9]{2}\)[ ]? | [2-9][0-9]{2}-) [2-9][0-9]{2}-[0-9]{4}    # North American
    ) (?![.-]?[0-9]))""",
    re.VERBOSE,
)


class Span(NamedTuple):
    """A PII match at code point offsets ``[start, end)``. ``form`` records how it was detected."""

    kind: str
    start: int
    end: int
    form: str = PLAIN


def personal_data_spans(text: Column | str) -> Column:
    """Return the ``Span`` structs for the full text, sorted by start and then by ``PII_KINDS`` order.

    For each kind, take the leftmost non-overlapping matches and drop those that fail validation:
    an IP address needs octets up to 255, a card 14 to 19 digits that pass the Luhn check, and a
    phone number a plus sign and 10 to 15 digits. Adjacent numbers merge into one invalid match,
    so cards and phone numbers are also detected by digit grouping, which finds North American
    numbers even without the plus sign. Null or empty text returns an empty array.
    """
    homoglyphs = homoglyph_table()
    return make_text_udf(
        lambda texts: pa.array(_search(texts, homoglyphs), _SPANS_ARROW_TYPE),
        _SPANS_TYPE,
    )(text)


def redact(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, leaving other text unchanged.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    homoglyphs = homoglyph_table()

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_redact_spans, texts.to_pylist(), _search(texts, homoglyphs))),
            pa.string(),
        )

    return make_text_udf(redact_batch, "string")(text)


def redact_documents(documents: DataFrame) -> DataFrame:
    """Redact ``text`` and recompute ``n_chars``, preserving all rows and other columns."""
    return documents.withColumn("text", redact("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _search(texts: pa.Array, homoglyphs: dict[int, str]) -> list[list[Span]]:
    """Return each text's spans. Arrow regex prefilters select the transducers to run; most texts need none."""
    texts = texts.fill_null("")
    prefilters = [
        "[0-9@]",
        HOMOGLYPH_CANDIDATE_PATTERN,
        *(transducer.context.pattern for transducer in TRANSDUCERS),
    ]
    masks = [
        pc.match_substring_regex(texts, pattern).to_pylist() for pattern in prefilters
    ]
    spans_by_text = []
    for text, has_digit_or_at, has_homoglyphs, *transducer_flags in zip(texts, *masks):
        spans = _detect_spans(text.as_py()) if has_digit_or_at else []
        if has_homoglyphs:
            spans += _filter_new_spans(
                spans,
                _detect_normalized_spans(
                    text.as_py().translate(homoglyphs), TRANSDUCERS
                ),
            )
        elif any(transducer_flags):
            spans += _filter_new_spans(
                spans,
                _detect_normalized_spans(
                    text.as_py(), TRANSDUCERS[transducer_flags.index(True) :]
                ),
            )
        spans_by_text.append(
            sorted(
                spans,
                key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
            )
        )
    return spans_by_text


def _detect_normalized_spans(
    text: str, transducers: Iterable[Transducer]
) -> Iterator[Span]:
    """Detect spans in the normalized text and map them back to their original offsets."""
    outputs = []
    for transducer in transducers:
        outputs.append(transducer.rewrite(text))
        text = outputs[-1].text
    for kind, start, end, _ in _detect_spans(text):
        for output in reversed(outputs):
            start, end = output.source_span(start, end)
        yield Span(kind, start, end, DISGUISED)


def _filter_new_spans(
    existing_spans: list[Span], candidates: Iterable[Span]
) -> list[Span]:
    """Return the candidates that overlap no existing span of the same kind, or that extend an email span.

    An email may be extended, for example when a homoglyph hid its prefix. An already valid number
    may not, because an adjacent word that happens to spell a digit is not part of it.
    """
    by_kind = {
        kind: sorted(span for span in existing_spans if span.kind == kind)
        for kind in PII_KINDS
    }

    def is_new(span: Span) -> bool:
        n_before = bisect_left(
            by_kind[span.kind], span.end, key=lambda existing: existing.start
        )
        existing = by_kind[span.kind][n_before - 1] if n_before else None
        if existing is None or existing.end <= span.start:
            return True
        return span.kind == "email" and (
            span.start < existing.start or span.end > existing.end
        )

    return list(filter(is_new, candidates))


def _detect_spans(text: str) -> list[Span]:
    """Detect the PII spans in a text in worst-case linear time."""
    plain, grouped = list(_detect_emails(text)), []
    for number in _NUMBER.finditer(text):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            matches = pattern.finditer(text, *number.span())
            plain += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
        for kind, pattern, is_valid in _GROUPED_DETECTORS:
            matches = pattern.finditer(text, *number.span())
            grouped += [
                Span(kind, *match.span(1), GROUPED)
                for match in matches
                if is_valid(match[1])
            ]
    return plain + _filter_new_spans(plain, grouped)


def _detect_emails(text: str) -> Iterator[Span]:
    """Detect emails by scanning outwards from each @, since trying every start is quadratic in word length."""
    prev_end = 0
    for domain in _DOMAIN.finditer(text):
        prefix = text[
            max(prev_end, text.rfind("@", 0, domain.start())) : domain.start()
        ]
        if mailbox_length := len(prefix) - len(prefix.rstrip(_MAILBOX_CHARACTERS)):
            yield Span("email", domain.start() - mailbox_length, domain.end())
            prev_end = domain.end()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


_NUMERIC_DETECTORS: list[tuple[str, re.Pattern, Callable[[str], bool]]] = [
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
]
_GROUPED_DETECTORS = [
    ("card", _GROUPED_CARD, _is_card),
    ("phone", _GROUPED_PHONE, _is_phone),
]


def _redact_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
