"""Transducers that deobfuscate identifiers and map output offsets back to the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

# The names of the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]

# Cyrillic, Greek and punctuation homoglyphs, paired with their ASCII equivalents.
LOOKALIKES = [
    ("асԁеһіјорԛѕԝху", "acdehijopqswxy"),
    ("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY"),
    ("αικορυν", "aikopuv"),
    ("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ"),
    ("。−", ".-"),
]

# Matches any character that is neither ASCII nor an accented Latin letter.
HOMOGLYPH_CANDIDATE_PATTERN = "[^\x00-\x9f\xc0-\u024f]"


class Edit(NamedTuple):
    """Maps ``[start, end)`` in the rewritten text to ``[source_start, source_end)`` in the source."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class RewrittenText:
    """A transducer's output. Text outside the ``edits`` is identical to the source."""

    text: str
    edits: list[Edit]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span ``[start, end)`` back to its span in the source text."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        n_before = bisect_right(self.edits, position, key=lambda edit: edit.start)
        edit = self.edits[n_before - 1] if n_before else Edit(0, 0, 0, 0)
        if position < edit.end:
            return edit.source_start, edit.source_end
        source_pos = edit.source_end + position - edit.end
        return source_pos, source_pos + 1


class Transducer:
    """Applies case-insensitive ``rules`` (replacement: pattern) only within matches of ``context``.

    ``context`` must not use lookarounds, so that Arrow's linear-time regex engine can prefilter the
    texts that need rewriting.
    """

    def __init__(self, context: str, rules: Mapping[str, str]):
        self.context = re.compile(f"(?i){context}")
        self._inputs = re.compile(
            "(?i)" + "|".join(f"({pattern})" for pattern in rules.values())
        )
        self._outputs = list(rules)

    def rewrite(self, source: str) -> RewrittenText:
        """Apply the rules to ``source`` and record each edit."""
        parts = []
        edits = []
        source_pos = 0
        output_pos = 0
        for context in self.context.finditer(source):
            for match in self._inputs.finditer(source, *context.span()):
                replacement = self._outputs[match.lastindex - 1]
                parts += [source[source_pos : match.start()], replacement]
                output_pos += match.start() - source_pos + len(replacement)
                edits.append(
                    Edit(output_pos - len(replacement), output_pos, *match.span())
                )
                source_pos = match.end()
        return RewrittenText("".join([*parts, source[source_pos:]]), edits)


def homoglyph_table() -> dict[int, str]:
    """Build a ``str.translate`` table that maps homoglyphs to ASCII, preserving character offsets.

    Covers ``LOOKALIKES``, decimal digits in every script, dashes, and characters that NFKC normalises
    to a single ASCII character, such as full-width, circled and mathematical forms.
    """
    table = {}
    for code_point in [*range(0xA0, 0xC0), *range(0x250, 0x20000)]:
        character = chr(code_point)
        normalized = unicodedata.normalize("NFKC", character)
        if character.isdecimal():
            table[code_point] = str(int(character))
        elif len(normalized) == 1 and normalized.isascii():
            table[code_point] = normalized
        elif unicodedata.category(character) == "Pd":
            table[code_point] = "-"
    for homoglyphs, normalized in LOOKALIKES:
        table.update(zip(map(ord, homoglyphs), normalized, strict=True))
    return table


def _bracketed(alternatives: str) -> str:
    return rf" ?[\[({{<] ?(?:{alternatives}) ?[\])}}>] ?"


_INVISIBLE = "[\xad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]+"
_AT = _bracketed("@|at|arobase|arroba") + "| @ |_at_"
_DOT = _bracketed(r"\.|dot|punkt|point|punto") + "| (?:dot|punkt|punto) |_dot_"
_LABEL = "[a-z0-9-]{1,63}"
_COMMON_TLD = r"(?:com|org|net|edu|gov|info|io|co|uk|us|eu|de|fr|es)\b"
_DIGIT_NAME_PATTERNS = ["|".join(names) for names in zip(*map(str.split, DIGIT_NAMES))]
_DIGITS = rf"\b(?:{'|'.join(_DIGIT_NAME_PATTERNS)}|[0-9]+)\b"

# Applied in the order listed.
TRANSDUCERS = [
    Transducer(_INVISIBLE, {"": _INVISIBLE}),
    # A bare "at" is a common word, so only replace it before a domain that is also obfuscated.
    Transducer(
        rf" at (?:{_LABEL}(?:{_DOT}|\.)){{0,4}}{_LABEL}(?:{_DOT}){_COMMON_TLD}",
        {"@": " at "},
    ),
    Transducer(f"{_AT}|{_DOT}", {"@": _AT, ".": _DOT}),
    # Likewise, only replace spelled-out digits in a run of three or more.
    Transducer(
        rf"(?:\bplus )?{_DIGITS}(?:[ .,()-]{{1,3}}{_DIGITS}){{2,}}",
        {"+": "plus "}
        | {
            str(digit): rf"(?:{names})\b[ ,]*"
            for digit, names in enumerate(_DIGIT_NAME_PATTERNS)
        },
    ),
]
