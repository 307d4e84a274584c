"""String expressions shared by ingestion, matching and reports."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace counts as a value and is not trimmed."""
    return F.nullif(text, F.lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Upper-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def matches_whole(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def csv_field(text: Column) -> Column:
    """Quote a CSV field only if it contains a comma, a double quote or a line break."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def csv_value(field: Column) -> Column:
    """Parse a field written by ``csv_field``. An unquoted empty field becomes null."""
    inner = F.substring(field, 2, F.length(field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).otherwise(empty_to_null(field))


def join_fields(*fields: Column) -> Column:
    """Join fields with commas, writing nulls as empty fields to preserve positions."""
    return F.concat_ws(",", *[F.coalesce(field, F.lit("")) for field in fields])


def percent_encode(text: Column | str, keep: str = "") -> Column:
    """Encode every UTF-8 byte as ``%XX``, except ASCII letters, digits and spaces.

    Any of ``*-._`` listed in ``keep`` are also left unencoded. Distinct inputs never collide.
    """
    encoded = F.replace(F.url_encode(text), F.lit("+"), F.lit(" "))
    for char in "*-._":
        if char not in keep:
            encoded = F.replace(encoded, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return encoded


def percent_decode(text: Column) -> Column:
    """Decode the output of ``percent_encode``. Strings with a malformed escape are returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
