"""Text column expressions. Each runs in the JVM and processes the whole text in linear time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    call_function,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    trim,
    when,
)

ASCII_SPACES = "\t\n\x0b\x0c\r "
# Regex that matches a single Unicode whitespace character.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"

_LINE_PADDING = "".join(map(chr, range(0x21)))
_WORD = r"[^\p{IsWhite_Space}\x1C-\x1F]+"


def escape_char_class(characters: Iterable[str]) -> str:
    """Escape characters for use in a regex character class."""
    # Java matches a character class several times faster if its Latin-1 characters come first.
    return "".join(rf"\x{{{ord(character):X}}}" for character in sorted(characters))


def flatten_lines(text: Column) -> Column:
    """Trim spaces and control characters from each line, drop blank lines and join the rest with a single space."""
    lines = split(replace(text, lit("\r"), lit("\n")), "\n")
    trimmed = transform(lines, lambda line: btrim(line, lit(_LINE_PADDING)))
    return array_join(array_remove(trimmed, ""), " ")


def tokens(text: Column) -> Column:
    """Tokenize text for the featurizer by lowercasing and splitting on each ASCII whitespace character.

    Matches Spark ML's ``Tokenizer`` but is independent of the JVM locale. Leading and interior empty tokens
    are kept and trailing ones are dropped. ``''`` yields one token and whitespace-only text yields none.
    """
    trimmed = rtrim(text, lit(ASCII_SPACES))
    raw_tokens = split(lower(trimmed), r"\s")
    return when((trimmed == "") & (text != ""), array()).otherwise(raw_tokens)


def words(text: Column) -> Column:
    """Extract non-empty, lowercased vocabulary words, splitting on runs of Unicode whitespace."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def split_on_delimiters(text: Column, delimiters: str = "") -> Column:
    """Split text on ASCII whitespace and the given delimiter characters, dropping empty tokens."""
    return regexp_extract_all(
        text, lit(f"[^{escape_char_class(ASCII_SPACES + delimiters)}]+"), 0
    )


def strip_punctuation(text: Column, punctuation: str) -> Column:
    """Lowercase the text, trim and collapse spaces, then replace each punctuation character with a space."""
    normalized = regexp_replace(trim(lower(text)), " {2,}", " ")
    return (
        regexp_replace(normalized, f"[{escape_char_class(punctuation)}]", " ")
        if punctuation
        else normalized
    )


def format_decimal(number: Column) -> Column:
    """Format a number without an exponent or trailing zeros, e.g. ``4025``, ``1`` or ``0.5``."""
    full_precision_format = "0." + "#" * 340
    without_negative_zero = number + lit(0.0)
    return call_function(
        "format_number", without_negative_zero, lit(full_precision_format)
    )
