"""Column expressions for cleaning, tokenizing and matching short texts and names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
)

_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"
_HANDLE_CHARACTER = "[A-Za-z0-9_]"

# Patterns removed by `clean_post`: mentions, hash signs, repost markers and URLs.
_MENTION = f"@{_HANDLE_CHARACTER}+"
_HASH_SIGN = "#"
_REPOST_MARKER = f"RT{_SPACE}+"
_URL = f"https?://{_NOT_SPACE}+"


def clean_post(content: Column, whole_word_markers: bool = False) -> Column:
    """Remove mentions, hash signs, repost markers and URLs from a post, and replace newlines with spaces.

    Unless `whole_word_markers` is set, `RT ` is also removed from the end of a word such as `START`.
    """
    text = replace(regexp_replace(content, _MENTION, ""), lit(_HASH_SIGN), lit(""))
    text = regexp_replace(
        text, rf"\b{_REPOST_MARKER}" if whole_word_markers else _REPOST_MARKER, ""
    )
    return replace(regexp_replace(text, _URL, ""), lit("\n"), lit(" "))


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _normalize_text(text: Column) -> Column:
    return replace(lower(text), lit("\u2019"), lit("'"))


def words(text: Column) -> Column:
    """Extract lowercase tokens made up of letters, digits and apostrophes."""
    return _extract_all(_normalize_text(text), r"[\p{L}\p{Nd}']+")


def tokenize_lowercase(text: Column) -> Column:
    """Lowercase the text and split it on whitespace, keeping punctuation."""
    return _extract_all(_normalize_text(text), f"{_NOT_SPACE}+")


def tokenize_strip_punctuation(text: Column) -> Column:
    """Split on whitespace and strip leading and trailing ASCII punctuation from each token, preserving case."""
    boundary_char = rf"[^{_SPACE}\p{{Punct}}]"
    return _extract_all(text, f"{boundary_char}(?:{_NOT_SPACE}*{boundary_char})?")


def contains_term(text: Column, term: str) -> Column:
    """Check whether `term` occurs with no adjacent ASCII letter, digit or underscore, ignoring ASCII case."""
    # Placing the lookbehind after the term is several times faster than placing it before.
    escaped_term = re.escape(term)
    return text.rlike(
        f"(?i){escaped_term}(?<!{_HANDLE_CHARACTER}{escaped_term})(?!{_HANDLE_CHARACTER})"
    )


def equals_term(text: Column, term: str) -> Column:
    """Check whether the entire text equals `term`, ignoring ASCII case."""
    return text.rlike(rf"(?i)\A{re.escape(term)}\z")


def extract_title(name: Column) -> Column:
    """Extract the title from a name formatted as `Family, Title. Given`, or return null if there is none."""
    return nullif(
        regexp_extract(name, rf"\A[^,]*+,{_SPACE}*+([^,.]*[^,.{_SPACE}])", 1), lit("")
    )
