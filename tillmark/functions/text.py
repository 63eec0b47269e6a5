"""Unicode-aware extract, replace and match functions for text of any length.

On null input, string functions return null and predicates return false. All run in time linear in the text length.
"""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's built-in \w, \s and \d are ASCII only. Combining marks are not word characters.
_WORD_CHAR = r"[\p{L}\p{N}_]"
_NON_WORD_NON_SPACE_CHAR = r"[^ \p{L}\p{N}_]"
_SPACE = r"\p{IsWhite_Space}"
_DIGIT = r"\p{Nd}"


def matches_regex(text: Column, pattern: str) -> Column:
    """Return whether the Java regex matches anywhere in the text."""
    return F.coalesce(text.rlike(pattern), F.lit(False))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the literal substrings (case- and accent-sensitive)."""
    return text.isNotNull() & reduce(
        or_, (text.contains(substring) for substring in substrings), F.lit(False)
    )


def last_word(text: Column) -> Column:
    """Extract the trailing word characters, ignoring one trailing newline. Return null if there are none."""
    # An end-anchored pattern would be retried from every position, so match on the reversed string instead.
    reversed_word = F.regexp_substr(F.reverse(text), F.lit(rf"\A\n?{_WORD_CHAR}++"))
    return F.btrim(F.reverse(reversed_word), F.lit("\n"))


def strip_whitespace(text: Column) -> Column:
    """Remove all whitespace, including internal whitespace."""
    return F.regexp_replace(text, f"{_SPACE}++", "")


def mask_vowels(text: Column, vowels: str = "aeiou", mask: str = "X") -> Column:
    """Replace each character listed in ``vowels`` with the ``mask`` character."""
    return F.translate(text, vowels, mask * len(vowels))


def blank_non_word(text: Column) -> Column:
    """Replace each non-word code point with a space, without collapsing consecutive spaces."""
    return F.regexp_replace(text, _NON_WORD_NON_SPACE_CHAR, " ")


def starts_and_ends_with(text: Column, prefix: str, suffix: str) -> Column:
    """Return whether the text is a single line with the given prefix and suffix, ignoring one trailing newline."""
    return matches_regex(text, rf"\A{re.escape(prefix)}[^\n]*{re.escape(suffix)}\n?\z")


def has_digit(text: Column) -> Column:
    """Return whether the text contains a Unicode decimal digit."""
    return matches_regex(text, _DIGIT)


def has_two_words(text: Column) -> Column:
    """Return whether the text contains two word characters separated by a single whitespace character."""
    return matches_regex(text, _WORD_CHAR + _SPACE + _WORD_CHAR)
