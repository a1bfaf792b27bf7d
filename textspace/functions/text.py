"""Column expressions for cleaning and tokenising text.

Every character class here is derived from a Python ``str`` predicate, so the
same set of characters is used by Spark (Java regular expressions) and by SQL
engines that use RE2.  Both dialects accept ``\\x{hhhh}`` escapes inside a
character class, which is the only syntax the generated classes use.
"""

from __future__ import annotations

import string
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation marks removed before tokenising: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = string.punctuation

# Words that are split in two after their third letter, as a treebank tokenizer does.
SPLIT_CONTRACTIONS = ("cannot", "gonna", "gotta", "wanna")

# Curly double quotes that always stand as tokens of their own.
CURLY_QUOTES = ("“", "”")

# Trailing clitics split off a raw word token.
CLITICS = ("n't", "'s", "'ve", "'ll")


def _escape(code: int) -> str:
    return "\\x{%x}" % code


def _class_body(pred) -> str:
    """Ranges of all code points accepted by ``pred``, as a class body without brackets."""
    parts = []
    start = None
    for code in range(0x110000):
        ok = pred(chr(code))
        if ok and start is None:
            start = code
        elif not ok and start is not None:
            parts.append((start, code - 1))
            start = None
    if start is not None:
        parts.append((start, 0x10FFFF))
    return "".join(
        _escape(a) if a == b else f"{_escape(a)}-{_escape(b)}" for a, b in parts
    )


@lru_cache(maxsize=None)
def punctuation_class() -> str:
    """Character class matching one ASCII punctuation mark."""
    return "[" + "".join(_escape(ord(c)) for c in ASCII_PUNCTUATION) + "]"


@lru_cache(maxsize=None)
def digit_class() -> str:
    """Character class of every character for which ``str.isdigit`` is true."""
    return "[" + _class_body(str.isdigit) + "]"


@lru_cache(maxsize=None)
def whitespace_body() -> str:
    """Class body of Python's whitespace (``str.isspace``)."""
    return _class_body(str.isspace)


@lru_cache(maxsize=None)
def raw_token_pattern() -> str:
    """One raw token: a word with inner apostrophes, hyphens or a point between
    digits (so ``3.14`` stays whole), or any other single non-whitespace character.

    Word characters are Unicode letters, numbers and the underscore, written as
    Java's Unicode property classes: a class listing every alphanumeric range
    would be tested range by range for each character, about eighty times slower.
    """
    w = r"[\p{L}\p{N}_]"
    d = r"\p{Nd}"
    joiner = f"['-]|(?<={d})\\.(?={d})"
    # The possessive repeat needs no stack, however many parts a word has.
    word = f"{w}+(?:(?:{joiner}){w}+)*+"
    return f"{word}|[^{whitespace_body()}]"


def non_space_runs(text: Column) -> Column:
    """Array of the maximal runs of non-whitespace characters, in order.

    Splitting on whitespace and dropping the empty pieces at the edges gives
    the same runs as extracting every match of a non-whitespace pattern, about
    four times faster.
    """
    return F.filter(F.split(text, f"[{whitespace_body()}]+"), lambda t: t != "")


def strip_punctuation(text: Column) -> Column:
    """Delete the 32 ASCII punctuation marks; ``re-shoot`` becomes ``reshoot``.

    ``translate`` maps each character through a lookup table, which is much
    cheaper than a regular expression over long texts.
    """
    return F.translate(text, ASCII_PUNCTUATION, "")


@lru_cache(maxsize=None)
def digit_characters() -> str:
    """Every character for which Python's ``str.isdigit`` is true, in code point order."""
    return "".join(chr(c) for c in range(0x110000) if chr(c).isdigit())


def strip_digits(text: Column) -> Column:
    """Delete every character that Python's ``str.isdigit`` accepts (² and ³ included)."""
    return F.translate(text, digit_characters(), "")


def clean_text(text: Column) -> Column:
    """Punctuation first, then digits, as the analysis chain requires."""
    return strip_digits(strip_punctuation(text))


def split_clean_tokens(cleaned: Column) -> Column:
    """Array of clean tokens of already cleaned text.

    Curly quotes become tokens of their own, text is split on Python whitespace,
    and each of ``cannot gonna gotta wanna`` is split after its third letter.
    """
    quoted = F.regexp_replace(cleaned, "([" + "".join(CURLY_QUOTES) + "])", " $1 ")
    runs = non_space_runs(quoted)
    words = F.array(*[F.lit(w) for w in SPLIT_CONTRACTIONS])
    return F.flatten(
        F.transform(
            runs,
            lambda t: F.when(
                F.array_contains(words, t),
                F.array(F.substring(t, 1, 3), F.substring(t, 4, 1 << 30)),
            ).otherwise(F.array(t)),
        )
    )


def clean_tokens(text: Column) -> Column:
    """Full clean tokenisation of raw text (null is treated as empty)."""
    return split_clean_tokens(clean_text(F.coalesce(text, F.lit(""))))


def raw_tokens(text: Column) -> Column:
    """Raw tokens of uncleaned text: words, numbers, clitics and single symbols."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(raw_token_pattern()), 0)

    def split_clitic(t: Column) -> Column:
        parts = F.array(t)
        for clitic in CLITICS:  # none is the end of another
            cut = F.length(t) - len(clitic)
            parts = F.when(t.endswith(clitic) & (cut > 0), F.array(F.substring(t, F.lit(1), cut), F.lit(clitic))).otherwise(parts)
        return parts

    return F.flatten(F.transform(runs, split_clitic))


def is_blank(text: Column) -> Column:
    """True when text is non-null and holds no non-whitespace character."""
    return ~text.rlike(f"[^{whitespace_body()}]")
