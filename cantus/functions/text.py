"""Column expressions for message text and term weighting.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Links: lower-case "http" and everything up to the next ASCII white space.
LINK_PATTERN = r"http\S+"
# Anything but ASCII letters, apostrophe, hyphen and ASCII white space.
NON_LETTER_PATTERN = r"[^a-zA-Z'\-\s]"
# The same class, as a test that a whole string is clean.
UNCLEAN_PATTERN = r"[^a-zA-Z'\-\s]"
# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE_PATTERN = r"[ \t\n\r\f\x0B]"

# Weight given to every present term by maximum-tf normalisation.
NTF_FLOOR = 0.4


def strip_links(text: Column) -> Column:
    """Delete links (case-sensitive ``http`` up to the next white space)."""
    return F.regexp_replace(text, LINK_PATTERN, "")


def strip_non_letters(text: Column) -> Column:
    """Delete every character except ASCII letters, ``'``, ``-`` and ASCII white space."""
    return F.regexp_replace(text, NON_LETTER_PATTERN, "")


def split_tokens(text: Column, delimiter: str = " ") -> Column:
    """Lower-case pieces of ``text`` between single delimiters, empty pieces dropped.

    Tabs and line feeds are not delimiters, so ``love\\nfood`` stays one token.
    """
    pieces = F.split(F.lower(text), _literal_regex(delimiter))
    return F.filter(pieces, lambda p: p != F.lit(""))


def clean_tokens(text: Column, delimiter: str = " ") -> Column:
    """The token array of a raw message text: links and non-letters removed, then split."""
    return split_tokens(strip_non_letters(strip_links(text)), delimiter)


def has_whitespace(col: Column) -> Column:
    return col.rlike(WHITESPACE_PATTERN)


def is_clean_term(col: Column) -> Column:
    """True when every character is an ASCII letter, ``'``, ``-`` or ASCII white space."""
    return ~col.rlike(UNCLEAN_PATTERN)


def augmented_tf(tf: Column, max_tf: Column, floor: float = NTF_FLOOR) -> Column:
    """``floor + (1 - floor) * tf / max_tf``: maximum-tf normalisation."""
    return F.lit(floor) + F.lit(1.0 - floor) * tf.cast("double") / max_tf.cast("double")


def smoothed_idf(n: Column, df: Column) -> Column:
    """``max(ln(1 + n / (1 + df)), 0)`` in double precision."""
    return F.greatest(F.log1p(n.cast("double") / (F.lit(1.0) + df.cast("double"))), F.lit(0.0))


def _literal_regex(s: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\/" else c for c in s)
