"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: the characters that separate words.
SPACE = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def text_or_empty(df: DataFrame, name: str = "text") -> Column:
    """The column as a string, with null as the empty string."""
    return F.coalesce(df[name].cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """The words of a text (runs of anything but ASCII white space), in order."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores in front if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
