"""Heuristic quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in column expression over the whole text, so the rules
run inside the scan's own stage: no shuffle and no user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantus.llm.text import SPACE, split_words, text_or_empty

# Words of a window that counts as repeated text; a power of two.
WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"
# Frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in is that it for was on with are this by be as at from or",
    "de": "der die das und ist von zu den mit ein nicht für auf sich im",
    "fr": "de la le les et des en un une du que qui pour dans est par",
    "es": "el los las y se del con para por su al",
    "it": "il di che non per una sono con del della gli è",
    "pt": "o os as que não uma para com do da em no na",
    "nl": "de het een van en dat niet op te zijn voor met",
    "pl": "w i na z się do nie to że jest o za",
    "ru": "и в не на что с он как это по но к у из",
}


class Rule(NamedTuple):
    """A document passes if ``low <= measure <= high``; a bound of None is open."""

    measure: str
    low: float | None = None
    high: float | None = None


# Few words or much repeated text: these documents fail whatever else holds.
BASE_RULES = (
    Rule("n_words", low=20),
    Rule("repeat_percent", high=30),
)
RULES = (
    Rule("mean_word_chars", low=2, high=20),
    Rule("symbol_ratio", high=0.1),
    Rule("capital_ratio", high=0.3),
    Rule("stutter_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.01),
    Rule("dup_line_ratio", high=0.5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where the optimizer copies the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _window_hashes(hashes: Column, use: Callable[[Column], Column], width: int = 1) -> Column:
    """``use`` of the hash of each window, given those of all words.

    Hashes of two, four and eight words come from two of half the length, as
    slicing out each window would copy the whole array each time.
    """
    if width == WINDOW_WORDS:
        return use(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(0))))
    double = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + width)))
    return _let(double, lambda longer: _window_hashes(longer, use, 2 * width))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows found twice or more, given one hash per window start.

    Only texts with an equal pair of windows are sorted. In the sorted array a
    window is repeated if a neighbour has its hash; each repeated start then
    covers the words up to the next one, a full window at most.
    """
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        def same(i: Column, x: Column) -> Column:
            return F.coalesce(F.get(pairs, i)["h"] == x["h"], F.lit(False))

        repeated = F.filter(pairs, lambda x, i: same(i - 1, x) | same(i + 1, x))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        full = F.lit(WINDOW_WORDS)
        return F.aggregate(
            F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, full), full)), F.lit(0), lambda a, b: a + b
        )

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        _let(ordered, lambda pairs: _let(starts(pairs), covered))
    )


def measured(text: Column, other_language: Column, use: Callable[[dict[str, Column]], Column]) -> Column:
    """``use`` of a text's measures, by name, as one column expression.

    A text of an ``other_language``, one without a list of stop words, counts as made of them.
    """
    known = sorted({word for words in STOP_WORDS.values() for word in words.split()})

    def measures(words: Column, lines: Column, hashes: Column, repeated: Column) -> dict[str, Column]:
        n = F.size(words)
        per_word = F.greatest(n, F.lit(1))
        chars = F.length(F.array_join(words, ""))
        symbols = F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))
        capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
        dup_lines = F.size(lines) - F.size(F.array_distinct(lines))
        stop = F.size(F.filter(words, lambda x: x.isin([*known, *map(str.capitalize, known)])))
        stutter = F.size(F.filter(hashes, lambda x, i: F.coalesce(x == F.get(hashes, i - 1), F.lit(False))))
        return {
            "n_words": n,
            "word_chars": chars,
            "n_symbols": symbols,
            "n_dup_lines": dup_lines,
            "n_repeat_words": repeated,
            "repeat_percent": 100 * repeated / per_word,
            "mean_word_chars": chars / per_word,
            "symbol_ratio": symbols / per_word,
            "capital_ratio": capitals / F.greatest(chars, F.lit(1)),
            "stutter_ratio": stutter / per_word,
            "stop_word_ratio": F.when(other_language, F.lit(1.0)).otherwise(stop / per_word),
            "dup_line_ratio": dup_lines / F.greatest(F.size(lines), F.lit(1)),
        }

    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    return _let(split_words(text), lambda words: _let(lines, lambda own: _let(
        F.transform(words, lambda x: F.xxhash64(x)),
        lambda hashes: _window_hashes(hashes, lambda windows: _let(
            _repeated_words(windows), lambda repeated: use(measures(words, own, hashes, repeated)),
        )),
    )))


def passes(measures: dict[str, Column], rules: tuple[Rule, ...]) -> Column:
    """One condition that holds where every rule of the table holds."""
    ok = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            ok = ok & (measures[rule.measure] >= rule.low)
        if rule.high is not None:
            ok = ok & (measures[rule.measure] <= rule.high)
    return ok


def _verdict(measures: dict[str, Column], rules: tuple[Rule, ...]) -> Column:
    # "when" leaves the other measures of documents that fail a base rule uncomputed.
    return F.when(passes(measures, BASE_RULES), passes(measures, rules)).otherwise(False)


def _other_language(docs: DataFrame, lang_col: str) -> Column:
    """Whether a document names a language without stop words. Region codes, as in pt-BR, don't matter."""
    if lang_col not in docs.columns:
        return F.lit(False)
    code = F.lower(F.regexp_extract(docs[lang_col].cast("string"), "^[A-Za-z]+", 0))
    return F.coalesce((code != "") & ~code.isin(*STOP_WORDS), F.lit(False))


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: its counts, whether it fails a base rule, and whether it is kept.

    A null text has no words and fails. Repeated rows each get their own row,
    a null id stays null, and an empty table gives an empty result.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def report(m: dict[str, Column]) -> Column:
        return F.struct(
            *(m[c].cast("long").alias(c) for c in counts),
            (~passes(m, BASE_RULES)).alias("base_failed"),
            _verdict(m, rules).alias("kept"),
        )

    found = measured(text_or_empty(docs, text_col), _other_language(docs, lang_col), report)
    return docs.select(id_col, found.alias("found")).select(id_col, "found.*")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their own columns only."""
    return docs.filter(measured(text_or_empty(docs, text_col), _other_language(docs, lang_col), lambda m: _verdict(m, rules)))
