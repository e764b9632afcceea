"""Mixing sources to target weights, with built-in column functions only.

A source with share ``p`` of all tokens gets a weight in proportion to ``p ** a``.
The exponent ``a`` is bisected between 0 (all sources alike) and 1 (shares as they
are) until the weights are no flatter than a target entropy and no document is
repeated beyond a limit. A source then hands out its documents in a hashed order:
whole passes first, then the part of one more pass that its token budget pays for.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cantus.llm.text import free_name, split_words, text_or_empty
from cantus.operators.common import bounded_broadcast, materialize

# Steps of bisection that one pass over the sources serves, and the passes made.
STEPS, PASSES = 5, 6
# The end of a part pass is found digit by digit in the 48 upper bits of the hashed order.
DIGIT, DIGITS = 16, 3


def _units(docs: DataFrame, id_col: str, source_col: str, text_col: str, seed: int) -> tuple[Column, Column, Column]:
    """A row's source, its words, and its place in the hashed order of its source."""
    place = F.xxhash64(F.lit(seed), docs[id_col], docs[text_col].cast("string"))
    source = F.coalesce(docs[source_col].cast("string"), F.lit(""))
    return source, F.size(split_words(text_or_empty(docs, text_col))).cast("long"), place


def bisect_exponent(sources: DataFrame, entropy: float, max_repeats: float, budget: float | None) -> tuple[float, float]:
    """The exponent and the token budget for ``sources`` (one row each, ``tokens`` > 0).

    ``entropy`` is a share of the highest one possible. Without a budget it is the
    smallest that takes every document at least once.
    """
    total, n, least, most = sources.agg(F.sum("tokens"), F.count("*"), F.min("tokens"), F.max("tokens")).first()
    if not n:
        return 1.0, 0.0
    log_p = F.log(F.col("tokens") / F.lit(total))

    def needed(a: float, z: float) -> float:
        return total * z * (most / total) ** (1 - a) if budget is None else budget

    def too_flat(a: float, z: float, s: float) -> bool:
        repeats = needed(a, z) / total * (least / total) ** (a - 1) / z
        return math.log(z) - a * s / z > entropy * math.log(n) or repeats > max_repeats

    def sums(points: list[float]) -> list[tuple[float, float]]:
        power = [F.exp(a * log_p) for a in points]
        row = sources.agg(*(F.sum(x) for x in power), *(F.sum(x * log_p) for x in power)).first()
        return list(zip(row[: len(points)], row[len(points) :], strict=True))

    lo, hi = 0.0, 1.0
    for _ in range(PASSES):
        points = [lo + (hi - lo) * k / 2**STEPS for k in range(1, 2**STEPS)]
        flat = [a for a, (z, s) in zip(points, sums(points), strict=True) if too_flat(a, z, s)]
        width = (hi - lo) / 2**STEPS
        lo = max(flat, default=lo)
        hi = min(hi, lo + width)
    return hi, needed(hi, sums([hi])[0][0])


def plan_mixture(units: DataFrame, entropy: float = 0.9, max_repeats: float = 4.0, budget: float | None = None) -> DataFrame:
    """One row per source of ``units`` (``src``, ``tokens``, ``place``) that has any tokens.

    ``weight`` is its share of the mixture and ``repeats`` the passes over its
    documents, of which those placed before ``cut`` are in the last, partial one.
    """
    sources = materialize(units.groupBy("src").agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"))
    exponent, budget = bisect_exponent(sources, entropy, max_repeats, budget)
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    power = F.pow(F.col("tokens") / F.lit(total), F.lit(exponent))
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    repeats = F.round(power / norm * budget / F.col("tokens"), 9)
    plan = materialize(sources.select(
        "src", (power / norm).alias("weight"), repeats.alias("repeats"),
        ((repeats - F.floor(repeats)) * F.col("tokens")).alias("rest"),
        F.lit(0).cast("long").alias("cut"), F.lit(budget).alias("budget"),
    ))
    for digit in range(DIGITS):
        shift = 64 - DIGIT * (digit + 1)
        inside = units.join(bounded_broadcast(plan.select("src", "cut", "rest"), checked=plan), "src")
        if digit:
            inside = inside.filter(F.shiftrightunsigned("place", shift + DIGIT) == F.col("cut"))
        sums = inside.groupBy("src", "rest", F.shiftrightunsigned("place", shift).alias("next")).agg(F.sum("tokens").alias("n"))
        # At most 2 ** DIGIT rows a source.
        before = F.coalesce(F.sum("n").over(Window.partitionBy("src").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ends = (
            sums.withColumn("before", before).filter("before + n > rest")
            .groupBy("src").agg(F.min(F.struct("next", "before")).alias("end"))
        )
        plan = materialize(plan.join(ends, "src", "left").select(
            "src", "weight", "repeats", "budget",
            F.greatest(F.col("rest") - F.coalesce("end.before", F.lit(0)), F.lit(0.0)).alias("rest"),
            F.coalesce("end.next", F.shiftleft("cut", DIGIT)).alias("cut"),
        ))
    return plan.drop("rest")


def _dealt(units: DataFrame, plan: DataFrame, src: str, place: str, copy: str, at: str) -> DataFrame:
    """``units`` with a row for each time that a document is taken.

    The plan's columns are added with ``src`` before their names.

    ``copy`` counts from 1. ``at``, from 0 to 1, orders the training data so that
    every stretch of it holds the sources at their weights.
    """
    plan = plan.select(*(F.col(c).alias(f"{src}_{c}") for c in plan.columns))
    repeats = F.col(f"{src}_repeats")
    in_part = F.shiftrightunsigned(place, 64 - DIGIT * DIGITS) < F.col(f"{src}_cut")
    times = F.coalesce(F.floor(repeats) + in_part.cast("int"), F.lit(1))  # sources without tokens stay as they are
    spread = F.shiftrightunsigned(F.xxhash64(place, copy), 11) / F.lit(2.0**53)
    pass_length = F.least(F.lit(1.0), repeats - F.col(copy) + 1)
    return (
        units.join(bounded_broadcast(plan), F.col(src) == F.col(f"{src}_src"), "left")
        .filter(times > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), times.cast("int"))))
        .withColumn(at, F.coalesce((F.col(copy) - 1 + spread * pass_length) / repeats, spread))
    )


def mixture(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    block_tokens: int = 1_000_000, seed: int = 0, **targets,
) -> DataFrame:
    """A row for each time that the mixture takes a document: id, source, tokens, copy, weight, block, position.

    ``block`` numbers stretches of about ``block_tokens`` tokens, each with the
    sources at their weights, and ``position`` orders the documents in them. A
    null source counts as "". Rows equal in id and text are taken together.
    """
    source, tokens, place = _units(docs, id_col, source_col, text_col, seed)
    units = materialize(docs.select(docs[id_col].alias("id"), source.alias("src"), tokens.alias("tokens"), place.alias("place")))
    taken = _dealt(units, plan_mixture(units, **targets), "src", "place", "copy", "position")
    blocks = F.greatest(F.ceil(F.col("src_budget") / block_tokens), F.lit(1))
    return taken.select(
        F.col("id").alias(id_col), F.col("src").alias(source_col), F.col("tokens").alias("n_tokens"), "copy",
        F.coalesce("src_weight", F.lit(0.0)).alias("weight"),
        F.coalesce(F.floor(F.col("position") * blocks), F.lit(0)).alias("block"), "position",
    )


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 0, **targets,
) -> DataFrame:
    """The rows of ``docs``, each as often as the mixture takes it, with their own columns."""
    source, tokens, place = _units(docs, id_col, source_col, text_col, seed)
    units = materialize(docs.select(source.alias("src"), tokens.alias("tokens"), place.alias("place")))
    key, copy, at = (free_name(docs, f"mix_{c}") for c in ("place", "copy", "at"))
    src = "mix_source"
    while any(c.lower().startswith(src) for c in docs.columns):
        src = f"_{src}"
    keyed = docs.withColumns({src: source, key: place})
    return _dealt(keyed, plan_mixture(units, **targets), src, key, copy, at).select(*(F.col(f"`{c}`") for c in docs.columns))
