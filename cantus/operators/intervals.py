"""Shows how short a batch may be: what each theme has to go by in batches of several lengths."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.operators.common import bounded_broadcast, materialize
from cantus.operators.messages import arrival_batch
from cantus.operators.tokens import count_terms
from cantus.operators.weights import query_vectors

LENGTHS = (60, 120, 180, 240, 480, 960)


def compare_intervals(messages: DataFrame, themes: DataFrame, vocabulary: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """(seconds, theme, batches, answered, similarity) for every length and theme.

    ``batches`` counts the intervals with any message and ``answered`` those in
    which the theme has a query vector; ``similarity`` is the mean cosine of these
    vectors with the theme's vector over all messages, null if there are none.

    Messages are counted once, in intervals that all lengths are multiples of; the
    counts of longer intervals are sums of these.
    """
    from cantus.plans.suggest import routed_tokens

    unit = math.gcd(*lengths)
    counts = materialize(count_terms(routed_tokens(messages, themes, arrival_batch("arrived_at", unit)), ["batch", "theme"], vocabulary))
    units = materialize(messages.select(arrival_batch("arrived_at", unit).alias("batch")).distinct())
    each = F.explode(F.array(*(F.lit(n) for n in lengths)))

    def longer(df: DataFrame) -> DataFrame:
        start = F.unix_seconds("batch")
        return df.withColumn("seconds", each).withColumn("batch", start - F.pmod(start, F.col("seconds")))

    keys = ["seconds", "batch", "theme"]
    sums = longer(counts).groupBy(*keys, "term_id", "term").agg(F.sum("tf").alias("tf"))
    whole = query_vectors(counts.groupBy("theme", "term_id", "term").agg(F.sum("tf").alias("tf")), ["theme"])
    whole = materialize(whole.select("theme", "term_id", (F.col("weight") / F.col("norm")).alias("part")))
    cosine = F.sum(F.col("weight") / F.col("norm") * F.col("part"))
    scored = query_vectors(sums, keys).join(bounded_broadcast(whole), ["theme", "term_id"]).groupBy(*keys).agg(cosine.alias("cosine"))
    answers = scored.groupBy("seconds", "theme").agg(F.count("*").alias("answered"), F.avg("cosine").alias("similarity"))
    batches = longer(units).groupBy("seconds").agg(F.count_distinct("batch").alias("batches"))
    rows = themes.select("theme", each.alias("seconds")).join(batches, "seconds", "left").join(answers, ["seconds", "theme"], "left")
    return rows.select("seconds", "theme", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("batches", "answered")), "similarity")
