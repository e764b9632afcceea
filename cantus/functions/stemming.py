"""Arrow-batched stemming UDF around the Porter2 helper.

The pipelines call it on distinct tokens only (see
``cantus.operators.tokens.stem_dictionary``), so each token is stemmed once per
job and the result is joined back in the JVM.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cantus.functions.porter2 import stem


@lru_cache(maxsize=1 << 18)
def _cached_stem(token: str) -> str:
    return stem(token)


@F.pandas_udf(StringType())
def porter2(tokens: pd.Series) -> pd.Series:
    """Porter2 stem of each token; nulls stay null."""
    return tokens.map(lambda t: None if t is None else _cached_stem(t))
