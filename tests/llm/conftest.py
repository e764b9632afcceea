import pytest
from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def docs(spark: SparkSession):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows: list[tuple]) -> DataFrame:
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCS)

    return build
