"""Small tables of made-up documents for the operator tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None] | list[tuple[int | None, str | None]]) -> DataFrame:
    """A documents table of the given texts, or of the given (doc_id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], SCHEMA).repartition(3)


ODD = [None, "", " ", "\n\n", "\x00", "a" * 20_000, "é" * 9, "é" * 10, "word " * 5_000, "\t\x0b tab \r\n", "🙂🙂 ok"]
