"""The corpus pipeline on small made-up tables, and on the stored ones."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, run
from llm.documents import ODD, documents

ITEM = "Which of the seven lakes north of the old harbour freezes first when the winter wind turns east?"
PROSE = [f"{a} walked along the {b} road and told {c} friends about it.\nThen {b} rain fell on {a} for {i} days."
         for i, (a, b, c) in enumerate((a, b, c) for a in ("Ann", "Bo", "Cy") for b in ("long", "dusty", "narrow") for c in ("two", "many"))]


@pytest.fixture()
def source(spark, scratch):
    """Writes made-up documents with a benchmark and labels beside them; returns the folder."""
    def write(docs):
        docs.write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        return scratch
    return write


def test_stages_keep_columns_of_any_name(spark, source):
    """Nulls, repeated rows, rows without an id, and columns that the operators use themselves."""
    texts = [*ODD, *PROSE, "Shared license line of all.\nfirst", "Shared license line of all.\nsecond", f"Notes. {ITEM} Answer below."]
    rows = [*enumerate(texts), (3, texts[3]), (None, PROSE[0]), (None, None), (900, PROSE[1])]
    extra = {c: F.lit(f"own {c}") for c in ("n_lines", "n_dropped", "component_id", "score", "ids", "drop", "block")}
    docs = documents(spark, rows).withColumns(extra)
    folder = source(docs)
    names, kept = docs.columns, docs
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, folder).checkpoint()
        assert kept.columns == names
        assert kept.filter(" OR ".join(f"{c} <> 'own {c}'" for c in extra)).count() == 0
    left = kept.collect()
    by_id = {r.doc_id: r.text for r in left}
    assert len([r for r in left if r.doc_id is None]) == 2
    assert texts.index(f"Notes. {ITEM} Answer below.") not in by_id
    assert 900 not in by_id and by_id[texts.index(PROSE[1])] == PROSE[1]
    assert by_id[len(texts) - 3] == "Shared license line of all.\nfirst" and by_id[len(texts) - 2] == "second"
    pieces = STAGES[-1][1](spark, kept, folder)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in left}


def test_empty_table(spark, source):
    assert run(spark, source(documents(spark, []))).count() == 0


def test_stored_documents(spark, tables):
    """Every document that is packed was kept by all stages, and most are."""
    docs = spark.read.parquet(f"{tables}/sf0.001/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tables}/sf0.001").select("doc_id").distinct()
    assert packed.join(docs, "doc_id", "left_anti").count() == 0
    assert docs.count() / 2 < packed.count() < docs.count()
