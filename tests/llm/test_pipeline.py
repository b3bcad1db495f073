import os
import random

import pytest

from granary.llm import queries
from granary.llm.queries import table


@pytest.mark.parametrize("clash", ["text_hash", "findings", "blob", "fingerprint"])
def test_stages_keep_clean_documents(spark, tmp_path, clash):
    pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("aeioubcdfglmnrst", k=rng.randint(2, 8)))
    clean = [" ".join(word() for _ in range(150)) for _ in range(60)]
    leak = " ".join(word() for _ in range(30))
    docs = [(i, t) for i, t in enumerate(clean)]
    docs += [(100, clean[0]), (100, clean[0]), (101, clean[1] + " " + leak), (102, clean[2] + " token = abcdef0123456789"), (None, clean[3] + " end"), (103, None)]
    rows = [(i, t, "en", "s", None if t is None else len(t), "more") for i, t in docs]
    spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {clash} string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = table(spark, str(tmp_path), "documents")
    columns = kept.columns
    for name, stage in pipeline.STAGES[:-1]:
        result = stage(spark, kept, str(tmp_path))
        result.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.columns == columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    # Texts that differ in a few words can share a fingerprint; the smallest id then stands for them.
    assert {*range(60)} <= {*texts} and not {100, 101} & {*texts}
    assert 103 in texts and texts[103] is None
    assert "abcdef0123456789" not in texts.get(102, "")
    assert {r[clash] for r in kept.collect()} == {"more"}
    packed = pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {*texts}


def test_empty_tables(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    for name, columns in (("documents", "text string, lang string, source string, n_chars bigint"), ("labels", "quality int, toxic int")):
        spark.createDataFrame([], f"doc_id bigint, {columns}").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0


def test_queries_over_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = table(spark, folder, "documents").count()
    for query in (queries.document_toxicity, queries.documents_with_surrogates, queries.document_secrets, queries.document_near_duplicates):
        assert query(spark, folder).count() == n
    assert queries.benchmark_leaks(spark, folder).count() > 0
