import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_every_stage_keeps_the_columns_and_takes_effect(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
        assert docs.columns == columns or number == len(corpus_pipeline.STAGES) - 1
    assert counts[1] == counts[0] and counts[2] < counts[1] and counts[4] == counts[3]
    assert docs.filter("not decodes or decodes is null").count() == 0


def test_stages_handle_odd_and_empty_tables(spark, folder, documents, no_documents):
    """Columns that the operators use themselves are added on purpose."""
    extra = {"kept": documents["text"], "row": documents["doc_id"], "copies": documents["doc_id"], "component_id": documents["lang"]}
    for docs in (documents.withColumns(extra), no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, folder)
            assert found.columns == docs.columns and (found.count() > 0) == (docs is not no_documents)
        assert corpus_pipeline.encode(spark, docs, folder).filter("not decodes").count() == 0


def test_a_repeated_id_loses_only_the_copy(spark, folder):
    """Made-up documents: number 5 is stored as a copy of number 1 and with a text of its own; two have no number."""
    texts = [(1, "the same text for two documents here"), (5, "the same text for two documents here"), (5, "a text that nobody else has written")]
    texts += [(None, "one more sentence without any number"), (None, "one more sentence without any number"), (7, "one more sentence without any number")]
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in texts], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.remove_near_copies(spark, docs, folder).select("doc_id", "text").distinct().collect()
    assert {tuple(r) for r in kept} == {texts[0], texts[2], texts[3]}
