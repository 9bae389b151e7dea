"""Test the corpus pipeline. All documents, including the insults, are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hubwright.llm import corpus as selection
from hubwright.sources.scratch import materialize
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import replace_random_words, generate_text


@pytest.fixture
def folder(frame, tmp_path) -> str:
    labels = frame("doc_id BIGINT, toxic INT", (20, 0), (21, None), (None, 1))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("broadcast_ids", [selection.MAX_BROADCAST_IDS, -1])
def test_each_stage_produces_expected_output(
    spark, corpus, odd_rows, folder, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", broadcast_ids)
    article = generate_text(20, 300)
    unique_text = generate_text(21, 200)
    extra_docs = {
        20: article + "\n",
        21: "You 1d10t, you moron, go die.",
        22: article,
        23: replace_random_words(article, 1, 2),
        24: f"{unique_text}\n{generate_text(20, 60)}",
        25: generate_text(20, 70),
    }
    documents = corpus([*odd_rows, *extra_docs.items()]).withColumn(
        "n_chars", F.length("text")
    )
    expected_ids = {doc_id for doc_id, _ in odd_rows if doc_id is not None} | set(
        extra_docs
    )
    dropped_by_stage = [{21}, {-3, -2, 22}, {2, 23}, {25}]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(filter_stages, dropped_by_stage, strict=True):
        filtered_df = materialize(stage(spark, documents, folder), name)
        expected_ids -= dropped_ids
        assert filtered_df.dtypes == documents.dtypes
        assert [
            doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")
        ] == sorted(expected_ids)
        documents = filtered_df
    assert collect_sorted_tuples(
        documents.filter("doc_id = 24"), "text", "n_chars"
    ) == [(unique_text + "\n", len(unique_text) + 1)]
    packed_df = (
        pack(spark, documents, folder).groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert {
        doc_id
        for doc_id, n_tokens, n_packed in collect_sorted_tuples(packed_df)
        if n_tokens == n_packed
    } == expected_ids


def test_empty_input_produces_empty_output(spark, corpus, folder):
    corpus([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, folder, monkeypatch
):
    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(F.assert_true(F.lit(len(calls) > 2), "stopped").isNull())

    calls, output_dir = [], f"{folder}/results"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    corpus([(1, "a"), (2, "b")]).write.parquet(f"{folder}/documents.parquet")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumably(spark, folder, output_dir)
    for _ in range(2):
        assert collect_sorted_tuples(
            corpus_pipeline.run_resumably(spark, folder, output_dir), "text"
        ) == [("b",)]
    assert calls == ["first", "second", "second"]
    for input_dir, existing_dir in ((f"{folder}/other", output_dir), (folder, folder)):
        with pytest.raises(FileExistsError):
            corpus_pipeline.run_resumably(spark, input_dir, existing_dir)
