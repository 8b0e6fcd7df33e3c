"""Tests for resuming the pipeline from checkpoints, using stub stages that record their calls."""

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from tests.llm.corpus import make_documents, table


@pytest.fixture
def tables(spark, tmp_path) -> str:
    input_dir = tmp_path / "tables [1]"
    make_documents(spark, "abcd").write.parquet(str(input_dir / "documents.parquet"))
    table(spark, "doc_id long, toxic int", []).write.parquet(
        str(input_dir / "labels.parquet")
    )
    return str(input_dir)


def patch_pipeline_filters(monkeypatch, **conditions: str) -> list[str]:
    """Replace the pipeline stages with filters and return a list that records which ones run."""
    called_stages = []

    def make_stage(name: str):
        def apply_filter(spark, docs, sf_dir):
            called_stages.append(name)
            return docs.filter(conditions[name])

        return name, apply_filter

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, conditions)))
    return called_stages


def test_failed_run_resumes_after_last_completed_stage(
    spark, tables, tmp_path, monkeypatch, capsys
):
    output = tmp_path / "output [1]"
    patch_pipeline_filters(
        monkeypatch, first="doc_id > 0", second="assert_true(doc_id != 2) is null"
    )
    with pytest.raises(SparkRuntimeException):
        corpus_pipeline.run_with_checkpoints(spark, tables, output)
    assert sorted(path.name for path in output.iterdir()) == ["_input", "first"]

    called_stages = patch_pipeline_filters(
        monkeypatch, first="doc_id > 0", second="doc_id != 2"
    )
    corpus_pipeline.main([tables, str(output)])
    assert called_stages == ["second"]
    assert capsys.readouterr().out == "first: 3 rows\nsecond: 2 rows\n"


def test_rejects_checkpoints_from_different_input(spark, tables, tmp_path, monkeypatch):
    patch_pipeline_filters(monkeypatch, first="doc_id > 0")
    checkpoint_df = corpus_pipeline.run_with_checkpoints(
        spark, tables, tmp_path / "output"
    )["first"]
    make_documents(spark, "e").write.mode("append").parquet(
        f"{tables}/documents.parquet"
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_with_checkpoints(spark, tables, tmp_path / "output")
    assert checkpoint_df.count() == 3


def test_output_directory_with_unrelated_files_is_not_modified(spark, tables, tmp_path):
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_with_checkpoints(spark, tables, tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["tables [1]"]
