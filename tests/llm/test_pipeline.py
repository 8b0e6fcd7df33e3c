"""End-to-end pipeline tests. A nonsense word serves as the toxic term."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tieout.llm.sentence_pieces import decode, read_model
from tieout.sources.scratch import materialize

CLEAN_TEXTS = {n: generate_text(n, 40 if n >= 10 else 8000) for n in range(150)}
TOXIC_TEXTS = {
    n: f"{generate_text(n, 20)} grobnik {generate_text(-n, 20)}"
    for n in range(200, 260)
}
EXACT_DUPLICATES = {300 + n: CLEAN_TEXTS[n].replace(" ", "\n") for n in range(20)}
NEAR_DUPLICATES = {400 + n: f"{CLEAN_TEXTS[n]} more" for n in range(10)}
TEXTS = CLEAN_TEXTS | TOXIC_TEXTS | EXACT_DUPLICATES | NEAR_DUPLICATES


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, f"source{doc_id % 3}") for doc_id, text in TEXTS.items()]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(input_dir / "documents.parquet")
    )
    labels = [
        (doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in CLEAN_TEXTS | TOXIC_TEXTS
    ]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        str(input_dir / "labels.parquet")
    )
    return str(input_dir)


def collect_stage_results(spark, docs, folder) -> list[list]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes or stage is corpus_pipeline.encode
        results.append(docs.collect())
    return results


def test_each_stage_removes_only_expected_documents(spark, folder):
    results = collect_stage_results(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    non_toxic, exact_deduped, near_deduped, mixed, encoded = (
        Counter(r.doc_id for r in rows) for rows in results
    )
    assert non_toxic == Counter([*CLEAN_TEXTS, *EXACT_DUPLICATES, *NEAR_DUPLICATES])
    assert exact_deduped == Counter([*CLEAN_TEXTS, *NEAR_DUPLICATES])
    assert near_deduped == Counter(list(CLEAN_TEXTS))
    assert (
        mixed == encoded and set(mixed) < set(CLEAN_TEXTS) and max(mixed.values()) == 2
    )

    reference_tokenizer = SentencePieceProcessor(model_proto=read_model(spark))
    output_rows = corpus_pipeline.run(spark, folder).collect()
    assert Counter(row.doc_id for row in output_rows) == mixed
    assert all(
        row.ids == reference_tokenizer.encode(TEXTS[row.doc_id]) for row in output_rows
    )


def test_small_and_large_input_plans_return_same_rows(spark, splitting, folder):
    duplicates = [(500 + n, CLEAN_TEXTS[20], "source0") for n in range(200)]
    rows = [
        (doc_id, text, f"source{doc_id % 3}") for doc_id, text in TEXTS.items()
    ] + duplicates
    small_plan_results, large_plan_results = (
        list(
            map(
                sorted,
                collect_stage_results(
                    session, table(session, DOCUMENTS_SCHEMA, rows), folder
                ),
            )
        )
        for session in (spark, splitting)
    )
    assert small_plan_results == large_plan_results


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_documents(spark, folder, name, stage):
    docs = make_edge_case_documents(spark)
    input_rows = docs.collect()
    output_rows = stage(spark, docs, folder).collect()
    if name == "sentencepiece":
        assert [row.round_trip for row in output_rows] == [True] * len(input_rows)
    else:
        assert output_rows and set(output_rows) <= set(input_rows)
    if "dedup" in name:
        assert len(output_rows) == len(set(output_rows)) == 8


def test_every_stage_handles_invalid_utf8(spark, folder):
    docs = spark.sql("select 1L as doc_id, string(x'61ff62') as text, 'web' as source")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
    assert decode(docs, read_model(spark)).collect() == [(1, "a\ufffdb")]


def test_every_stage_handles_empty_input(spark, folder):
    assert collect_stage_results(spark, make_documents(spark, []), folder) == [[]] * 5
