"""Tests for the predefined corpus jobs, run against the shared test tables."""

import html
import re

import duckdb
import pytest

from tests.llm.corpus import collect_by_id
from tieout.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.exact_duplicates, "exact_duplicates"),
        (queries.license_labels, "license_phrases"),
        (queries.source_mix, "source_targets"),
    ],
)
def test_jobs_match_reference_sql(spark, folder, job, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        reference = conn.sql(queries.read_reference_sql(statement))
        columns = reference.columns
        expected = sorted(reference.fetchall())
    result_df = job(spark, folder)
    assert result_df.columns[: len(columns)] == columns
    assert sorted(map(list, result_df.select(columns).collect())) == [
        [
            pytest.approx(value, rel=1e-12) if type(value) is float else value
            for value in row
        ]
        for row in expected
    ]


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labeled_df = scores_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.005


def test_page_texts_extracts_article_content(spark, folder):
    results = collect_by_id(queries.page_texts(spark, folder))
    pages = queries.read_table(spark, folder, "pages").collect()
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert results[page.page_id].text == "\n".join(filter(None, blocks))
    assert len(results) == len(pages)


@pytest.mark.parametrize(
    "job, holds",
    [
        (queries.source_mix, "taken <= 3 * size and target <= 3 * source_size"),
        (
            queries.license_labels,
            "if(n_base > 0, labels != '' and score = 1, base_labels = '')",
        ),
        (
            queries.near_duplicate_groups,
            "component_id <= doc_id and length(fingerprint) = 16",
        ),
        (queries.token_ids, "round_trip"),
    ],
)
def test_jobs_return_one_valid_row_per_document(spark, folder, job, holds):
    ids = queries.read_table(spark, folder, "documents").select("doc_id").collect()
    assert sorted(
        job(spark, folder).filter(holds).select("doc_id").collect()
    ) == sorted(ids)
