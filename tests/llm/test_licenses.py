import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tieout.llm.license_notices import NOTICES
from tieout.llm.licenses import LicenseCatalog, scan_licenses


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_template_matches(text: str, catalog: LicenseCatalog) -> set[tuple]:
    words, matches = split_words(text), set()
    for start in range(0, len(words), catalog.stride):
        block = words[start : start + 2 * catalog.stride]
        ngrams = {*block, *pairwise(words[start : start + len(block) + 1])}
        for label, template in catalog.templates:
            template_ngrams = {*split_words(template), *pairwise(split_words(template))}
            if (
                containment := len(template_ngrams & ngrams) / len(template_ngrams)
            ) >= catalog.threshold:
                matches.add((start, start + len(block), label, containment))
    return matches


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_template_matches_equal_brute_force(spark, threshold):
    rng, texts = random.Random(threshold), []
    for doc_id in range(300):
        notice = [word for word in rng.choice(NOTICES)[1].split() if rng.random() < 0.9]
        texts.append(
            " ".join(
                [
                    generate_text(doc_id, rng.randrange(90)),
                    *notice,
                    generate_text(-doc_id, 9),
                ]
            )
        )
    catalog = LicenseCatalog(threshold=threshold)
    results = collect_by_id(scan_licenses(make_documents(spark, texts), catalog))
    for doc_id, text in enumerate(texts):
        expected = brute_force_template_matches(text, catalog)
        assert list(map(tuple, results[doc_id].matches)) == sorted(expected)
        max_containment = max((match[3] for match in expected), default=0)
        assert results[doc_id].score == (
            1 if results[doc_id].n_base else max_containment
        )
    assert sum(row.score > 0 for row in results.values()) > 100


def test_phrases_match_consecutive_words_at_any_position(spark):
    texts = [
        "The MIT-License; see mit\nLICENSE and the GNU General  Public License",
        "permit license, mit licensed, mité license, and at the end mit",
        "license first",
        "Redistribution and use in source and binary forms, with or without\n * modification, "
        "are permitted provided that the following terms are met. Apache License",
        f"{LONG_TEXT} mit license",
    ]
    results = collect_by_id(scan_licenses(make_documents(spark, texts)))
    assert [results[doc_id][1:7] for doc_id in range(len(texts))] == [
        (12, 3, 1, 9, "gpl,mit", "gpl,mit"),
        (11, 0, None, None, "", ""),
        (2, 0, None, None, "", ""),
        (23, 1, 21, 21, "apache", "apache,bsd"),
        (450_002, 1, 450_000, 450_000, "mit", "mit"),
    ]


def test_scattered_words_and_similar_notices_cause_no_false_positives(spark):
    texts = [
        "Rights of way are reserved for all.",
        "nd sa. Licensed under CC BY-NC 4.0.",
    ]
    results = collect_by_id(scan_licenses(make_documents(spark, texts)))
    assert [results[doc_id].labels for doc_id in range(2)] == ["", "cc-by-nc"]


def test_handles_edge_case_documents(spark):
    results = scan_licenses(make_edge_case_documents(spark)).collect()
    expected = Counter(
        (id_, len(split_words(text))) for id_, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, row.n_words) for row in results) == expected
    assert {(row.n_base, row.labels, row.score) for row in results} == {(0, "", 0.0)}
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    assert scan_licenses(make_documents(spark, [None])).first().n_words == 0


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="a word in every template"):
        LicenseCatalog(templates=[("none", "...")])
