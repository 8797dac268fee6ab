import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.batches import ALPHANUMERIC, TokenizedChunk
from rollbook.llm.license_templates import TEMPLATES, Template
from rollbook.llm.licenses import align, find_licenses, license_matches, winnow
from tests.llm import corpus
from tests.llm.corpus import (
    assert_result,
    to_multiset,
    make_documents_df,
    generate_text,
)

SCHEMA = (
    "doc_id bigint, n_matches bigint, licenses string, best_coverage double, "
    "matches array<struct<license_id:string,coverage:double,start:int,end:int>>"
)
MIT = " ".join(TEMPLATES[0].text.split())


def find_matches(spark, texts, **options) -> list[list]:
    matches_by_id = dict(
        find_licenses(
            make_documents_df(spark, list(enumerate(texts))), **options
        ).collect()
    )
    return [matches_by_id[doc_id] for doc_id in range(len(texts))]


def test_each_template_matches_its_own_license_with_full_coverage(spark):
    rng, texts, expected = random.Random(0), [], []
    for template in TEMPLATES:
        prefix = f"{generate_text(rng, 12)} 🙂\n"
        license_text = template.text.rstrip("./")
        texts.append(f"{prefix}{license_text}.\n{generate_text(rng, 9)}")
        expected.append(
            [(template.license_id, 1.0, len(prefix), len(prefix + license_text))]
        )
    assert find_matches(spark, texts) == expected
    standalone_results = find_matches(spark, [template.text for template in TEMPLATES])
    assert [[m.license_id for m in matches] for matches in standalone_results] == [
        [t.license_id] for t in TEMPLATES
    ]


def test_reports_coverage_for_edited_and_commented_licenses(spark):
    commented = textwrap.indent(textwrap.fill(MIT.upper(), 40), " * ")
    edited = MIT.replace("free of charge", "gratis").replace(
        "copy, modify", "copy, lend, modify"
    )
    truncated = " ".join(MIT.split()[:40])
    (full_match,), (edited_match,), truncated_matches = find_matches(
        spark, [commented, edited, truncated]
    )
    n_words = len(re.findall(r"\w+", MIT))
    assert (full_match.license_id, full_match.coverage, truncated_matches) == (
        "MIT",
        1.0,
        [],
    )
    assert tuple(edited_match) == ("MIT", (n_words - 3) / n_words, 0, len(edited) - 1)
    ((partial_match,),) = find_matches(spark, [truncated], min_coverage=0.4)
    assert partial_match.coverage == 40 / n_words


def test_ignores_near_misses_and_finds_all_repeated_notices(spark):
    near_misses = [
        "Released under the XYZ License.",
        "Licensed under the Apache License, Version 1.1",
    ]
    near_misses += ["All rights", "reserved", "All the rights are reserved here"]
    repeated = "All rights reserved. " * 50 + "Released under the MIT License"
    *near_miss_results, repeated_matches = find_matches(spark, [*near_misses, repeated])
    assert not any(near_miss_results[:4])
    assert [match.start for match in repeated_matches] == [21 * i for i in range(51)]


def test_returns_one_result_per_edge_case_row(spark):
    long_text = generate_text(random.Random(1), 60_000)
    docs = corpus.with_edge_case_rows(
        corpus.assign_doc_ids(
            [f"{long_text} all rights reserved", *corpus.EDGE_CASE_TEXTS]
        )
    )
    result_df = find_licenses(
        make_documents_df(spark, docs).selectExpr("*", "1 AS matches")
    )
    match = (
        "LicenseRef-All-Rights-Reserved",
        1.0,
        len(long_text) + 1,
        len(long_text) + 20,
    )
    assert to_multiset(result_df) == to_multiset(
        (i, [match] if text == docs[0][1] else []) for i, text in docs
    )


def test_common_15_letter_substring_guarantees_shared_fingerprint():
    rng = random.Random(2)
    for _ in range(200):
        shared = "".join(rng.choices("abcdefgh", k=15))
        texts = [
            generate_text(rng, rng.randrange(4))
            + shared
            + generate_text(rng, rng.randrange(4))
            for _ in "ab"
        ]
        chunk = TokenizedChunk(pa.array(texts), ALPHANUMERIC)
        fingerprints, positions = winnow(chunk)
        assert set(fingerprints[chunk.rows[positions] == 0]) & set(
            fingerprints[chunk.rows[positions] == 1]
        )


def test_wide_band_alignment_matches_full_smith_waterman_score():
    rng = np.random.default_rng(0)
    for _ in range(100):
        template = rng.integers(0, 4, 12)
        text = rng.integers(0, 4, 20)
        scores = np.zeros((13, 21), int)
        for i, j in np.ndindex(12, 20):
            diagonal_score = scores[i, j] + (2 if template[i] == text[j] else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
        score, pairs = align(template, text, -12, 20)
        assert score == scores.max()
        assert (template[pairs[:, 0]] == text[pairs[:, 1]]).all()
        assert (np.diff(pairs, axis=0) > 0).all()


@pytest.mark.parametrize("templates", [[], [Template("short", "MIT")]])
def test_rejects_missing_or_too_short_templates(spark, templates):
    with pytest.raises(ValueError):
        find_licenses(make_documents_df(spark, []), templates)


def test_license_match_counts_equal_regex_counts(spark, corpus_dir):
    notice_pattern = re.compile("(?i)(licensed|released) under|all rights reserved")
    expected = [
        (i, len(notice_pattern.findall(text)))
        for i, text in corpus.read_documents(corpus_dir)
    ]
    assert any(count for _, count in expected)
    assert to_multiset(
        license_matches(spark, corpus_dir).select("doc_id", "n_matches")
    ) == to_multiset(expected)


@pytest.mark.parametrize("docs", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_corpus(spark, tmp_path, docs):
    result_df = license_matches(spark, corpus.write_tables(tmp_path, docs))
    assert_result(result_df, SCHEMA, [(doc_id, 0, "", 0.0, []) for doc_id, _ in docs])
