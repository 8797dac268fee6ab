"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.secret_scan import (
    RULES,
    SecretRule,
    build_index,
    find_secrets,
    mask_secrets,
    search_index,
    secret_spans,
)
from rollbook.llm.trigrams import Postings, trigram_query
from tests.llm import corpus
from tests.llm.corpus import (
    assert_result,
    assert_rewrites,
    to_multiset,
    make_documents_df,
    generate_text,
)

SCHEMA = (
    "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
    "spans string"
)
ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Reference versions of the base rules: match any length, then filter by minimum length.
PLAIN_RULES = [
    SecretRule(
        "assign", f"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT}", 2, 8
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", "[0-9a-f]+", 0, 32),
    *RULES[3:],
]
FAKE_SECRETS = [
    *(
        "PassWord\" = 'not-a-real-one",
        "apikey:12345678",
        "api_key=1234567",
        "token:token:abcdefgh",
    ),
    *(
        "ſecret=abcdefghi",
        "toKen=abcdefghi",
        "AKIA" + "X" * 12,
        "AKIA" + "X" * 11,
        "a" * 31,
    ),
    *(
        "secret=" + "0f" * 16,
        "ghp_" + "x" * 36,
        "xoxb-" + "0" * 10,
        "sk_live_" + "x" * 16,
    ),
    *(
        "AIza" + "x" * 35,
        ".".join(["eyJ" + "x" * 9] * 3),
        "Bearer " + "x" * 20,
        "db://me:fake@x",
    ),
    "-----BEGIN FAKE PRIVATE KEY-----\nxxxx\n-----END FAKE PRIVATE KEY-----",
]

ATOMS = st.sampled_from(
    ["a", "B", "ab", "abc", "é", "[ab]", "[a-c]", "[^a]", ".", r"\b", "(?=a)"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=5).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*+", "++", "{2}", "{4,5}"])
        ),
        inner.map("(?i:{})".format),
    ),
    max_leaves=8,
)


def reference_find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    secrets = [
        (rule.kind, *match.span())
        for rule in PLAIN_RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def make_test_corpus():
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 5)} 🙂 {secret} {generate_text(rng, 3)}"
        for secret in FAKE_SECRETS
    ]
    texts += [
        " ".join(FAKE_SECRETS),
        f"{generate_text(rng, 60_000)} {FAKE_SECRETS[1]}",
        "pass",
        "word=abcdefghi",
    ]
    return corpus.with_edge_case_rows(
        corpus.assign_doc_ids([*texts, *corpus.EDGE_CASE_TEXTS])
    )


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    fragments = ["a", "b", "B", "c", "abc", "ab", "é", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)]
    postings = Postings.of(pa.array(texts))

    @settings(max_examples=400, deadline=None)
    @given(PATTERNS)
    def check(pattern):
        matching = {
            row for row, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
        }
        assert matching <= set(postings.candidates(trigram_query(pattern)))

    check()


def test_only_hex_rule_requires_full_scan():
    rng = random.Random(2)
    postings = Postings.of(pa.array([generate_text(rng, 200) for _ in range(50)]))
    counts = {
        rule.kind: len(postings.candidates(trigram_query(rule.pattern)))
        for rule in RULES
    }
    assert counts == dict.fromkeys(counts, 0) | {"hex": 50}


def test_direct_scan_and_persisted_index_match_reference(spark, tmp_path):
    docs = make_test_corpus()
    expected = [(doc_id, reference_find_secrets(text)) for doc_id, text in docs]
    assert {secret[0] for _, secrets in expected for secret in secrets} == {
        r.kind for r in RULES
    }
    assert to_multiset(find_secrets(make_documents_df(spark, docs))) == to_multiset(
        expected
    )
    build_index(make_documents_df(spark, docs)).write.parquet(str(tmp_path / "index"))
    assert to_multiset(
        search_index(spark.read.parquet(str(tmp_path / "index")))
    ) == to_multiset(expected)


def test_mask_secrets_merges_overlapping_spans(spark):
    def reference_mask(text):
        positions = (
            pos
            for _, start, end in reference_find_secrets(text)
            for pos in range(start, end)
        )
        return corpus.remove_spans(text, corpus.spans_of(positions), "[SECRET]")

    docs = make_test_corpus()
    assert_rewrites(
        spark,
        mask_secrets,
        docs,
        [(doc_id, reference_mask(text)) for doc_id, text in docs],
    )


def test_secret_spans_matches_reference(spark, tmp_path, corpus_dir):
    def summarize_secrets(text):
        secrets = reference_find_secrets(text)
        base_kinds = ("assign", "access", "hex")
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in secrets]
        counts = [sum(secret[0] == kind for secret in secrets) for kind in base_kinds]
        digest = corpus.sha256(
            ",".join(span for span in formatted_spans if span.startswith(base_kinds))
        )
        return *counts, digest, ",".join(formatted_spans)

    for docs in (
        corpus.read_documents(corpus_dir) + make_test_corpus(),
        [(1, None)],
        [],
    ):
        result_df = secret_spans(spark, corpus.write_tables(tmp_path, docs))
        assert_result(
            result_df,
            SCHEMA,
            [(doc_id, *summarize_secrets(text)) for doc_id, text in docs],
        )
