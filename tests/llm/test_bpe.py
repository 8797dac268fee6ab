import base64
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from rollbook.llm.bpe import (
    MULTILINGUAL_RANKS,
    Vocabulary,
    bpe_round_trip,
    decode_documents,
    encode_documents,
)
from rollbook.llm.token_files import WORD_TOKENIZER
from rollbook.llm.tokenizing import BYTE_LEVEL_PATTERN, Encoder, vocabulary_path
from tests.llm import corpus
from tests.llm.corpus import (
    assert_result,
    to_multiset,
    make_documents_df,
    generate_text,
)

SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
FRAGMENTS = [*" \n\t\r\x00\x1c\x85\xa0  　́.,!'aAsΣé1²日🙂", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.one_of(
        st.none(),
        st.text(),
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(
        bytes.split, vocabulary_path(MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": BYTE_LEVEL_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    encoding = tiktoken.Encoding("ranks", **options)
    return lambda text: encoding.encode_ordinary(text or "")


def assert_encodes_like(definition: str, reference_encode) -> None:
    # Use a small cache to force frequent evictions.
    encoder = Encoder(definition, slots=16)

    @settings(max_examples=200, deadline=None)
    @given(TEXTS)
    def check(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            *map(reference_encode, texts)
        ]

    check()
    latin_texts = [f"{c} {c}{c} a{c}b" for c in map(chr, range(0x250))]
    assert encoder.encode(pa.array(latin_texts)).to_pylist() == [
        *map(reference_encode, latin_texts)
    ]


def test_merges_derived_from_ranks_match_tiktoken(vocabulary, by_ranks):
    assert_encodes_like(vocabulary.definition, by_ranks)


@pytest.mark.parametrize(
    ("name", "normalizer"),
    [
        (WORD_TOKENIZER, None),
        ("byte_bpe_50k.json", None),
        ("byte_bpe_50k.json", normalizers.Replace("a ", "b")),
    ],
    ids=["words", "bytes", "looks across words"],
)
def test_piecewise_encoding_matches_full_text_encoding(name, normalizer):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    if normalizer:
        tokenizer.normalizer = normalizer
    assert_encodes_like(
        tokenizer.to_str(),
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


def test_offsets_match_reference_tokenizer_and_text_round_trips(spark, vocabulary):
    docs = corpus.with_edge_case_rows(
        corpus.assign_doc_ids(
            [generate_text(random.Random(0), 50), *corpus.EDGE_CASE_TEXTS]
        )
    )
    input_df = make_documents_df(spark, docs).selectExpr(
        "*", "1 AS ids", "2 AS starts", "3 AS decoded"
    )
    encoded_df = encode_documents(input_df, vocabulary, offsets=True)
    reference_tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        (doc_id, reference_tokenizer.encode(text or "")) for doc_id, text in docs
    ]
    actual = [
        (row.doc_id, row.ids, list(zip(row.starts, row.ends)))
        for row in encoded_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, e.ids, e.offsets) for doc_id, e in expected
    )
    expected_decoded = [
        (doc_id, (text or "").encode(), text or "") for doc_id, text in docs
    ]
    assert to_multiset(decode_documents(encoded_df, vocabulary)) == to_multiset(
        expected_decoded
    )


def test_decode_handles_partial_utf8_special_tokens_and_unknown_ids(spark):
    vocabulary = Vocabulary.from_json(vocabulary_path("byte_bpe_50k.json"))
    ids = Tokenizer.from_str(vocabulary.definition).encode("a𠮷").ids
    rows = [
        (1, ids[:-1]),
        (2, ids[-1:]),
        (3, None),
        (4, [10**6]),
        (5, [None]),
        (6, [50_256]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    assert sorted(map(tuple, decode_documents(encoded_df, vocabulary).collect())) == [
        (1, b"a\xf0\xa0\xae", "a�"),
        (2, b"\xb7", "�"),
        (3, b"", ""),
        (4, None, None),
        (5, None, None),
        (6, b"<|endoftext|>", "<|endoftext|>"),
    ]


def test_bpe_round_trip_matches_tiktoken(spark, tmp_path, corpus_dir, by_ranks):
    long_text = generate_text(random.Random(1), 1_000) * 300
    edge_case_docs = corpus.with_edge_case_rows(
        corpus.assign_doc_ids([*corpus.EDGE_CASE_TEXTS, long_text])
    )
    for docs in (corpus.read_documents(corpus_dir) + edge_case_docs, []):
        expected = [
            (
                doc_id,
                len(ids),
                corpus.sha256(",".join(map(str, ids))),
                corpus.sha256(text or ""),
            )
            for doc_id, text in docs
            for ids in [by_ranks(text)]
        ]
        assert_result(
            bpe_round_trip(spark, corpus.write_tables(tmp_path, docs)), SCHEMA, expected
        )
