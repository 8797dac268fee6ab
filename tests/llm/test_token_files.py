import random
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import simple8b
from rollbook.llm.token_files import WORD_TOKENIZER, packed_tokens, read_ids, write_ids
from rollbook.llm.tokenizing import vocabulary_path
from tests.llm import corpus
from tests.llm.corpus import assert_result, to_multiset, generate_text

SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=6)


def reference_encode(values: list[int]) -> list[int]:
    words = []
    for start in range(0, len(values), simple8b.BLOCK_VALUES):
        block = values[start : start + simple8b.BLOCK_VALUES]
        while block:
            for selector, count in enumerate(simple8b.COUNTS.tolist()):
                if count <= len(block) and max(block[:count]) < 2 ** (60 // count):
                    break
            else:
                words.append(block[0] >> 60)
            payload = sum(
                value << i * (60 // count) for i, value in enumerate(block[:count])
            )
            words.append(selector << 60 | payload % 2**60)
            block = block[count:]
    return words


@settings(max_examples=150, deadline=None)
@given(RUNS, st.integers(0, 99))
def test_simple8b_packs_greedily_and_decodes_any_range(runs, seed):
    rng = random.Random(seed)
    values = [
        rng.getrandbits(bit_width) for bit_width, count in runs for _ in range(count)
    ]
    words, offsets = simple8b.pack(np.array(values, np.uint64))
    assert words.tolist() == reference_encode(values)
    for start, stop in [
        (0, len(values)),
        sorted(rng.choices(range(len(values) + 1), k=2)),
    ]:
        assert (
            simple8b.unpack(words, offsets, start, stop).tolist() == values[start:stop]
        )


def test_token_ids_round_trip_in_order_across_files(spark, tmp_path, as_if_large):
    rng = random.Random(0)
    doc_ids = rng.sample(range(90), 60)
    rows = [
        (doc_id, rng.choices(range(50_000), k=rng.randrange(400))) for doc_id in doc_ids
    ]
    rows += [rows[0], (95, None), (96, []), (None, [1]), (97, [-1, None, 2**63 - 1, 0])]
    output_dir = str(tmp_path / "tokens")
    input_df = spark.createDataFrame(rows, "doc_id int, ids array<bigint>")
    write_ids(input_df.selectExpr("*", "1 AS content"), output_dir)

    actual = sorted(
        read_ids(spark, output_dir).collect(), key=lambda row: (row.start, row.n_tokens)
    )
    expected = [
        (i, [value for value in ids or [] if value is not None]) for i, ids in rows
    ]
    assert to_multiset((row.doc_id, row.ids) for row in actual) == to_multiset(expected)
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([len(r.ids) for r in actual[:-1]]),
    ]

    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    stored_ids = [
        i
        for file in files
        for ids in pq.read_table(file)["doc_ids"]
        for i in ids.as_py()
    ]
    assert len(files) > 1 and stored_ids == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    for low, high in [(20, 70), (91, 94)]:
        in_range = [
            row
            for row in actual
            if row.doc_id is not None and low <= row.doc_id <= high
        ]
        assert to_multiset(
            read_ids(spark, output_dir, between=(low, high))
        ) == to_multiset(in_range)


def test_packed_tokens_matches_tokenizers_library(
    spark, tmp_path, data_root, as_if_large
):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(WORD_TOKENIZER)))
    texts = [text for _, text in corpus.read_documents(data_root / "sf0.001")]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        " " * 2**21 + generate_text(random.Random(1), 20_000),
    ]
    for docs in (corpus.assign_doc_ids(texts), []):
        expected, start = [], 0
        for doc_id, text in sorted(docs):
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
            expected.append((doc_id, start, len(ids), checksum))
            start += len(ids)
        assert_result(
            packed_tokens(spark, corpus.write_tables(tmp_path, docs)), SCHEMA, expected
        )
