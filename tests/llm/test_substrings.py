import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, count, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import substrings
from rollbook.llm.batches import NON_SPACE, TokenizedChunk
from rollbook.llm.minhash import Similarity, cluster_paragraphs
from rollbook.llm.substrings import cut_repeated_passages, repeated_passages
from tests.llm import corpus
from tests.llm.corpus import assert_result, assert_rewrites, generate_text, mutate_words

SCHEMA = (
    "doc_id bigint, has_repeats boolean, removed_chars bigint, "
    "removed_spans array<struct<start:int,end:int>>, text string"
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@cache
def shingles(words: tuple[str, ...]) -> set:
    return {words[i : i + 5] for i in range(len(words) - 4)} or {words}


def similar(a: tuple[str, ...], b: tuple[str, ...]) -> bool:
    left, right = shingles(a), shingles(b)
    return not left.isdisjoint(right) and 5 * len(left & right) >= 4 * len(left | right)


def is_near_duplicate(left, right) -> bool:
    return 2 * (Counter(left) & Counter(right)).total() > max(len(left), len(right))


def find_edited_words(doc_words, src_words, doc_lines, src_lines, matches) -> set[int]:
    """Return indices of `doc_words` in near-duplicate spans, given matching word range pairs."""

    def extend_match(pair, step):
        i = doc_lines.index(pair[0]) + step
        j = src_lines.index(pair[1]) + step
        if 0 <= i < len(doc_lines) and 0 <= j < len(src_lines):
            line, src_line = doc_lines[i], src_lines[j]
            left = doc_words[line.start : line.stop]
            right = src_words[src_line.start : src_line.stop]
            shares_boundary_word = left[0] == right[0] or left[-1] == right[-1]
            if (
                shares_boundary_word
                and is_near_duplicate(left, right)
                and line not in dict(matches)
            ):
                return extend_match((line, src_line), step)
        return pair

    chains = [[matches[:1]]]
    for (doc_a, src_a), (doc_b, src_b) in pairwise(matches):
        if (doc_a.stop, src_a.stop) != (doc_b.start, src_b.start):
            if not is_near_duplicate(
                doc_words[doc_a.stop : doc_b.start], src_words[src_a.stop : src_b.start]
            ):
                chains.append([])
            chains[-1].append([])
        chains[-1][-1].append((doc_b, src_b))
    word_indices = set()
    for blocks in chains:
        head, tail = blocks[0][0], blocks[-1][-1]
        chain_bounds = product(
            [head, extend_match(head, -1)], [tail, extend_match(tail, 1)]
        )
        for (doc_a, src_a), (doc_b, src_b) in [
            *chain_bounds,
            *((prev[0], curr[-1]) for prev, curr in pairwise(blocks)),
        ]:
            if similar(
                doc_words[doc_a.start : doc_b.stop], src_words[src_a.start : src_b.stop]
            ):
                word_indices.update(range(doc_a.start, doc_b.stop))
    return word_indices


def reference_duplicate_spans(docs) -> list[list[tuple[int, int]]]:
    """Return the spans to remove per document by comparing all paragraphs and 50-word windows."""
    tokens = [list(WORD.finditer(corpus.lower(text))) for _, text in docs]
    words = [tuple(m[0] for m in doc_tokens) for doc_tokens in tokens]
    paragraphs, windows = [], []
    for row, doc_words in enumerate(words):
        word_counts = (
            len(corpus.words(line)) for line in (docs[row][1] or "").split("\n")
        )
        lines = pairwise(accumulate(word_counts, initial=0))
        paragraphs += [(doc_words[a:b], row, range(a, b)) for a, b in lines if a < b]
        windows += [
            (doc_words[i : i + 50], row, range(i, i + 50))
            for i in range(len(doc_words) - 49)
        ]

    def find_duplicates(occurrences):
        first_seen = {}
        with_id = (entry for entry in occurrences if docs[entry[1]][0] is not None)
        for key, *location in sorted(
            with_id, key=lambda x: (docs[x[1]][0], x[2].start, x[2].stop)
        ):
            first_seen.setdefault(key, location)
        for key, row, indices in occurrences:
            if key in first_seen and docs[row][0] != docs[first_seen[key][0]][0]:
                yield row, indices, *first_seen[key]

    clusters = corpus.find_connected_components(
        (line for line, *_ in paragraphs), similar
    )
    duplicate_indices = defaultdict(set)
    matches = defaultdict(list)
    for row, doc_range, src_row, src_range in find_duplicates(
        [(clusters[line], *rest) for line, *rest in paragraphs]
    ):
        duplicate_indices[row].update(doc_range)
        matches[row, src_row].append((doc_range, src_range))
    for (row, src_row), range_pairs in matches.items():
        lines = (
            [indices for _, line_row, indices in paragraphs if line_row == i]
            for i in (row, src_row)
        )
        duplicate_indices[row] |= find_edited_words(
            words[row], words[src_row], *lines, range_pairs
        )

    passages = [
        (row, range(*span))
        for row in duplicate_indices
        for span in corpus.spans_of(duplicate_indices[row])
    ]
    removed_offsets = [set() for _ in docs]
    for row, indices, *_ in [*passages, *find_duplicates(windows)]:
        if len(indices) >= 50 or len(indices) == len(words[row]):
            removed_offsets[row].update(
                range(tokens[row][indices[0]].start(), tokens[row][indices[-1]].end())
            )
    return list(map(corpus.spans_of, removed_offsets))


def test_removes_passages_of_short_paragraphs_and_keeps_isolated_lines(
    spark, as_if_large
):
    # All texts are synthetic, and the copies are deliberately modified.
    rng = random.Random(3)

    def make_lines(*word_counts):
        return "\n".join(generate_text(rng, num_words) for num_words in word_counts)

    def replace_words(text, *indices):
        counter = count()
        return WORD.sub(
            lambda match: "x" if next(counter) in indices else match[0], text
        )

    even = make_lines(30, 30, 30)
    uneven = make_lines(25, 48, 2, 21)
    short_lines = make_lines(*[3] * 40)
    short_doc = make_lines(2, 12)
    at_threshold = make_lines(25, 25)
    below_threshold = make_lines(25, 24)
    short_ends = make_lines(10, 45, 3, 4)
    header, footer, prefix, suffix, *unique = map(
        make_lines, [9, 9, 200, 200, *[20] * 7]
    )
    originals = [
        even,
        uneven,
        short_lines,
        short_doc,
        at_threshold,
        below_threshold,
        f"{make_lines(8)}\n{short_ends}\n{make_lines(8)}",
    ]
    originals += [
        f"{header}\n{make_lines(20)}\n{footer}",
        f"{prefix}\n{make_lines(20)}\n{suffix}",
    ]
    copies = {
        f"{unique[0]}\n{replace_words(even, 29, 59)}": f"{unique[0]}\n",
        replace_words(uneven, 25, 47): "",
        f"{replace_words(short_lines, 40, 80)}\n{unique[1]}": f"\n{unique[1]}",
        short_doc: "",
        f"{unique[6]}\n {replace_words(short_ends, 0, 29)} ": f"{unique[6]}\n  ",
        replace_words(short_ends, 29, 61): "",
        f"{unique[2]}\n{replace_words(at_threshold, 24)}": f"{unique[2]}\n",
        f"{prefix}\n{unique[3]}\n{suffix}": f"\n{unique[3]}\n",
    }
    unchanged = [f"{unique[4]}\n{below_threshold}", f"{header}\n{unique[5]}\n{footer}"]
    docs = list(enumerate([*originals, *copies, *unchanged]))
    expected = list(enumerate([*originals, *copies.values(), *unchanged]))
    assert_rewrites(spark, cut_repeated_passages, docs * 2, expected * 2)


def test_removed_spans_match_reference_for_rare_and_hot_anchors(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(substrings, "TASK_RUNS", 100)
    rng = random.Random(0)
    paragraph = generate_text(rng, 120)
    passage = generate_text(rng, 50)
    short_passage = generate_text(rng, 49)
    # The two edits leave no 50-word exact match, so only MinHash can detect this near-duplicate.
    words = paragraph.split()
    near_duplicate = " ".join([*words[:40], "x", *words[41:80], "y", *words[81:]])
    texts = [
        f"{generate_text(rng, 60)}\n  {paragraph}\n{generate_text(rng, 8)}",
        f"{near_duplicate}\n\n{generate_text(rng, 70)}",
        f"{generate_text(rng, 200)} {passage} {generate_text(rng, 150)} {short_passage}",
        f"{short_passage} {generate_text(rng, 90)} "
        + passage.replace(" ", "\n", 30).replace("an", "AN"),
        f"{generate_text(rng, 8_000)} {passage}\n{mutate_words(rng, paragraph, 30)}",
        "\n".join([generate_text(rng, 55)] * 2),
        *(mutate_words(rng, paragraph, rng.randrange(4)) for _ in range(30)),
        *corpus.EDGE_CASE_TEXTS,
    ]
    docs = corpus.with_edge_case_rows(list(enumerate(texts)))
    spans = reference_duplicate_spans(docs)
    assert (
        spans[1] == [(0, len(near_duplicate))]
        and len(spans[3]) == 1
        and not spans[0]
        and not spans[5]
    )
    expected = [
        (i, corpus.remove_spans(text, doc_spans))
        for (i, text), doc_spans in zip(docs, spans)
    ]
    assert_rewrites(spark, cut_repeated_passages, docs, expected)


def test_hot_bucket_keeps_edges_missed_by_its_pivot(spark):
    rng, texts = random.Random(1), []
    for _ in range(4):
        texts.append(generate_text(rng, 70))
        for _ in range(12):
            texts.append(mutate_words(rng, texts[-1], 1))
    rows = [(node, text, 1, [7, 100 + node // 5]) for node, text in enumerate(texts)]
    schema = "node bigint, text string, copies bigint, buckets array<bigint>"
    clusters = dict(
        cluster_paragraphs(
            spark.createDataFrame(rows, schema), Similarity(), 6
        ).collect()
    )

    words = [tuple(corpus.lower(text).split()) for text in texts]
    expected = corpus.find_connected_components(
        range(len(texts)), lambda a, b: similar(words[a], words[b])
    )
    assert len(set(expected.values())) == 4
    assert (
        corpus.find_connected_components(
            clusters, lambda a, b: clusters[a] == clusters[b]
        )
        == expected
    )


def test_lsh_bands_meet_target_recall_at_threshold():
    rng, similarity = random.Random(2), Similarity()
    originals = [generate_text(rng, 49).split() for _ in range(3_000)]
    # Changing one word leaves 40 of 50 shingles shared (Jaccard similarity 0.8).
    pairs = [
        " ".join(w) for orig in originals for w in (orig, [*orig[:20], "x", *orig[21:]])
    ]
    chunk = TokenizedChunk(pa.array(pairs), NON_SPACE)
    keys = similarity.band_keys(chunk.hashes(), chunk.first[:-1], np.diff(chunk.first))
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() >= 0.997
    assert not (keys[:-2] == keys[2:]).any()


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="recall"):
        Similarity(threshold=0.1, max_bands=4).banding()


def test_repeated_passages_matches_reference(spark, data_root):
    docs = corpus.read_documents(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            bool(spans),
            sum(b - a for a, b in spans),
            spans,
            corpus.remove_spans(text, spans),
        )
        for (doc_id, text), spans in zip(docs, reference_duplicate_spans(docs))
    ]
    assert_result(
        repeated_passages(spark, str(data_root / "sf0.001")), SCHEMA, expected
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_corpus(spark, tmp_path, docs):
    result_df = repeated_passages(spark, corpus.write_tables(tmp_path, docs))
    assert_result(
        result_df, SCHEMA, [(doc_id, False, 0, [], None) for doc_id, _ in docs]
    )
