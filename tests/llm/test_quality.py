import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from rollbook.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from rollbook.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
    quality_verdicts,
)
from rollbook.sources.tables import read_tables
from tests.llm import corpus
from tests.llm.corpus import (
    assert_result,
    assert_rewrites,
    to_multiset,
    make_documents_df,
    generate_text,
)

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, rule string"
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_metrics_match_reference_and_no_rules_are_learned_without_labels(
    spark, tmp_path
):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "ab\t", "#<é>", "\n", "\r\n", " \n", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(80)]
    repeated_text = generate_text(rng, 25)
    texts += [
        f"{repeated_text} {generate_text(rng, n)} {repeated_text}" for n in (49, 50)
    ]
    texts += [generate_text(rng, n) for n in (49, 50)]
    # With this many trigrams, some collide on the 32-bit key used for the initial sort.
    texts += [generate_text(rng, 200_000), "ha " * 50_000, *corpus.EDGE_CASE_TEXTS]
    docs = corpus.with_edge_case_rows(corpus.assign_doc_ids(texts))
    data_dir = corpus.write_tables(tmp_path, docs, labels=[(None, 0), (1, None)])
    result_df = quality_verdicts(spark, data_dir)
    expected_metrics = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in docs
    ]
    assert_result(
        result_df, SCHEMA, [(*row, not row[-1], None) for row in expected_metrics]
    )


def test_learns_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(9_000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(9_000) < 0.05)
    rules = learn_rules(
        {name: values[:6_000] for name, values in features.items()},
        noisy_labels[:6_000],
    )
    assert len(rules) <= 3

    holdout_df = spark.createDataFrame(
        pa.table(features | {"truth": true_labels})[6_000:]
    )
    prediction = first_matching_rule(
        rules, {name: col(name) for name in features}
    ).isNotNull()
    assert holdout_df.filter(prediction != col("truth")).count() <= 30


def test_learns_no_rules_from_random_or_single_class_labels():
    rng = np.random.default_rng(1)
    features = {"a": rng.random(2_000), "tied": np.ones(2_000)}
    for labels in (
        rng.random(2_000) < 0.2,
        np.zeros(2_000, bool),
        np.ones(2_000, bool),
    ):
        assert learn_rules(features, labels) == []


def test_learns_low_quality_patterns_from_bounded_sample(spark):
    rng = random.Random(2)
    # Two synthetic low-quality patterns: all-caps text and digit-heavy text.
    transforms = [
        str,
        str,
        str.upper,
        lambda text: text.replace("an", "1970").replace("er", "42"),
    ]
    docs_df = make_documents_df(
        spark, [(i, transforms[i % 4](generate_text(rng, 80))) for i in range(400)]
    )
    quality = (col("id") % 4 < 2).cast("int").alias("quality")
    labels_df = spark.range(300).select(
        col("id").alias("doc_id"), quality, lit("x").alias("text")
    )
    rules = learn_quality_rules(docs_df, labels_df.union(labels_df), max_examples=120)
    accepted_df = evaluate_quality(docs_df, rules).filter("kept").select("doc_id")
    assert to_multiset(accepted_df) == to_multiset(
        (i,) for i in range(400) if i % 4 < 2
    )


def test_drops_low_quality_documents(spark):
    clean = generate_text(random.Random(3), 60)
    docs = [
        (1, clean),
        (1, clean),
        (None, clean),
        (2, clean.replace(" ", " # ")),
        (3, None),
    ]
    rules = [Rule((Condition("symbol_share", True, 0.05),))]
    assert_rewrites(spark, lambda df: drop_low_quality(df, rules), docs, docs[:3])


def test_learned_rules_are_accurate_on_holdout_set(spark, corpus_dir):
    docs_df, labels_df = read_tables(spark, corpus_dir, "documents", "labels")
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    predictions_df = evaluate_quality(docs_df.filter("doc_id % 2 = 1"), rules).join(
        labels_df, "doc_id"
    )
    rows = predictions_df.filter("NOT base_failed").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.98 * len(rows)


def test_quality_verdicts_matches_reference(spark, corpus_dir, jvm_only):
    expected = [
        (i, *reference_quality_metrics(text))
        for i, text in corpus.read_documents(corpus_dir)
    ]
    assert to_multiset(
        quality_verdicts(spark, corpus_dir).drop("kept", "rule")
    ) == to_multiset(expected)


def test_handles_empty_corpus(spark, tmp_path):
    assert_result(
        quality_verdicts(spark, corpus.write_tables(tmp_path, [])), SCHEMA, []
    )
