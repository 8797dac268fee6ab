"""Quality filtering: reject documents using two fixed rules and a decision list learned from labels.

Statistics and rules are evaluated as SQL expressions during the scan, without a shuffle. Only the
statistics of a bounded sample of labelled documents are collected to the driver for training.

Null text has no words, so it fails the fixed rules. Each row is evaluated independently, regardless
of its `doc_id`. Labels with a null `doc_id` or `quality` are ignored, and the lowest label is used
when a document has several. With no valid labels, only the fixed rules apply.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rollbook.llm.columns import (
    bind,
    split_lines,
    null_to_empty,
    window_starts,
    split_words,
)
from rollbook.llm.decision_lists import Rule, first_matching_rule, learn_rules
from rollbook.sources.tables import read_tables

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
MAX_EXAMPLES = 20_000

_REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of word, line and character counts. Words are split on ASCII whitespace.

    `word_chars` counts the code points in words, `n_lines` the non-blank lines, and `n_dup_lines`
    the non-blank lines that duplicate an earlier one. `n_repeat_words` counts the words covered by
    any word trigram that occurs more than once.
    """
    text = null_to_empty(text)

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))

    def build_statistics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
            "n_marks": count_chars(".,;:!?"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split_lines(text), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(build_statistics, split_words(text), lines)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that reject the documents whose `quality` in `labels` is 0.

    Training uses at most `max_examples` labelled documents, sampled by a hash of `doc_id`, and
    excludes those that fail the fixed rules.
    """
    sample_key = xxhash64("doc_id")
    valid_labels_df = labels.select("doc_id", "quality").dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("junk")
    )
    sampled_labels_df = broadcast(
        doc_labels_df.orderBy(sample_key, "doc_id").limit(max_examples)
    )
    statistics_df = _with_statistics(
        docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    )
    features = _features(col("statistics"))
    examples = (
        statistics_df.filter(~_fails_fixed_rules(col("statistics")))
        .select(
            sample_key.alias("lot"), "junk", array(*features.values()).alias("values")
        )
        .orderBy("lot", "values")
        .take(max_examples)
    )
    feature_matrix = np.array([example["values"] for example in examples]).reshape(
        -1, len(features)
    )
    is_low_quality = np.array([example["junk"] for example in examples], np.bool_)
    return learn_rules(dict(zip(features, feature_matrix.T)), is_low_quality)


def evaluate_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return `doc_id`, the main statistics, `base_failed`, `kept` and `rule` for each document.

    `base_failed` is true if the document has fewer than `MIN_WORDS` words, or more than
    `MAX_REPEAT_PERCENT` percent of them are repeated. `rule` describes the first learned rule that
    rejects the document, if any.
    """
    statistics = col("statistics")
    return _with_statistics(docs.select("doc_id", "text")).select(
        "doc_id",
        *(statistics[name].alias(name) for name in _REPORTED_STATISTICS),
        _fails_fixed_rules(statistics).alias("base_failed"),
        _passes_quality_rules(statistics, rules).alias("kept"),
        first_matching_rule(rules, _features(statistics)).alias("rule"),
    )


def drop_low_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return the documents that `evaluate_quality` marks as `kept`."""
    return docs.filter(
        bind(
            lambda statistics: _passes_quality_rules(statistics, rules),
            text_statistics("text"),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent.

    The n-grams are first sorted as packed integers (hash in the high bits, position in the low
    bits), which is much faster. Only the few that share a hash are then sorted by their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(REPEAT_WINDOW)]

    def pack_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    packed_ngrams = transform(window_starts(words, REPEAT_WINDOW), pack_ngram)
    candidates = transform(
        _items_with_duplicate_keys(
            packed_ngrams, lambda packed: shiftright(packed, 32)
        ),
        unpack_ngram,
    )
    starts = _items_with_duplicate_keys(candidates, lambda ngram: ngram["text"])[
        "start"
    ]
    word_positions = transform(
        starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(word_positions)))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. `key` must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return bind(keep_adjacent_duplicates, sort_array(items))


def _with_statistics(docs: DataFrame) -> DataFrame:
    # explode avoids recomputation: Spark does not inline generators into filters or projections.
    return docs.withColumn("statistics", explode(array(text_statistics("text"))))


def _features(statistics: Column) -> dict[str, Column]:
    """Return the features available to rules. All are ratios, so they apply to any text length."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / greatest(statistics[denominator], lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_marks", "word_chars"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def _fails_fixed_rules(statistics: Column) -> Column:
    num_words = statistics["n_words"]
    num_repeated = statistics["n_repeat_words"]
    return (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )


def _passes_quality_rules(statistics: Column, rules: list[Rule]) -> Column:
    return (
        ~_fails_fixed_rules(statistics)
        & first_matching_rule(rules, _features(statistics)).isNull()
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from `labels` and return each document's statistics and quality result."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return evaluate_quality(docs, learn_quality_rules(docs, labels))
