"""Column expressions for the words, lines and spans of a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    get,
    ifnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Half-open text ranges, as zero-based code point offsets.
SPANS = "array<struct<start:int,end:int>>"


def bind(func: Callable[..., Column], *values: Column) -> Column:
    """Return `func(*values)`, evaluating each value only once per row.

    Spark otherwise inlines an expression wherever it is used, including in the lambda of an array
    function, where it is re-evaluated for every element.
    """
    packed = struct(*(value.alias(f"v{i}") for i, value in enumerate(values)))
    return transform(
        array(packed), lambda bound: func(*(bound[f"v{i}"] for i in range(len(values))))
    )[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # Each run is either all ASCII or has no A-Z. This is many times faster than `translate`.
    runs = regexp_extract_all(text, lit(r"[\x00-\x7F]+|[^A-Z]+"), 0)
    lowered = transform(
        runs, lambda run: when(F.ascii(run) < 128, lower(run)).otherwise(run)
    )
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(array_join(lowered, ""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+"), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text yields one empty line."""
    return split(null_to_empty(text), "\n")


def window_starts(items: Column, width: int) -> Column:
    """Return the zero-based start index of each sliding window of `width` array items."""
    last_start = size(items) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())


def array_sha256(items: Column) -> Column:
    """Return the SHA-256 hex digest of an array's items joined by commas."""
    return sha2(array_join(items.cast("array<string>"), ","), 256)


def empty_spans() -> Column:
    return array().cast(SPANS)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in ascending order."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: ifnull(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: ifnull(end < get(starts, i + 1), lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS)

    return bind(merge_sorted, sort_array(spans["start"]), sort_array(spans["end"]))


def span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each of the already merged `spans` with `replacement`. Null text stays null."""
    retained_segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(text)),
        lambda start, end: substr(text, start + 1, end - start),
    )
    return when(size(spans) > 0, array_join(retained_segments, replacement)).otherwise(
        text
    )
