"""Text column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from rare_events.frames import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col(quoted(name))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it for every element."""
    return transform(array(value), lambda bound: func(bound))[0]


def sanitise_utf8(text: Column) -> Column:
    """Replace null with an empty string and invalid bytes with U+FFFD, so Python can decode it."""
    return coalesce(make_valid_utf8(text), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # `lower` is much faster than `translate`, and equivalent on pure ASCII.
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def positions(items: Column) -> Column:
    """Return the one-based positions of an array's elements."""
    return transform(items, lambda _, index: index + 1)


def slice_array(items: Column, start: Column, length: Column) -> Column:
    """Return `length` elements (at least one) from one-based `start`, null-padded past the end.

    Inside a lambda, `slice` copies the whole array on each call, which is quadratic on long texts.
    """
    return transform(
        sequence(start - 1, start + length - 2), lambda index: get(items, index)
    )


def map_segments(ends: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func(start, length)` to consecutive segments from position 1 with ascending `ends`."""

    def map_segment(bound: Column, end: Column, index: Column) -> Column:
        previous_end = coalesce(get(bound, index - 1), lit(0))
        return func(previous_end + 1, end - previous_end)

    return bind(
        ends,
        lambda bound: transform(
            bound, lambda end, index: map_segment(bound, end, index)
        ),
    )


def document_key(doc_id: Column, *contents: Column) -> Column:
    """Build a key for joining results back to input rows, even when ids are null or duplicated.

    Keys sort by id, nulls last. Rows with the same id and contents have the same key.
    """
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(*contents).alias("digest"),
    )
