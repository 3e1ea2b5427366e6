"""Strict header-based CSV reading that never drops, splits or adds records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    assert_true,
    btrim,
    col,
    concat_ws,
    count,
    desc,
    format_string,
    lit,
    octet_length,
    replace,
    transform,
)
from pyspark.sql.types import StructType

from rare_events.frames import quoted
from rare_events.functions.csv_text import infer_field_type, record_fields, cast_field

_CORRUPT_RECORD_COLUMN = "_malformed_record"
_TYPE_OF_KIND = ("string", "bigint", "double", "string")


class MalformedCsvError(ValueError):
    """Raised when unbalanced quotes make a CSV file's record boundaries ambiguous."""


def read_typed_csv(
    spark: SparkSession, path: str, types: dict[str, str], multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or directory as strings, then cast the columns by header name.

    An explicit schema would bind by position, and Spark's inference would read keys such as
    `20240E0000002` as numbers. A column missing from `types` gets the narrowest type that fits all
    its values, so `3` and `3.0` compare equal. Records with too few fields are padded with nulls.

    An unclosed quote, extra fields or a mismatched part file header raises an error naming the
    file, whichever columns are selected. With `multi_line`, quoted fields may contain line breaks.
    Spark cannot split files in that mode, so it is enabled only if a file needs it.
    """
    reader = spark.read.options(
        header=True,
        escape='"',
        enforceSchema=False,
        multiLine=_has_quoted_line_breaks(spark, path, multi_line),
        unescapedQuoteHandling="RAISE_ERROR",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    header = reader.csv(path).schema
    raw_df = reader.schema(
        StructType(list(header)).add(_CORRUPT_RECORD_COLUMN, "string")
    ).csv(path)
    raw_df = raw_df.filter(_assert_no_extra_fields(header.names))
    types = types | _infer_column_types(
        raw_df, [name for name in header.names if name not in types]
    )

    def cast_column(name: str) -> Column:
        # Inlining the casts for dozens of columns would generate a method too large to optimise.
        parsed = transform(
            array(quoted(name)), lambda value: cast_field(value, types[name])
        )
        return parsed[0].alias(name)

    return raw_df.select(*map(cast_column, header.names))


def _has_quoted_line_breaks(
    spark: SparkSession, path: str, allow_multi_line: bool
) -> bool:
    """Check for lines with an odd number of quotes, which start or end inside a quoted field."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    flagged_file = (
        spark.read.text(path)
        .filter(quote_count % 2 == 1)
        .groupBy(col("_metadata.file_path").alias("file"))
        .agg((count("*") % 2 == 1).alias("unclosed"))
        .orderBy(desc("unclosed"), "file")
        .first()
    )
    if flagged_file and (flagged_file.unclosed or not allow_multi_line):
        raise MalformedCsvError(
            f"The file '{flagged_file.file}' has an unclosed quote."
        )
    return bool(flagged_file)


def _assert_no_extra_fields(columns: list[str]) -> Column:
    """Build a predicate that raises if a record has more fields than `columns`, else is true."""
    raw = col(_CORRUPT_RECORD_COLUMN)
    is_valid = raw.isNull() | (
        array_size(record_fields(btrim(raw, lit("\r\n")))) <= len(columns)
    )
    # Spark detects extra fields only when parsing all columns, so the message references them all.
    message = format_string(
        "The file '%s' has a record with more fields than its header. It begins: %.200s",
        "_metadata.file_path",
        concat_ws(",", *map(quoted, columns)),
    )
    return assert_true(is_valid, message).isNull()


def _infer_column_types(raw_df: DataFrame, columns: list[str]) -> dict[str, str]:
    if not columns:
        return {}
    type_codes = raw_df.agg(
        *(F.max(infer_field_type(col(quoted(name)))) for name in columns)
    ).first()
    return {
        name: _TYPE_OF_KIND[type_code or 0]
        for name, type_code in zip(columns, type_codes)
    }
