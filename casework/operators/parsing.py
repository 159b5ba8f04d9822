"""Parse a column exactly once, however often the result is referenced."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from casework.functions.json_values import preserve_long_integers

DOCUMENT = "document"


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once.

    Catalyst inlines a column's expression into every filter on that column. It cannot push filters
    through a generator, so exploding a single-element array makes them reuse the value.
    """
    return df.withColumn(name, explode(array(expr)))


def with_document(df: DataFrame, body: Column) -> DataFrame:
    """Parse a JSON body into ``document``, which is null unless the body is one strict JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped
    in an array with its own hash as a sentinel, which is the second element only if there is no
    trailing content. Objects with duplicate keys are treated as invalid.
    """
    sentinel = xxhash64(body)
    lossless_body = preserve_long_integers(body)
    wrapped_body = concat(
        lit("["), lossless_body, lit(","), sentinel.cast("string"), lit("]")
    )
    is_valid = try_variant_get(DOCUMENT, "$[1]", "bigint") == sentinel
    parsed = with_expensive_column(df, DOCUMENT, try_parse_json(wrapped_body))
    return parsed.withColumn(DOCUMENT, when(is_valid, col(DOCUMENT)))


def document_value(path: str, data_type: str) -> Column:
    """Extract the value at a path such as ``a[0].b`` as a SQL type, or null if the cast fails."""
    return try_variant_get(DOCUMENT, f"$[0].{path}", data_type)
