"""DataFrame helpers shared by the text operators."""

import string
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from obsgrid.schema import quote_identifier
from obsgrid.session import checkpoint
from obsgrid.sources.tables import read_table

DOC_KEY_FIELD = "doc_key struct<doc_id: long, text_hash: long>"

_ROW_GROUP_BYTES = 16 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    fields = col("doc_id").cast("long").alias("doc_id"), xxhash64(
        text_or_empty()
    ).alias("text_hash")
    return struct(*fields).alias("doc_key")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: on pure ASCII, `lower` gives the same result many times faster.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def with_temp_column(df: DataFrame, value: Column) -> tuple[DataFrame, Column]:
    """Add a temporary column under an unused name, and return the new DataFrame and that column."""
    name = _unused_column_name(df)
    return df.withColumn(name, value), col(name)


def with_result_columns(
    df: DataFrame, source_df: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Project `df` to the columns of `source_df` and append `results`, dropping source columns of the same name."""
    passthrough = [name for name in source_df.columns if name.lower() not in results]
    return df.select(
        *map(quote_identifier, passthrough),
        *(value.alias(name) for name, value in results.items()),
    )


def left_join_as_struct(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Left join `lookup_df` where its first column equals `key`.

    Returns the joined DataFrame and a struct column holding the matched row, or null if there is no match.
    """
    keyed_df, join_key = with_temp_column(df, key)
    name = _unused_column_name(keyed_df)
    struct_df = lookup_df.select(struct("*").alias(name))
    return keyed_df.join(
        struct_df, join_key == col(name)[lookup_df.columns[0]], "left"
    ), col(name)


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and let Spark clean up the shuffle files that produced it."""
    with _shuffle_cleanup_enabled(df) as cleanup_df:
        return checkpoint(cleanup_df)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a Parquet table at a new path and read it back.

    Like `checkpoint_and_free_shuffles`, but the output is smaller and supports column pruning.
    """
    with _shuffle_cleanup_enabled(df) as cleanup_df:
        cleanup_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return read_table(df.sparkSession, path, df.schema)


@contextmanager
def _shuffle_cleanup_enabled(df: DataFrame) -> Iterator[DataFrame]:
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, None)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame reads this setting when it is created, so yield a new one.
        yield df.select("*")
    finally:
        if previous_value is None:
            conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for n in range(len(existing_names) + 1)
        if (name := f"_helper{n}") not in existing_names
    )
