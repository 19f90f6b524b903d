"""Line-level deduplication of boilerplate shared across documents, such as menus, footers and licence notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from obsgrid.llm.frames import (
    ascii_lower,
    left_join_as_struct,
    doc_key,
    checkpoint_and_free_shuffles,
    text_or_empty,
    with_temp_column,
    with_result_columns,
)

_ASCII_WHITESPACE = " \t\n\v\f\r"


def drop_common_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20
) -> DataFrame:
    """Deduplicate lines across documents, adding `kept_text`, `n_lines` (before dropping) and `n_dropped`.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and
    ASCII letters lower-cased. If a key has at least `min_chars` characters and occurs under at least
    `min_docs` distinct ids, its lines are dropped from every document except the one with the largest id.
    Keys are compared by a 128-bit hash.

    A null or empty text counts as one empty line. Rows that share an id count as one document, and each is
    cleaned. Null counts as a distinct id that sorts below all others.

    Only hashes and positions are shuffled to find duplicates; texts are shuffled at most once, to drop them.
    """
    lines_df = docs.select(doc_key(), text_or_empty().alias("text"))
    lines_df = lines_df.select(
        "doc_key", posexplode(split("text", "\n")).alias("position", "line")
    )
    lines_df = lines_df.withColumn("line", btrim("line", lit(_ASCII_WHITESPACE)))
    keyed_df = lines_df.filter(length("line") >= min_chars).withColumn(
        "key", ascii_lower(col("line"))
    )
    hash_cols = {"high": xxhash64("key"), "low": xxhash64(lit(1), "key")}
    hashed_df = checkpoint_and_free_shuffles(
        keyed_df.withColumns(hash_cols).select("doc_key", "position", *hash_cols)
    )

    line_docs_df = hashed_df.select(*hash_cols, "doc_key.doc_id").distinct()
    doc_freq_df = line_docs_df.groupBy(*hash_cols).agg(
        count("*").alias("docs"), F.max("doc_id").alias("keeper")
    )
    # Materialise both sides of the join so that Spark can split a skewed key (a very common line) across tasks.
    common_lines_df = checkpoint_and_free_shuffles(
        doc_freq_df.filter(col("docs") >= min_docs).drop("docs")
    )
    duplicates_df = hashed_df.join(
        common_lines_df.hint("shuffle_hash"), list(hash_cols)
    )
    duplicates_df = duplicates_df.filter(
        ~col("doc_key.doc_id").eqNullSafe(col("keeper"))
    )
    removals_df = checkpoint_and_free_shuffles(
        duplicates_df.groupBy("doc_key").agg(collect_set("position").alias("positions"))
    )

    joined_df, removal = left_join_as_struct(
        docs, doc_key(), removals_df.hint("shuffle_hash")
    )
    joined_df, doc_lines = with_temp_column(joined_df, split(text_or_empty(), "\n"))
    kept_positions = array_except(
        sequence(lit(0), size(doc_lines) - 1), removal["positions"]
    )
    deduplicated_text = array_join(
        transform(kept_positions, lambda position: doc_lines[position]), "\n"
    )
    results = {
        "kept_text": when(removal.isNull(), text_or_empty()).otherwise(
            deduplicated_text
        ),
        "n_lines": size(doc_lines).cast("long"),
        "n_dropped": coalesce(array_size(removal["positions"]), lit(0)).cast("long"),
    }
    return with_result_columns(joined_df, docs, results)
