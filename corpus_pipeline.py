"""Corpus pipeline: language filtering, line dedup, near dedup, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. `docs` has the
columns `doc_id`, `text`, `lang`, `source` and `n_chars`. All stages but the last preserve their input
columns, including any extra ones, and empty input produces empty output. No stage truncates a text,
regardless of its length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2, struct

from obsgrid.llm.bpe import round_trip
from obsgrid.llm.decontamination import flag_contaminated
from obsgrid.llm.language_id import fit_languages, identify_languages
from obsgrid.llm.line_dedup import drop_common_lines
from obsgrid.llm.queries import load_default_vocabulary
from obsgrid.llm.simhash import drop_near_duplicates
from obsgrid.session import make_unique_path
from obsgrid.sources.tables import load_table, write_table

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents it cannot identify.

    A document is kept if one language is more likely than all others combined and fits better than noise.
    This drops ties, gibberish, unseen scripts and texts that are null or have no letters. If no document
    has a `lang`, all are dropped. A null `lang` is filled with the prediction. Long texts are scored in
    full, and duplicate rows are preserved.
    """
    _limit_arrow_batch_size(spark)
    known_df = identify_languages(_wrap_rows(docs), fit_languages(docs)).filter(
        "is_known and score > 0.5"
    )
    return _unwrap_rows(known_df, docs, lang=coalesce("row.lang", "lang_pred"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from `text` and recompute `n_chars`.

    Every row is kept, even if its text ends up empty. A null text becomes empty. Duplicate rows count as
    one document and are cleaned identically. There is no limit on the number or length of lines.
    """
    clean_df = drop_common_lines(_wrap_rows(docs))
    return _unwrap_rows(
        clean_df, docs, text=col("kept_text"), n_chars=length("kept_text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints, keeping the lowest id in each cluster.

    Duplicate rows form one cluster, as do all texts without words, including null and empty ones. Every
    word of a long text contributes to its fingerprint.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that reproduce an item from the `benchmark` table.

    An item is detected even if its parts are far apart in a long text. Null and empty texts are kept, and
    duplicate rows are kept or dropped together.
    """
    _limit_arrow_batch_size(spark)
    flagged_df = flag_contaminated(
        _wrap_rows(docs), load_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(flagged_df.filter(~col("contaminated")), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's `text` with `token_ids` and `n_tokens`, and decode the ids as a round trip.

    `decoded_sha256` is the digest of the decoded bytes. A null or empty text has no tokens and no bytes.
    A long text produces a single row with all its ids. Duplicate rows are preserved and get identical ids.
    """
    _limit_arrow_batch_size(spark)
    encoded_df = round_trip(_wrap_rows(docs), load_default_vocabulary())
    token_cols = {name: col(name) for name in ("token_ids", "n_tokens")}
    result_cols = {**token_cols, "decoded_sha256": sha2("decoded", 256)}
    passthrough_cols = [
        name for name in docs.drop("text").columns if name.lower() not in result_cols
    ]
    output_cols = {name: col("row")[name] for name in passthrough_cols} | result_cols
    return encoded_df.select(
        *(column.alias(name) for name, column in output_cols.items())
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output to the shared directory."""
    output_dir = make_unique_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    was_unset = spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None
    try:
        for name, stage in STAGES:
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    finally:
        if was_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_CONF)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Executors hold several copies of each batch sent to Python, largely off-heap. Their buffers grow by
    doubling and a batch overshoots its limit by one row, so the limit is set below 4 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "3m")


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all columns in a `row` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_rows(
    wrapped_df: DataFrame, docs: DataFrame, **updates: Column
) -> DataFrame:
    row = col("row")
    for name in updates.keys() & set(docs.columns):
        row = row.withField(name, updates[name])
    return wrapped_df.select(row.alias("row")).select("row.*")
