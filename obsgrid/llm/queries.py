"""The text operators with their production settings, as functions of a SparkSession and a data directory.

The directory contains `documents` (`doc_id`, `text`, `lang`, `source`), `labels` (`doc_id`, `quality`),
`benchmark` (`item_id`, `text`), `pages` (`page_id`, `url`, `html`) and `embeddings` (`vec_id`, `embedding`,
`label`). Queries that can be expressed in plain SQL are followed by a constant with the reference SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from obsgrid.llm import bpe, search
from obsgrid.llm.decontamination import flag_contaminated
from obsgrid.llm.html_extraction import extract_main_text
from obsgrid.llm.language_id import fit_languages, identify_languages
from obsgrid.llm.line_dedup import drop_common_lines
from obsgrid.llm.lm_scoring import cross_entropy_difference
from obsgrid.llm.quality_classifier import fit_quality, score_quality
from obsgrid.llm.simhash import group_near_duplicates
from obsgrid.llm.source_divergence import audit_sources
from obsgrid.llm.substring_dedup import remove_repeated_substrings
from obsgrid.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from obsgrid.llm.vector_codes import encode_vectors, fit_codebooks
from obsgrid.operators.joins import broadcast_if_small, null_safe_join
from obsgrid.session import checkpoint
from obsgrid.sources.tables import load_table

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four fifths of them and marking the rest `held_out`."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(5, 0)
    )
    predictions = identify_languages(docs, fit_languages(docs.filter(~col("held_out"))))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "entropy")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents; return line counts and a text digest."""
    cleaned = drop_common_lines(_load_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component of near duplicates."""
    grouped = group_near_duplicates(_load_documents(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the cross-entropy difference between good-labelled documents and the corpus."""
    good_labels = load_table(spark, data_dir, "labels").filter(col("quality") == 1)
    good_labels = good_labels.select("doc_id", lit(True).alias("good")).distinct()
    docs = _load_documents(spark, data_dir).join(
        broadcast_if_small(good_labels), "doc_id", "left"
    )
    return cross_entropy_difference(docs, col("good"))


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matches, including self-matches, for each document whose id is divisible by 20."""
    docs = _load_documents(spark, data_dir)
    queries = docs.filter(col("doc_id") % 20 == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return search.search(search.build_index(docs), queries)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once; return removal counts and a text digest."""
    cleaned = remove_repeated_substrings(_load_documents(spark, data_dir))
    n_spans = size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, data_dir: str, blocklist: DataFrame) -> DataFrame:
    """Classify each page by four host rules, falling back to a blocklist table of `url` values."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, blocklist, URL_RULES).drop("url")


# Reference SQL for `url_filter`, valid only for pages that are not on the blocklist.
URL_RULES_SQL = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict, false AS listed
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    encoded = bpe.round_trip(
        _load_documents(spark, data_dir), load_default_vocabulary()
    )
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    digests = sha2(joined_ids, 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    benchmark = load_table(spark, data_dir, "benchmark")
    return flag_contaminated(_load_documents(spark, data_dir), benchmark).drop("text")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on two thirds of them and marking the rest `held_out`."""
    docs = _load_documents(spark, data_dir)
    labels = load_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    scored = score_quality(docs, fit_quality(docs, labels.filter(~_is_held_out(3, 1))))
    return scored.select("doc_id", _is_held_out(3, 1), "score", "predicted")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using the most common content location for its host."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each embedding as a 16-byte code, with its quantisation error and its label's total error."""
    vectors = load_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(vectors)
    encoded = checkpoint(encode_vectors(vectors, codebooks).drop("embedding"))
    label_errors = broadcast_if_small(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    code = lower(F.hex("code")).alias("code")
    digest = lit(codebooks.sha256()).alias("codebooks_sha256")
    return null_safe_join(encoded, label_errors, ["label"]).select(
        "vec_id", code, "error", "label_error", digest
    )


def _assignment_step_sql(step: int) -> str:
    return f"""assigned{step} AS (
    SELECT line, part, any_value(piece) AS piece, min({{
        'error': list_sum([(piece[i] - entry[i]) * (piece[i] - entry[i]) FOR i IN range(1, len(piece) + 1)]),
        'code': code}}) AS best
    FROM pieces JOIN book{step} USING (part) GROUP BY line, part)"""


def _update_step_sql(step: int) -> str:
    return f"""book{step + 1} AS (
    SELECT part, code, coalesce(list(mean ORDER BY place) FILTER (place > 0), any_value(entry)) AS entry
    FROM book{step} LEFT JOIN (
        SELECT part, code, place, CAST(floor(sum(component) / count(*)) AS BIGINT) AS mean
        FROM (SELECT part, best.code, unnest(piece) AS component, generate_subscripts(piece, 1) AS place
              FROM assigned{step})
        GROUP BY ALL) USING (part, code)
    GROUP BY part, code)"""


VECTOR_COMPRESSION_SQL = f"""
WITH kept AS MATERIALIZED (
    SELECT vec_id, label, row_number() OVER (ORDER BY vec_id, embedding) - 1 AS line,
           [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS whole,
           len(embedding) // 16 AS width
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
pieces AS (
    SELECT line, part, whole[part * width + 1 : (part + 1) * width] AS piece
    FROM kept, range(16) parts(part)),
book0 AS (SELECT part, line AS code, piece AS entry FROM pieces WHERE line < 64),
{_assignment_step_sql(0)}, {_update_step_sql(0)}, {_assignment_step_sql(1)}, {_update_step_sql(1)}, {_assignment_step_sql(2)},
coded AS (
    SELECT line, string_agg(printf('%02x', best.code), '' ORDER BY part) AS code,
           CAST(sum(best.error) AS BIGINT) AS error
    FROM assigned2 GROUP BY line)
SELECT vec_id, code, error, CAST(sum(error) OVER (PARTITION BY label) AS BIGINT) AS label_error,
       (SELECT sha256(string_agg(array_to_string(entry, ','), ',' ORDER BY part, code)) FROM book2)
           AS codebooks_sha256
FROM kept JOIN coded USING (line)"""


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare term distributions between sources of a language, and list the top 50 terms of each source."""
    return audit_sources(load_table(spark, data_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
found AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
kept AS (SELECT lang, term, count(*) AS m FROM found GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, m, count(doc) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN found USING (lang, source, term) GROUP BY ALL),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER own AS p,
           1 + 1000000000 * (m + 5) // sum(m + 5) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
items AS (
    SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM shares WHERE n > 0 AND p > q
    UNION ALL
    SELECT one.lang, one.source, 'pair', other.source, coalesce(sum(abs(a.p - b.p)), 0)
    FROM sources one JOIN sources other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN shares a ON (a.lang, a.source) = (one.lang, one.source)
    LEFT JOIN shares b ON b.lang = a.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT) AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50"""


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token byte-level vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.load_vocabulary(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the id's CRC32 falls into `fold`. Rows with a null id are always held out."""
    in_fold = crc32(col("doc_id").cast("string")) % n_folds == fold
    return coalesce(in_fold, lit(True)).alias("held_out")
