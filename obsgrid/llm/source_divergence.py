"""Measure term distribution divergence between the sources of each language, and the terms driving it.

Spam, boilerplate and mislabelled sources show up as outliers by their distance from other sources, and their
most overrepresented terms explain why. Probabilities are fixed-point integers (parts per billion), so results
are exact and deterministic.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from obsgrid.llm.frames import checkpoint_and_free_shuffles
from obsgrid.llm.term_counts import BLOCK_BYTES, count_terms, group_label
from obsgrid.operators.joins import broadcast_if_small

PAIR, TERM = "pair", "term"
FIXED_POINT_SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "shard", "band", "other_band"]


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    block_bytes: int = BLOCK_BYTES,
    tile: tuple[int, int] = (8_192, 64),
) -> DataFrame:
    """Compute pairwise source distances and overrepresented terms from the `text` of all documents.

    Returns the columns `lang`, `source`, `part`, `item`, `value` and `rank`.

    A language's vocabulary is the V terms that occur in at least `min_documents` of its documents. For each
    source, and for the language as a whole, a vocabulary term has the smoothed probability
    1 + floor(FIXED_POINT_SCALE * (count + s) / (N + s * V)), where s is `smoothing` and N is the total count
    of vocabulary terms in that source or language.

    - Part 'pair': one item per other source of the language. The value is the L1 distance between the two
      sources' probabilities over the whole vocabulary.
    - Part 'term': the top `top_terms` terms that occur in the source with a higher probability than in its
      language. The value is the difference in probability.

    Items are ranked by descending value, with ties broken by the item's byte order. A null text, language or
    source is treated as empty. A source without terms still gets its pair rows, whose value is 0 if the
    language's vocabulary is empty. Duplicate rows count as separate documents, texts are not truncated, other
    columns are ignored, and empty input gives empty output. `tile` sets the work per task, as (approximate
    number of terms, maximum number of sources on each side of the comparison).
    """
    term_counts = count_terms(docs, _GROUP_KEYS, block_bytes).select(
        "group.*", "term", "documents", "occurrences"
    )
    lang_counts = term_counts.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), _total("in_lang")
    )
    vocab = checkpoint_and_free_shuffles(
        lang_counts.filter(col("documents") >= min_documents).drop("documents")
    )
    source_counts = term_counts.join(broadcast_if_small(vocab), ["lang", "term"])
    source_counts = checkpoint_and_free_shuffles(
        source_counts.groupBy(*_GROUP_KEYS, "term", "in_lang").agg(
            _total("occurrences")
        )
    )

    sources = broadcast_if_small(
        _compute_source_stats(docs, vocab, source_counts, *tile)
    )
    term_probs = source_counts.join(sources, _GROUP_KEYS).withColumn(
        "share", _smoothed_probability(col("occurrences"), "total", smoothing)
    )
    excess = (
        col("share") - _smoothed_probability(col("in_lang"), "lang_total", smoothing)
    ).alias("value")
    overrepresented = term_probs.select(
        *_GROUP_KEYS, col("term").alias("item"), excess
    ).filter(col("value") > 0)
    distances = _compute_pairwise_distances(
        term_probs,
        sources.withColumn("unused", _smoothed_probability(lit(0), "total", smoothing)),
    )
    return _rank_items(distances, PAIR).union(
        _rank_items(overrepresented, TERM).filter(col("rank") <= top_terms)
    )


def _total(name: str) -> Column:
    return F.sum("occurrences").alias(name)


def _smoothed_probability(count: Column, total_col: str, smoothing: int) -> Column:
    numerator = (count + smoothing).cast("decimal(20, 0)") * FIXED_POINT_SCALE
    denominator = greatest(col(total_col) + smoothing * col("terms"), lit(1))
    return 1 + call_function("div", numerator, denominator)


def _compute_source_stats(
    docs: DataFrame,
    vocab: DataFrame,
    source_counts: DataFrame,
    terms_per_shard: int,
    sources_per_band: int,
) -> DataFrame:
    """Return each source's `total` and `band`, plus its language's `terms`, `lang_total`, `shards` and `bands`."""
    lang_stats = vocab.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total")
    )
    sources = docs.select(*map(group_label, _GROUP_KEYS)).distinct()
    sources = sources.join(
        source_counts.groupBy(*_GROUP_KEYS).agg(_total("total")), _GROUP_KEYS, "left"
    )
    lang_window = Window.partitionBy("lang")
    tile_columns = {
        "band": floor(
            (row_number().over(lang_window.orderBy("source")) - 1) / sources_per_band
        ),
        "bands": ceil(F.count("*").over(lang_window) / sources_per_band),
        "shards": greatest(ceil(col("terms") / terms_per_shard), lit(1)),
    }
    return sources.join(lang_stats, "lang", "left").fillna(0).withColumns(tile_columns)


def _compute_pairwise_distances(term_probs: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the L1 distance between each pair of a language's sources by summing per-tile distances.

    A tile covers one shard of the language's vocabulary and two bands of its sources.
    """

    def group_by_tile(df: DataFrame, shard: Column, *columns: str):
        df = df.withColumn("shard", shard).withColumn(
            "met", explode(_index_sequence("bands"))
        )
        band_pair = least("band", "met").alias("band"), greatest("band", "met").alias(
            "other_band"
        )
        is_first = (col("band") <= col("met")).alias("is_first")
        return df.select(
            "lang", "shard", *band_pair, is_first, "source", *columns
        ).groupBy(*_TILE_KEYS)

    tile_sources = group_by_tile(
        sources, explode(_index_sequence("shards")), "unused", "terms"
    )
    tile_probs = group_by_tile(
        term_probs, pmod(xxhash64("term"), "shards"), "term", "share"
    )
    tile_distances = tile_sources.cogroup(tile_probs).applyInArrow(
        _compute_tile_distances, "lang string, source string, item string, value long"
    )
    return tile_distances.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )


def _index_sequence(size_col: str) -> Column:
    return sequence(lit(0), col(size_col) - 1)


def _compute_tile_distances(members: pa.Table, term_probs: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the pairwise distances between its sources.

    Shard 0 adds a baseline that assumes a zero count for every vocabulary term. Each shard then corrects the
    baseline for the terms it contains.
    """
    source_names = members["source"].combine_chunks()
    unseen_probs = members["unused"].to_numpy()
    terms = term_probs["term"].combine_chunks().dictionary_encode()
    probs = np.repeat(unseen_probs[:, None], len(terms.dictionary), axis=1)
    probs[
        pc.index_in(term_probs["source"], source_names).to_numpy(),
        terms.indices.to_numpy(),
    ] = term_probs["share"].to_numpy()
    tile = members.slice(0, 1).to_pylist()[0]
    baseline_weight = (tile["shard"] == 0) * tile["terms"] - len(terms.dictionary)
    distances = np.array(
        [np.abs(probs - source_probs).sum(axis=1) for source_probs in probs]
    )
    distances += baseline_weight * np.abs(unseen_probs[:, None] - unseen_probs)

    sides = (
        members["is_first"].to_numpy()
        if tile["band"] != tile["other_band"]
        else np.arange(len(source_names))
    )
    left, right = np.nonzero(sides[:, None] != sides)
    pairs = {
        "source": source_names.take(left),
        "item": source_names.take(right),
        "value": distances[left, right],
    }
    return pa.table({"lang": pa.repeat(members["lang"][0], len(left)), **pairs})


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
