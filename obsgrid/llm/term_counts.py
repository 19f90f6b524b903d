"""Count the terms of a corpus, tokenising each distinct whitespace-delimited chunk only once.

Splitting on whitespace is cheap, and most of the resulting chunks are duplicates. Chunks are therefore counted
per document first, the term regex runs once per distinct chunk in the corpus, and the extracted terms are
joined back to the counts.

Documents are batched into size-bounded blocks that each belong to one group, and a chunk has one slot
(dictionary index) in each block that contains it. This avoids skew: a very large group or very frequent word
is spread over one row per block.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    struct,
)

from obsgrid.llm import arrays
from obsgrid.llm.frames import store, valid_utf8_text
from obsgrid.session import make_unique_path
from obsgrid.sources.storage import scratch_folder
from obsgrid.sources.tables import gathered

# A run of ASCII letters and non-ASCII characters. Terms contain no ASCII whitespace, so never span two chunks.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_BYTES = 16 << 20

# Each row covers consecutive slots of a block. `holders` contains each chunk's posting list as delta-encoded
# document indices. The posting lists and the per-chunk counts are packed into binary columns.
_SLOTS_SCHEMA = "block long, first_slot long, chunks array<string>, holders binary, documents binary, uses binary"
_SLOTS_PER_ROW = 4_096


def count_terms(
    docs: DataFrame, by: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count the `documents` and `occurrences` of each `term` per block of each `group`.

    Summing over blocks gives exact totals. `group` is a struct of the `by` columns, with nulls treated as
    empty strings. Only A-Z are lower-cased in terms. Every row of `docs` counts as a document, including
    duplicates; rows whose text is null or has no terms contribute nothing. A long text is never split, so its
    block may exceed `block_bytes`. The result is materialised in the shared folder.
    """
    spark = docs.sparkSession
    labelled_docs = docs.select(
        struct(*map(group_label, by)).alias("group"), valid_utf8_text()
    )
    group_ddl = labelled_docs.select("group").schema.toNullable().toDDL()
    sorted_docs = gathered(labelled_docs, "group").sortWithinPartitions("group")
    with scratch_folder(spark, "chunks") as scratch_dir:
        chunk_counts = sorted_docs.mapInArrow(
            partial(_count_chunks, block_bytes), f"{group_ddl}, {_SLOTS_SCHEMA}"
        )
        chunk_counts = store(chunk_counts, f"{scratch_dir}/counts")
        slots = chunk_counts.select(
            "block", "first_slot", posexplode("chunks").alias("at", "chunk")
        )
        slots = slots.selectExpr(
            "chunk", "block as of_block", "int(first_slot + at) as slot"
        )
        chunk_terms = store(
            _explode_chunk_terms(slots.select("chunk").distinct()),
            f"{scratch_dir}/terms",
        )
        slot_terms = slots.join(chunk_terms.hint("merge"), "chunk").drop("chunk")
        output_schema = f"{group_ddl}, term string, documents long, occurrences long"
        term_counts = (
            chunk_counts.groupBy("block")
            .cogroup(slot_terms.groupBy("of_block"))
            .applyInArrow(_aggregate_term_counts, output_schema)
        )
        return store(term_counts, make_unique_path(spark, "terms"))


def group_label(name: str) -> Column:
    """Normalise a column to the non-null, valid UTF-8 string that `count_terms` groups by."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def _explode_chunk_terms(chunks: DataFrame) -> DataFrame:
    """Return one row per `term` in each `chunk`, or a null term if the chunk has none.

    Most chunks are exactly one term. These need no mapping and are omitted.
    """
    terms = chunks.withColumn(
        "term", explode_outer(regexp_extract_all("chunk", lit(TERM_PATTERN), 0))
    )
    return terms.filter(~col("term").eqNullSafe(col("chunk")))


def _rebatch_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        group_offsets = arrays.runs(
            *(
                label.dictionary_encode().indices.to_numpy()
                for label in batch[0].flatten()
            )
        )
        for group_batch in (
            batch[start:stop] for start, stop in pairwise(group_offsets)
        ):
            for sub_batch in (
                group_batch[row_slice]
                for row_slice in arrays.slice_texts(
                    group_batch["text"], block_bytes // 8
                )
            ):
                if buffer and (
                    buffered_bytes >= block_bytes
                    or sub_batch["group"][0] != buffer[0]["group"][0]
                ):
                    block = pa.concat_batches(buffer)
                    buffer = []
                    buffered_bytes = 0
                    yield block
                buffer.append(sub_batch)
                buffered_bytes += sub_batch["text"].nbytes + arrays.ROW_BYTES * len(
                    sub_batch
                )
    if buffer:
        yield pa.concat_batches(buffer)


def _count_chunks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, block in enumerate(
        _rebatch_into_blocks(batches, block_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        doc_chunks = pc.ascii_split_whitespace(pc.ascii_lower(block["text"]))
        encoded = doc_chunks.flatten().dictionary_encode()
        chunk_doc_pairs = (
            encoded.indices.to_numpy().astype(np.int64) << 32
            | pc.list_parent_indices(doc_chunks).to_numpy()
        )
        chunk_doc_pairs.sort()
        pair_offsets = arrays.runs(chunk_doc_pairs)
        chunk_doc_pairs = chunk_doc_pairs[pair_offsets[:-1]]
        posting_offsets = arrays.runs(chunk_doc_pairs >> 32)
        doc_indices = chunk_doc_pairs & 0xFFFFFFFF
        deltas = np.diff(doc_indices, prepend=0)
        deltas[posting_offsets[:-1]] = doc_indices[posting_offsets[:-1]]
        row_offsets = np.append(
            np.arange(0, len(encoded.dictionary), _SLOTS_PER_ROW),
            len(encoded.dictionary),
        )
        columns = {
            "group": pa.repeat(block["group"][0], len(row_offsets) - 1),
            "block": np.full(len(row_offsets) - 1, block_id),
            "first_slot": row_offsets[:-1],
            "chunks": arrays.list_column(encoded.dictionary, row_offsets),
            "holders": arrays.pack(deltas, posting_offsets[row_offsets]),
            "documents": arrays.pack(np.diff(posting_offsets), row_offsets),
            "uses": arrays.pack(
                arrays.row_sums(np.diff(pair_offsets), posting_offsets), row_offsets
            ),
        }
        yield pa.record_batch(columns)
    arrays.release_memory()


def _aggregate_term_counts(counts: pa.Table, slot_terms: pa.Table) -> pa.Table:
    """Aggregate a block's chunk counts into term counts.

    A document counts once towards a term's `documents`, even if several of its chunks contain the term.
    """
    counts = counts.sort_by("first_slot")
    chunks = counts["chunks"].combine_chunks().flatten()
    deltas, doc_counts, chunk_occurrences = (
        arrays.unpack(column.combine_chunks())[0] for column in counts.columns[-3:]
    )
    posting_offsets = arrays.sizes_to_offsets(doc_counts)
    prefix_sums = arrays.sizes_to_offsets(deltas)
    doc_indices = prefix_sums[1:] - np.repeat(
        prefix_sums[posting_offsets[:-1]], doc_counts
    )

    identity_slots = np.delete(np.arange(len(chunks)), slot_terms["slot"].to_numpy())
    extracted = slot_terms.drop_null()
    slots = np.append(identity_slots, extracted["slot"].to_numpy())
    encoded = pa.concat_arrays(
        [chunks.take(identity_slots), *extracted["term"].chunks]
    ).dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    n_terms = len(encoded.dictionary)
    term_doc_pairs = (
        np.repeat(term_ids << 32, doc_counts[slots])
        | doc_indices[arrays.concat_ranges(posting_offsets[slots], doc_counts[slots])]
    )
    term_doc_pairs.sort()
    occurrences = np.zeros(n_terms, np.int64)
    np.add.at(occurrences, term_ids, chunk_occurrences[slots])
    columns = {
        "group": pa.repeat(counts["group"][0], n_terms),
        "term": encoded.dictionary,
        "documents": np.bincount(
            term_doc_pairs[arrays.runs(term_doc_pairs)[:-1]] >> 32, minlength=n_terms
        ),
        "occurrences": occurrences,
    }
    return pa.table(columns)
