"""Tests for the columns that the predefined queries derive from operator output."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from obsgrid.llm import queries
from tests.compare import assert_rows

# The final characters share their first UTF-8 byte, so the repeated substring ends mid-character.
TEXTS = {0: "Z" * 200 + "é", 1: "Z" * 200 + "è", 20: None, 21: " ", 40: "z" * 200 + "é"}


@pytest.fixture
def folder(tmp_path):
    table = pa.table({"doc_id": list(TEXTS), "text": list(TEXTS.values())})
    pq.write_table(table, tmp_path / "documents.parquet")
    return str(tmp_path)


def test_fingerprints_are_sixteen_hex_digits(spark, folder):
    acute_hash, grave_hash = (
        xxhash.xxh64_hexdigest(TEXTS[n].lower().encode(), 42) for n in (0, 1)
    )
    expected = [
        (0, acute_hash, 0),
        (1, grave_hash, 1),
        (20, "0" * 16, 20),
        (21, "0" * 16, 20),
        (40, acute_hash, 0),
    ]
    assert_rows(queries.simhash_dedup(spark, folder), expected)


def test_substring_dedup_hashes_retained_bytes_including_partial_characters(
    spark, folder
):
    retained = [
        (0, 202, 201, 1, b"\xa9"),
        (1, 202, 201, 1, b"\xa8"),
        (20, 0, 0, 0, b""),
        (21, 1, 0, 0, b" "),
    ]
    retained.append((40, 202, 0, 0, TEXTS[40].encode()))
    expected = [
        (*fields, hashlib.sha256(data).hexdigest()) for *fields, data in retained
    ]
    assert_rows(queries.substring_dedup(spark, folder), expected)


def test_bm25_search_uses_every_twentieth_document_as_query(spark, folder):
    result_df = queries.bm25_search(spark, folder).drop("score")
    assert_rows(result_df, [(0, 1, 0), (0, 2, 40), (40, 1, 0), (40, 2, 40)])
