import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from obsgrid.llm import bpe, queries
from tests.brute_force import load
from tests.compare import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    check_and_collect_rows,
    add_colliding_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def library_encode(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x52F))
        | st.text("ab 0.=\n's天\u2003", max_size=60)
    )
)
def test_encode_texts_matches_tiktoken(vocabulary, library_encode, texts):
    encoded = bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert encoded.to_pylist() == list(map(library_encode, texts))


def test_merges_apply_by_rank_then_left_to_right():
    vocabulary = bpe.build_vocabulary(
        [bytes([byte]) for byte in range(256)] + [b"bc", b"ab", b"aa", b"xyz"]
    )
    encoded = bpe.encode_texts(pa.array(["abc", "aaaaa", "xyz", "xyzz"]), vocabulary)
    assert encoded.to_pylist() == [[97, 256], [258, 258, 97], [259], list(b"xyzz")]
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        bpe.build_vocabulary([b"a"])


def test_edge_case_rows_round_trip(spark, chance, vocabulary, library_encode):
    rows = make_edge_case_rows(
        [
            *(generate_text(chance, 50, lang) for lang in SYLLABLES),
            "z" * 9_001,
            generate_text(chance, 900) * 900,
        ]
    )
    encoded_df = bpe.encode_documents(
        add_colliding_columns(documents(spark, rows), "n_tokens"), vocabulary
    )
    decoded_df = encoded_df.withColumn(
        "bytes", bpe.decode_token_ids(col("token_ids"), vocabulary)
    )
    expected = [
        (doc_id, (text or "").encode(), ids := library_encode(text or ""), len(ids))
        for doc_id, text in rows
    ]
    assert check_and_collect_rows(
        decoded_df, "doc_id", "bytes", "token_ids", "n_tokens"
    ) == sort_rows(expected)


def test_round_trip_evaluates_udf_once(
    spark, chance, vocabulary, library_encode, capsys
):
    rows = make_edge_case_rows(
        [
            generate_text(chance, num_words, lang)
            for lang in SYLLABLES
            for num_words in (1, 50)
        ]
    )
    result_df = bpe.round_trip(
        add_colliding_columns(documents(spark, rows), "decoded"), vocabulary
    )
    expected = [
        (doc_id, (text or "").encode(), ids := library_encode(text or ""), len(ids))
        for doc_id, text in rows
    ]
    result_df.explain()
    assert capsys.readouterr().out.count("there_and_back(") == 1
    assert check_and_collect_rows(
        result_df, "doc_id", "decoded", "token_ids", "n_tokens"
    ) == sort_rows(expected)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [0, 1], [], None, [0, None], [-1], [50_256]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded_df = ids_df.coalesce(1).select(bpe.decode_token_ids(col("ids"), vocabulary))
    assert [value for (value,) in decoded_df.collect()] == [
        b'!"',
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert bpe.encode_documents(no_docs, vocabulary).collect() == []
    assert bpe.round_trip(no_docs, vocabulary).collect() == []


def test_query_hashes_token_ids_and_decoded_bytes(spark, sample_dir, library_encode):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = (
        (doc, library_encode(doc["text"])) for doc in load(sample_dir, "documents")
    )
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(doc["text"]),
        )
        for doc, ids in encoded
    ]
    assert_rows(queries.bpe_round_trip(spark, sample_dir), expected)
