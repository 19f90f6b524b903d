"""Test the corpus pipeline on a small corpus that exercises every filtering stage."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from obsgrid.llm.bpe import decode_token_ids
from obsgrid.llm.queries import load_default_vocabulary
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    check_and_collect_rows,
    add_colliding_columns,
)

FOOTER = "the other ending on every line"
BENCHMARK_ITEM = "Where in the north are the eleven harbours and who named them?"


@pytest.fixture
def data_folder(spark, tmp_path):
    def write_tables(rows) -> str:
        docs_df = documents(spark, rows, "lang").withColumn(
            "source", lit(None).cast("string")
        )
        docs_df = add_colliding_columns(
            docs_df.withColumn("n_chars", length("text").cast("long")),
            "score",
            "coverage",
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = documents(
            spark, [(1, BENCHMARK_ITEM), (2, None)]
        ).withColumnRenamed("doc_id", "item_id")
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_pipeline_applies_every_stage(spark, chance, data_folder):
    texts = [generate_text(chance, 60) for _ in range(5)]
    long_text = generate_text(chance, 30_000)
    german_text = generate_text(chance, 40, "de")
    rows = [
        *((doc_id, f"{texts[doc_id]}\n{FOOTER}", "en") for doc_id in (0, 1, 2, 2)),
        *((3, text, "en") for text in (None, "", "1234 !")),
        (4, long_text, "en"),
        (5, long_text.upper() + " th", "en"),
        (6, f"{texts[3]} {BENCHMARK_ITEM}", "en"),
        (7, german_text, "de"),
        (None, texts[4], None),
    ]
    session = spark.newSession()
    original_conf = session.conf.getAll
    encoded_df = corpus_pipeline.run(session, data_folder(rows))
    assert session.conf.getAll == original_conf
    decoded_col = decode_token_ids(col("token_ids"), load_default_vocabulary())
    decoded_df = encoded_df.withColumn("text", decoded_col.cast("string"))
    expected_docs = [
        (0, texts[0]),
        (1, texts[1]),
        (2, rows[2][1]),
        (4, long_text),
        (7, german_text),
        (None, texts[4]),
    ]
    expected = [
        (doc_id, text, len(text), "de" if doc_id == 7 else "en", "score", "coverage")
        for doc_id, text in expected_docs
    ]
    assert check_and_collect_rows(
        decoded_df, "doc_id", "text", "n_chars", "lang", "score", "coverage"
    ) == sort_rows(expected)


def test_language_filter_rejects_unseen_script_and_evaluates_udf_once(
    spark, chance, capsys
):
    rows = [
        (doc_id, generate_text(chance, 20_000, lang), lang)
        for doc_id, lang in enumerate(["en", "de", "ru"])
    ]
    docs_df = documents(spark, [*rows, (3, "天気予報 " * 20, None)], "lang")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert sorted(filtered_df.select("doc_id").collect()) == [(0,), (1,), (2,)]
    filtered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_language_filter_rejects_unknown_language_and_noise_with_imbalanced_samples(
    spark, chance
):
    rows = [
        (0, generate_text(chance, 20_000), "en"),
        (1, generate_text(chance, 300, "de"), "de"),
        (2, "Ciao", "it"),
    ]
    rows += [
        (3, generate_text(chance, 200, "de"), None),
        (4, generate_text(chance, 2_000, "ru"), None),
    ]
    rows += [(5, "".join(chance.choices("asdfghjkl qwertzuiop", k=9_000)), None)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, rows, "lang"), ""
    )
    assert sorted(filtered_df.select("doc_id", "lang").collect()) == [
        (0, "en"),
        (1, "de"),
        (2, "it"),
        (3, "de"),
    ]


def test_intermediate_stages_handle_null_empty_and_duplicate_rows(spark, data_folder):
    rows = [
        (1, None),
        (2, ""),
        (3, FOOTER),
        (3, FOOTER),
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (None, "no id"),
    ]
    data_dir = data_folder([(*row, None) for row in rows])
    expected_by_stage = {
        corpus_pipeline.remove_common_lines: [(1, ""), *rows[1:]],
        corpus_pipeline.remove_near_duplicates: rows[::2],
        corpus_pipeline.remove_contaminated: [*rows[:4], rows[-1]],
    }
    for stage, expected in expected_by_stage.items():
        docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
        assert check_and_collect_rows(
            stage(spark, docs_df, data_dir), "doc_id", "text"
        ) == sort_rows(expected)


def test_encode_tokens_round_trips_and_evaluates_udf_once(spark, chance, capsys):
    texts = [
        generate_text(chance, 200),
        generate_text(chance, 50, "ru"),
        "天気予報\r\n\t🌦 ",
        "",
        None,
    ]
    docs_df = add_colliding_columns(documents(spark, list(enumerate(texts))), "decoded")
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, "")
    encoded_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == plan.count("there_and_back(") == 1
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest(), "decoded")
        for doc_id, text in enumerate(texts)
    ]
    assert encoded_df.columns == [
        *docs_df.drop("text").columns,
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    ]
    assert check_and_collect_rows(
        encoded_df, "doc_id", "decoded_sha256", "decoded"
    ) == sort_rows(expected)


def test_stages_preserve_schema_on_empty_input(spark, data_folder):
    data_dir = data_folder([])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_dfs = [
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in result_dfs[:-1])
    assert all(df.collect() == [] for df in result_dfs)
