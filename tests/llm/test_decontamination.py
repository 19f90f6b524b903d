import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsgrid.llm import queries
from obsgrid.llm.decontamination import (
    find_overlaps,
    flag_contaminated,
    greedy_string_tiling,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    check_and_collect_rows,
    add_colliding_columns,
)


def reference_greedy_tiling(item, doc, min_tile):
    item, doc, tiles = list(item), list(doc), []

    def match_at(item_start, doc_start):
        pairs = zip(item[item_start:] + [None], doc[doc_start:] + [None], strict=False)
        return (
            item_start,
            doc_start,
            next(
                i
                for i, (left, right) in enumerate(pairs)
                if left is None or left != right
            ),
        )

    while True:
        matches = (
            match_at(item_start, doc_start)
            for item_start in range(len(item))
            for doc_start in range(len(doc))
        )
        item_start, doc_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_tile:
            return tiles
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
        tiles.append((item_start, doc_start, length))


def make_benchmark_df(spark, rows):
    return add_colliding_columns(
        documents(spark, rows).withColumnRenamed("doc_id", "item_id")
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=25),
    st.integers(1, 4),
)
def test_greedy_string_tiling_matches_reference(item, doc, min_tile):
    tiles = greedy_string_tiling(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_tile
    )
    assert tiles == reference_greedy_tiling(item, doc, min_tile)


@pytest.mark.parametrize("part_bytes", [1 << 20, 100])
def test_flags_reordered_and_partial_matches_but_not_clean_documents(
    spark, chance, part_bytes
):
    words = [f"word{n}" for n in range(20)]
    item = " ".join(words)
    chunks = [" ".join(words[start : start + 5]) for start in range(0, 20, 5)]
    cases = [
        (1, f"{generate_text(chance, 50)} {item.upper().replace(' ', ', ')}.", 1.0),
        (2, f" {generate_text(chance, 30_000)} ".join(reversed(chunks)), 1.0),
        (None, " ".join(words[:10]), 0.5),
        (4, " ".join(words[:9]), 0.0),
        (5, " ".join([chunks[0]] * 9), 0.0),
        (
            6,
            " and ".join(
                " ".join(words[start : start + 3]) for start in range(0, 20, 3)
            ),
            0.0,
        ),
        *((1, text, 0.0) for text in EDGE_CASE_TEXTS),
    ] * 2
    benchmark_df = make_benchmark_df(
        spark, [(8, item), (7, item), (7, item), (9, None), (None, ""), (10, "x")]
    )
    docs_df = add_colliding_columns(
        documents(spark, [case[:2] for case in cases]), "coverage"
    )
    columns = "doc_id", "contaminated", "coverage", "item_id", "n_items"
    expected = (
        (doc_id, True, coverage, 7, 2) if coverage else (doc_id, False, 0.0, None, 0)
        for doc_id, _, coverage in cases
    )
    assert check_and_collect_rows(
        flag_contaminated(docs_df, benchmark_df, part_bytes=part_bytes), *columns
    ) == sort_rows(expected)


def test_filtering_clean_documents_evaluates_udf_once_without_shuffle(
    spark, tmp_path, capsys
):
    documents(spark, [(1, "a b c d"), (2, "e f g h")]).write.parquet(
        path := f"{tmp_path}/documents"
    )
    flagged_df = flag_contaminated(
        spark.read.parquet(path), make_benchmark_df(spark, [(1, "a b c d")])
    )
    clean_df = flagged_df.filter("not contaminated")
    assert clean_df.select("doc_id").collect() == [(2,)]
    clean_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_partitioned_benchmark_matches_reference(spark, chance):
    def generate_rows(num_rows, word_limit):
        return [
            (n, " ".join(chance.choices("abc", k=chance.randrange(1, word_limit))))
            for n in range(num_rows)
        ]

    docs = generate_rows(40, 30)
    items = generate_rows(24, 20)
    tilings = (
        (
            doc_id,
            item_id,
            reference_greedy_tiling(words, doc.split(), min(4, len(words))),
            len(words),
        )
        for doc_id, doc in docs
        for item_id, words in ((item_id, item.split()) for item_id, item in items)
    )
    overlaps = (
        (*fields, length, sum(tile_length for *_, tile_length in fields[-1]))
        for *fields, length in tilings
    )
    expected = [
        (*fields, covered / length)
        for *fields, length, covered in overlaps
        if covered >= max(3, min(8, length))
    ]
    result_df = find_overlaps(
        documents(spark, docs), make_benchmark_df(spark, items), part_bytes=150
    )
    result_df = result_df.select("doc_key.doc_id", "item_id", "tiles", "coverage")
    assert sorted(result_df.collect()) == [row for row in expected if row[-1] >= 0.5]


def test_handles_empty_documents_or_benchmark(spark, no_docs):
    assert (
        flag_contaminated(no_docs, make_benchmark_df(spark, [(1, "a b c d")])).collect()
        == []
    )
    docs_df = documents(spark, [(1, "a b c d")])
    assert (
        not flag_contaminated(docs_df, make_benchmark_df(spark, []))
        .first()
        .contaminated
    )


def test_query_requires_full_match_for_short_items_and_ignores_common_prefix(
    spark, tmp_path
):
    items = [
        "Who wrote Hamlet?",
        "What is the capital of France?",
        "Yes",
        "the capital",
    ]
    cases = {
        "So, who wrote HAMLET then?": 0,
        "who wrote this hamlet": None,
        "what is the capital gains tax rate? yes": None,
        "Tell me what is the capital of France": 1,
    }
    documents(spark, enumerate(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark_df(spark, enumerate(items)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = queries.decontamination(spark, str(tmp_path)).select(
        "doc_id", "item_id", "contaminated"
    )
    assert sorted(result_df.collect()) == [
        (doc_id, item_id, item_id is not None)
        for doc_id, item_id in enumerate(cases.values())
    ]
