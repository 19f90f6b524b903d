from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsgrid.llm.arrays import sizes_to_offsets
from obsgrid.llm.substring_dedup import remove_repeated_substrings
from obsgrid.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    check_and_collect_rows,
    add_colliding_columns,
)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=6))
def test_suffix_arrays_are_sorted(strings):
    strings = [[*string, 0] for string in strings]
    offsets = sizes_to_offsets(np.array([len(string) for string in strings]))
    expected = [
        offset + start
        for offset, string in zip(offsets.tolist(), strings, strict=False)
        for _, start in sorted((string[start:], start) for start in range(len(string)))
    ]
    assert build_suffix_arrays(np.concatenate(strings), offsets).tolist() == expected


def reference_substring_dedup(rows, min_bytes):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + min_bytes]
        for _, data in encoded
        for i in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in encoded:
        removed = [False] * len(data)
        for start in range(len(data) - min_bytes + 1):
            if window_counts[data[start : start + min_bytes]] > 1:
                removed[start : start + min_bytes] = [True] * min_bytes
        removed_runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        )
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in removed_runs]
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removed, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), sum(removed), spans, retained


@pytest.mark.parametrize(
    ("min_bytes", "array_segments"), [(200, 8), (21, 2), (3, 1_000)]
)
def test_removed_bytes_match_reference(
    spark, chance, monkeypatch, min_bytes, array_segments
):
    monkeypatch.setattr("obsgrid.llm.substring_dedup._SCAN_BYTES", 900)

    def pad_with_random_text(passage, lang="en"):
        return (
            generate_text(chance, chance.randrange(60), lang)
            + passage
            + generate_text(chance, chance.randrange(60), lang)
        )

    boilerplate = generate_text(chance, 50, "ru")
    repeated_text = generate_text(chance, 70)
    boundary_text = generate_text(chance, 200)
    texts = [pad_with_random_text(boilerplate, "ru") for _ in range(40)]
    texts += [
        pad_with_random_text(repeated_text + pad_with_random_text(repeated_text)),
        "a" * 201,
        "b" * 200,
        "xyz" * 3_000,
    ]
    texts += [
        f"{sep}{boundary_text[:200]}{sep}{boundary_text[300:499]}{sep}" for sep in "12"
    ]
    texts += [
        boundary_text[600:750],
        boundary_text[750:900],
        boundary_text[600:900],
        generate_text(chance, 100 * min_bytes, "de"),
    ]
    rows = make_edge_case_rows(texts)
    result_df = remove_repeated_substrings(
        add_colliding_columns(documents(spark, rows), "spans"),
        min_bytes,
        array_segments,
    )
    actual = check_and_collect_rows(
        result_df, "doc_id", "n_bytes", "n_removed", "spans", "kept"
    )
    assert actual == sort_rows(reference_substring_dedup(rows, min_bytes))


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_substrings(no_docs).collect() == []
