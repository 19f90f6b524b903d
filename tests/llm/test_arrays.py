"""Test the array and token helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from obsgrid.llm import arrays
from obsgrid.llm.tokens import split_tokens

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
def test_pack_unpack_round_trip(rows):
    flattened = arrays.flatten_lists(pa.array(rows, pa.list_(pa.int64())))
    assert (
        arrays.list_column(*arrays.unpack(arrays.pack(*flattened))).to_pylist() == rows
    )


@no_deadline
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_rolling_hashes_are_equal_iff_windows_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = arrays.rolling_hashes(np.array(values, np.uint8), width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@no_deadline
@given(
    st.lists(st.text("aZ9é Я\u0301,-\n\u00a0“天\x00\N{THUMBS UP SIGN}")), st.booleans()
)
def test_split_tokens_matches_reference_regex(texts, keep_punctuation):
    pattern = r"[\p{L}\p{M}\p{N}]+" + r"|[^\p{L}\p{M}\p{N}\s]+" * keep_punctuation
    tokens = arrays.list_column(
        *split_tokens(pa.array(texts, pa.string()), keep_punctuation)
    )
    assert tokens.cast(pa.list_(pa.string())).to_pylist() == [
        regex.findall(pattern, t.lower()) for t in texts
    ]


@no_deadline
@given(st.lists(st.integers(0, 9), min_size=1), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_group_never_splits_a_group(keys, batch_rows, max_rows):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_rows)
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, offsets in arrays.rebatch_by_group(batches, ["key"], max_rows)
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_rebatch_by_text_size_bounds_batches_without_splitting_texts():
    texts = ["x" * 100] * 200 + ["y" * 50_000] + [""] * 500
    batches = list(
        arrays.rebatch_by_text_size(pa.table({"text": texts}).to_batches(70), 4_000)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) < 70
