"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is modelled by the suffix automaton of a reference text built from labelled data. An input
text is parsed greedily into the longest phrases that occur in the reference; fewer phrases mean a closer
match. Phrase counts are weighted by the bits needed to encode a position in the reference, so that long
references have no advantage over short ones. To keep this from favouring tiny references, the phrase cost
has a lower bound, and a byte missing from a reference has the same escape cost in every language.

Only letters are used: texts are lower-cased, and each run of non-letters collapses to one space.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    split,
    when,
    xxhash64,
)

from obsgrid.llm import arrays
from obsgrid.llm.frames import valid_utf8_text, with_temp_column, with_result_columns
from obsgrid.llm.tokens import LETTER, classify_bytes
from obsgrid.session import checkpoint

UNDETERMINED = "und"

_AUTOMATON_SCHEMA = "lang string, size long, sources array<int>, labels binary, targets array<int>, noise double"
# Lower bounds on the phrase cost: one byte, and a maximum discount relative to the longest reference text.
_LEAST_PHRASE_BITS, _GREATEST_DISCOUNT_BITS = 8, 2
_ESCAPE_BITS = 24
_BATCH_BYTES = 4 << 20
_CHUNK_BYTES = 512
_WARMUP_BYTES = 64
_FEW_CHUNKS_THRESHOLD = 16
# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF


class SuffixAutomaton(NamedTuple):
    """Edge list of the suffix automaton for a reference text of `size` bytes. State 0 is the initial state.

    `noise` is the random baseline: the phrases per byte needed to parse a random permutation of the reference.
    """

    size: int
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    noise: float = math.inf


def fit_languages(
    labelled_df: DataFrame,
    sample_rows: int = 500,
    specimen_bytes: int = 1 << 16,
    total_bytes: int = 32 << 20,
) -> dict[str, SuffixAutomaton]:
    """Fit a suffix automaton on the `text` column for each value of `lang`.

    Each language is fitted on about `sample_rows` distinct texts, sampled by hash. Their distinct lines are
    concatenated in hash order into a reference text of at most `specimen_bytes`. Rows with a null language
    or no letters are ignored, and duplicates count once. Raises ValueError if the combined reference texts
    could exceed `total_bytes`, which bounds the data sent to the tasks. The defaults allow 512 languages;
    for more, increase `total_bytes` or reduce `specimen_bytes`.
    """
    valid_df = labelled_df.select(col("lang").cast("string"), valid_utf8_text())
    valid_df = valid_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    cutoff = greatest(sample_rows / count("*"), F.min("draw")).alias("cutoff")
    cutoffs_df = checkpoint(
        valid_df.select("lang", "draw").distinct().groupBy("lang").agg(cutoff)
    )
    if (n_languages := cutoffs_df.count()) * specimen_bytes > total_bytes:
        raise ValueError(
            f"specimens of {specimen_bytes} bytes are too long for {n_languages} languages"
        )

    sample_df = valid_df.join(broadcast(cutoffs_df), "lang").filter(
        col("draw") <= col("cutoff")
    )
    lines_df = sample_df.select("lang", explode(split("text", "\n")).alias("line"))
    lines_df = lines_df.filter(col("line").rlike(r"\p{L}")).distinct()
    lang_window = Window.partitionBy("lang").orderBy(xxhash64("line"), "line")
    start_offset = F.sum(octet_length("line")).over(lang_window) - octet_length("line")
    lines_df = lines_df.withColumn("start", start_offset).filter(
        col("start") < specimen_bytes
    )

    def fit_automaton(group: pa.Table) -> pa.Table:
        text = " ".join(group.sort_by("start")["line"].to_pylist())
        reference = _normalise_letters(pa.array([text]))[0][:specimen_bytes]
        automaton = build_suffix_automaton(reference.tobytes())
        shuffled = np.random.default_rng(0).permutation(reference)
        phrase_counts = count_phrases(
            shuffled, np.array([0, len(shuffled)]), [automaton]
        )[0]
        return pa.table(
            {
                "lang": group["lang"][:1],
                "size": [automaton.size],
                "sources": arrays.list_column(automaton.sources),
                "labels": [automaton.labels.tobytes()],
                "targets": arrays.list_column(automaton.targets),
                "noise": phrase_counts / max(1, len(shuffled)),
            }
        )

    automata_table = (
        lines_df.groupBy("lang")
        .applyInArrow(fit_automaton, _AUTOMATON_SCHEMA)
        .toArrow()
    )
    return {
        lang.as_py(): SuffixAutomaton(
            size.as_py(),
            sources.values.to_numpy(),
            np.frombuffer(labels.as_py(), np.uint8),
            targets.values.to_numpy(),
            noise.as_py(),
        )
        for lang, size, sources, labels, targets, noise in zip(
            *automata_table.columns, strict=True
        )
    }


def identify_languages(
    docs: DataFrame, automata: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Predict the language of `text`, adding `lang_pred`, `score`, `entropy` and `is_known`.

    `score` is the predicted language's normalised likelihood, where each extra phrase halves a language's
    likelihood. It is relative to the fitted languages only. `entropy` is the cross-entropy in bits per byte.
    `is_known` is true if the entropy is below the predicted language's random baseline, which rules out
    gibberish and unseen scripts.

    Ties are broken by language name. If the text is null or has no letters, or no languages were fitted, the
    result is `und` with score 0, null entropy and `is_known` false. Duplicate rows get identical results.
    No shuffle is required.
    """
    languages = sorted(automata)
    models = [automata[name] for name in languages]

    @arrow_udf("winner int, score double, entropy double, is_known boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        batch_slices = arrays.slice_texts(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [
                _classify_texts(texts[batch_slice], models)
                for batch_slice in batch_slices
            ]
        )

    defaults = {
        "lang_pred": lit(UNDETERMINED),
        "score": lit(0.0),
        "entropy": lit(None).cast("double"),
    }
    defaults["is_known"] = lit(False)
    if not languages:
        return with_result_columns(docs, docs, defaults)
    # Mark the UDF nondeterministic so that a filter on the prediction does not make Spark evaluate it twice.
    predicted_df, prediction = with_temp_column(
        docs, predict_language.asNondeterministic()(valid_utf8_text())
    )
    prediction_cols = {
        "lang_pred": lit(languages)[prediction["winner"]],
        "score": prediction["score"],
        "entropy": prediction["entropy"],
        "is_known": prediction["is_known"],
    }
    has_letter = col("text").rlike(r"\p{L}")
    results = {
        name: when(has_letter, prediction_cols[name]).otherwise(defaults[name])
        for name in prediction_cols
    }
    return with_result_columns(predicted_df, docs, results)


def build_suffix_automaton(reference: bytes) -> SuffixAutomaton:
    """Build the suffix automaton, whose paths match the substrings of `reference` (Blumer et al., 1985)."""
    edges: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(edges)
        edges.append({})
        depth.append(depth[state] + 1)
        suffix_link.append(0)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = edges[state][byte]
        if depth[next_state] == depth[state] + 1:
            suffix_link[last] = next_state
            continue
        clone = len(edges)
        edges.append(dict(edges[next_state]))
        depth.append(depth[state] + 1)
        suffix_link.append(suffix_link[next_state])
        suffix_link[next_state] = suffix_link[last] = clone
        while state >= 0 and edges[state].get(byte) == next_state:
            edges[state][byte] = clone
            state = suffix_link[state]
    edge_list = [
        (source, *edge)
        for source, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    sources, labels, targets = np.array(edge_list, np.int32).reshape(-1, 3).T
    return SuffixAutomaton(
        len(reference), sources.copy(), labels.astype(np.uint8), targets.copy()
    )


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, automata: list[SuffixAutomaton]
) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each text, returning one row per automaton.

    Texts are split into fixed-size chunks for vectorised parsing. Each chunk's start state is first
    estimated from the preceding bytes, and the chunk is reparsed until that state matches the previous
    chunk's end state. The counts therefore equal those of a sequential pass over each text.
    """
    sizes = np.diff(offsets)
    chunk_offsets = arrays.sizes_to_offsets(-(-sizes // _CHUNK_BYTES))
    padded = np.full(chunk_offsets[-1] * _CHUNK_BYTES, _PADDING_BYTE, np.uint8)
    padded[arrays.concat_ranges(chunk_offsets[:-1] * _CHUNK_BYTES, sizes)] = data
    chunks = np.ascontiguousarray(padded.reshape(-1, _CHUNK_BYTES).T)
    continuations = np.setdiff1d(np.arange(chunk_offsets[-1]), chunk_offsets)

    counts = []
    for automaton in automata:
        transitions, byte_to_symbol = _build_transition_table(automaton)
        symbols = byte_to_symbol[chunks]
        start_states = np.zeros(chunk_offsets[-1], np.int32)
        start_states[continuations] = _run_automaton(
            transitions, symbols[-_WARMUP_BYTES:], start_states
        )[0][continuations - 1]
        end_states, phrase_counts = _run_automaton(transitions, symbols, start_states)
        while len(
            mismatched := continuations[
                start_states[continuations] != end_states[continuations - 1]
            ]
        ):
            mismatched = mismatched[np.diff(mismatched, prepend=-1) > 1]
            start_states[mismatched] = end_states[mismatched - 1]
            end_states[mismatched], phrase_counts[mismatched] = _run_automaton(
                transitions, symbols[:, mismatched], start_states[mismatched]
            )
        counts.append(arrays.row_sums(phrase_counts, chunk_offsets))
    return np.array(counts)


def _build_transition_table(
    automaton: SuffixAutomaton,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat transition table indexed by state and symbol, and the byte-to-symbol mapping.

    Each entry is twice the offset of the next state's row, plus 1 if the byte starts a new phrase. The last
    two symbols are reserved for bytes missing from the reference text (one phrase each) and for padding.
    """
    alphabet = np.unique(automaton.labels)
    width = len(alphabet) + 2
    byte_to_symbol = np.full(256, width - 2, np.uint8)
    byte_to_symbol[alphabet], byte_to_symbol[_PADDING_BYTE] = (
        np.arange(len(alphabet)),
        width - 1,
    )
    symbols = byte_to_symbol[automaton.labels]
    encoded_targets = automaton.targets * (2 * width)
    is_root_edge = automaton.sources == 0
    restart_row = np.ones(width, np.int32)
    restart_row[symbols[is_root_edge]] += encoded_targets[is_root_edge]
    restart_row[-1] = 0
    transitions = np.tile(restart_row, automaton.targets.max(initial=0) + 1)
    transitions[(automaton.sources * width + symbols)[~is_root_edge]] = encoded_targets[
        ~is_root_edge
    ]
    return transitions, byte_to_symbol


def _run_automaton(
    transitions: np.ndarray, symbols: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    phrase_counts = np.zeros(len(states), np.int32)
    if len(states) <= _FEW_CHUNKS_THRESHOLD:
        # Periodic text is reparsed one chunk at a time, where vectorised steps are far slower than a plain loop.
        table = memoryview(transitions)
        end_states = states.copy()
        for chunk, state in enumerate(states.tolist()):
            n_phrases = 0
            for symbol in symbols[:, chunk].tolist():
                transition = table[state + symbol]
                state = transition >> 1
                n_phrases = n_phrases + (transition & 1)
            end_states[chunk], phrase_counts[chunk] = state, n_phrases
        return end_states, phrase_counts
    for step_symbols in symbols:
        transition = transitions.take(states + step_symbols)
        phrase_counts += transition & 1
        states = transition >> 1
    return states, phrase_counts


def _normalise_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_classes, offsets = classify_bytes(texts)
    is_letter = byte_classes == LETTER
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return (
        np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask],
        offsets - dropped_before,
    )


def _classify_texts(texts: pa.Array, automata: list[SuffixAutomaton]) -> pa.Array:
    data, offsets = _normalise_letters(texts)
    phrase_bits = np.log2([max(automaton.size, 1) for automaton in automata])
    phrase_bits = phrase_bits.clip(
        max(_LEAST_PHRASE_BITS, phrase_bits.max() - _GREATEST_DISCOUNT_BITS)
    )
    escapes = _count_escapes(data, offsets, automata)
    bits = (count_phrases(data, offsets, automata) - escapes) * phrase_bits[
        :, None
    ] + escapes * _ESCAPE_BITS
    best_index = bits.argmin(axis=0).astype(np.int32)
    min_bits = bits.min(axis=0)
    score = 1 / np.exp2((min_bits - bits) / phrase_bits.mean()).sum(axis=0)
    entropy = min_bits / np.maximum(np.diff(offsets), 1)
    baselines = [automaton.noise for automaton in automata]
    columns = [
        best_index,
        score,
        entropy,
        entropy < (baselines * phrase_bits)[best_index],
    ]
    return pa.StructArray.from_arrays(
        columns, ["winner", "score", "entropy", "is_known"]
    )


def _count_escapes(
    data: np.ndarray, offsets: np.ndarray, automata: list[SuffixAutomaton]
) -> np.ndarray:
    """Count each text's bytes that are missing from the reference text, returning one row per automaton."""
    unseen_masks = np.array(
        [np.bincount(automaton.labels, minlength=256) == 0 for automaton in automata]
    )
    positions = np.flatnonzero(unseen_masks.any(axis=0).take(data))
    unseen_bytes = data[positions]
    unseen_offsets = np.searchsorted(positions, offsets)
    return np.array(
        [
            arrays.row_sums(mask.astype(np.int64).take(unseen_bytes), unseen_offsets)
            for mask in unseen_masks
        ]
    )
