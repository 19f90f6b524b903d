"""Vectorised tokenisation of text columns into lower-case tokens.

A word is a run of letters, combining accents and digits in any script. A mark is a run of any other
non-whitespace characters, such as punctuation and symbols.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from obsgrid.llm.arrays import binary_column, flatten_binary, concat_ranges

SPACE, LETTER, DIGIT, MARK = range(4)


def classify_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower-cased bytes of the texts, the character class of each byte, and the text offsets."""
    data, offsets = flatten_binary(pc.utf8_lower(texts))
    char_classes = _translate_bytes(
        data, [_classify_character(chr(code)) for code in range(128)]
    )
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = (
        2
        + (data[lead_positions] >= 0xE0).astype(np.int64)
        + (data[lead_positions] >= 0xF0)
    )
    multibyte_positions = concat_ranges(lead_positions, widths)
    multibyte_chars = binary_column(
        data[multibyte_positions], np.append(0, np.cumsum(widths))
    ).dictionary_encode()
    class_lookup = np.array(
        [
            _classify_character(char.decode())
            for char in multibyte_chars.dictionary.to_pylist()
        ],
        np.uint8,
    )
    char_classes[multibyte_positions] = np.repeat(
        class_lookup[multibyte_chars.indices.to_numpy()], widths
    )
    return data, char_classes, offsets


def split_tokens(texts: pa.Array, marks: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and optionally marks, returning a binary token column and per-text offsets."""
    data, char_classes, offsets = classify_bytes(texts)
    char_classes = _translate_bytes(
        char_classes, [SPACE, LETTER, LETTER, MARK if marks else SPACE]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(char_classes[boundaries[:-1]] != SPACE)
    return binary_column(data, boundaries).take(token_indices), np.searchsorted(
        boundaries[token_indices], offsets
    )


def hash_tokens(texts: pa.Array, marks: bool) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise like `split_tokens`, but return a 64-bit hash in place of each token."""
    tokens, offsets = split_tokens(texts, marks)
    encoded = tokens.dictionary_encode()
    distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_tokens), np.uint64, len(distinct_tokens)
    )
    return hashes[encoded.indices.to_numpy()], offsets


def _classify_character(character: str) -> int:
    class_by_category = {"L": LETTER, "M": LETTER, "N": DIGIT}
    return (
        SPACE
        if character.isspace()
        else class_by_category.get(unicodedata.category(character)[0], MARK)
    )


def _translate_bytes(data: np.ndarray, table: list[int]) -> np.ndarray:
    return np.frombuffer(
        bytearray(data).translate(bytes(table).ljust(256, b"\0")), np.uint8
    )
