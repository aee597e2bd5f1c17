"""Vectorized pre-tokenization for byte-level BPE: find word boundaries in a batch of texts.

A word is a run of letters, digits or other symbols with at most one leading space; a run of
whitespace, excluding its last character if more text follows; or an English contraction such as 's.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LETTER, _DIGIT, _SPACE, _OTHER = range(4)
_WHITE_SPACE = r"[\t-\r\x85\p{Z}]"

# Suffixes that form a separate word together with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a per-byte mask of word starts in concatenated UTF-8 texts, plus a trailing True."""
    char_classes = _char_classes_per_byte(data)
    is_space = char_classes == _SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True

    starts = is_boundary.copy()
    starts[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (data[:-1] != ord(" "))
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    starts[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[data[positions + offset] == letter]
        starts[positions + 1] = False
        starts[positions + 1 + len(suffix)] = True
    return starts


def _char_classes_per_byte(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(np.arange(256))), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lookup = np.zeros(code_points.max() + 1, np.uint8)
        lookup[code_points] = 1
        distinct_code_points = np.flatnonzero(lookup)
        lookup[distinct_code_points] = _classify_code_points(distinct_code_points)
        char_classes[non_ascii] = np.repeat(
            lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    characters = pa.array(map(chr, code_points), pa.string())
    arrow_masks = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, _WHITE_SPACE),
    )
    masks = [mask.to_numpy(zero_copy_only=False) for mask in arrow_masks]
    return np.select(masks, [_LETTER, _DIGIT, _SPACE], _OTHER).astype(np.uint8)
