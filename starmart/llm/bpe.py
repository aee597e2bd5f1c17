"""Byte-level BPE encoding and decoding, with merges vectorized across words.

Each task flattens the symbols of a slice's distinct words into one array. Each round merges the
lowest-ranked pair in every word, then looks up the ranks of the new pairs by binary search over
the sorted pair keys. Token ids match those of the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from starmart.llm.batches import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    lengths_to_offsets,
    iter_batch_slices,
)
from starmart.llm.expressions import null_to_empty
from starmart.llm.pretokens import find_word_starts

_NO_MERGE = np.iinfo(np.int32).max
_UNSET = -1


class Vocabulary:
    """Tokens and ranked merges loaded from a byte-level BPE file in ``tokenizers`` format.

    Special token strings in the input are encoded as special tokens if ``match_special`` is true.
    """

    def __init__(self, path: str, match_special: bool = True):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        special_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in special_tokens.items()}

        # An out-of-vocabulary sentinel ends each word in the flat array and decodes to empty bytes.
        self._end = max(id_to_bytes) + 1
        self._tokens = pa.array(
            [id_to_bytes.get(n, b"") for n in range(self._end + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        pairs = np.array(
            [(vocab[left], vocab[right]) for left, right in merges]
        ).reshape(-1, 2)
        keys = self._key(*pairs.T)
        self._ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            [char_to_byte[a[-1]] << 8 | char_to_byte[b[0]] for a, b in merges]
        ] = False
        self._special = special_tokens if match_special else {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self._word_offsets(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        return unflatten_lists(ids.values, ids.offsets.to_numpy()[first_word_idx])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(self._end).to_numpy()
        safe_ids = np.where((ids < 0) | (ids > self._end), self._end, ids)
        data, offsets = flatten_bytes(self._tokens.take(safe_ids))
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = unflatten_bytes(data, offsets[list_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return word offsets, also splitting at unmergeable byte pairs to shorten long words."""
        special_spans = self._special_spans(data.tobytes(), text_offsets)
        starts = find_word_starts(
            data, np.append(text_offsets, np.array(special_spans, np.int64))
        )
        starts[1:-1] |= self._never_joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        for start, end in special_spans:
            starts[start + 1 : end] = False
        return np.flatnonzero(starts)

    def _special_spans(
        self, data: bytes, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        tokens = sorted(
            (token for token in self._special if token in data), key=len, reverse=True
        )
        if not tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, tokens)))
        text_spans = pairwise(text_offsets)
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        symbols = self._byte_ids[data]
        for token, token_id in self._special.items():
            if (idx := pc.index(words, pa.scalar(token, words.type)).as_py()) >= 0:
                symbols[offsets[idx] : offsets[idx + 1]] = [token_id] + [_UNSET] * (
                    len(token) - 1
                )
        symbols = np.insert(symbols, offsets[1:], self._end)
        merged = self._merge(symbols[symbols != _UNSET])
        ends = np.flatnonzero(merged == self._end)
        return unflatten_lists(
            np.delete(merged, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply BPE merges to sentinel-terminated words; later rounds skip fully merged words."""
        result = np.full(len(symbols), _UNSET, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(symbols):
            ends = np.flatnonzero(symbols == self._end) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            active = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~active)
            result[positions[finished_idx]] = symbols[finished_idx]

            pairs = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[pairs], ranks[pairs] = self._merged_ids[ranks[pairs]], _UNSET
            active[pairs + 1] = False
            keep_idx = np.flatnonzero(active)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            positions = positions[keep_idx]

            merged_idx = np.flatnonzero(ranks == _UNSET)
            stale_idx = np.append(merged_idx - 1, merged_idx)
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
        return result[result != _UNSET]

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._end + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank, using one binary search per distinct pair."""
        pairs = pa.array(self._key(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        idx = np.searchsorted(self._keys, keys)
        ranks = np.where(self._keys[idx] == keys, self._ranks[idx], _NO_MERGE)
        return ranks[pairs.indices.to_numpy()]


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each row's full text and return its ``key`` and ``token_ids``.

    Null or empty text yields no tokens. Rows are processed independently, so null and duplicate
    keys pass through. Other columns are ignored.
    """
    return _map_column(
        documents,
        key,
        sanitize_text(text),
        lambda t: [vocabulary.encode(t)],
        "token_ids ARRAY<INT>",
    )


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    token_ids: str = "token_ids",
) -> DataFrame:
    """Return each row's ``key`` and decoded ``text``. Null lists and ids decode to empty text."""
    return _map_column(
        df, key, col(token_ids), lambda ids: [vocabulary.decode(ids)], "text STRING"
    )


def round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize like ``encode_texts`` and decode the ids into ``decoded`` in the same pass."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)]

    output_ddl = "token_ids ARRAY<INT>, decoded STRING"
    return _map_column(
        documents, key, sanitize_text(text), encode_and_decode, output_ddl
    )


def sanitize_text(text: str) -> Column:
    """Replace null with empty text and invalid UTF-8 with U+FFFD for ``Vocabulary.encode``."""
    return make_valid_utf8(null_to_empty(text))


def _map_column(
    df: DataFrame,
    key: str,
    source: Column,
    convert: Callable[[pa.Array], list],
    output_ddl: str,
) -> DataFrame:
    schema = StructType([df.select(key).schema[0], *StructType.fromDDL(output_ddl)])

    def convert_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "source"):
            yield pa.record_batch(
                [batch["key"], *convert(batch["source"])], schema.names
            )

    return (
        df.select(key, source).toDF("key", "source").mapInArrow(convert_slices, schema)
    )


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in 'aaaa'), starting at the left."""
    overlaps_previous = np.diff(pairs, prepend=-2) == 1
    if not overlaps_previous.any():
        return pairs
    run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, pairs))
    return pairs[(pairs - run_starts) & 1 == 0]


def _byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte value.

    Printable non-space bytes keep their code point; the rest are assigned code points from 256 up.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            t[flag]
            for t in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only byte-level BPE without normalizer, affixes or dropout is supported"
        )
