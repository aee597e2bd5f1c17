"""Word shingle sets, represented as sorted 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.llm.batches import unflatten_lists, lengths_to_offsets, iter_batch_slices

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS = ("doc_id", "size", "digest", "tokens")


def shingle_sets(
    texts: DataFrame, shingle_size: int, hash_share: float = 1.0
) -> DataFrame:
    """Return the shingle set's ``size``, ``digest`` and ``tokens`` for each ``doc_id``.

    ``text`` must be non-null. Words are split on ASCII whitespace, and only A-Z are lowercased. A
    text with fewer than ``shingle_size`` words yields one shingle, and a text with no words yields
    none. ``tokens`` includes only hashes in the lowest ``hash_share`` fraction of the hash space,
    but ``size`` and ``digest`` cover the full set.
    """
    max_hash = min(int(hash_share * 2**64), 2**64 - 1) - 2**63

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "text"):
            sets = [
                _hash_shingles(data, shingle_size) for data in batch["text"].to_pylist()
            ]
            sampled = [
                hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
            ]
            columns = [
                batch["doc_id"],
                pa.array(map(len, sets), pa.int32()),
                pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                unflatten_lists(
                    np.concatenate(sampled), lengths_to_offsets(list(map(len, sampled)))
                ),
            ]
            yield pa.record_batch(columns, _COLUMNS)

    binary_texts = texts.select("doc_id", col("text").cast("binary"))
    return binary_texts.mapInArrow(
        shingle_batches, "doc_id LONG, size INT, digest BINARY, tokens ARRAY<LONG>"
    )


def _hash_shingles(data: bytes, shingle_size: int) -> np.ndarray:
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, data.lower().split()), np.uint64
    )
    width = max(1, min(shingle_size, len(word_hashes)))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for shift in range(width):
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[
            shift : shift + len(hashes)
        ]
    sorted_hashes = np.sort(hashes.view(np.int64))
    return np.append(
        sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]
    )
