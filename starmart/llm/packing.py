"""Pack tokenized documents into training sequences using best-two-fit bin packing.

The algorithm is from Friesen and Langston ("Analysis of a Compound Bin Packing Algorithm", 1991).
Pieces of equal length are interchangeable, so it runs on a length histogram whose size is bounded
by the sequence capacity. The corpus is therefore packed as tightly as on a single machine, and each
piece is then assigned to a slot by its global rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starmart.llm.batches import (
    SMALL_BATCH_CONF,
    unflatten_bytes,
    lengths_to_offsets,
    iter_batch_slices,
)
from starmart.llm.bpe import Vocabulary, sanitize_text
from starmart.llm.ordering import with_exclusive_prefix_sum
from starmart.scratch import materialize
from starmart.session import temporary_settings

SEQUENCE_TOKENS = 2048

_ID_BYTES = 4
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "offset",
)


def tokenize_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``key``, ``piece``, ``start``, ``length`` and ``token_ids`` (little-endian 32-bit
    integers). A document's first piece holds the remainder and all later pieces are full. A null or
    empty text yields only ``end_id``. Rows are processed independently, so null and duplicate keys
    pass through. Other columns are ignored.
    """
    piece_schema = StructType.fromDDL(
        "piece INT, start LONG, length LONG, token_ids BINARY"
    )
    schema = StructType([documents.select(key).schema[0], *piece_schema])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "text"):
            encoded = vocabulary.encode(batch["text"])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            )
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            piece_counts = -(-token_counts // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx)) - lengths_to_offsets(piece_counts)[row_idx]
            )
            end = (
                token_counts[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(0, end - capacity)
            token_bytes = unflatten_bytes(
                ids.astype("<u4"), _ID_BYTES * lengths_to_offsets(end - start)
            )
            columns = [
                piece_idx.astype(np.int32),
                start,
                end - start,
                token_bytes.cast(pa.binary()),
            ]
            yield pa.record_batch([batch["key"].take(row_idx), *columns], schema.names)

    return (
        documents.select(key, sanitize_text(text))
        .toDF("key", "text")
        .mapInArrow(tokenize_batches, schema)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    keys: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Pieces of equal ``length`` are ordered by a hash of their ``keys``, which mixes the corpus
    deterministically. Every row is assigned exactly once, even with null or duplicate keys. A
    length outside 1 to ``capacity`` raises ``ValueError``. The added columns replace any existing
    columns with the same names.
    """
    with_row_ids = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("whole"),
        col("length").cast("long"),
        xxhash64(*keys).alias("lot"),
        monotonically_increasing_id().alias("row"),
    )
    # Materializing the pieces triggers the upstream tokenizer.
    with temporary_settings(pieces.sparkSession, SMALL_BATCH_CONF):
        materialized = materialize(with_row_ids)
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(length_counts, capacity)
    )

    ranked = with_exclusive_prefix_sum(
        materialized.drop("whole"), ["length", "lot", "row"], lit(1), "rank"
    )
    rank_in_slot = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    sequences_before = call_function("div", rank_in_slot, per_sequence)
    assignments = (
        ranked.join(broadcast(slots), "length")
        .where((rank_in_slot >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row",
            (col("first_sequence") + sequences_before).alias("sequence_id"),
            (col("offset") + rank_in_slot % per_sequence * col("length")).alias(
                "offset"
            ),
        )
    )
    return materialized.join(assignments, "row").select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the piece ``lengths`` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.length").alias("lengths"),
    )


def best_two_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern, as piece counts by length, with the number of sequences using it.

    A pattern repeats until too few pieces of one of its lengths remain, which at least halves that
    length's count. Any corpus therefore has at most about ``capacity * log2(capacity)`` patterns.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    while remaining.any():
        pattern = _fill_sequence(remaining.copy(), capacity)
        repeats = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _fill_sequence(remaining: np.ndarray, free_space: int) -> Counter:
    """Greedily pack the longest pieces, then swap the shortest for a pair if that fits better."""
    pattern = Counter()
    while len(fitting_lengths := np.flatnonzero(remaining[: free_space + 1])):
        length = int(fitting_lengths[-1])
        pattern[length] = min(int(remaining[length]), free_space // length)
        remaining[length] -= pattern[length]
        free_space -= pattern[length] * length
    shortest = min(pattern)
    pair = _find_best_fit_pair(remaining, free_space + shortest)
    if sum(pair) > shortest:
        return pattern - Counter([shortest]) + Counter(pair)
    return pattern


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available lengths that best fill ``free_space``, or ``()`` if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for later gaps.
    """
    lengths = np.flatnonzero(remaining[: free_space + 1])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return ()
    return int(longer[sums.argmax()]), int(shorter[sums.argmax()])


def _build_slot_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a table that assigns a range of piece ranks to each length in each packing pattern."""
    lengths = sorted(length_counts)
    next_rank = dict(
        zip(
            lengths,
            lengths_to_offsets([length_counts[n] for n in lengths]),
            strict=False,
        )
    )
    slots, sequence_id = [], 0
    for pattern, repeats in best_two_fit(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] = first_rank + count * repeats
            slots.append(
                (length, first_rank, next_rank[length], sequence_id, count, offset)
            )
            offset += count * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), _SLOT_COLUMNS)
