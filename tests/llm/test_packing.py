"""Tests for splitting tokenized documents into pieces and packing them into sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from starmart.llm.queries import packed_pieces
from tests.comparing import tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    prose,
    read_document_texts,
    with_conflicting_columns,
)
from tests.samples import make_df

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def check_sequence_lengths(rows, capacity):
    """Assert that IDs and offsets are contiguous and capacity is respected; return the lengths."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_replaces_shortest_piece_with_tighter_fitting_pair():
    # Greedy packing alone would produce three sequences: 5 + 4, 3 + 3 + 3 and 2.
    assert list(best_two_fit({5: 1, 4: 1, 3: 3, 2: 1}, capacity=10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_packs_each_piece_once_with_bounded_pattern_count(counts):
    plan = list(best_two_fit(counts, capacity=40))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert 0 < sum(pattern.elements()) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == counts
    assert len(plan) <= 6 * len(counts)


def test_sequences_preserve_all_document_tokens_in_order(
    shuffling_spark, vocabulary, random
):
    boundary_texts = [" a" * num_tokens for num_tokens in (62, 63, 64, 127, 128)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        prose(random, 20_000),
        *(prose(random, n) for n in range(40)),
    ]
    df = with_conflicting_columns(
        documents(shuffling_spark, texts), "piece", "length", "key"
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(df, vocabulary, end_id=0, capacity=64), capacity=64
    )
    pieces = packed_df.orderBy("doc_id", "piece").collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(check_sequence_lengths(pieces, 64)) == sorted(
        sum(s.lengths) for s in sequences.values()
    )

    ids_by_doc = defaultdict(list)
    for row in pieces:
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id].token_ids, "<u4")
        ids_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert ids_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in enumerate(texts)
    }


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    df = make_df(spark, [(None, None, 3)] * 300 + [(1, 0, 1)] * 100, PIECES_SCHEMA)
    df = with_conflicting_columns(df, "offset", "rank", "row", "whole", "lot")
    packed_rows = pack_pieces(df, capacity=10).collect()
    assert check_sequence_lengths(packed_rows, 10) == [10] * 100
    assert {(row.rank, row.row, row.whole) for row in packed_rows} == {("extra",) * 3}
    assert pack_pieces(df.limit(0)).isEmpty()


def test_packing_is_independent_of_input_partitioning(spark, random):
    df = make_df(
        spark, [(n, 0, random.randint(1, 20)) for n in range(500)], PIECES_SCHEMA
    )
    assert tuples(pack_pieces(df.coalesce(1), 20)) == tuples(
        pack_pieces(df.repartition(7), 20)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(make_df(spark, [(1, 0, length)], PIECES_SCHEMA), capacity=10)


def test_corpus_packs_into_near_optimal_sequence_count(spark, medium_dir):
    ids_by_doc = {
        doc_id: [*library_ids(text), 0]
        for doc_id, text in read_document_texts(medium_dir).items()
    }
    pieces = packed_pieces(spark, medium_dir).collect()
    for row in pieces:
        expected_ids = ids_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
    sequence_lengths = check_sequence_lengths(pieces, 2048)
    assert sum(sequence_lengths) == sum(map(len, ids_by_doc.values()))
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 2048
