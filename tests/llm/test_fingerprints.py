"""Tests for closed syncmer fingerprints and fingerprint-based text comparison."""

import pytest
from pyspark.sql.functions import col, concat, xxhash64

from starmart.llm.fingerprints import (
    closed_syncmers,
    format_fingerprint,
    likeness,
    matching_positions,
    with_fingerprint,
)
from tests.comparing import tuples
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.samples import make_df


def compute_fingerprints(spark, texts, **kwargs):
    rows = (
        with_fingerprint(documents(spark, texts), **kwargs).orderBy("doc_id").collect()
    )
    return [list(map(tuple, row.fingerprint)) for row in rows]


def compare_pairs(spark, compare_fn, pairs):
    df = make_df(spark, pairs, "one STRING, other STRING")
    return [
        row[0]
        for row in df.select(compare_fn(*map(closed_syncmers, df.columns))).collect()
    ]


def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, random):
    words = random.choices("abcd", k=300)
    pairs_df = make_df(
        spark, [(a, b) for a in "abcd" for b in "abcd"], "a STRING, b STRING"
    )
    hash_by_smer = dict(pairs_df.select(concat("a", "b"), xxhash64("a", "b")).collect())
    hashes = [hash_by_smer["".join(words[i : i + 2])] for i in range(299)]
    expected = [
        i for i in range(294) if min(hashes[i : i + 6]) in (hashes[i], hashes[i + 5])
    ]
    (anchors,) = compute_fingerprints(spark, [" ".join(words)])
    assert [position for position, _ in anchors] == expected


def test_anchors_are_context_independent(spark, random):
    passage = prose(random, 60)
    standalone, embedded = compute_fingerprints(
        spark, [passage, f"{prose(random, 17)}\n{passage} {prose(random, 9)}"]
    )
    assert [
        (pos - 17, kmer) for pos, kmer in embedded if 17 <= pos <= 17 + 60 - 7
    ] == standalone


def test_long_text_has_bounded_anchor_gaps_and_expected_density(spark, random):
    (anchors,) = compute_fingerprints(spark, [prose(random, 200_000)])
    positions = [-1, *(position for position, _ in anchors), 200_000 - 6]
    assert max(b - a for a, b in zip(positions, positions[1:], strict=False)) <= 5
    assert len(anchors) / 200_000 == pytest.approx(1 / 3, abs=0.01)


def test_short_texts_have_one_anchor_and_blank_texts_have_none(spark):
    fingerprints = compute_fingerprints(
        spark, [None, "", " \n", "one", "one two", "two one", "漢字かな" * 9]
    )
    assert list(map(len, fingerprints[:6])) == [0, 0, 0, 1, 1, 1]
    assert fingerprints[4] != fingerprints[5] and len(fingerprints[6]) > 1


def test_similarity_is_proportional_to_overlap(spark, random):
    a, b, c = (prose(random, 600) for _ in range(3))
    pairs = [
        (a, a),
        (a, f"so {a}"),
        (f"{a} {b}", f"{a} {c}"),
        (a, b),
        (a, None),
        (None, ""),
    ]
    assert compare_pairs(spark, likeness, pairs) == pytest.approx(
        [1, 1, 0.5, 0, 0, 1], abs=0.04
    )
    assert set(
        compare_pairs(
            spark, likeness, [(text, text) for text in [*EDGE_CASE_TEXTS, "x " * 50]]
        )
    ) == {1}


def test_copied_passage_matches_at_constant_offset(spark, random):
    passage = prose(random, 80)
    pairs = [
        (f"{prose(random, 5)} {passage}", f"{prose(random, 30)} {passage} {passage}"),
        (None, "a"),
    ]
    matches, null_text_matches = compare_pairs(spark, matching_positions, pairs)
    assert len(matches) > 15 and {
        right_pos - left_pos for left_pos, right_pos in matches
    } == {25}
    assert null_text_matches == []


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    df = with_conflicting_columns(
        make_df(spark, [(None, "a b")] * 2, COLUMNS), "fingerprint", "position", "hash"
    )
    first, second = tuples(
        with_fingerprint(df).select("hash", format_fingerprint(col("fingerprint")))
    )
    assert first == second and first[0] == "extra" and first[1].startswith("0:")
    assert with_fingerprint(df.limit(0)).isEmpty()


def test_fingerprinting_does_not_use_python_worker(spark, small_dir):
    assert not uses_python_worker(
        with_fingerprint(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )


def test_smer_must_be_shorter_than_kmer(spark):
    with pytest.raises(ValueError, match="inner length"):
        closed_syncmers("text", k=3, s=3)
