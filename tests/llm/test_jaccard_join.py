"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from fractions import Fraction
from itertools import combinations

import pytest

from starmart.llm import jaccard_join
from starmart.llm.jaccard_join import drop_near_duplicates, similarity_groups
from starmart.llm.queries import near_duplicate_groups
from starmart.llm.statements import NEAR_DUPLICATE_GROUPS
from tests.comparing import assert_same_rows, run_sql, tuples
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    prose,
    split_words,
    with_conflicting_columns,
)
from tests.samples import make_df


def brute_force_jaccard_join(texts, width, threshold):
    def build_shingles(text):
        words = split_words(lower_ascii(text))
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}

    shingle_sets = list(map(build_shingles, texts))
    min_similarity = Fraction(str(threshold))
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= min_similarity * len(left | right):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            components,
            degrees,
            strict=True,
        )
    )


def apply_random_edits(random, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = random.randrange(len(words))
        words[pos : pos + random.randint(0, 2)] = prose(
            random, random.randint(0, 2)
        ).split()
    return " ".join(words)


def generate_near_duplicate_texts(random):
    """Generate independent and chained edits, shared passages, duplicates and repetitive texts."""
    passage = prose(random, 60)
    texts = list(EDGE_CASE_TEXTS * 2)
    for size in (8, 40, 150):
        base = prose(random, size)
        texts += [
            apply_random_edits(random, base, random.randint(0, 4)) for _ in range(45)
        ]
    for _ in range(40):
        texts.append(apply_random_edits(random, texts[-1], 1))
    texts += [
        f"{passage} {prose(random, random.choice([1, 3, 6, 9, 80]))}" for _ in range(50)
    ]
    texts += [
        " ".join(random.choices("abC", k=random.randint(1, 60))) for _ in range(80)
    ]
    texts += [prose(random, 100) for _ in range(20)]
    return random.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("words", "threshold", "block_sets"),
    [(4, 0.85, 4), (5, 0.8, 1024), (2, 0.5, 16), (3, 1, 4)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, random, words, threshold, block_sets
):
    texts = generate_near_duplicate_texts(random)
    groups_df = similarity_groups(documents(spark, texts), words, threshold, block_sets)
    assert tuples(groups_df) == brute_force_jaccard_join(texts, words, threshold)


@pytest.mark.parametrize(("words", "threshold"), [(5, 0.8), (2, 0.6)])
def test_groups_match_brute_force_without_link_counts(spark, random, words, threshold):
    texts = generate_near_duplicate_texts(random)
    groups_df = similarity_groups(
        documents(spark, texts), words, threshold, 8, count_links=False
    )
    assert tuples(groups_df) == [
        row[:3] for row in brute_force_jaccard_join(texts, words, threshold)
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(
    shuffling_spark, random
):
    words = [f"w{n}" for n in range(23)]
    long_text = prose(random, 60_000)
    texts = [" ".join(words), " ".join(words[:20]).upper(), " ".join(words[4:])]
    texts += [
        long_text,
        f"{long_text} {prose(random, 9_000)}",
        f"{long_text} {prose(random, 30_000)}",
    ]
    groups = tuples(similarity_groups(documents(shuffling_spark, texts), 4, 0.85))
    assert [component for _, _, component, _ in groups] == [0, 0, 2, 3, 3, 5]


def test_large_near_duplicate_and_shared_passage_groups_skip_pairwise_comparison(
    spark, random, monkeypatch
):
    def compare_blocks_spy(block_pairs, threshold):
        compared_pairs.extend(
            tuples(block_pairs.select("one.members.set_id", "other.members.set_id"))
        )
        return original_compare_blocks(block_pairs, threshold)

    compared_pairs = []
    original_compare_blocks = jaccard_join.compare_blocks
    monkeypatch.setattr(jaccard_join, "compare_blocks", compare_blocks_spy)
    base = prose(random, 400)
    passage = prose(random, 100)
    near_duplicates = [
        base,
        *(apply_random_edits(random, base, 1) for _ in range(1999)),
    ]
    below_threshold = [
        " ".join([passage, *(f"{n}.{word}" for word in range(18))]) for n in range(2000)
    ]
    groups_df = similarity_groups(
        documents(spark, near_duplicates + below_threshold), block_sets=16
    )
    expected = [(0, 1999)] * 2000 + [(doc_id, 0) for doc_id in range(2000, 4000)]
    assert tuples(groups_df.select("component_id", "n_links")) == expected
    assert compared_pairs == [([2000], [2000])]


def test_handles_null_keys_duplicate_keys_and_conflicting_columns(spark, random):
    a, b, c = sorted(prose(random, 50) for _ in range(3))
    docs = [
        (1, a),
        (1, c),
        (2, c),
        (3, a),
        (4, b),
        (4, b),
        (5, None),
        (6, None),
        (None, a),
        (None, a),
    ]
    docs = with_conflicting_columns(
        make_df(spark, docs, COLUMNS), "size", "tokens", "component_id", "rank"
    )
    assert tuples(similarity_groups(docs).drop("n_shingles")) == [
        *[(None, None, 0)] * 2,
        *[(1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 6, 0)],
    ]
    expected = [(None, a), (None, a), (1, c), (3, a), (4, b), (5, None), (6, None)]
    assert tuples(drop_near_duplicates(docs)) == [
        (*row, *["extra"] * 5) for row in expected
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicate_groups_match_reference_sql(spark, medium_dir):
    expected = run_sql(NEAR_DUPLICATE_GROUPS, medium_dir)
    assert_same_rows(near_duplicate_groups(spark, medium_dir), expected)
