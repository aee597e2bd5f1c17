"""Document fingerprinting with closed syncmers, implemented in pure Spark SQL.

A k-mer, here ``k`` consecutive words, is a closed syncmer if its smallest s-mer (``s`` consecutive
words) is its first or last (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection
depends only on the k-mer, so a passage yields the same anchors at any position. About two in
``k - s + 1`` k-mers are anchors, and texts that share ``2k - s - 1`` consecutive words share one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    concat_ws,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.expressions import index_range, let, null_to_empty

# These ranges exclude Thai, Lao, kana and Han. Those scripts are written without spaces, so each
# character is treated as a word.
_WORD_PATTERN = r"[!-\x{0DFF}\x{0F00}-\x{303F}\x{A000}-\x{10FFFF}]+|\S"


def with_fingerprint(
    documents: DataFrame, k: int = 7, s: int = 2, text: str = "text"
) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the ``closed_syncmers`` of each row's text.

    Rows are processed independently, without a shuffle. Duplicate rows get the same fingerprint.
    """
    return documents.withColumn("fingerprint", closed_syncmers(text, k, s))


def closed_syncmers(text: Column | str, k: int = 7, s: int = 2) -> Column:
    """Return a text's anchors in order, each with a zero-based word ``position`` and a ``hash``.

    A k-mer also qualifies if its first or last s-mer ties for the minimum. A text too short to
    contain a syncmer yields a single anchor. A null text or one without words yields none.
    """
    if not 1 <= s <= k - 3:
        raise ValueError(
            f"The inner length must be from 1 to k - 3 = {k - 3}, unlike {s}"
        )
    last = k - s

    def hash_smers(words: Column) -> Column:
        smers = words
        for shift in range(1, s):
            smers = zip_with(
                smers, _drop_first(words, shift), lambda acc, word: xxhash64(acc, word)
            )
        return smers if s > 1 else transform(words, lambda word: xxhash64(word))

    def select_anchors(hashes: Column) -> Column:
        def is_closed(pos: Column) -> Column:
            interior = (hashes[pos + n] for n in range(1, last))
            return least(hashes[pos], hashes[pos + last]) <= least(*interior)

        def build_anchor(pos: Column) -> Column:
            return _anchor_struct(
                pos, xxhash64(*(hashes[pos + n] for n in (*range(0, last, s), last)))
            )

        def with_fallback_anchor(anchors: Column) -> Column:
            fallback = array(_anchor_struct(lit(0), xxhash64(hashes)))
            return when((size(anchors) == 0) & (size(hashes) > 0), fallback).otherwise(
                anchors
            )

        starts = F.filter(index_range(size(hashes) - (k - 1)), is_closed)
        return let(transform(starts, build_anchor), with_fallback_anchor)

    return let(
        let(regexp_extract_all(null_to_empty(text), lit(_WORD_PATTERN), 0), hash_smers),
        select_anchors,
    )


def likeness(one: Column, other: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1. Two empty fingerprints score 1.

    This is the Dice coefficient over anchors and pairs of consecutive anchors. A pair matches only
    if its spacing is the same, so shifting a passage barely lowers the score, while the same
    anchors in a different arrangement count for half.
    """

    def dice(features: Column) -> Column:
        overlap = size(array_intersect(features[0], features[1]))
        return coalesce(
            try_divide(2 * overlap, size(features[0]) + size(features[1])), lit(1.0)
        )

    return let(transform(array(one, other), _extract_features), dice)


def matching_positions(one: Column, other: Column) -> Column:
    """Return the sorted ``position`` and ``other_position`` pairs of anchors in both fingerprints.

    A copied passage appears as a run of pairs with a constant offset. A repeated anchor is matched
    once, at its first occurrence in each text.
    """
    left_tagged = transform(one, lambda a: _tag_hash(a["hash"], 0, -a["position"]))
    right_tagged = transform(other, lambda a: _tag_hash(a["hash"], 1, a["position"]))

    def find_matches(merged: Column) -> Column:
        def match_at(i: Column) -> Column:
            left, right = merged[i], merged[i + 1]
            positions = struct(
                (-left["at"]).alias("position"), right["at"].alias("other_position")
            )
            return when(
                (left["hash"] == right["hash"]) & (left["side"] < right["side"]),
                positions,
            )

        return F.filter(transform(index_range(size(merged) - 1), match_at), isnotnull)

    return sort_array(let(sort_array(concat(left_tagged, right_tagged)), find_matches))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as 'position:hash' entries, showing each hash's upper 32 bits in hex."""

    def format_anchor(anchor: Column) -> Column:
        return concat_ws(
            ":", anchor["position"], F.hex(shiftrightunsigned(anchor["hash"], 32))
        )

    return array_join(transform(fingerprint, format_anchor), " ")


def _anchor_struct(position: Column, kmer_hash: Column) -> Column:
    return struct(position.alias("position"), kmer_hash.alias("hash"))


def _tag_hash(kmer_hash: Column, side: int, position: Column) -> Column:
    return struct(
        kmer_hash.alias("hash"), lit(side).alias("side"), position.alias("at")
    )


def _drop_first(items: Column, n: int) -> Column:
    return F.slice(items, n + 1, size(items))


def _extract_features(anchors: Column) -> Column:
    def hash_pair(anchor: Column, next_anchor: Column) -> Column:
        return xxhash64(
            anchor["hash"],
            next_anchor["hash"],
            next_anchor["position"] - anchor["position"],
        )

    return array_union(
        anchors["hash"], zip_with(anchors, _drop_first(anchors, 1), hash_pair)
    )
