"""License notice detection using an exact set-similarity join of text blocks with templates.

Tokens are word bigrams, and a block matches a template if it contains enough of the template's
tokens. Both sides sort their tokens by ascending corpus frequency and are joined on their prefixes.
Length and positional filters then prune most candidates before any overlap is computed (Xiao, Wang,
Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). The scan uses only
Spark SQL and reads the texts once.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from starmart.llm.expressions import (
    nested_literal,
    to_exact_fraction,
    let,
    null_to_empty,
)
from starmart.llm.license_templates import PHRASES, TEMPLATES
from starmart.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEX_SCHEMA = (
    "ARRAY<STRUCT<label STRING, template ARRAY<STRING>, needed INT, "
    "token STRING, template_left INT>>"
)


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``n_words``, exactly matched ``phrases`` and matching ``blocks``.

    Words are runs of digits, letters and non-ASCII characters, indexed from 0 and compared ignoring
    ASCII case. A phrase is reported as ``word`` and ``label``. A block is reported as
    ``first_word``, ``last_word``, ``label`` and ``containment`` for every template whose
    containment is at least the threshold. Blocks are twice as long as the longest template and
    overlap by half, so no notice is missed at a boundary. A match is flagged ``outdone`` if another
    template matches its tokens better at the same location, such as the correct license version.

    A null or empty text has no words and no matches. Every row gets its own result, even with a
    null or duplicate key. Other columns are ignored.
    """
    template_sets = [(label, _tokens(wording)) for label, wording in templates]
    if (
        not template_sets
        or not all(tokens for _, tokens in template_sets)
        or not all(map(_split_words, phrases))
    ):
        raise ValueError(
            "Give templates of two words or more, and phrases of at least one"
        )
    vocabulary = set().union(*(tokens for _, tokens in template_sets))
    lowercased = translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    words = regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)
    features = let(
        words,
        lambda bound_words: _extract_word_features(bound_words, phrases, vocabulary),
    )
    scanned = materialize(
        documents.select(
            col(key).alias("key"),
            monotonically_increasing_id().alias("row"),
            inline(array(features)),
        )
    )
    stride = max(len(_split_words(wording)) for _, wording in templates)
    matches = _match_templates(
        _split_into_blocks(scanned, stride),
        template_sets,
        to_exact_fraction(containment),
    )
    return scanned.join(_aggregate_matches_per_row(matches), "row", "left").select(
        col("key").alias(key),
        "n_words",
        "phrases",
        coalesce("blocks", array()).alias("blocks"),
    )


def _split_words(wording: str) -> list[str]:
    return re.findall(_WORD_PATTERN, wording.encode().lower().decode())


def _tokens(wording: str) -> set[str]:
    return set(map(" ".join, pairwise(_split_words(wording))))


def _extract_word_features(
    words: Column, phrases: Mapping[str, str], vocabulary: set[str]
) -> Column:
    """Extract a text's word count, phrase matches and tokens.

    Tokens outside the template vocabulary cannot contribute to containment and are dropped.
    """
    phrase_entries = [
        {"words": _split_words(phrase), "label": label}
        for phrase, label in phrases.items()
    ]
    phrase_array = nested_literal(
        phrase_entries, "ARRAY<STRUCT<words ARRAY<STRING>, label STRING>>"
    )
    first_words = {token.split(" ")[0] for token in vocabulary} | {
        entry["words"][0] for entry in phrase_entries
    }

    def phrases_at(pos: Column) -> Column:
        matches = F.filter(
            phrase_array,
            lambda p: F.slice(words, pos + 1, F.size(p["words"])) == p["words"],
        )
        return transform(
            matches, lambda p: struct(pos.alias("word"), p["label"].alias("label"))
        )

    def token_at(pos: Column) -> Column:
        token = array_join(F.slice(words, pos + 1, 2), " ")
        return struct(pos.alias("word"), token.alias("token"))

    def build_features(positions: Column) -> Column:
        tokens = F.filter(
            transform(positions, token_at),
            lambda t: t["token"].isin(sorted(vocabulary)),
        )
        return struct(
            F.size(words).cast("long").alias("n_words"),
            flatten(transform(positions, phrases_at)).alias("phrases"),
            tokens.alias("tokens"),
        )

    candidate_positions = transform(
        words, lambda word, pos: when(word.isin(sorted(first_words)), pos)
    )
    return let(F.filter(candidate_positions, isnotnull), build_features)


def _split_into_blocks(scanned: DataFrame, stride: int) -> DataFrame:
    """Return each overlapping block's distinct ``tokens`` and the word span that they cover."""
    last_block = floor(col("word") / stride)
    occurrences = scanned.select("row", inline("tokens")).withColumn(
        "block", explode(sequence(greatest(last_block - 1, lit(0)), last_block))
    )
    return materialize(
        occurrences.groupBy("row", "block").agg(
            collect_set("token").alias("tokens"),
            F.min("word").alias("first_word"),
            (F.max("word") + 1).alias("last_word"),
        )
    )


def _match_templates(
    blocks: DataFrame,
    template_sets: Sequence[tuple[str, set[str]]],
    threshold: Fraction,
) -> DataFrame:
    """Join each block to the templates it matches, with their shared tokens in ``common``.

    The collected counts and the broadcast index have at most one row per template token.
    """
    occurrences = blocks.select(explode("tokens").alias("token"))
    counts = dict(occurrences.groupBy("token").count().collect())
    vocabulary = set().union(*(tokens for _, tokens in template_sets))
    token_order = sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))
    entries = []
    for label, tokens in template_sets:
        template, required_overlap = [t for t in token_order if t in tokens], math.ceil(
            threshold * len(tokens)
        )
        base_entry = {"label": label, "template": template, "needed": required_overlap}
        prefix = enumerate(template[: len(template) - required_overlap + 1])
        entries += [
            base_entry | {"token": t, "template_left": len(template) - pos}
            for pos, t in prefix
        ]
    index = blocks.sparkSession.range(1).select(
        inline(nested_literal(entries, _INDEX_SCHEMA))
    )

    min_overlap = min(entry["needed"] for entry in entries)
    size = F.size("tokens")
    sorted_blocks = blocks.where(size >= min_overlap).withColumn(
        "tokens",
        array_intersect(nested_literal(token_order, "ARRAY<STRING>"), "tokens"),
    )
    block_prefix = F.slice("tokens", 1, size - min_overlap + 1)
    probes = sorted_blocks.select("*", posexplode(block_prefix).alias("at", "token"))
    length_filter = size >= col("needed")
    positional_filter = least(size - col("at"), "template_left") >= col("needed")
    candidates = probes.join(broadcast(index), "token").where(
        length_filter & positional_filter
    )
    # The join emits a pair once per common prefix token. Deduplicate by keeping only the first.
    is_match = (col("common")[0] == col("token")) & (F.size("common") >= col("needed"))
    return candidates.withColumn("common", array_intersect("tokens", "template")).where(
        is_match
    )


def _aggregate_matches_per_row(matches: DataFrame) -> DataFrame:
    """Collect each row's matches and flag those superseded by a better match as ``outdone``.

    A block may contain only part of a notice, so matches in adjacent blocks are compared too.
    """
    containment = (F.size("common") / F.size("template")).alias("containment")
    match_struct = struct(
        "block", "first_word", "last_word", "label", "common", containment
    )
    center_block = explode(sequence(col("block") - 1, col("block") + 1)).alias("center")
    nearby_matches = (
        matches.select("row", center_block, match_struct.alias("found"))
        .groupBy("row", "center")
        .agg(collect_list("found").alias("rivals"))
    )

    def annotate_match(match: Column) -> Column:
        def is_better_match(other: Column) -> Column:
            match_size = F.size(match["common"])
            other_size = F.size(other["common"])
            overlap = F.size(array_intersect(match["common"], other["common"]))
            is_closer = (other["containment"] > match["containment"]) & (
                2 * overlap > match_size
            )
            is_tied_superset = (other["containment"] == match["containment"]) & (
                overlap == match_size
            )
            return is_closer | (is_tied_superset & (other_size > match_size))

        return match.dropFields("block", "common").withField(
            "outdone", exists("rivals", is_better_match)
        )

    center_matches = F.filter("rivals", lambda match: match["block"] == col("center"))
    annotated = nearby_matches.select(
        "row", explode(transform(center_matches, annotate_match)).alias("match")
    )
    return annotated.groupBy("row").agg(
        sort_array(collect_set("match")).alias("blocks")
    )
