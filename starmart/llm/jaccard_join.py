"""Exact Jaccard similarity self-join on word shingles, using set-relation skipping.

Both skipping techniques follow Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact
Set Similarity Join" (2017). No step samples or truncates the data:

1. Prefilter documents that have too many unique shingles to link with any other.
2. Deduplicate identical sets and sort each set's tokens by ascending frequency. Sets of equal size
   that differ only in unique tokens share a signature (``twin``) and one representative's results.
3. Assign each set to a cluster (``family``) whose pivot shares one of its prefix tokens, and store
   it as a diff against that pivot. A large group of near-duplicates collapses into a few families.
4. Build the prefix index over families instead of sets. Each posting list is split into blocks by
   set size and sorted by position, so a probe can skip entire blocks and the tails of the rest.
5. Derive every overlap, within a family and between candidate family pairs, from the pivots'
   overlap and the diffs. Sets very close to their pivot skip this comparison as well.

Partial aggregation reduces hot tokens and duplicates. Joins on them read materialized tables on
both sides, so adaptive query execution splits skewed partitions. Families are split into blocks.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.expressions import (
    ceil_fraction_of,
    count_leading,
    to_exact_fraction,
    null_to_empty,
    quoted,
)
from starmart.llm.set_blocks import compare_blocks
from starmart.llm.shingles import shingle_sets
from starmart.operators.components import component_roots
from starmart.scratch import materialize, materialize_result
from starmart.session import temporary_settings

_SPARK_CONF = {
    # Every step materializes its output, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The prefilter eliminates most texts. A Bloom filter keeps them out of the next shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
}

# Sentinel size for documents that the prefilter could not rule out.
_OPEN = -1

# The prefilter inspects this multiple of the fraction of tokens that it must prove unique.
_PREFILTER_MARGIN = 1.7

_MEMBER_COLUMNS = ("set_id", "size", "copies", "added", "missing")

# A member's weight is this base plus its diff size, bounding both members and tokens per block.
_MEMBER_WEIGHT = 256


def similarity_groups(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 1024,
    count_links: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each integer ``key``.

    Two documents are linked if the Jaccard similarity of their ``shingle_sets`` is at least the
    threshold. ``n_links`` counts a document's links, including exact duplicates. ``component_id``
    is the smallest key in its connected component. Shingles are compared by 64-bit hash, and each
    task compares two blocks of about ``block_sets`` sets at a time. If ``count_links`` is false,
    ``n_links`` is omitted and sets already connected through their pivot are not compared.

    Texts that are null or contain no words have no links. Duplicate keys are treated as one
    document with the lexicographically greatest text. Each row with a null key is returned
    unlinked, with a null component. Other columns are ignored.
    """
    spark = documents.sparkSession
    share = to_exact_fraction(threshold)
    texts = documents.select(
        col(key).cast("long").alias("doc_id"), null_to_empty(text).alias("text")
    )
    with temporary_settings(spark, _SPARK_CONF):
        run_join = partial(
            _similarity_join, texts, words, share, block_sets, count_links
        )
        groups = materialize_result(spark, run_join).withColumnRenamed("doc_id", key)
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each of the ``similarity_groups``, with all columns.

    Unlinked rows and rows with a null key are retained.
    """
    groups = similarity_groups(
        documents, words, threshold, count_links=False, key=key, text=text
    )
    duplicate_keys = materialize(
        groups.where(col(key) != col("component_id")).select(key)
    )
    retained_docs = documents.where(isnotnull(key)).join(
        duplicate_keys, key, "left_anti"
    )
    return documents.where(isnull(key)).unionByName(
        _deduplicate_by_key(retained_docs, key, text)
    )


def _similarity_join(
    texts: DataFrame, words: int, share: Fraction, block_sets: int, count_links: bool
) -> DataFrame:
    keyed_docs = texts.where(isnotnull("doc_id"))
    prefiltered = materialize(_prefilter_documents(keyed_docs, words, share))
    candidates = keyed_docs.join(
        prefiltered.where(col("size") == _OPEN), "doc_id", "left_semi"
    )
    sets = materialize(
        shingle_sets(_deduplicate_by_key(candidates, "doc_id", "text"), words)
    )
    distinct_sets = materialize(_deduplicate_sets(sets))
    sorted_sets = _sort_tokens_by_frequency(distinct_sets, share)

    families = _assign_families(sorted_sets, share)
    members = _diff_against_pivots(sorted_sets, families, share, count_links)
    family_pairs = _probe_index(
        _extract_prefixes(sorted_sets, share).join(families, "set_id"), share
    )
    block_pairs = _build_block_pairs(
        _split_into_blocks(members, sorted_sets, block_sets), family_pairs
    )
    links = materialize(
        compare_blocks(block_pairs, share).unionByName(_link_cores(members))
    )

    components = _resolve_components_by_digest(
        distinct_sets, sorted_sets, _resolve_components_by_signature(families, links)
    )
    resolved_docs = sets.drop("tokens").join(components, "digest", "left")
    singletons = prefiltered.where(col("size") != _OPEN)
    null_key_docs = shingle_sets(texts.where(isnull("doc_id")), words).select(
        "doc_id", "size"
    )
    return resolved_docs.unionByName(
        singletons.union(null_key_docs), allowMissingColumns=True
    ).select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _deduplicate_by_key(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Keep the row with the greatest text per key. Spark also applies this before the shuffle."""
    rank_col = "_" * max(map(len, rows.columns)) + "rank"
    window = Window.partitionBy(key).orderBy(desc(text))
    ranked = rows.withColumn(rank_col, row_number().over(window))
    return ranked.where(col(rank_col) == 1).select(*map(quoted, rows.columns))


def _prefilter_documents(texts: DataFrame, words: int, share: Fraction) -> DataFrame:
    """Return each ``doc_id`` with its set ``size`` if it provably has no links, else ``_OPEN``.

    A linked set shares at least the threshold fraction of its tokens, so a set is ruled out if more
    than ``1 - share`` of them are unique. Inspecting a fixed, somewhat larger fraction of the hash
    space proves this for most texts without shuffling the other tokens. The rest remain candidates.
    """
    partial_sets = shingle_sets(
        texts, words, hash_share=_PREFILTER_MARGIN * float(1 - share)
    )
    doc_aggs = (F.max(name).alias(name) for name in ("doc_id", "size"))
    tokens = partial_sets.select("doc_id", "size", explode("tokens").alias("token"))
    token_stats = tokens.groupBy("token").agg(count("*").alias("sets"), *doc_aggs)
    unique_counts = (
        token_stats.where(col("sets") == 1).groupBy("doc_id", "size").count()
    )
    size = col("size")
    singletons = unique_counts.where(
        size - col("count") < ceil_fraction_of(size, share)
    )
    rows = texts.select("doc_id").unionByName(
        singletons.drop("count"), allowMissingColumns=True
    )
    has_one_text = count_if(size.isNull()) == 1
    size_or_sentinel = coalesce(when(has_one_text, F.max(size)), lit(_OPEN))
    return rows.groupBy("doc_id").agg(size_or_sentinel.alias("size"))


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets, using the smallest ID as ``set_id`` and counting ``copies``."""
    return (
        sets.where(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("copies"),
            first("tokens").alias("tokens"),
        )
    )


def _sort_tokens_by_frequency(distinct_sets: DataFrame, share: Fraction) -> DataFrame:
    """Sort each set's shared ``tokens`` by ascending frequency, dropping sets with too few to link.

    Sets with the same size and shared tokens get the same ``twin`` signature.
    """
    postings = distinct_sets.select(
        "set_id", "size", "copies", explode("tokens").alias("token")
    )
    shared_tokens = materialize(
        postings.groupBy("token").count().where(col("count") > 1)
    )
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    sorted_sets = (
        postings.join(shared_tokens, "token")
        .repartition("set_id")
        .groupBy("set_id", "size", "copies")
        .agg(sorted_tokens.alias("tokens"), count("*").alias("shared"))
    )
    linkable = sorted_sets.where(col("shared") >= ceil_fraction_of(col("size"), share))
    signature = struct(
        *(xxhash64(lit(salt), "size", "tokens").alias(salt) for salt in "ab")
    )
    return materialize(linkable.withColumn("twin", signature))


def _extract_prefixes(sets: DataFrame, share: Fraction) -> DataFrame:
    """Explode each set's prefix, sized so that any two linked sets share a prefix token."""
    prefix_length = (col("shared") - ceil_fraction_of(col("size"), share) + 1).cast(
        "int"
    )
    tokens = posexplode(F.slice("tokens", 1, prefix_length)).alias("index", "token")
    return sets.select("set_id", "size", "shared", tokens)


def _assign_families(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return a representative ``set_id``, total ``copies`` and ``family`` per ``twin`` signature.

    A family is identified by its pivot: the set with the lowest fraction of unique tokens among
    those sharing a prefix token. The choice of pivot affects performance but not the links.
    """
    size = col("size")
    shared = col("shared")
    prefixes = _extract_prefixes(sets, share)
    pivot_rank = struct(
        (1 - shared / size).alias("own"), xxhash64("set_id").alias("lot"), "set_id"
    )
    token_pivots = materialize(
        prefixes.groupBy("token").agg(F.min(pivot_rank).alias("bid"))
    )
    set_pivots = (
        prefixes.join(token_pivots, "token")
        .groupBy("set_id")
        .agg(F.min("bid").alias("bid"))
    )
    links_within_signature = (
        shared >= ceil_fraction_of(2 * size - shared, share)
    ).alias("twins_link")
    return materialize(
        sets.join(set_pivots, "set_id")
        .groupBy("twin", links_within_signature)
        .agg(
            F.min("set_id").alias("set_id"),
            F.sum("copies").alias("copies"),
            F.min("bid.set_id").alias("family"),
        )
    )


def _select_pivots(sets: DataFrame) -> DataFrame:
    pivots = sets.select("set_id", sort_array("tokens"), "size")
    return pivots.toDF("family", "pivot", "pivot_size")


def _diff_against_pivots(
    sets: DataFrame, families: DataFrame, share: Fraction, count_links: bool
) -> DataFrame:
    """Encode each family member as the tokens ``added`` and ``missing`` relative to its pivot.

    Members flagged ``core`` need not be compared with each other. With ``count_links``, these are
    the sets within half the allowed Jaccard distance of the pivot, which all link by the triangle
    inequality. Otherwise they are all sets that link with the pivot and are therefore connected.
    """
    joined = (
        sets.drop("copies")
        .join(families, "set_id")
        .join(_select_pivots(sets), "family")
    )
    diffs = joined.withColumns(
        {
            "added": array_except("tokens", "pivot"),
            "missing": array_except("pivot", "tokens"),
        }
    )
    overlap = F.size("pivot") - F.size("missing")
    if count_links:
        min_overlap = ceil_fraction_of(col("size") + F.size("missing"), (1 + share) / 2)
    else:
        min_overlap = ceil_fraction_of(col("size") + col("pivot_size") - overlap, share)
    return materialize(
        diffs.select("family", (overlap >= min_overlap).alias("core"), *_MEMBER_COLUMNS)
    )


def _link_cores(members: DataFrame) -> DataFrame:
    """Return the links within each core, regardless of size, in the ``compare_blocks`` schema."""
    cores = members.where("core")
    totals = cores.groupBy("family").agg(
        F.sum("copies").alias("all"), F.min("set_id").alias("hub")
    )
    neighbor_count = (col("all") - col("copies")).alias("partners")
    return cores.join(materialize(totals), "family").select(
        "set_id", neighbor_count, "hub"
    )


def _split_into_blocks(
    members: DataFrame, sets: DataFrame, block_sets: int
) -> DataFrame:
    """Split each family into core and non-core blocks, each keyed by its smallest ``set_id``."""
    weight = F.sum(_MEMBER_WEIGHT + F.size("added") + F.size("missing"))
    n_blocks = ceil(weight / (_MEMBER_WEIGHT * block_sets)).alias("blocks")
    block_counts = materialize(members.groupBy("family", "core").agg(n_blocks))
    member = struct(*_MEMBER_COLUMNS)
    blocks = (
        members.join(block_counts, ["family", "core"])
        .withColumn(
            "part", struct("family", "core", pmod(xxhash64("set_id"), "blocks"))
        )
        .groupBy("part")
        .agg(F.min("set_id").alias("block_id"), collect_list(member).alias("members"))
        .select("part.family", "part.core", "block_id", "members")
    )
    content = struct("pivot", "members").alias("content")
    return materialize(
        blocks.join(_select_pivots(sets), "family").select(
            "family", "core", "block_id", content
        )
    )


def _probe_index(prefixes: DataFrame, share: Fraction) -> DataFrame:
    """Return candidate pairs of distinct families, as ``family`` and ``other_family``.

    A family's index entry for a token uses the most permissive bounds among its members: the
    smallest size and the most tokens remaining from that position. If this is the first common
    token of two sets, their overlap cannot exceed the tokens remaining in either.
    """
    remaining = col("shared") - col("index")
    entries = materialize(
        prefixes.groupBy("token", "family").agg(
            F.min("size").alias("size"), F.max(remaining).alias("left")
        )
    )
    by_position = sort_array(collect_list(struct("left", "family")), asc=False)
    index = materialize(
        entries.groupBy("token", col("size").alias("block_size")).agg(
            by_position.alias("block")
        )
    )
    min_overlap = ceil_fraction_of(col("size") + col("block_size"), share / (1 + share))
    # Probe from the larger side of each pair. Skip a block if its first entry cannot qualify.
    can_overlap = least("left", col("block")[0]["left"]) >= min_overlap
    candidate_blocks = (
        entries.join(index, "token").where("block_size <= size").where(can_overlap)
    )
    n_eligible = count_leading(col("block"), lambda entry: entry["left"] >= min_overlap)
    eligible_families = F.slice("block", 1, n_eligible)["family"]
    pairs = candidate_blocks.select(
        "family", explode(eligible_families).alias("found")
    ).where("family <> found")
    canonical_pairs = pairs.select(
        least("family", "found"), greatest("family", "found")
    )
    return canonical_pairs.toDF("family", "other_family").distinct()


def _build_block_pairs(blocks: DataFrame, family_pairs: DataFrame) -> DataFrame:
    """Return the contents of every pair of blocks to compare, as ``one`` and ``other``.

    Blocks are paired by ID before their contents are joined, to spread a family's pairs over tasks.
    """
    ids = blocks.select("family", "core", "block_id")
    other_ids = ids.toDF("other_family", "other_core", "other_id")
    self_pairs = ids.where("NOT core").select("family", "family").distinct()
    is_cross_family = col("family") != col("other_family")
    is_canonical_pair = ~col("core") & (
        col("other_core") | (col("block_id") <= col("other_id"))
    )
    pairs = (
        family_pairs.union(self_pairs)
        .join(ids, "family")
        .join(other_ids, "other_family")
    )
    contents = blocks.select("block_id", "content")
    return (
        pairs.where(is_cross_family | is_canonical_pair)
        .join(contents.toDF("block_id", "one"), "block_id")
        .join(contents.toDF("other_id", "other"), "other_id")
        .select("one", "other")
    )


def _resolve_components_by_signature(
    families: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the component ``root`` and link counts for each ``twin`` signature that has links."""
    roots = component_roots(links.select("set_id", "hub")).toDF("set_id", "root")
    neighbor_counts = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    return materialize(
        families.join(neighbor_counts, "set_id", "left")
        .join(roots, "set_id", "left")
        .where(col("twins_link") | (col("partners") > 0))
        .select(
            "twin",
            coalesce("root", "set_id").alias("root"),
            "partners",
            when(col("twins_link"), col("copies")).alias("linked_twins"),
        )
    )


def _resolve_components_by_digest(
    distinct_sets: DataFrame, sets: DataFrame, signature_components: DataFrame
) -> DataFrame:
    """Return the component ``root`` and per-document ``n_links`` for each set ``digest``."""
    linked = sets.select("set_id", "twin").join(signature_components, "twin")
    n_links = coalesce("linked_twins", "copies") - 1 + zeroifnull("partners")
    return materialize(
        distinct_sets.join(linked, "set_id", "left").select(
            "digest", coalesce("root", "set_id").alias("root"), n_links.alias("n_links")
        )
    )
