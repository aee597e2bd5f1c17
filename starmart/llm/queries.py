"""Queries that apply the operators, with production settings, to a directory of Parquet tables.

``documents`` has ``doc_id``, ``text`` and metadata columns. ``labels`` assigns a ``quality`` of 0
or 1 to a subset of the documents. ``pages`` has ``page_id``, ``url`` and ``html``.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    log,
    sha2,
    size,
    sort_array,
)

from starmart.llm import warc
from starmart.llm.bpe import Vocabulary, round_trip
from starmart.llm.expressions import null_to_empty
from starmart.llm.jaccard_join import similarity_groups
from starmart.llm.license_scan import scan_licenses
from starmart.llm.packing import tokenize_into_pieces, pack_pieces
from starmart.llm.quality_classifier import QualityModel, classify, fit_quality_model
from starmart.llm.quality_rules import (
    MAX_REPEATED_PERCENT,
    MEASURES,
    MIN_WORDS,
    apply_rules,
)
from starmart.llm.sharding import assign_shards
from starmart.llm.url_filter import Rule, classify_urls
from starmart.scratch import new_scratch_path

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from a local directory, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL, and report the matching rule or terms."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "term_weight",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and run the rule cascade for each document.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    evaluated = apply_rules(documents, measures=MEASURES)
    return evaluated.select("doc_id", *MEASURES, failed.alias("base_failed"), "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents with at least 85% Jaccard similarity on four-word shingles."""
    return similarity_groups(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("token_ids")).select(*PIECE_COLUMNS)


def checksummed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add ``ids_crc32``, a checksum of their token ids."""
    pieces = tokenize_into_pieces(
        documents, read_vocabulary(tokenizer_dir), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag those held out for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    scored = classify(documents, train_quality_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of equal byte size, clustered by language, source and length."""
    text_bytes = null_to_empty("text").cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        "lang",
        "source",
    )
    assignments = assign_shards(
        metadata, ["lang", "source", log("size")], shards=shards
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files in a new directory, then read back and summarize each record."""
    chunks = warc.page_chunks(read_table(spark, data_dir, "pages"), datetime.now(UTC))
    files = warc.write_archives(
        chunks, output_dir or new_scratch_path(spark, "archives"), in_order=True
    )
    return warc.summarize_records(warc.read_archives(files)).select(
        warc.header(warc.KEY_HEADER).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        warc.header("WARC-Type").alias("record_type"),
        warc.header(warc.KEY_HEADER, "original_headers")
        .cast("long")
        .alias("refers_to"),
        "digest_matches",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for comparing tokenizers."""
    tokenized = round_trip(
        read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_dir)
    )
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses matched by exact phrase ('base') or by template.

    The score is the highest containment found, where an exact phrase match counts as 1.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    exact_labels = col("phrases.label")
    best_blocks = F.filter("blocks", lambda block: ~block["outdone"])
    best_score = greatest(
        array_max("blocks.containment"), (size(exact_labels) > 0).cast("double")
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(exact_labels).cast("long").alias("n_base"),
        array_min("phrases.word").cast("long").alias("first_word"),
        array_max("phrases.word").cast("long").alias("last_word"),
        format_labels(exact_labels).alias("base_labels"),
        format_labels(concat(exact_labels, best_blocks["label"])).alias("labels"),
        best_score.alias("score"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
