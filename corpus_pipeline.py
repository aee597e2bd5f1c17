"""Pipeline that turns raw documents into packed training sequences.

Two quality filters and near-duplicate removal drop rows without modifying them, and the final
stage packs the rest. Each stage is checkpointed to Parquet before the next one reads it, so an
executor loss or application restart recomputes at most one stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.jaccard_join import drop_near_duplicates
from starmart.llm.packing import assemble_sequences, pack_pieces
from starmart.llm.quality_classifier import filter_by_quality_score
from starmart.llm.quality_rules import filter_passing_rules
from starmart.llm.queries import (
    PIECE_COLUMNS,
    checksummed_pieces,
    read_table,
    train_quality_model,
)
from starmart.llm.stages import run_stages
from starmart.scratch import new_scratch_path
from starmart.session import build_session


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as empty. Duplicate rows get the same result, and all columns are preserved.
    """
    return filter_by_quality_score(docs, train_quality_model(spark, sf_dir))


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail any quality rule, including all rows with null or empty text.

    Duplicate rows get the same result, and all columns are preserved.
    """
    return filter_passing_rules(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of five-word shingles, keeping the lowest ``doc_id``.

    Rows with no words or a null id are all kept, and duplicate ids are reduced to one row. All
    columns are preserved.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning each piece's position, checksum and ``token_ids``.

    Null or empty text yields only the end-of-document token. Rows with a null or duplicate id are
    packed normally, and extra columns are ignored.
    """
    return pack_pieces(checksummed_pieces(docs)).select(*PIECE_COLUMNS, "token_ids")


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Stage outputs are written to ``folder``, which defaults to a new scratch directory. Pass the
    directory of an interrupted run to compute only its unfinished stages.
    """
    documents = read_table(spark, sf_dir, "documents")
    return run_stages(
        documents, STAGES, sf_dir, folder or new_scratch_path(spark, "corpus")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--stages", required=True, help="the folder for each stage's result"
    )
    parser.add_argument("--out", required=True, help="a new folder for the sequences")
    options = parser.parse_args(argv)
    assemble_sequences(
        run(build_session(), options.data, options.stages)
    ).write.parquet(options.out)


if __name__ == "__main__":
    main()
