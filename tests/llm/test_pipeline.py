"""Stage-by-stage and end-to-end tests for the corpus pipeline."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from starmart.scratch import materialize
from tests.comparing import tuples
from tests.llm.corpus import (
    COLUMNS,
    library_ids,
    read_column_by_key,
    read_document_texts,
    with_conflicting_columns,
)
from tests.samples import make_df


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    texts = read_document_texts(medium_dir)
    labels = read_column_by_key(medium_dir, "labels", "doc_id", "quality")
    high_quality_texts = {texts[doc_id] for doc_id, label in labels.items() if label}
    first, second, *others = sorted(
        (text for text in high_quality_texts if len(text) > 1000), key=len
    )
    long_text = "\n".join(others)
    rows = [
        *[
            (1, first),
            (2, first),
            (3, f"{first} and so"),
            (4, second),
            (4, second),
            (None, second),
        ],
        *[
            (5, long_text),
            (6, "$$$ ".join(first.split())),
            (7, " ".join(first.split()[:19])),
        ],
        *[(8, None), (9, "")],
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, COLUMNS), "score", "kept", "component_id", "length"
    )
    input_columns, doc_ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, medium_dir))
        doc_ids_by_stage.append([doc_id for (doc_id,) in tuples(docs.select("doc_id"))])
    assert set(doc_ids_by_stage[0]) - {8, 9} == {None, 1, 2, 3, 4, 5, 7}
    assert doc_ids_by_stage[1:3] == [[None, 1, 2, 3, 4, 4, 5], [None, 1, 4, 5]]
    assert tuples(docs.groupBy("doc_id").sum("length")) == [
        (doc_id, len(library_ids(dict(rows)[doc_id])) + 1)
        for doc_id in doc_ids_by_stage[2]
    ]


def test_all_stages_handle_empty_input(spark, small_dir):
    docs = make_df(spark, [], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_dir))
    assert docs.isEmpty()


def test_pipeline_packs_deduplicated_high_quality_documents_in_full(
    spark, medium_dir, tmp_path, monkeypatch
):
    texts = read_document_texts(medium_dir)
    labels = read_column_by_key(medium_dir, "labels", "doc_id", "quality")
    ids_by_doc = defaultdict(list)
    stages_dir = str(tmp_path / "stages")
    output_dir = str(tmp_path / "sequences")
    for row in (
        corpus_pipeline.run(spark, medium_dir, stages_dir)
        .orderBy("doc_id", "piece")
        .collect()
    ):
        ids_by_doc[row.doc_id] += np.frombuffer(row.token_ids, "<u4").tolist()
    assert ids_by_doc == {
        doc_id: [*library_ids(texts[doc_id]), 0] for doc_id in ids_by_doc
    }
    assert (
        len({texts[doc_id] for doc_id in ids_by_doc})
        == len(ids_by_doc)
        > 0.7 * len(texts)
    )
    assert all(labels.get(doc_id, 1) for doc_id in ids_by_doc)

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main(
        ["--data", medium_dir, "--stages", stages_dir, "--out", output_dir]
    )
    lengths = [
        len(row.token_ids) // 4 for row in spark.read.parquet(output_dir).collect()
    ]
    assert sum(lengths) == sum(map(len, ids_by_doc.values())) and max(lengths) == 2048
