"""Tests for license phrase and template matching against a brute-force search."""

import re
from fractions import Fraction
from itertools import pairwise

import pytest

from starmart.llm.license_scan import scan_licenses
from starmart.llm.license_templates import PHRASES, TEMPLATES
from starmart.llm.queries import license_labels
from tests.comparing import tuples
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    prose,
    uses_python_worker,
    read_document_texts,
    with_conflicting_columns,
)
from tests.samples import make_df


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def plain_phrases(text):
    words = tokenize_words(text)
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in PHRASES.items()
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def collect_license_labels(spark, data_dir, texts):
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    return license_labels(spark, str(data_dir)).orderBy("doc_id").collect()


@pytest.mark.parametrize("containment", [0.5, 0.8, 1])
def test_candidate_filters_do_not_drop_matching_blocks(
    shuffling_spark, random, containment
):
    def generate_text(max_words):
        return " ".join(
            random.choices("abcde", [9, 5, 3, 2, 1], k=random.randint(2, max_words))
        )

    templates = [(f"t{n}", generate_text(12)) for n in range(25)]
    texts = [generate_text(90) for _ in range(60)]
    stride = max(len(template.split()) for _, template in templates)
    expected = set()
    for doc_id, text in enumerate(texts):
        bigrams = list(pairwise(text.split()))
        for start in range(0, len(bigrams), stride):
            for label, template in templates:
                template_bigrams = set(pairwise(template.split()))
                score = Fraction(
                    len(template_bigrams & set(bigrams[start : start + 2 * stride])),
                    len(template_bigrams),
                )
                if score >= Fraction(str(containment)):
                    expected.add((doc_id, label, float(score)))
    rows = scan_licenses(
        documents(shuffling_spark, texts), {}, templates, containment
    ).collect()
    assert {
        (row.doc_id, b.label, b.containment) for row in rows for b in row.blocks
    } == expected


def test_each_template_yields_only_expected_labels_at_any_offset(
    spark, random, tmp_path
):
    texts = [
        f"{prose(random, random.randrange(90))} {t} {prose(random, 40)}"
        for _, t in TEMPLATES
    ]
    actual = [
        (row.labels, row.score)
        for row in collect_license_labels(spark, tmp_path, texts)
    ]
    label_prefixes = {"cc-by-nc-sa": "cc-by-nc,", "cc-by-nc-nd": "cc-by-nc,"}
    assert actual == [
        (
            label_prefixes.get(label, "") * template.startswith("licensed") + label,
            1,
        )
        for label, template in TEMPLATES
    ]


def test_notice_split_across_blocks_adds_no_extra_label(spark, tmp_path):
    texts = [
        "so " * offset + "GNU General Public License, version 3"
        for offset in range(100)
    ]
    assert {row.labels for row in collect_license_labels(spark, tmp_path, texts)} == {
        "gpl-3"
    }


def test_handles_phrases_reworded_notices_and_edge_case_texts(spark, random, tmp_path):
    reworded = TEMPLATES[0][1].replace("any person", "anybody").replace(", ", ",\n * ")
    texts = [
        "UNDER the\nMIT-license; cc_by_nc, CC BY NC",
        f"{prose(random, 200_000)} {reworded}",
        "thunder the mit license, under the mit licenseé, cc by\u00a0nc, apache license version 20",
        "the rights of all are reserved under a license for the public",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_license_labels(spark, tmp_path, texts)
    assert [row[1:6] for row in rows] == list(map(plain_phrases, texts))
    assert [row.labels for row in rows] == ["cc-by-nc,mit", "mit"] + [""] * (
        len(texts) - 2
    )
    assert (
        rows[0].score == 1
        and 0.8 < rows[1].score < 1
        and {row.score for row in rows[2:]} == {0}
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    df = make_df(
        spark, [(None, "so: all rights reserved")] * 2 + [(None, "cc by nc")], COLUMNS
    )
    df = with_conflicting_columns(df, "row", "tokens", "blocks", "n_words")
    reserved_row = (None, 4, [], [(1, 3, "all-rights-reserved", 1, False)])
    assert tuples(scan_licenses(df)) == [
        (None, 3, [(0, "cc-by-nc")], []),
        reserved_row,
        reserved_row,
    ]
    assert scan_licenses(df.limit(0)).isEmpty()


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), templates=[("mit", "MIT")])


def test_license_labels_match_brute_force_phrase_search(spark, medium_dir):
    result_df = license_labels(spark, medium_dir)
    rows = result_df.collect()
    texts = read_document_texts(medium_dir)
    assert {row[0]: row[1:6] for row in rows} == {
        n: plain_phrases(t) for n, t in texts.items()
    }
    assert all(
        ("gpl-3" in row.labels) == ("GNU General" in texts[row.doc_id]) for row in rows
    )
    assert not uses_python_worker(result_df)
