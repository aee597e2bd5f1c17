"""Tests for text metrics, quality rules and cascade ordering."""

import re
from collections import Counter

import pytest

from starmart.llm.quality_rules import (
    MEASURES,
    RULES,
    Step,
    TextMetrics,
    apply_rules,
    filter_passing_rules,
    plan_cascade,
)
from starmart.llm.queries import rule_verdicts
from tests.comparing import tuples
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    split_words,
    read_column_by_key,
    read_document_texts,
    with_conflicting_columns,
)
from tests.samples import make_df


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark, random):
    repetitive_texts = [
        " ".join(random.choices("ab", k=size)) for size in (7, 8, 9, 30, 60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "x " * 8,
        "x " * 9,
        junk(random, 40),
        prose(random, 200_000),
    ]
    metrics_df = apply_rules(documents(spark, texts), measures=MEASURES).select(
        "doc_id", *MEASURES
    )
    assert tuples(metrics_df) == [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_letter_word_count_matches_reference(random):
    mixed_texts = (
        "".join(random.choices("aZé漢1$\x00 \t\n\x0b", k=30)) for _ in range(500)
    )
    for text in [*EDGE_CASE_TEXTS, *mixed_texts]:
        letter_words = [
            word
            for word in split_words(text)
            if re.search(r"[A-Za-z]|[^\0-\x7f]", word)
        ]
        assert TextMetrics((text or "").encode()).n_letter_words == len(letter_words)


@pytest.mark.parametrize(
    ("rule", "spoil"),
    [
        ("too_few_words", lambda text: " ".join(text.split()[:19])),
        ("repeated_passages", lambda text: f"{text} {text[:300]}"),
        ("repeated_lines", lambda text: f"{text}\n{text}"),
        ("stuttering", lambda text: re.sub(r"(\S+)", r"\1 \1", text)),
        ("odd_word_length", lambda text: text.replace(" ", "")),
        ("too_many_symbols", lambda text: text.replace(" ", " #")),
        ("too_few_letters", lambda text: text.replace(" ", " 12 ")),
        ("shouting", str.upper),
        ("bullet_list", lambda text: re.sub("(?m)^", "• ", text)),
        ("cut_off_lines", lambda text: text.replace(".", "...")),
        ("placeholder_text", lambda text: f"{text} Lorem ipsum dolor"),
    ],
)
def test_each_rule_accepts_prose_and_rejects_violations(random, rule, spoil):
    text = prose(random, 96)
    assert [
        RULES[rule](TextMetrics(sample.encode())) for sample in (text, spoil(text))
    ] == [False, True]


def test_text_exactly_at_threshold_passes(spark):
    words = [f"word{n}" for n in range(100)]
    texts = [words[:20], words[:19], words[:85] + words[:15], words[:84] + words[:15]]
    result_df = apply_rules(documents(spark, list(map(" ".join, texts))))
    assert tuples(result_df.select("doc_id", "kept", "rejected_by")) == [
        (0, True, None),
        (1, False, "too_few_words"),
        (2, True, None),
        (3, False, "repeated_passages"),
    ]


def test_cascade_orders_rules_by_rejections_per_unit_cost(spark):
    def make_slow_rule(iterations, predicate):
        return lambda metrics: sum(range(iterations)) > 0 and predicate(
            int(metrics.data)
        )

    rules = {
        "never": make_slow_rule(2_000, lambda number: False),
        "costly": make_slow_rule(200_000, lambda number: number >= 40),
        "redundant": make_slow_rule(20_000, lambda number: number < 30),
        "cheap": make_slow_rule(2_000, lambda number: number < 50),
    }
    cascade = plan_cascade(documents(spark, list(map(str, range(100)))), rules)
    assert [(step.rule, step.rejection_rate) for step in cascade] == [
        ("cheap", 0.5),
        ("costly", 1.0),
        ("never", 0.0),
        ("redundant", 0.0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = {"first": lambda metrics: True, "broken": lambda metrics: 1 / 0}
    result_df = apply_rules(
        documents(spark, ["a"]), rules, [Step(name, 1, 1) for name in rules]
    )
    assert result_df.first().rejected_by == "first"


def test_rule_order_does_not_affect_which_documents_pass(spark, random):
    df = documents(
        spark, [generate(random, 60) for generate in (prose, junk) for _ in range(30)]
    )
    for rule_names in (list(RULES), list(RULES)[::-1]):
        filtered_df = apply_rules(
            df, cascade=[Step(name, 1, 1) for name in rule_names]
        ).where("kept")
        assert tuples(filtered_df.select("doc_id")) == [
            (doc_id,) for doc_id in range(30)
        ]


def test_handles_nulls_duplicate_rows_conflicting_columns_and_empty_input(
    spark, random
):
    df = make_df(spark, [(None, prose(random, 30))] * 2 + [(1, None)], COLUMNS)
    df = with_conflicting_columns(df, "kept", "trial", "n_words")
    result_df = apply_rules(df, measures=["n_words"]).select(
        "doc_id", "n_words", "kept"
    )
    assert tuples(result_df) == [(None, 30, True), (None, 30, True), (1, 0, False)]
    assert tuples(filter_passing_rules(df)) == tuples(df)[:2]
    assert [step.rule for step in plan_cascade(df.limit(0))] == list(RULES)
    assert apply_rules(df.limit(0)).isEmpty()


def test_rule_verdicts_match_reference_metrics_and_quality_labels(spark, medium_dir):
    texts = read_document_texts(medium_dir)
    labels = read_column_by_key(medium_dir, "labels", "doc_id", "quality")
    rows = rule_verdicts(spark, medium_dir).collect()
    assert {row[0]: row[1:6] for row in rows} == {
        n: compute_reference_metrics(t) for n, t in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [
        row.kept == labels[row[0]]
        for row in rows
        if row[0] in labels and not row.base_failed
    ]
    assert sum(label_matches) / len(label_matches) >= 0.99
