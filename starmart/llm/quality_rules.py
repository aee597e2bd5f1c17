"""Heuristic quality rules, run as a cascade that short-circuits on the first rejection.

Rules are profiled on a sample and ordered by rejections per second. The order affects the cost and
which rule a rejection is attributed to, but never which texts pass.
"""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from starmart.llm.expressions import null_to_empty, with_struct_fields

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 8
_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•"))
_ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))
_SPACES = string.whitespace.encode()
_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_OTHER_BYTES = bytes(range(0x100)).translate(None, _LETTERS + _SPACES)
_LETTER_OR_SPACE_TABLE = bytes.maketrans(
    _LETTERS + _SPACES, b"a" * len(_LETTERS) + b" " * len(_SPACES)
)


class TextMetrics:
    """Lazily computed metrics for a UTF-8 text.

    Words are separated by ASCII whitespace, and lines by line feeds.
    """

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        """The words in order."""
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points in all words."""
        return len(self.data.translate(None, _SPACES).decode(errors="replace"))

    @cached_property
    def n_letter_words(self) -> int:
        """The number of words containing a letter. Any non-ASCII character counts as a letter."""
        return (b" " + self.data.translate(_LETTER_OR_SPACE_TABLE, _OTHER_BYTES)).count(
            b" a"
        )

    @cached_property
    def n_symbols(self) -> int:
        """The number of markup symbols."""
        return self.count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by an eight-word window that occurs more than once."""
        # Count hashes first to save memory; only windows with a shared hash are compared in full.
        hashes = Counter(map(hash, self._windows()))
        if len(hashes) == hashes.total():
            return 0
        counts = Counter(
            window for window in self._windows() if hashes[hash(window)] > 1
        )
        starts = [i for i, window in enumerate(self._windows()) if counts[window] > 1]
        return sum(
            min(b - a, _WINDOW_WORDS) for a, b in pairwise([*starts, self.n_words])
        )

    def count(self, characters: bytes) -> int:
        """Count occurrences of any of the given ASCII characters."""
        return len(self.data) - len(self.data.translate(None, characters))

    def share_of_lines(self, predicate: Callable[[bytes], bool]) -> float:
        """Return the fraction of stripped lines that match, or 0 with fewer than three lines."""
        n_matching = sum(predicate(line.strip()) for line in self.lines)
        return n_matching / len(self.lines) if len(self.lines) >= 3 else 0.0

    def _windows(self) -> Iterator[tuple[bytes, ...]]:
        shifted = (islice(self.words, shift, None) for shift in range(_WINDOW_WORDS))
        return zip(*shifted, strict=False)


Rules = Mapping[str, Callable[[TextMetrics], bool]]

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# A rule returns True to reject a text. Rules assume space-separated words but no specific language.
RULES: Rules = {
    "too_few_words": lambda t: t.n_words < MIN_WORDS,
    "repeated_passages": lambda t: 100 * t.n_repeat_words
    > MAX_REPEATED_PERCENT * t.n_words,
    "repeated_lines": lambda t: sum(map(len, set(t.lines)))
    < 0.7 * sum(map(len, t.lines)),
    "stuttering": lambda t: sum(a == b for a, b in pairwise(t.words)) > 0.3 * t.n_words,
    "odd_word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
    "too_many_symbols": lambda t: t.n_symbols > 0.25 * t.n_words,
    "too_few_letters": lambda t: t.n_letter_words < 0.6 * t.n_words,
    "shouting": lambda t: t.count(string.ascii_uppercase.encode()) > 0.4 * t.word_chars,
    "bullet_list": lambda t: t.share_of_lines(lambda line: line.startswith(_BULLETS))
    > 0.9,
    "cut_off_lines": lambda t: t.share_of_lines(lambda line: line.endswith(_ELLIPSES))
    > 0.3,
    "placeholder_text": lambda t: b"lorem ipsum dolor" in t.data.lower(),
}


class Step(NamedTuple):
    """A rule with its cost per text and its rejection rate at its position in the cascade."""

    rule: str
    seconds: float
    rejection_rate: float


def plan_cascade(
    documents: DataFrame,
    rules: Rules = RULES,
    sample_rows: int = 2000,
    text: str = "text",
) -> list[Step]:
    """Order the rules by rejections per second, as measured on about ``sample_rows`` texts.

    Each rule is ranked on the texts that pass the earlier rules, so redundant rules move to the
    end. Ties go to the cheaper rule, and an empty sample preserves the given order. Only aggregates
    per combination of rule results are collected to the driver.
    """
    fraction = min(1.0, sample_rows / max(1, documents.count()))
    profiles = documents.sample(fraction, seed=0).select(
        _profile_rules(_to_binary(text), rules).alias("trial")
    )
    seconds = array(*(F.sum(col("trial.seconds")[i]) for i in range(len(rules))))
    groups = profiles.groupBy("trial.rejecting").agg(
        F.count("*").alias("n"), seconds.alias("seconds")
    )
    remaining = groups.collect()
    sample_size = max(1, sum(group.n for group in remaining))
    costs = {
        rule: max(1e-9, sum(group.seconds[i] for group in remaining) / sample_size)
        for i, rule in enumerate(rules)
    }
    cascade = []
    while costs:
        total = max(1, sum(group.n for group in remaining))
        candidates = (
            Step(
                rule,
                cost,
                sum(group.n for group in remaining if rule in group.rejecting) / total,
            )
            for rule, cost in costs.items()
        )
        best = max(
            candidates,
            key=lambda step: (step.rejection_rate / step.seconds, -step.seconds),
        )
        cascade.append(best)
        del costs[best.rule]
        remaining = [group for group in remaining if best.rule not in group.rejecting]
    return cascade


def apply_rules(
    documents: DataFrame,
    rules: Rules = RULES,
    cascade: Sequence[Step] | None = None,
    measures: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first rejecting rule) and any requested ``MEASURES``.

    Rules run in ``cascade`` order, which is planned here if not provided. Null text is treated as
    empty and so has too few words. Texts are never truncated, rows are evaluated independently
    (including duplicates), and the new columns overwrite any existing columns with the same names.
    """
    steps = plan_cascade(documents, rules, text=text) if cascade is None else cascade
    return with_struct_fields(
        documents, _evaluate_cascade(_to_binary(text), rules, steps, measures)
    )


def filter_passing_rules(
    documents: DataFrame, rules: Rules = RULES, text: str = "text"
) -> DataFrame:
    """Return the rows that ``apply_rules`` marks as kept, with their columns unchanged."""
    cascade = plan_cascade(documents, rules, text=text)
    return documents.where(
        _evaluate_cascade(_to_binary(text), rules, cascade, measures=())["kept"]
    )


def _to_binary(text: str) -> Column:
    return null_to_empty(text).cast("binary")


def _evaluate_cascade(
    data: Column, rules: Rules, cascade: Sequence[Step], measures: Sequence[str]
) -> Column:
    ordered_rules = [(step.rule, rules[step.rule]) for step in cascade]
    metric_fields = [(name, pa.int64()) for name in measures]
    result_type = pa.struct(
        [*metric_fields, ("rejected_by", pa.string()), ("kept", pa.bool_())]
    )

    def evaluate_text(metrics: TextMetrics) -> tuple:
        rejected_by = next(
            (name for name, rejects in ordered_rules if rejects(metrics)), None
        )
        return (
            *(getattr(metrics, name) for name in measures),
            rejected_by,
            rejected_by is None,
        )

    @arrow_udf(from_arrow_type(result_type))
    def run_cascade(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(TextMetrics(text.as_py())) for text in texts], result_type
        )

    return run_cascade(data)


def _profile_rules(data: Column, rules: Rules) -> Column:
    """Return the rules that reject each text, and each rule's CPU time without cached metrics."""
    result_type = pa.struct(
        [("rejecting", pa.list_(pa.string())), ("seconds", pa.list_(pa.float64()))]
    )

    def profile_text(text: bytes) -> tuple[list[str], list[float]]:
        rejecting_rules, seconds = [], []
        for name, rejects in rules.items():
            start = time.thread_time()
            if rejects(TextMetrics(text)):
                rejecting_rules.append(name)
            seconds.append(time.thread_time() - start)
        return rejecting_rules, seconds

    @arrow_udf(from_arrow_type(result_type))
    def profile_batch(texts: pa.Array) -> pa.Array:
        return pa.array([profile_text(text.as_py()) for text in texts], result_type)

    return profile_batch(data)
