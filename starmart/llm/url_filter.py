"""URL filtering with host rules and a weighted term list.

A single Aho-Corasick pass finds all terms in a URL, regardless of the number of terms. One strict
term is enough to block a URL; soft terms block it only when several distinct ones add up to the
threshold.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from starmart.llm.expressions import nested_literal, null_to_empty, with_struct_fields
from starmart.operators.joins import lookup_join
from starmart.scratch import materialize

BLOCKING_WEIGHT = 10

# Terms typical of adult, gambling, pharma and ad sites, from strongest to weakest signal.
_STRICT_TERMS = (
    "camgirl casino casinos cialis hentai porn porno sportsbook viagra warez xxx"
)
_TOPIC_TERMS = (
    "ads adserver adult backlinks bet bets betting crack erotic escort escorts gambling jackpot "
    "keygen nude payday pills poker replica roulette sex slots spam"
)
_SPAM_TERMS = (
    "bonus cash cheap click farm free girls hot loans prize track tracker webcam win x"
)

TERM_WEIGHTS = {
    **dict.fromkeys(_STRICT_TERMS.split(), BLOCKING_WEIGHT),
    **dict.fromkeys(_TOPIC_TERMS.split(), 6),
    **dict.fromkeys(_SPAM_TERMS.split(), 4),
}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULES_SCHEMA = "ARRAY<STRUCT<verdict STRING, host STRING, path STRING>>"
_HITS_SCHEMA = "strict_hits INT, soft_hits INT, term_weight INT, terms ARRAY<STRING>"


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, with a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def classify_urls(
    rows: DataFrame,
    rules: Sequence[Rule] | DataFrame = (),
    term_weights: Mapping[str, int] = TERM_WEIGHTS,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule``, term counts and ``verdict``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches,
    the URL is blocked when the total weight of its distinct ``terms`` reaches ``BLOCKING_WEIGHT``.
    Terms match case-insensitively after percent-decoding, but not inside a longer run of letters.
    ``strict_hits`` and ``soft_hits`` count every occurrence.

    If ``rules`` is a sequence, every URL is checked against every rule. That does not scale to a
    published blocklist: pass it as a DataFrame with the columns of ``Rule``, which is joined on
    host. A DataFrame is unordered, so ties go to a block rule. In that form, a null path matches
    any path, and rules with a null host or verdict are ignored.

    A URL without '://' has an empty host and path. So does a null URL, which is allowed. Rows are
    classified independently, including duplicates, and the added columns overwrite existing
    columns of the same name.
    """
    url = null_to_empty(url_col)
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    url_features = (
        _count_terms(url, term_weights)
        .withField(
            "host", translate(host, string.ascii_uppercase, string.ascii_lowercase)
        )
        .withField("path", regexp_extract(url, _HOST_AND_PATH_PATTERN, 2))
    )
    term_verdict = when(col("term_weight") >= BLOCKING_WEIGHT, "block").otherwise(
        "allow"
    )
    attach_rules = _join_rules if isinstance(rules, DataFrame) else _attach_all_rules
    candidates = attach_rules(with_struct_fields(rows, url_features), rules)
    with_best_rule = candidates.withColumn(
        "rule", get(F.filter("rule", _matches_rule), 0)
    )
    return with_best_rule.withColumns(
        {
            "verdict": coalesce("rule.verdict", term_verdict),
            "rule": concat("rule.host", "rule.path"),
        }
    )


def _attach_all_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add all rules as the array column ``rule``, sorted by precedence."""
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return urls.withColumn(
        "rule",
        nested_literal([rule._asdict() for rule in longest_first], _RULES_SCHEMA),
    )


def _join_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the rules for each URL's host and parent domains as ``rule``, like ``_attach_all_rules``.

    Domains are looked up once per distinct host, and only up to the maximum depth of any rule.
    """
    valid_rules = rules.select(
        "verdict", "host", null_to_empty("path").alias("path")
    ).dropna()
    label_count = size(split("host", r"\."))
    max_depth = valid_rules.agg(F.max(label_count)).first()[0] or 1
    precedence = struct(
        length(concat("host", "path")).alias("length"),
        (col("verdict") == "block").alias("blocks"),
        *Rule._fields,
    )
    domain_rules = valid_rules.select(
        col("host").alias("domain"), precedence.alias("rule")
    )
    depths = sequence(lit(1), least(label_count, lit(max_depth)))
    host_suffixes = transform(
        depths, lambda depth: call_function("substring_index", "host", lit("."), -depth)
    )
    domains = (
        urls.select("host").distinct().withColumn("domain", explode(host_suffixes))
    )
    sorted_rules = sort_array(collect_set("rule"), asc=False).alias("rule")
    host_rules = materialize(
        lookup_join(domains, domain_rules, ["domain"]).groupBy("host").agg(sorted_rules)
    )
    packed_urls = urls.drop("rule").select("host", struct("*").alias("whole"))
    return lookup_join(packed_urls, host_rules, ["host"], "left").select(
        "whole.*", "rule"
    )


def _matches_rule(rule: Column) -> Column:
    host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
    return host_matches & col("path").startswith(rule["path"])


def _count_terms(url: Column, term_weights: Mapping[str, int]) -> Column:
    weights = {term.lower(): weight for term, weight in term_weights.items() if term}

    def summarize_hits(hits: list[str]) -> tuple:
        strict_hits = sum(weights[term] >= BLOCKING_WEIGHT for term in hits)
        terms = sorted(set(hits))
        return strict_hits, len(hits) - strict_hits, sum(map(weights.get, terms)), terms

    @arrow_udf(_HITS_SCHEMA)
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        count_fields = [
            (name, pa.int32()) for name in ("strict_hits", "soft_hits", "term_weight")
        ]
        result_type = pa.struct([*count_fields, ("terms", pa.list_(pa.string()))])
        for urls in batches:
            yield pa.array(
                [
                    summarize_hits(_find_term_matches(automaton, raw_url))
                    for raw_url in urls.to_pylist()
                ],
                result_type,
            )

    return count_terms(url)


def _find_term_matches(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    """Return every term occurrence that is not directly preceded or followed by a letter."""
    padded = f" {unquote(url).lower()} "
    return [
        term
        for end_index, term in (automaton.iter(padded) if len(automaton) else ())
        if not padded[end_index - len(term)].isalpha()
        and not padded[end_index + 1].isalpha()
    ]
