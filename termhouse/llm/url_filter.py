"""Allow or block URLs using built-in Spark functions. Explicit rules take precedence, falling back to a logistic
regression on hashed character n-grams of the host and path."""

from __future__ import annotations

import json
import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termhouse.llm.batches import with_struct_fields
from termhouse.llm.spans import let

_NGRAM_SIZES = (3, 4, 5)
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlModel:
    """Logistic URL classifier. The log odds of blocking are ``bias`` plus the weight of each n-gram bucket present."""

    weights: tuple[float, ...]
    bias: float

    def probability(self, host: Column, path: Column) -> Column:
        weights = _large_literal(self.weights, "array<double>")
        # Matches the bucket that HashingTF assigns to an integer term.
        buckets = F.transform(
            _hash_ngrams(host, path),
            lambda term: F.pmod(F.hash(term), F.lit(len(self.weights))),
        )
        log_odds = F.aggregate(
            F.array_distinct(buckets),
            F.lit(self.bias),
            lambda acc, idx: acc + F.get(weights, idx),
        )
        return 1 / (1 + F.exp(-log_odds))


def _large_literal(value: object, schema: str) -> Column:
    """Build a large literal from JSON. Spark parses it once during planning; ``lit`` would make a call per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash the character n-grams of the host and path, after adding boundary markers and normalizing digits to 0."""

    def hash_part(name: str, part: Column, ngram_size: int) -> Column:
        normalized = F.concat(
            F.lit("^"), F.translate(part, string.digits, "0" * 10), F.lit("$")
        )
        ngrams = F.regexp_extract_all(
            normalized, F.lit(f"(?s)(?=(.{{{ngram_size}}}))"), 1
        )
        return F.transform(ngrams, lambda ngram: F.hash(F.lit(name), ngram))

    return F.concat(
        *(
            hash_part(name, part, n)
            for name, part in (("host", host), ("path", path))
            for n in _NGRAM_SIZES
        )
    )


def train_url_model(
    labelled: DataFrame, num_buckets: int = 1 << 14, max_rows: int = 100_000
) -> UrlModel:
    """Train on a small DataFrame of ``url`` and boolean ``blocked``, sampling at most ``max_rows`` rows by URL hash.

    Rows with a null label are ignored. If either class is missing, the model predicts the smoothed block rate for
    every URL.
    """
    sample = (
        labelled.filter("blocked IS NOT NULL")
        .orderBy(F.xxhash64("url"), "blocked")
        .limit(max_rows)
    )
    num_blocked, num_allowed = sample.selectExpr(
        "count_if(blocked)", "count_if(NOT blocked)"
    ).first()
    if not (num_blocked and num_allowed):
        return UrlModel((0.0,), math.log((num_blocked + 1) / (num_allowed + 1)))
    terms = sample.select(
        F.expr("double(blocked) AS label"),
        _hash_ngrams(*parse_host_and_path(F.col("url"))).alias("terms"),
    )
    examples = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_buckets, binary=True
    ).transform(terms)
    model = LogisticRegression(
        regParam=0.002, standardization=False, maxIter=40, tol=1e-4
    ).fit(examples)
    return UrlModel(
        tuple(model.coefficients.toArray().round(3).tolist()), round(model.intercept, 3)
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Find the longest matching rule. Lookups are by host suffix, so the rule count has little effect on cost."""
    rules_by_host: dict[str, list[dict]] = {}
    for rule, verdict in rules.items():
        if verdict not in ("allow", "block"):
            raise ValueError(f"the verdict for {rule} must be allow or block")
        rule_host = rule.partition("/")[0]
        entry = {
            "length": len(rule),
            "host_length": len(rule_host),
            "path": rule[len(rule_host) :],
            "rule": rule,
        }
        rules_by_host.setdefault(rule_host.lower(), []).append(
            entry | {"verdict": verdict}
        )
    entry_type = "struct<length: int, host_length: int, path: string, rule: string, verdict: string>"
    rule_map = _large_literal(rules_by_host, f"map<string, array<{entry_type}>>")
    label_counts = F.sequence(
        F.lit(1),
        F.lit(
            1 + max((rule_host.count(".") for rule_host in rules_by_host), default=0)
        ),
    )
    suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    candidates = F.flatten(
        F.array_compact(
            F.transform(suffixes, lambda suffix: F.try_element_at(rule_map, suffix))
        )
    )
    return F.array_max(
        F.filter(candidates, lambda entry: path.startswith(entry["path"]))
    )


def filter_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability``.

    ``rules`` maps a host and path prefix such as ``example.com/en/`` to ``allow`` or ``block``. A rule matches its host
    and all subdomains. The longest match takes precedence, with ties broken by the longer host. If no rule matches,
    a URL is blocked when its probability exceeds ``threshold``.

    Rows are classified independently of duplicates and other columns, without a shuffle. Null or malformed URLs are
    treated as having an empty host and path, and long URLs are not truncated. Empty input produces empty output, and
    existing columns with the output names are overwritten.
    """
    host, path = parse_host_and_path(F.col("url"))

    def classify(signals: Column) -> Column:
        model_verdict = F.when(signals["probability"] > threshold, "block").otherwise(
            "allow"
        )
        return F.struct(
            signals["fitting"]["rule"].alias("rule"),
            F.coalesce(signals["fitting"]["verdict"], model_verdict).alias("verdict"),
            signals["probability"].alias("block_probability"),
        )

    parsed = with_struct_fields(pages, F.struct(host.alias("host"), path.alias("path")))
    host, path = F.col("host"), F.col("path")
    matched_rule = _longest_matching_rule(host, path, rules)
    probability = model.probability(host, path)
    return with_struct_fields(
        parsed,
        let(
            F.struct(matched_rule.alias("fitting"), probability.alias("probability")),
            classify,
        ),
    )
