"""Test URL rules on hand-written cases, and the classifier on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import math
import re
from random import Random

import pytest

from termhouse.llm import queries, starter_labels
from termhouse.llm.url_filter import UrlModel, filter_urls, train_url_model
from tests import support
from tests.llm import corpus

NEUTRAL_MODEL = UrlModel((0.0,), 0.0)
CASES = [
    (
        "https://a.example.com/en/1?x=/#y",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "HTTP://WWW.Example.COM/en/",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/x",
        "m.www.example.com",
        "/en/x",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    (
        "x://net/fr/\n😀://example.com/",
        "net",
        "/fr/\n😀://example.com/",
        "net/fr/",
        "block",
    ),
    ("http://É.example.NET/de/", "É.example.net", "/de/", None, "allow"),
    (
        "http://" + "a." * 50_000 + "net/es/",
        "a." * 50_000 + "net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = support.frame(
        spark,
        "url string, host int, Verdict int",
        [(case[0], 1, 2) for case in CASES * 2],
    )
    scored_df = filter_urls(pages_df, NEUTRAL_MODEL, queries.URL_RULES)
    support.assert_same_rows(
        support.collect_sorted_rows(scored_df.drop("block_probability")), CASES * 2
    )


def test_longer_host_breaks_ties_and_rules_are_optional(spark):
    pages_df = support.frame(spark, "url string", [("http://a.test/x/",)])
    assert (
        filter_urls(pages_df, NEUTRAL_MODEL, {"test/x/": "block", "a.test/": "allow"})
        .first()
        .rule
        == "a.test/"
    )
    assert filter_urls(pages_df, UrlModel((0.0,), 1.0), {}).first().verdict == "block"
    with pytest.raises(ValueError):
        filter_urls(pages_df, NEUTRAL_MODEL, {"test/": "maybe"})


def test_single_class_labels_predict_smoothed_prior(spark):
    labelled_df = support.frame(
        spark, "url string, blocked boolean", [(None, False), ("http://a.test/", None)]
    )
    assert filter_urls(
        labelled_df, train_url_model(labelled_df), {}
    ).first().block_probability == pytest.approx(1 / 3)


def test_classifier_is_accurate_on_held_out_urls(spark):
    model = train_url_model(starter_labels.generate_labelled_urls(spark))
    scored_df = filter_urls(
        starter_labels.generate_labelled_urls(spark, 1500, seed=1), model, {}
    )
    assert (
        scored_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.95
    )


def test_rules_and_scores_match_python_reference(spark):
    rng = Random(0)
    path_fragments = ["/en", "/fr", "/", "/7"]
    host_fragments = ["", "www.", "a.", "example.", "Example.", "com", "net"]
    url_parts = [
        (
            "".join(rng.choices(host_fragments, k=3)),
            "".join(rng.choices(path_fragments, k=2)),
        )
        for _ in range(400)
    ]
    model = UrlModel(tuple(round(rng.gauss(0, 0.3), 3) for _ in range(64)), -0.2)

    def extract_ngrams(host: str, path: str) -> set[tuple[str, str]]:
        normalized = {
            name: f"^{re.sub('[0-9]', '0', part)}$"
            for name, part in (("host", host.lower()), ("path", path))
        }
        return {
            (name, s[i : i + n])
            for name, s in normalized.items()
            for n in (3, 4, 5)
            for i in range(len(s) - n + 1)
        }

    ngrams_df = support.frame(
        spark,
        "name string, gram string",
        set().union(*(extract_ngrams(*parts) for parts in url_parts)),
    )
    hashed_ngrams = support.collect_sorted_rows(
        ngrams_df, "name", "gram", "pmod(hash(hash(name, gram)), 64)"
    )
    buckets = {(name, ngram): bucket for name, ngram, bucket in hashed_ngrams}
    expected = []
    for host, path in url_parts:
        logit = model.bias + sum(
            model.weights[bucket]
            for bucket in {buckets[ngram] for ngram in extract_ngrams(host, path)}
        )
        parsed_rules = ((rule, *rule.split("/", 1)) for rule in queries.URL_RULES)
        matching_rules = [
            rule
            for rule, h, p in parsed_rules
            if f".{host.lower()}".endswith(f".{h}") and path.startswith(f"/{p}")
        ]
        rule = max(matching_rules, key=len, default=None)
        verdict = queries.URL_RULES.get(rule, "block" if logit > 0 else "allow")
        expected.append((host.lower(), path, rule, verdict, 1 / (1 + math.exp(-logit))))
    pages_df = support.frame(
        spark, "url string", [(f"http://{host}{path}?q=/",) for host, path in url_parts]
    )
    support.assert_same_rows(
        support.collect_sorted_rows(
            filter_urls(pages_df, model, queries.URL_RULES).drop("url")
        ),
        expected,
    )


def test_classifier_outperforms_keyword_blocklist_on_hard_urls_from_unseen_hosts(spark):
    hard_urls_df = starter_labels.load_hard_urls(spark)
    is_held_out = "pmod(hash(parse_url(url, 'HOST')), 2) = 0"
    train_df = starter_labels.with_hard_urls(
        starter_labels.generate_labelled_urls(spark),
        hard_urls_df.filter(f"NOT {is_held_out}"),
    )
    scored_df = filter_urls(
        hard_urls_df.filter(is_held_out), train_url_model(train_df), {}
    )
    prediction_exprs = (
        "verdict = 'block'",
        f"url RLIKE '{'|'.join(starter_labels.BLOCKED_WORDS)}'",
    )
    model_accuracy, blocklist_accuracy = scored_df.selectExpr(
        *(f"avg(int(blocked = ({expr})))" for expr in prediction_exprs)
    ).first()
    assert model_accuracy > 2 * blocklist_accuracy


def test_classifies_sample_pages_without_udfs_or_shuffles(spark):
    scored_df = queries.url_verdicts(spark, support.get_data_folder("sf0.1"))
    assert not re.search(
        "Python|Arrow|UDF|Exchange",
        scored_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows = scored_df.collect()
    assert len(rows) == len(corpus.sample("pages", "page_id", scale="sf0.1"))
    # In the sample data, the hosts that should be blocked are those containing a hyphen.
    assert all(
        (row.verdict == "block") == ("-" in row.host)
        for row in rows
        if row.rule is None
    )
