"""Test PII detection and masking against Python regular expressions. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from termhouse.llm import queries
from termhouse.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm import corpus


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
MASKING_CASES = {
    "Mail jo@example.org or call +1 (202) 555-0100.": "Mail [EMAIL] or call [PHONE].",
    "é😀 4111 1111 1111 1111, not 4111 1111 1111 1112": "é😀 [CARD], not 4111 1111 1111 1112",
    "from 192.0.2.1, not 192.0.2.256": "from [IP], not 192.0.2.256",
    "inside x.192.0.2.1@example.org too": "inside [EMAIL] too",
    "GB82 WEST 1234 5698 7654 32 and DE89370400440532013000": "[IBAN] and [IBAN]",
    "DE89370400440532013001": "DE89370400440532013001",
    "SSN 123-45-6789": "SSN [SSN]",
    "order 123-45-6789, or 000-12-3456": "order 123-45-6789, or 000-12-3456",
    "Phone: (202) 555-0100": "Phone: [LOCAL_PHONE]",
    "sizes 202 555 0100": "sizes 202 555 0100",
    'token = "0123456789abcdef0123" password=a1b2c3d4e5f6a7b8': 'token = "[SECRET]" password=[SECRET]',
    "commit: 0123456789abcdef0123": "commit: 0123456789abcdef0123",
    "key AKIA" + "EXAMPLE0" * 2: "key [ACCESS_KEY]",
    "": "",
    None: None,
}


def brute_force_pii_spans(text: str | None) -> tuple:
    spans_by_kind = {
        kind: [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in PII_RULES.items()
    }
    return *map(len, spans_by_kind.values()), ",".join(
        span for spans in spans_by_kind.values() for span in spans
    )


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        *"@@..--  +()_é😀\n",
        "a",
        "b.c",
        "0",
        "1",
        "25",
        "256",
        "007",
        "1.2",
        "4111",
    ]
    fragments += ["1111 1111", "+49 30", "x@y.z"]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(3000)]
    rows = corpus.with_edge_case_rows(
        [*texts, *MASKING_CASES, "a@b.c_d@e.f"]
    ) + corpus.sample("documents", "doc_id", "text")
    result_df = queries.personal_data_spans(spark, corpus.write_corpus(tmp_path, rows))
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    for (doc_id, text), row in zip(rows, result_df.collect(), strict=True):
        *counts, spans = brute_force_pii_spans(text)
        assert tuple(row)[:6] == (
            doc_id,
            *counts,
            corpus.digest(spans),
        ) and row.spans.startswith(spans), text


def test_masking_respects_validators_and_context(spark):
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, enumerate(MASKING_CASES))
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [row.text for row in masked_df.sort("doc_id").collect()] == list(
        MASKING_CASES.values()
    )


@pytest.mark.parametrize(
    ("unit", "spans"),
    [("7", 0), ("1 ", 0), ("a", 0), (".a", 1), (" é a@b.c", 100_000)],
    ids=lambda value: repr(value),
)
def test_long_repetitive_text_avoids_stack_overflow_and_quadratic_time(
    spark, unit, spans
):
    docs_df = corpus.documents(spark, [(1, "x@y" + unit * 100_000)])
    assert find_personal_data(docs_df).selectExpr("size(spans)").first()[0] == spans
    assert mask_personal_data(docs_df).first().text.count("[EMAIL]") == spans
