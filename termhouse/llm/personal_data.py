"""Detect and mask personally identifiable information (PII) using built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and nearby keywords raise or lower
their confidence score. The patterns use possessive quantifiers and start only where a match is possible, so they
run in linear time without growing the stack, even on very long texts or digit sequences.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termhouse.llm.batches import sanitize_text, with_struct_fields
from termhouse.llm.spans import let, merge_spans, replace_spans, prefix_scan

_CONTEXT_CHARS = 40
_CONTEXT_SCORE_BOOST = 30
# Keywords suggesting that a nearby number is not PII.
_NON_PII_CONTEXT_PATTERN = (
    "order|invoice|serial|version|release|build|isbn|sku|tracking|part|ticket"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Matches of ``pattern`` that pass ``valid`` get a base ``score`` out of 100, boosted near a ``context`` keyword.
    If ``certain`` is set, they are reported regardless of score. ``clue`` is a cheaper prefilter regex that a text
    must match before ``pattern`` is evaluated.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: int
    context: str
    clue: str = "[0-9]"
    certain: bool = False


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_not_null(match: Column) -> Column:
    return match.isNotNull()


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    """Check that a card number has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_value),
            F.lit(0),
            lambda a, b: a + b,
        )
        return F.length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_extract_digits(match), is_valid)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    """Check an IBAN's length and ISO 7064 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the number must be 1 modulo 97.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.translate(match, " ", ""), "^(....)(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _is_not_null,
        90,
        "e-?mail|contact|write",
        clue="@",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        60,
        "ip|address|host|client",
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?+[0-9]){12,}+",
        _is_card,
        70,
        "card|visa|mastercard|amex|debit",
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        70,
        "phone|tel|call|mobile|fax",
        certain=True,
    ),
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?![A-Za-z0-9])",
        _is_iban,
        80,
        "iban|account|bank|transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_ssn,
        50,
        "ssn|social security",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(2-9])(?<![0-9+])(?<![0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _is_not_null,
        40,
        "phone|telephone|tel|call|mobile|cell|fax",
    ),
    Recognizer(
        "access_key",
        r"A[KS]IA(?<![A-Z0-9]....)[A-Z0-9]{16}(?![A-Z0-9])",
        _is_not_null,
        80,
        "key",
        clue="A[KS]IA",
    ),
    Recognizer(
        "secret",
        r"""(?<=[=: "'])(?<=[=:] ?["']?)[A-Za-z0-9_+/-]{16,}+""",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        30,
        "password|passwd|secret|token|key|credentials?",
    ),
)


def _keyword_indicator(text: Column, keyword_pattern: str) -> Column:
    return text.rlike(f"(?i)(?<![a-z])({keyword_pattern})(?![a-z])").cast("int")


def _scored_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a scored span for each valid match.

    Offsets are derived from the gaps between matches, found by splitting on the same pattern.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = F.transform(
                matches, lambda match, i: length_fn(F.get(gaps, i)) + length_fn(match)
            )
            return prefix_scan(lengths, operator.add)

        def build_span(candidate: Column, i: Column) -> Column:
            before, after = F.get(gaps, i), F.get(gaps, i + 1)
            context = F.concat_ws(
                " ",
                F.right(before, F.lit(_CONTEXT_CHARS)),
                F.left(after, F.lit(_CONTEXT_CHARS)),
            )
            context_signal = _keyword_indicator(
                context, recognizer.context
            ) - _keyword_indicator(context, _NON_PII_CONTEXT_PATTERN)
            fields = {
                "kind": F.lit(recognizer.kind),
                "start": candidate["end"] - F.length(candidate["match"]),
                "end": candidate["end"],
                "score": F.least(
                    recognizer.score + _CONTEXT_SCORE_BOOST * context_signal, F.lit(100)
                ),
                "byte_start": candidate["byte_end"]
                - F.octet_length(candidate["match"]),
                "byte_end": candidate["byte_end"],
            }
            return F.when(
                recognizer.valid(candidate["match"]),
                F.struct(*(v.alias(name) for name, v in fields.items())),
            )

        offsets = end_offsets(F.length).alias("end"), end_offsets(F.octet_length).alias(
            "byte_end"
        )
        return F.array_compact(
            F.transform(F.arrays_zip(matches.alias("match"), *offsets), build_span)
        )

    def spans_or_empty(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), spans_or_empty)


def personal_spans(
    text: Column, min_score: int = 50, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> Column:
    """Return the PII spans in a text, in ``recognizers`` order and then by position.

    Each span has a ``kind``, ``start`` and exclusive ``end`` in code points, a ``score``, and ``byte_start`` and
    ``byte_end``. Matches of the same kind are leftmost and non-overlapping; those that fail validation are dropped
    without rescanning. Spans of different kinds may overlap.
    """
    prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))

    def find_spans(content: Column, prefilter_hits: Column) -> Column:
        def apply_recognizer(recognizer: Recognizer) -> Column:
            spans = _scored_spans(content, recognizer)
            spans = (
                spans
                if recognizer.certain
                else F.filter(spans, lambda span: span["score"] >= min_score)
            )
            return F.when(
                F.get(prefilter_hits, prefilters.index(recognizer.clue)), spans
            ).otherwise(F.array())

        return F.concat(*map(apply_recognizer, recognizers))

    return let(
        text,
        lambda content: let(
            F.array(*map(content.rlike, prefilters)),
            lambda hits: find_spans(content, hits),
        ),
    )


def find_personal_data(
    docs: DataFrame,
    min_score: int = 50,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``spans`` column by applying ``personal_spans`` to the full ``text``.

    Rows are processed independently, without a shuffle, and other columns do not affect the result. Null text has
    no spans, empty input gives empty output, and an existing ``spans`` column is overwritten.
    """
    return with_struct_fields(
        docs,
        F.struct(
            personal_spans(sanitize_text("text"), min_score, recognizers).alias("spans")
        ),
    )


def mask_personal_data(
    docs: DataFrame,
    min_score: int = 50,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null text stays null, and long texts are masked in
    full. All rows, including duplicates, and all other columns are preserved. Empty input gives empty output.
    """

    def to_byte_span(span: Column) -> Column:
        return F.struct(
            span["byte_start"].alias("start"),
            span["byte_end"].alias("end"),
            span["kind"].alias("kind"),
        )

    spans = merge_spans(
        F.transform(
            personal_spans(sanitize_text("text"), min_score, recognizers), to_byte_span
        )
    )
    masked = replace_spans(
        sanitize_text("text").cast("binary"),
        spans,
        lambda span: F.format_string("[%S]", span["kind"]),
    )
    masked_text = F.when(F.col("text").isNotNull(), masked.cast("string"))
    return docs.select(F.inline(F.array(F.struct("*").withField("text", masked_text))))
