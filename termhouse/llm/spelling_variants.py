"""Group rare spelling variants under a frequent word at edit distance 1, using a join-based trie traversal.

The trie is an edge table, materialized level by level. Nodes are identified by their prefix, and edges are
path-compressed (a radix trie), so even a very long word needs few levels. Each word traverses the trie as a state
``(word, position, node, edits)``. After a join with its node's edges, a state either matches its next characters or
uses its single edit to enter another branch. A state that reaches a leaf with one edit has found a neighbour.

Two pruning rules reduce the search without losing matches. Edit distance is symmetric, so only deletions and
substitutions with a greater character are tried. Edits are also limited to the second half of a word, where the
branching factor is low; the first half is covered by traversing a trie of reversed words (Mihov and Schulz, 2004).

Neighbours differ in length by at most one, so words are partitioned into length *bands* that overlap by one, each with
its own trie. Otherwise, every length of an elongated word such as "noooo" would add a level.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.llm.batches import sanitize_text
from termhouse.operators.chains import resolve_chain_ends
from termhouse.operators.common import skew_join, union_all
from termhouse.sources.scratch import Scratch, materialize

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_NODE_KEYS = ["node", "backward", "band"]
_LENGTHS_PER_BAND = 16

# Length of the longest common prefix of the `least` and `most` columns, computed by binary search.
_COMMON_PREFIX_SQL = """aggregate(
    sequence(length(bin(length(least))) - 1, 0, -1),
    0,
    (known, bit) -> known + if(left(least, known + (1 << bit)) = left(most, known + (1 << bit)), 1 << bit, 0)
)"""


def explode_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a ``doc_id``, ``word`` row for each maximal run of at least ``min_length`` Latin-1 letters in ``text``.
    Only A to Z are lowercased, and null text produces no rows."""
    matches = F.regexp_extract_all(
        sanitize_text("text"), F.lit(f"{_LETTER_PATTERN}{{{min_length},}}"), 0
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    # Most words are already lowercase, and checking for that is much cheaper than calling translate.
    word = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(lowercased)
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", word
    )


def group_variants(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2
) -> DataFrame:
    """Group spelling variants among words with at least ``min_length`` code points and ``min_count`` occurrences.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. Returns, per word:

    - ``word``, its occurrence count ``n``, and its neighbour count ``n_near``;
    - ``form`` and ``form_n``: its most frequent neighbour (ties go to the first in code point order) and that
      neighbour's count, or null unless the neighbour is at least ``dominance`` times as frequent;
    - ``root``: the last word in the chain of ``form`` links, or the word itself if ``form`` is null.

    Duplicate rows are counted and null words are dropped. Word length is unbounded. Empty input returns no rows, and
    columns other than ``word`` are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    with Scratch(occurrences.sparkSession) as scratch:
        # A single predicate is not pushed below the aggregation, so it runs once per word rather than per occurrence.
        words = scratch.materialize(
            counts.filter(f"least(n - {min_count}, length(word) - {min_length}) >= 0")
        )
        words = words.filter("word IS NOT NULL")
        symmetric_pairs = find_single_edit_pairs(words, scratch).selectExpr(
            "stack(2, a, b, b, a) AS (word, near)"
        )
        neighbour_stats = (
            symmetric_pairs.join(
                words.selectExpr("word AS near", "n AS near_n"), "near"
            )
            .groupBy("word")
            .agg(
                F.expr("count(*) AS n_near"),
                F.expr("min(struct(-near_n, near, near_n)) AS best"),
            )
        )
        dominant_sql = f"CASE WHEN best.near_n >= {dominance} * n THEN best END"
        word_forms = scratch.materialize(
            words.join(neighbour_stats, "word", "left").selectExpr(
                "word",
                "n",
                "n_near",
                f"{dominant_sql}.near AS form",
                f"{dominant_sql}.near_n AS form_n",
            )
        )
        roots = resolve_chain_ends(
            word_forms.filter("form IS NOT NULL").selectExpr(
                "word AS start", "form AS target"
            ),
            scratch,
        )
        return materialize(
            word_forms.join(
                roots.withColumnRenamed("start", "word"), "word", "left"
            ).selectExpr(
                "word",
                "form",
                "coalesce(end, word) AS root",
                "n",
                "coalesce(n_near, 0) AS n_near",
                "form_n",
            )
        )


def find_single_edit_pairs(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one ``a``, ``b`` row for each unordered pair of ``word`` values at edit distance 1."""
    bands_sql = f"explode(sequence((length(word) - 1) div {_LENGTHS_PER_BAND}, length(word) div {_LENGTHS_PER_BAND})) AS band"
    frontier = words.selectExpr(
        "stack(2, word, false, reverse(word), true) AS (word, backward)"
    ).selectExpr(
        "*", bands_sql, "0 AS position", "'' AS node", "0 AS edits", "false AS at_leaf"
    )
    leaf_states = [frontier.filter("at_leaf")]
    while not frontier.isEmpty():
        states = frontier.selectExpr(
            "* EXCEPT (at_leaf)", "substr(word, position + 1) AS rest"
        )
        next_states = scratch.materialize(
            _advance_states(states, scratch.materialize(_build_trie_edges(states)))
        )
        leaf_states.append(next_states.filter("at_leaf"))
        frontier = next_states.filter("NOT at_leaf")
    pair_exprs = (
        f"if(backward, reverse({column}), {column}) AS {alias}"
        for alias, column in (("a", "word"), ("b", "node"))
    )
    # Deduplicate: a double letter spanning the middle of a word is deleted in both traversal directions.
    return union_all(leaf_states).selectExpr(*pair_exprs).distinct()


def _build_trie_edges(states: DataFrame) -> DataFrame:
    """Build the edges of one trie level from the states with no edits.

    An edge's ``label`` is the longest common prefix of the remaining suffixes that start with its ``letter``. A word
    that ends at an internal node gets an edge with an empty letter, so that every word has a leaf.
    """
    return (
        states.filter("edits = 0")
        .groupBy(*_NODE_KEYS, F.expr("left(rest, 1) AS letter"))
        .agg(F.min("rest").alias("least"), F.max("rest").alias("most"))
        .selectExpr(
            *_NODE_KEYS,
            "letter",
            "least = most AS at_leaf",
            f"if(least = most, least, left(least, {_COMMON_PREFIX_SQL})) AS label",
        )
    )


def _advance_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state along every matching edge, dropping words that reach their own leaf."""
    exact_matches = skew_join(
        states.withColumn("letter", F.expr("left(rest, 1)")),
        edges,
        [*_NODE_KEYS, "letter"],
    )
    editable_states = states.filter(
        "edits = 0 AND rest != '' AND position >= (length(word) + int(backward)) div 2"
    )
    # Each edit yields the remaining suffix after the edit and the number of characters skipped.
    deletion = "substr(rest, 2), 1"
    substitution = "if(letter > left(rest, 1), letter || substr(rest, 2), NULL), 0"
    edited_states = (
        skew_join(editable_states, edges, _NODE_KEYS)
        .filter("letter != left(rest, 1)")
        .selectExpr(
            "* EXCEPT (rest, edits)",
            "1 AS edits",
            f"stack(2, {deletion}, {substitution}) AS (rest, skipped)",
        )
    )
    return (
        union_all([exact_matches.withColumn("skipped", F.lit(0)), edited_states])
        .filter("if(at_leaf, edits = 1 AND rest = label, startswith(rest, label))")
        .selectExpr(
            "word",
            "backward",
            "band",
            "position + skipped + length(label) AS position",
            "node || label AS node",
            "edits",
            "at_leaf",
        )
    )
