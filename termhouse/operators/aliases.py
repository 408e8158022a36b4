"""Program aliases: map mistyped and superseded codes to their canonical program code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.operators.chains import resolve_chain_ends
from termhouse.operators.common import anti_join, skew_join
from termhouse.sources.scratch import Scratch

ALIAS_COLUMNS = ["alias_code", "target_code"]


def updated(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the existing aliases by ``alias_code``. A null target deletes the alias."""
    return (
        anti_join(existing, updates, ["alias_code"])
        .select(*ALIAS_COLUMNS)
        .union(updates.select(*ALIAS_COLUMNS))
        .dropna()
        .distinct()
    )


def resolve_aliases(
    aliases: DataFrame, programs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Resolve aliases transitively, adding ``resolved_code`` and ``alias_status`` (``applied`` or ``refused``).

    A refused alias resolves to itself. Its ``refusal`` is ``cycle`` if its chain leads into a cycle, ``unknown_program``
    if its final target is not in the catalogue, or ``ambiguous`` if it has multiple targets.
    """
    targets = aliases.groupBy(F.col("alias_code").alias("start")).agg(
        F.min("target_code").alias("target"), F.count("*").alias("targets")
    )
    chain_ends = resolve_chain_ends(targets.filter("targets = 1"), scratch).selectExpr(
        "start AS alias_code", "end", "true AS single"
    )
    resolutions = skew_join(
        chain_ends,
        programs.selectExpr("program_code AS end", "true AS known"),
        ["end"],
        "left",
    )
    refusal_expr = """CASE
        WHEN single IS NULL THEN 'ambiguous' WHEN `end` IS NULL THEN 'cycle' WHEN known IS NULL THEN 'unknown_program'
    END"""
    return skew_join(aliases, resolutions, ["alias_code"], "left").selectExpr(
        *ALIAS_COLUMNS,
        "if(known, `end`, alias_code) AS resolved_code",
        "if(known, 'applied', 'refused') AS alias_status",
        f"{refusal_expr} AS refusal",
    )


def find_newly_known_targets(aliases: DataFrame, programs: DataFrame) -> DataFrame:
    """Return programs now in the catalogue that are the final target of an alias refused as ``unknown_program``."""
    unresolved = aliases.filter("refusal = 'unknown_program'")
    chain_ends = unresolved.selectExpr("target_code AS program_code").subtract(
        unresolved.select("alias_code")
    )
    return programs.join(chain_ends, "program_code", "left_semi")


def _get_applied_aliases(
    aliases: DataFrame, output_col: str = "resolved_code"
) -> DataFrame:
    applied = aliases.filter("alias_status = 'applied'")
    return applied.selectExpr(
        "alias_code AS program_code", f"resolved_code AS {output_col}"
    )


def with_resolved_codes(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each aliased ``program_code`` with its resolved code."""
    joined = skew_join(df, _get_applied_aliases(aliases), ["program_code"], "left")
    return joined.withColumn(
        "program_code", F.coalesce("resolved_code", "program_code")
    ).drop("resolved_code")


def expand_to_alias_codes(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each input row plus a copy for every alias code that resolves to its ``program_code``."""
    alias_rows = skew_join(
        df.withColumnRenamed("program_code", "resolved_code"),
        _get_applied_aliases(aliases),
        ["resolved_code"],
    )
    return df.unionByName(alias_rows.drop("resolved_code"))


def find_remapped_codes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each ``program_code`` that two alias tables resolve differently, with its ``old_code`` and ``new_code``."""
    joined = _get_applied_aliases(before, "old_code").join(
        _get_applied_aliases(after, "new_code"), "program_code", "full"
    )
    code_exprs = (
        f"coalesce({column}, program_code) AS {column}"
        for column in ("old_code", "new_code")
    )
    return joined.selectExpr("program_code", *code_exprs).filter("old_code != new_code")


def apply_remappings(applied_aliases: DataFrame, remappings: DataFrame) -> DataFrame:
    """Return the aliases in effect after applying the latest remapping (by ``move_id``) for each ``program_code``."""
    latest = remappings.groupBy(F.expr("program_code AS alias_code")).agg(
        F.expr("max_by(new_code, move_id) AS target_code")
    )
    merged = updated(applied_aliases, latest).filter("alias_code != target_code")
    return merged.selectExpr(
        "*",
        "target_code AS resolved_code",
        "'applied' AS alias_status",
        "string(NULL) AS refusal",
    )
