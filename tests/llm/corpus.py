"""Small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests import support

# Unicode scripts, whitespace and case mappings that implementations tend to handle differently.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "x",
    "!!! ... ???",
    "It's I'LL we're 'quoted' ''s x'd\n'll  two  spaces\n\n\nthree\u00a0four \u3000 five\u0085six\x1cseven ",
    "İSTANBUL ΟΔΟΣ Straße e\u0301 \u0301 ÀÉÿµª ﬁ Ǆ \u212a",
    "日本語のテキスト 한국어 العربية 😀👩‍👩‍👧 \U00011de0 \u0558 ½²٣",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>. <|endoftext|",
    "nul\0byte \0 1234567890 3.14, x_y-z",
    "-" * 64 + " " + "w" * 23 + " " + "w" * 24 + " " + "ab" * 300,
]
# Two distinct words that collide under every polynomial hash modulo 2 ** 64 (Thue-Morse sequence).
COLLIDING_WORDS = [
    "".join(letters[i.bit_count() % 2] for i in range(2048)) for letters in ("ab", "ba")
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "key row spans data words marks digest node count n_tokens kept label weird.name".split()


def prose(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the given and edge-case texts, then add a duplicate row, a duplicate ID with new text, and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, prose(Random(-1), 90)),
        (None, prose(Random(-2), 90)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return support.frame(spark, "doc_id long, text string", rows)


def find_hash_collision_texts(spark: SparkSession) -> list[str]:
    """Return two unrelated texts that collide under Spark's 32-bit hash."""
    texts_df = spark.range(400_000).selectExpr("md5(string(id)) AS text")
    collisions_df = (
        texts_df.groupBy(F.hash("text"))
        .agg(F.min("text").alias("a"), F.max("text").alias("b"))
        .filter("a != b")
    )
    return list(min(collisions_df.select("a", "b").collect()))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_corpus(
    folder: Path, documents=(), benchmark=(), labels=(), pages=(), embeddings=()
) -> str:
    """Write the corpus tables as Parquet, each with ``CONFLICTING_COLUMNS`` added, and return the folder path."""
    tables = {
        "documents": ("doc_id long, text string", documents),
        "benchmark": ("item_id long, text string", benchmark),
        "labels": ("doc_id long, quality int", labels),
        "pages": ("page_id long, url string, html string", pages),
        "embeddings": ("vec_id long, embedding array<float>", embeddings),
    }
    extra_schema = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    for name, (schema, rows) in tables.items():
        table = support.build_arrow_table(
            schema + extra_schema,
            [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in rows],
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def sample(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    return support.collect_sorted_rows(
        pq.read_table(f"{support.get_data_folder(scale)}/{table}.parquet"), *columns
    )
