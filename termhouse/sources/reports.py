"""College reports as CSV, one folder per college.

Each export creates a new version that becomes visible only once it is complete, so readers never
see a partially written report::

    exports/college_reports/000002/report=college-of-law-3f9c.../part-....csv
    exports/college_reports/000002.published
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termhouse.sources.files import HadoopFileSystem, literal_path

REPORT_COLUMNS = {
    "college": "string",
    "program_code": "string",
    "program_name": "string",
    "academic_year": "string",
    "semester": "int",
    "total_enrolled": "bigint",
    "graduates": "bigint",
    "dropouts": "bigint",
}

# Use standard quoting, and disable whitespace trimming and line separator detection, which would alter names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _build_report_folder_name() -> Column:
    """Build a filesystem-safe folder name. The hash disambiguates names that differ only in accents or case."""
    slug_expr = "left(lower(regexp_replace(college, '[^A-Za-z0-9]+', '-')), 60)"
    return F.expr(f"concat({slug_expr}, '-', left(sha2(college, 256), 24))")


def write_college_reports(report_df: DataFrame, export_dir: str) -> str:
    """Write and publish a new report version with one file per college, and return its path."""
    spark = report_df.sparkSession
    root = f"{export_dir}/college_reports"
    fs = HadoopFileSystem(spark, root)
    version_path = f"{root}/{int(fs.last_name(root, '[0-9]' * 6) or 0) + 1:06d}"
    # Set the partition count explicitly: file creation dominates the cost, and AQE coalescing ignores it.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        report_df.select(_build_report_folder_name().alias("report"), *REPORT_COLUMNS)
        .repartition(num_partitions, "report")
        .sortWithinPartitions("report", "program_code", "academic_year", "semester")
        .write.partitionBy("report")
        .options(quoteAll=True, **_CSV_OPTIONS)
        .csv(version_path)
    )
    fs.publish(f"{version_path}.published", b"")
    return version_path


def read_college_reports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest published report version."""
    root = f"{export_dir}/college_reports"
    marker = HadoopFileSystem(spark, root).last_name(root, "*.published")
    if not marker:
        raise FileNotFoundError(
            f"no college reports have been published in {export_dir}"
        )
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in REPORT_COLUMNS.items()
    )
    reader = spark.read.schema(schema).options(
        multiLine=True, recursiveFileLookup=True, **_CSV_OPTIONS
    )
    return reader.csv(
        literal_path(f"{root}/{marker.removesuffix('.published')}")
    ).fillna("")
