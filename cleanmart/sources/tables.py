"""Raw tables: their declared schemas and how to read them.

Raw tables hold every CSV field as a nullable string exactly as delivered, plus the delivery file
(``source_file``) and its load time (``loaded_at``).  Nothing is trimmed, typed or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cleanmart.session import path_join

# Data columns of each delivered CSV, in file order.
CSV_COLUMNS = {
    "projects": ["project_id", "project_name", "budget"],
    "employees": ["employee_id", "name", "role"],
    "timesheets": ["employee_id", "project_id", "date", "hours"],
}

LINEAGE_COLUMNS = ["source_file", "loaded_at"]

RAW_TABLES = list(CSV_COLUMNS)


def csv_schema(kind: str) -> StructType:
    """All-string schema of a delivered CSV of this kind, bound by position."""
    return StructType([StructField(c, StringType(), True) for c in CSV_COLUMNS[kind]])


def raw_schema(kind: str) -> StructType:
    """Schema of a landed raw table: the CSV columns plus delivery lineage."""
    return StructType(
        csv_schema(kind).fields
        + [StructField("source_file", StringType(), True), StructField("loaded_at", TimestampType(), True)]
    )


def read_raw(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read one landed raw table (Parquet) from ``data_dir`` with its declared column order."""
    df = spark.read.parquet(path_join(data_dir, f"{kind}.parquet"))
    return df.select(*raw_schema(kind).fieldNames())


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three raw tables of a warehouse input folder, keyed by kind."""
    return {kind: read_raw(spark, data_dir, kind) for kind in RAW_TABLES}


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of further CSV deliveries: ``file_name, line_no, line``."""
    return spark.read.parquet(path_join(data_dir, "extract_lines.parquet")).select("file_name", "line_no", "line")
