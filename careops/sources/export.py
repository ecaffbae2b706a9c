"""Report export to CSV and JSON folders, and read-back with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def export_csv(report: DataFrame, path: str) -> None:
    """Write a report as CSV: header line, comma separator, quotes only when needed.

    Embedded quotes are doubled (RFC 4180); empty text stays an empty quoted
    field so it reads back as '' rather than null. The target must not exist yet.
    """
    (
        report.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .csv(path)
    )


def export_json(report: DataFrame, path: str) -> None:
    """Write a report as JSON lines, one object per row, with nulls written out.

    The target must not exist yet.
    """
    report.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV folder back with the report's declared schema.

    An unquoted empty field is null and a quoted empty field ("") is '': the
    null marker is set to a character that never occurs in exported text, so
    the two stay apart (by default both read as null).
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_report_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported JSON folder back with the report's declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
