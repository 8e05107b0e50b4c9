"""Readers and writers for CSV that round-trips and is compatible with other tools.

Files are UTF-8 with a header, and quotes inside quoted fields are escaped by doubling. Arrays and
maps are serialized as JSON. The only lossy case is that empty strings are read back as null.
"""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from fundloom.errors import require_columns
from fundloom.functions.columns import quote_identifier

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new directory of CSV files."""
    json_columns = {
        field.name: F.to_json(quote_identifier(field.name))
        for field in _nested_fields(df.schema)
    }
    writer = df.withColumns(json_columns).write.options(**_CSV_OPTIONS)
    writer.csv(path, timestampFormat=_TIMESTAMP_FORMAT, emptyValue="", lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files whose header matches the declared schema, failing on any malformed row.

    The line separator is explicit because auto-detection rewrites CRLF inside fields.
    Arrays may also use single quotes, as written by pandas.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    nested_fields = _nested_fields(schema)
    csv_schema = StructType(
        [
            StructField(field.name, StringType()) if field in nested_fields else field
            for field in schema
        ]
    )
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        csv_schema,
        multiLine=True,
        lineSep=line_sep,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return df.withColumns(
        {
            field.name: F.from_json(quote_identifier(field.name), field.dataType)
            for field in nested_fields
        }
    )


def read_external_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV from an external tool, inferring the line separator and columns from the header.

    The declared columns may appear in any order. Extra columns pass through as strings.
    """
    declared_fields = {field.name: field for field in StructType.fromDDL(schema)}
    (header,) = spark.read.text(path, lineSep="\n").first() or (
        ",".join(declared_fields),
    )
    column_names = next(csv.reader([header.removeprefix("\ufeff")]))
    file_schema = StructType(
        [
            declared_fields.get(name, StructField(name, StringType()))
            for name in column_names
        ]
    )
    df = read_csv(spark, path, file_schema, "\r\n" if header.endswith("\r") else "\n")
    require_columns(df, declared_fields)
    return df


def restore_empty_tickers(df: DataFrame) -> DataFrame:
    """Replace null tickers with empty strings after a CSV round trip.

    Tickers are never null, so any null read back was written as an empty string.
    """
    return df.withColumn("ticker", F.coalesce("ticker", F.lit("")))


def _nested_fields(schema: StructType) -> list[StructField]:
    return [
        field for field in schema if isinstance(field.dataType, (ArrayType, MapType))
    ]
