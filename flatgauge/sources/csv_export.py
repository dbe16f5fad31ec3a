"""Read and write spreadsheet-compatible CSV files that round-trip without data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StructType

from flatgauge.frames import text_columns
from flatgauge.functions.csv_text import BYTE_ORDER_MARK
from flatgauge.functions.text import column_named

# Quotes are escaped by doubling and whitespace is not trimmed. An explicit line separator preserves carriage
# returns inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Append one file per partition, each with a byte-order mark and a header. Empty strings are written as null."""
    first_column, *other_columns = df.columns
    string_columns = set(text_columns(df))
    projection = [
        (
            nullif(column_named(name), lit(""))
            if name in string_columns
            else column_named(name)
        )
        for name in df.columns
    ]
    # Spark has no option to write a BOM, so prepend it to the first column name, which starts every file.
    df.select(*projection).toDF(
        BYTE_ORDER_MARK + first_column, *other_columns
    ).write.csv(path, mode="append", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``. A record that does not match the schema fails the job."""
    return spark.read.csv(path, schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
