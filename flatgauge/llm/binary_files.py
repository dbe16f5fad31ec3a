"""Read and write arbitrary binary files using Spark's built-in data sources.

Spark's writer works on every file system that Spark supports, and its commit protocol discards the output of failed
or duplicate task attempts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatgauge.llm.rows import limit_arrow_batches


def write_binary_files(files_df: DataFrame, path: str, trailer: bytes) -> None:
    """Write each row's ``content``, followed by the ASCII ``trailer``, to its own file in a new directory.

    The text writer emits string bytes unchanged and appends its line separator, which is set to the trailer.
    """
    limit_arrow_batches(files_df.sparkSession)
    writer = files_df.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep=trailer.decode("ascii"))


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file as one (path, length, content) row."""
    limit_arrow_batches(spark)
    return (
        spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > 0)
        .select("path", "length", "content")
    )
