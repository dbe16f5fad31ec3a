"""Read the scraper's CSV files from a directory or from an archive table with one row per file.

Both sources produce rows of (file_no, file_name, reason, record_no, record), which are then parsed and cast.
``reason`` is null for valid records and otherwise describes the parse error.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    first,
    floor,
    format_string,
    get,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from flatgauge.frames import prevent_filter_pushdown
from flatgauge.functions import csv_text
from flatgauge.functions.text import is_missing_token, matches_fully
from flatgauge.operators.groups import with_rank
from flatgauge.sources.schemas import SCRAPED_SCHEMA
from flatgauge.sources.scratch import stage

RECORD_POSITION_COLUMNS = ("file_no", "record_no")

# Number of consecutive records of a file that stay in the same partition when repartitioning.
RECORDS_PER_CHUNK = 1_000
# Larger files are read in blocks across multiple tasks instead of being loaded whole.
MAX_WHOLE_FILE_BYTES = 32 * 2**20
# Only an unclosed quote produces a longer record. It is quarantined per block instead of being reassembled.
MAX_RECORD_BYTES = MAX_WHOLE_FILE_BYTES
# Matches .csv files and part files written by Spark or Hadoop.
CSV_FILE_GLOB = "{*.csv,part-*}"


def split_csv_records(files: DataFrame) -> DataFrame:
    """Split rows of (file_no, file_name, csv_text) into one row per CSV record.

    The task that reads a file only finds record boundaries. Records are then repartitioned for the expensive parsing.
    """
    return (
        files.select(
            "file_no",
            "file_name",
            csv_text.split_records(col("csv_text")).alias("lines"),
        )
        .withColumn("reason", _check_header(get("lines", 0)))
        .select(
            "file_no",
            "file_name",
            "reason",
            posexplode_outer("lines").alias("record_no", "record"),
        )
        .where(col("record_no") > 0)
        .repartition("file_no", floor(col("record_no") / RECORDS_PER_CHUNK))
    )


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all UTF-8 CSV files in a directory. The result does not depend on file size.

    ``file_no`` comes from the partition directory (``file_no=101``) or the file name suffix (``scrape_0000101.csv``),
    and defaults to 0. If two files share a number, all files are renumbered from 1, ordered by number and then name.
    """
    path = col("_metadata.file_path")
    patterns = (r"/file_no=(-?[0-9]+)/[^/]*\z", r"((?:(?<![^_/])-)?[0-9]+)\.csv\z")
    file_no = coalesce(
        *(regexp_extract(path, pattern, 1).try_cast("bigint") for pattern in patterns),
        lit(0),
    )
    is_large = col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES
    file_id_columns = [file_no.alias("file_no"), col("_metadata.file_name"), path]

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", CSV_FILE_GLOB)
        .load(folder)
    )
    has_collision, has_large_files = files.agg(
        count("*") > count_distinct(file_no), bool_or(is_large)
    ).first()
    ranked_files = (
        with_rank(
            files.select(*file_id_columns), [], ["file_no", "file_name", "file_path"]
        )
        if has_collision
        else None
    )

    def select_with_file_id(df: DataFrame, *columns: Column) -> DataFrame:
        df = df.select(*file_id_columns, *columns)
        if not has_collision:
            return df
        file_numbers = ranked_files.select(
            "file_path", col("rank_no").cast("bigint").alias("file_no")
        )
        return df.drop("file_no").join(file_numbers, "file_path")

    records = split_csv_records(
        select_with_file_id(
            files.where(~is_large), col("content").cast("string").alias("csv_text")
        )
    )
    if not has_large_files:
        return records
    lines = spark.read.text(folder, lineSep="\n", pathGlobFilter=CSV_FILE_GLOB).where(
        is_large
    )
    block = col("_metadata.file_block_start").alias("block")
    line_id = monotonically_increasing_id()
    return records.unionByName(
        _assemble_records_from_lines(
            select_with_file_id(lines, block, line_id.alias("line_id"), col("value"))
        )
    )


def _with_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``starts_quoted`` to text segments that have an ``ends_quoted`` column.

    Both are pairs of quote states (0 or 1). ``ends_quoted[q]`` is the end state if the segment starts in state q, and
    ``starts_quoted[q]`` is the start state if the window's first segment does. Each segment preserves, flips or sets
    the state, so the current state is the last one set with all subsequent flips applied.
    """
    end_states = col("ends_quoted")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    last_set = last(
        when(end_states[0] == end_states[1], end_states[0] + col("flips")),
        ignorenulls=True,
    ).over(preceding)
    start_states = array(
        *(
            (coalesce("last_set", lit(initial_state)) + col("flips")) % 2
            for initial_state in (0, 1)
        )
    )
    flip_count = count_if(end_states[0] > end_states[1]).over(preceding)
    with_flips = segments.withColumn("flips", flip_count).withColumn(
        "last_set", last_set
    )
    return with_flips.withColumn("starts_quoted", start_states.cast("array<int>")).drop(
        "flips", "last_set"
    )


def _assemble_records_from_lines(lines: DataFrame) -> DataFrame:
    """Reassemble CSV records from files read in blocks of lines. ``line_id`` must increase within a block.

    Whether a block starts inside quotes is not known up front, so its records are numbered for both initial states.
    The preceding blocks then determine which numbering applies.
    """
    is_blank = col("value").isin("", "\r")
    quote_states = (0, 1)
    block_window = Window.partitionBy("file_no", "block").orderBy("line_id")
    end_states = array(
        *(
            csv_text.ends_in_quotes(col("value"), bool(state)).cast("int")
            for state in quote_states
        )
    )
    start_counts = array(
        *(
            count_if((col("starts_quoted")[state] == 0) & ~is_blank).over(block_window)
            for state in quote_states
        )
    )
    lines = stage(
        _with_quote_state(
            lines.withColumn("ends_quoted", end_states), block_window
        ).withColumn("starts", start_counts)
    )

    file_window = Window.partitionBy("file_no").orderBy("block")
    initial_state = col("case")
    state_after_line = transform(
        "starts_quoted", lambda state: col("ends_quoted")[state]
    )
    blocks = lines.groupBy("file_no", "block").agg(
        max_by(state_after_line, "line_id").alias("ends_quoted"),
        max_by("starts", "line_id").alias("starts"),
        min_by("value", when(~is_blank, col("line_id"))).alias("first_line"),
    )
    records_started = col("starts")[initial_state]
    blocks = (
        _with_quote_state(blocks, file_window)
        .withColumn("case", col("starts_quoted")[0])
        .withColumn(
            "records_before", F.sum(records_started).over(file_window) - records_started
        )
        .withColumn(
            "reason",
            _check_header(
                _strip_trailing_cr(
                    first("first_line", ignorenulls=True).over(file_window)
                )
            ),
        )
        .select("file_no", "block", "case", "records_before", "reason")
    )
    numbered_lines = (
        lines.join(stage(blocks), ["file_no", "block"])
        .withColumn("record_no", col("records_before") + records_started - 1)
        .where(
            (col("record_no") > 0)
            & ((col("starts_quoted")[initial_state] == 1) | ~is_blank)
        )
    )

    record_sizes = numbered_lines.groupBy(*RECORD_POSITION_COLUMNS).agg(
        F.sum(octet_length("value") + 1).alias("size")
    )
    is_too_long = col("size").isNotNull()
    sorted_lines = sort_array(collect_list(struct("block", "line_id", "value")))[
        "value"
    ]
    return (
        numbered_lines.join(
            stage(record_sizes.where(col("size") > MAX_RECORD_BYTES)),
            list(RECORD_POSITION_COLUMNS),
            "left",
        )
        .withColumn("reason", coalesce("reason", when(is_too_long, "record too long")))
        .groupBy(
            "file_no",
            "file_name",
            "reason",
            "record_no",
            when(is_too_long, col("block")).alias("piece"),
        )
        .agg(_strip_trailing_cr(array_join(sorted_lines, "\n")).alias("record"))
        .drop("piece")
    )


def _strip_trailing_cr(text: Column) -> Column:
    return regexp_replace(text, r"\r\z", "")


def _check_header(first_record: Column) -> Column:
    return when(
        csv_text.split_fields(first_record) != lit(list(SCRAPED_SCHEMA)),
        "unexpected header",
    )


def with_parsed_fields(records: DataFrame) -> DataFrame:
    """Add a ``fields`` array with missing values as null, and set ``reason`` for malformed records."""
    fields = transform(
        csv_text.split_fields(col("record")),
        lambda text: when(~is_missing_token(text), text),
    )
    field_count_error = format_string(
        f"%d fields instead of {len(SCRAPED_SCHEMA)}", size("fields")
    )
    reason = coalesce(
        "reason", when(size("fields") != len(SCRAPED_SCHEMA), field_count_error)
    )
    parsed = records.withColumns(
        {"record_no": col("record_no").cast("bigint"), "fields": fields}
    )
    return prevent_filter_pushdown(parsed).withColumn("reason", reason)


def cast_records(records: DataFrame) -> DataFrame:
    """Replace ``fields`` with the typed columns of ``SCRAPED_SCHEMA``, reporting a failed cast in ``reason``."""
    raw_fields = {
        name: get("fields", index) for index, name in enumerate(SCRAPED_SCHEMA)
    }
    cast_errors = [
        when(
            raw_fields[name].isNotNull() & col(name).isNull(),
            f"{name} is not a {type_name}",
        )
        for name, type_name in SCRAPED_SCHEMA.items()
        if type_name != "string"
    ]
    typed = records.withColumns(
        {
            name: csv_text.cast_field(raw_fields[name], SCRAPED_SCHEMA[name])
            for name in SCRAPED_SCHEMA
        }
    )
    return typed.withColumn("reason", coalesce("reason", *cast_errors)).drop("fields")


def infer_column_types(records: DataFrame) -> DataFrame:
    """Count missing, integer, decimal and text values per file and column, and infer the column type.

    As in pandas, an integer column with missing values is inferred as double.
    """
    text = col("text")
    kind = (
        when(text.isNull(), "missing")
        .when(csv_text.cast_field(text, "bigint").isNotNull(), "whole")
        .when(matches_fully(text, csv_text.DECIMAL_PATTERN), "decimal")
        .otherwise("text")
    )
    counts = [
        count_if(col("kind") == name).alias(f"n_{name}")
        for name in ("missing", "whole", "decimal", "text")
    ]
    inferred_type = (
        when(col("n_text") > 0, "string")
        .when(col("n_decimal") + col("n_missing") > 0, "double")
        .otherwise("bigint")
    )
    return (
        records.where(col("reason").isNull())
        .select("file_no", posexplode("fields").alias("position", "text"))
        .select(
            "file_no",
            get(lit(list(SCRAPED_SCHEMA)), "position").alias("column_name"),
            kind.alias("kind"),
        )
        .groupBy("file_no", "column_name")
        .agg(*counts)
        .withColumn("inferred_type", inferred_type)
    )
