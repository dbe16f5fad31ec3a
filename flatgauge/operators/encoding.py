"""Encoding of scraped labels and feature derivation, as a single projection for both batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    concat,
    count,
    lit,
    min_by,
    struct,
    when,
)

from flatgauge.columns import (
    AMENITIES,
    ENCODED_COLUMNS,
    ORDINAL_COLUMNS,
    PRICE,
    ROOM_COLUMNS,
    ROW_ID,
    TARGET,
)
from flatgauge.frames import melt
from flatgauge.functions import features, stats
from flatgauge.functions.encoding import (
    FLOOR_BANDS,
    encode_floor,
    map_label,
    parse_yes_no,
)
from flatgauge.functions.text import strip_white_space
from flatgauge.operators.groups import with_running_totals
from flatgauge.sources.lookups import Lookups
from flatgauge.sources.schemas import LOOKUP_SCHEMAS
from flatgauge.sources.scratch import stage

# Ordinal code for floors 1-5. For the flat's own floor, the basement and ground categories take the lower codes.
FIRST_BAND_CODES = {"kat_sayisi": 0, "bulundugu_kat": 2}
# Turkish for "30 and above".
HIGH_FLOOR_LABEL = "30 ve üzeri"

# Maps each scraped column whose encoding can fail to the encoded column used to detect the failure.
MAPPED_COLUMNS = {
    "isinma": "isinma_dummy",
    **{name: name for name in ("oda_sayisi", *ORDINAL_COLUMNS, *AMENITIES)},
}


def encode_column(name: str, lookups: Lookups, label: Column | None = None) -> Column:
    """Build the expression for one encoded column from ``label``, which defaults to the matching scraped column."""
    if label is None:
        label = col(
            "oda_sayisi" if name in ROOM_COLUMNS else name.removesuffix("_dummy")
        )
    if name in ROOM_COLUMNS:
        return map_label(
            label, lookups.room_counts(name), LOOKUP_SCHEMAS["room_layouts"][name]
        )
    if name in AMENITIES:
        return parse_yes_no(label)
    if name in FIRST_BAND_CODES:
        return encode_floor(label, lookups.ordinal_codes(name), FIRST_BAND_CODES[name])
    if name == "bina_yasi":
        return map_label(label, lookups.ordinal_codes(name), "int")
    if name == "isinma_dummy":
        return concat(
            lit("isinma_"), map_label(label, lookups.heating_groups, "string")
        )
    if name == "mahalle_dummy":
        return concat(lit("mahalle_"), label)
    return label


def encode(
    listings: DataFrame,
    lookups: Lookups,
    columns: Sequence[str] = ENCODED_COLUMNS,
    keep: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Select the ``keep`` columns unchanged, followed by the given encoded columns."""
    return listings.select(
        *keep, *(encode_column(name, lookups).alias(name) for name in columns)
    )


def add_features(encoded: DataFrame) -> DataFrame:
    """Replace the rent with its logarithm and add the ratio, floor and age features."""
    return encoded.withColumns(
        {TARGET: features.log_price(col(PRICE)), **features.derived_features()}
    ).drop(PRICE)


def find_unmapped_labels(listings: DataFrame, lookups: Lookups) -> DataFrame:
    """Return labels that encode to null, with their row count (``n``) and the column's total nulls after encoding.

    The encoders run once per distinct label rather than once per row.
    """
    melted = melt(listings, {name: col(name) for name in MAPPED_COLUMNS}, "string")
    label_counts = melted.groupBy("column_name", col("value").alias("raw_value")).agg(
        F.sum("weight").alias("n")
    )
    null_checks = [
        when(
            col("column_name") == name,
            encode_column(encoded_name, lookups, col("raw_value")).isNull(),
        )
        for name, encoded_name in MAPPED_COLUMNS.items()
    ]
    # Referencing the count prevents predicate pushdown below the aggregation.
    unmapped = label_counts.filter(when(coalesce(*null_checks), col("n")).isNotNull())
    totals = with_running_totals(
        unmapped, ["column_name"], ["raw_value"], {"nulls": col("n")}
    )
    return totals.dropna(subset=["raw_value"]).select(
        *label_counts.columns, col("nulls_total").alias("column_nulls")
    )


def find_spelling_variants(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find labels that differ from a more common ``usual_value`` only in case, outer whitespace or Unicode form."""
    melted = melt(listings, {name: col(name) for name in columns}, "string").dropna(
        subset=["value"]
    )
    label_counts = melted.groupBy("column_name", col("value").alias("raw_value")).agg(
        count("*").alias("n")
    )
    # Turkish collation matches I with ı and İ with i, and treats composed and decomposed characters as equal.
    collated = stage(label_counts).withColumn(
        "folded", collate(strip_white_space(col("raw_value")), "tr_CI")
    )
    canonical = collated.groupBy("column_name", "folded").agg(
        min_by("raw_value", struct(-col("n"), "raw_value")).alias("usual_value"),
        F.max("n").alias("n_usual"),
    )
    variants = collated.join(canonical, ["column_name", "folded"]).filter(
        col("raw_value") != col("usual_value")
    )
    return variants.drop("folded")


def corrected_floor_features(listings: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute floor features with two fixes to the standard encoding, flagging affected rows in ``changed``.

    "30 and above" maps to the top band instead of null, and the ground-floor check uses the ground code instead of
    the basement code.
    """
    first_code = FIRST_BAND_CODES["bulundugu_kat"]
    label_codes = {
        **lookups.ordinal_codes("bulundugu_kat"),
        HIGH_FLOOR_LABEL: first_code + FLOOR_BANDS - 1,
    }
    standard = features.floor_features()
    corrected = features.floor_features(features.GROUND_CODE)
    compare_cols = ["bulundugu_kat", "kat_sayisi", *corrected]
    with_raw_label = listings.withColumn("_label", col("bulundugu_kat"))
    return (
        encode(
            with_raw_label,
            lookups,
            ["bulundugu_kat", "kat_sayisi"],
            keep=[ROW_ID, "_label"],
        )
        .withColumn(
            "_standard",
            struct("bulundugu_kat", "kat_sayisi", *stats.alias_columns(standard)),
        )
        .withColumn(
            "bulundugu_kat", encode_floor(col("_label"), label_codes, first_code)
        )
        .withColumns(corrected)
        .select(
            ROW_ID,
            *compare_cols,
            (~struct(*compare_cols).eqNullSafe(col("_standard"))).alias("changed")
        )
    )
