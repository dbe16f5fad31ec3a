import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

from flatgauge.frames import create_local_dataframe
from flatgauge.functions import features
from flatgauge.functions.encoding import room_counts
from flatgauge.functions.stats import alias_columns
from flatgauge.operators.encoding import encode, encode_column
from flatgauge.operators.one_hot import OneHotLayout, decode
from flatgauge.plans.features import transform_listings
from flatgauge.session import scoped_settings
from flatgauge.sources.lookups import STANDARD_LABELS_KEY, Lookups
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Workspace
from tests.builders import NO_BREAK_SPACE, make_listing, write_tables
from tests.compare import assert_same_rows


def make_labels_df(spark, labels):
    return create_local_dataframe(spark, [(label,) for label in labels], "label string")


def test_floor_labels_are_ordinal_encoded(spark, sample_dir):
    buckets = [
        range(1, 6),
        range(6, 11),
        range(11, 16),
        range(16, 21),
        range(21, 26),
        range(26, 30),
        range(30, 40),
    ]
    expected = {
        str(floor): (code, code + 2)
        for code, bucket in enumerate(buckets)
        for floor in bucket
    }
    expected |= {
        " 7 ": (1, 3),
        f"\t+04{NO_BREAK_SPACE}": (0, 2),
        "9" * 400: (6, 8),
        "30 ve üzeri": (6, None),
    }
    expected |= {
        "Giriş Altı Kot 2": (None, 0),
        " Zemin Kat\n": (None, 1),
        "Çatı Katı": (None, 9),
    }
    unknown_labels = [
        None,
        "",
        "0",
        "-3",
        "5.0",
        "1e1",
        "5_0",
        "4d",
        "zemin kat",
        "\N{ARABIC-INDIC DIGIT FIVE}",
    ]
    expected |= dict.fromkeys(unknown_labels, (None, None))
    encoded_cols = [
        encode_column(name, Lookups(spark, sample_dir), col("label"))
        for name in ("kat_sayisi", "bulundugu_kat")
    ]
    actual_df = make_labels_df(spark, expected).select("label", *encoded_cols)
    assert_same_rows(actual_df, [(label, *codes) for label, codes in expected.items()])


def test_room_notation_requires_full_match(spark):
    expected = {
        "4.5+1": (4.5, 1, 5.5),
        "07+12": (7.0, 12, 19.0),
        "Stüdyo (1+0)": (1.0, 0, 1.0),
    }
    invalid_labels = [
        None,
        "2 + 1",
        " 3+1",
        "3+1\n",
        "2,5+1",
        "stüdyo (1+0)",
        "Stüdyo (1+0",
        "1+0)",
        "100+1",
        "1+1.5",
    ]
    expected |= dict.fromkeys(invalid_labels, (None, None, None))
    parsed_df = make_labels_df(spark, expected).select(
        "label", *alias_columns(room_counts(col("label")))
    )
    assert_same_rows(
        parsed_df, [(label, *counts) for label, counts in expected.items()]
    )


def test_missing_lookup_tables_fall_back_to_standard_labels(
    spark, sample_dir, tmp_path
):
    listings_df = read_table(spark, sample_dir, "listings")
    with scoped_settings(spark, {STANDARD_LABELS_KEY: "true"}):
        actual_df = encode(listings_df, Lookups(spark, str(tmp_path)))
    assert_same_rows(actual_df, encode(listings_df, Lookups(spark, sample_dir)))


def test_derived_features_handle_null_and_zero_operands(spark):
    schema = "net_m2 bigint, toplam_oda double, banyo_sayisi double, bina_yasi int, bulundugu_kat int, kat_sayisi int"
    df = create_local_dataframe(
        spark, [(80, 4.0, 1.0, 4, 3, 2), (0, 0.0, 1.0, 0, 0, 0), (None,) * 6], schema
    )
    assert_same_rows(
        df.select(*alias_columns(features.derived_features())),
        [
            (20.0, 0.05, 0.25, 1.5, 0, 0, 0, 1),
            (None, None, None, None, 1, 1, 1, 0),
            (None, None, None, None, 0, 0, 0, 0),
        ],
    )


def test_log_price_round_trips(spark):
    rents_df = create_local_dataframe(
        spark, [(0,), (1,), (27_500,), (-1,), (None,)], "rent bigint"
    )
    round_trip_df = rents_df.select(
        "rent", features.inverse_log_price(features.log_price(col("rent")))
    )
    assert_same_rows(
        round_trip_df, [(0, 0), (1, 1), (27_500, 27_500), (-1, None), (None, None)]
    )


def test_stored_one_hot_columns_preserve_exact_names_in_code_point_order(
    spark, sample_dir, tmp_path
):
    neighbourhoods = ["Örnek Mh.", "ada", "ADA", "a`b/c", None]
    rows = [
        make_listing(seq, mahalle=neighbourhood, oda_sayisi="9+9")
        for seq, neighbourhood in enumerate(neighbourhoods)
    ]
    transformed_df = transform_listings(
        spark,
        write_tables(sample_dir, tmp_path / "in", listings=rows),
        tmp_path / "out",
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    assert transformed_df.count() == len(neighbourhoods)

    workspace = Workspace(spark, tmp_path / "out")
    stored_columns = (
        pq.read_table(workspace.table("transformed").current())
        .sort_by("seq")
        .to_pydict()
    )
    one_hot_names = [
        "isinma_Elektrik / Klima",
        "mahalle_ADA",
        "mahalle_a`b/c",
        "mahalle_ada",
        "mahalle_Örnek Mh.",
    ]
    assert list(stored_columns) == transformed_df.columns + one_hot_names
    assert stored_columns["mahalle_ADA"] == [False, False, True, False, False]
    report_rows = sorted(workspace.reports("transformed_columns").read().collect())
    assert [row.column_name for row in report_rows] == list(stored_columns)
    assert_same_rows(
        workspace.reports("unmapped_values").read().drop("run_id"),
        [("oda_sayisi", "9+9", 5, 5)],
    )


@pytest.mark.parametrize(("first_if_none", "fallback"), [(False, None), (True, "A.")])
def test_decode_inverts_one_hot_encoding(spark, first_if_none, fallback):
    layout = OneHotLayout(
        {"mahalle": ["mahalle_A.", "mahalle_a.", "mahalle_mahalle_b"]}
    )
    labels_df = make_labels_df(spark, ["a.", "A.", "mahalle_b", "unseen", None])
    one_hot_df = layout.expand(
        labels_df.withColumn("mahalle_dummy", concat(lit("mahalle_"), "label"))
    )
    known_rows = [(label, label, False) for label in ("a.", "A.", "mahalle_b")]
    decoded_df = decode(one_hot_df, "mahalle", ["label"], first_if_none)
    assert_same_rows(
        decoded_df, [*known_rows, ("unseen", fallback, True), (None, fallback, True)]
    )
