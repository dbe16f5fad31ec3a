"""Tests for request body parsing and validation, using synthetic requests."""

import pytest

from flatgauge.columns import SCALAR_FEATURES
from flatgauge.frames import create_local_dataframe
from flatgauge.operators.json_objects import with_json_members
from flatgauge.operators.requests import parse_bodies, validate
from flatgauge.plans import serving
from flatgauge.sources.lookups import Lookups
from flatgauge.sources.workspace import Workspace
from tests.builders import (
    NO_BREAK_SPACE,
    START_TIME,
    make_listing,
    make_request_body,
    write_tables,
)
from tests.compare import assert_same_rows, to_tuples

BODY_SCHEMA = {"d": "double", "n": "bigint", "b": "boolean", "s": "string"}


def make_request_bodies_df(spark, bodies):
    return create_local_dataframe(
        spark, [(body,) for body in bodies], "body_json string"
    )


def test_json_values_are_coerced_to_schema_types(spark):
    expected = {
        "1": (1.0, 1, True, None),
        "1.0": (1.0, 1, True, None),
        "0e0": (0.0, 0, False, None),
        "1.5": (1.5, None, None, None),
        "-2e2": (-200.0, -200, None, None),
        "1e-30": (1e-30, None, None, None),
        "1e400": (None, None, None, None),
        "9007199254740993": (2.0**53, 2**53 + 1, None, None),
        "9223372036854775807": (2.0**63, 2**63 - 1, None, None),
        "9223372036854775808": (2.0**63, None, None, None),
        "true": (1.0, 1, True, None),
        "false": (0.0, 0, False, None),
        "null": (None, None, None, None),
        "[1]": (None, None, None, None),
        '{"d": 1}': (None, None, None, None),
        '"1"': (1.0, 1, True, "1"),
        '"1.0"': (1.0, 1, None, "1.0"),
        f'" 72.5{NO_BREAK_SPACE}"': (72.5, None, None, f" 72.5{NO_BREAK_SPACE}"),
        '"true"': (None, None, True, "true"),
        '"oFF"': (None, None, False, "oFF"),
        '"a\\n\\"b"': (None, None, None, 'a\n"b'),
    }
    uncoercible_strings = (
        "",
        "72,5",
        "+4",
        "04",
        "5d",
        "NaN",
        "Infinity",
        " yes",
        "null",
        "1e999999999",
    )
    expected |= {f'"{text}"': (None, None, None, text) for text in uncoercible_strings}
    cases = {
        "{" + ", ".join(f'"{name}": {value}' for name in BODY_SCHEMA) + "}": row
        for value, row in expected.items()
    }
    parsed_df = with_json_members(
        make_request_bodies_df(spark, cases), "body_json", BODY_SCHEMA
    )
    assert_same_rows(parsed_df, [(body, True, *row) for body, row in cases.items()])


def test_only_a_single_complete_json_object_is_well_formed(spark):
    valid = {"{}": None, ' {"n": 1}\n': 1, '{"N": 1, "x": {"n": 2}, "_end": 3}': None}
    valid |= {f'{{"x": "{"y" * 10**6}", "n": 1}}': 1}
    malformed = [
        None,
        "",
        " ",
        "null",
        "5",
        '"{}"',
        '[{"n": 1}]',
        '{"n": 1',
        '{"n": 1,}',
        "{'n': 1}",
        '{"n": NaN}',
        "{n: 1}",
    ]
    malformed += [
        '{"n": 1} x',
        '{"n": 1}]',
        '{"n": 1}{"n": 2}',
        '{"n": 1},{"n": 2}',
        '{"n": 1},{"_end": "1"}]',
        '{"n": 01}',
    ]
    parsed_df = with_json_members(
        make_request_bodies_df(spark, [*valid, *malformed]),
        "body_json",
        {"n": "bigint"},
    )
    assert_same_rows(
        parsed_df,
        [(body, True, n) for body, n in valid.items()]
        + [(body, False, None) for body in malformed],
    )


@pytest.mark.parametrize("limit_codes", [False, True])
def test_field_validation_precedes_cross_field_validation(
    spark, sample_dir, limit_codes
):
    expected = {
        make_request_body(): [],
        make_request_body(bina_yasi=7): ["bina_yasi"] if limit_codes else [],
        "{": ["malformed"],
        make_request_body(net_m2=0, banyo_sayisi=-1, balkon=None): [
            "balkon",
            "banyo_sayisi",
            "net_m2",
        ],
        make_request_body(isinma="doğalgaz", bulundugu_kat=4): ["isinma"],
        make_request_body(bulundugu_kat=4, oda_sayisi=0, salon_sayisi=0): [
            "floor_above_total"
        ],
        make_request_body(oda_sayisi=0, salon_sayisi=0): ["no_rooms"],
    }
    validated_df = validate(
        parse_bodies(make_request_bodies_df(spark, expected)),
        Lookups(spark, sample_dir).offered_labels,
        limit_codes,
    )
    actual_df = validated_df.select("body_json", "violations", "accepted")
    assert_same_rows(
        actual_df,
        [(body, violations, not violations) for body, violations in expected.items()],
    )


def test_stored_outputs_have_typed_fields_violations_and_model_features(
    spark, sample_dir, tmp_path
):
    bodies = [make_request_body(bulundugu_kat=0, kat_sayisi=0), "{"]
    requests = [
        {"request_id": index, "received_at": START_TIME, "body_json": body}
        for index, body in enumerate(bodies)
    ]
    listings = [make_listing(1), make_listing(2, mahalle="Özbürbağı")]
    data_dir = write_tables(
        sample_dir, tmp_path / "in", price_requests=requests * 2, listings=listings
    )
    workspace = Workspace(spark, tmp_path / "out")

    serving.validate_requests(spark, data_dir, workspace.root)
    assert to_tuples(
        workspace.table("accepted_requests").read().select("request_id", "net_m2")
    ) == [(0, 80.0)]
    assert to_tuples(workspace.table("rejected_requests").read()) == [
        (1, START_TIME, "{", ["malformed"])
    ]

    serving.request_features(spark, data_dir, workspace.root)
    (row,) = workspace.table("request_features").read().collect()
    one_hot = {
        "isinma_Elektrik / Klima": 0,
        "mahalle_Merkez Mh.": 0,
        "mahalle_Özbürbağı": 1,
    }
    assert list(row.asDict()) == ["request_id", *SCALAR_FEATURES, *one_hot]
    assert row.asDict().items() >= {"floor_ratio": None, **one_hot}.items()
