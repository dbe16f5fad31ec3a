"""Check jobs against hand-calculated results on small synthetic datasets."""

import math

import pytest

from flatgauge.plans import cleaning, diagnostics, features, prices, serving
from tests.builders import (
    START_TIME,
    make_feed_row,
    make_listing,
    make_request_body,
    write_tables,
)
from tests.compare import assert_same_rows

KNOWN_PLACE = "Özbürbağı"


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    def run_job(job, **tables):
        return job(spark, write_tables(sample_dir, tmp_path / job.__name__, **tables))

    return run_job


def make_predictions(errors, run_id=1, model_name="m", eval_set="oof", fold=1):
    common_fields = {
        "run_id": run_id,
        "model_name": model_name,
        "eval_set": eval_set,
        "fold": fold,
    }
    row_offset = 1000 * fold + 500 * (eval_set == "test")
    return [
        {
            **common_fields,
            "row_no": row_offset + index,
            "y_true": index,
            "y_pred": index + error,
        }
        for index, error in enumerate(errors)
    ]


def requests(*bodies):
    return [
        {"request_id": index, "received_at": START_TIME, "body_json": body}
        for index, body in enumerate(bodies)
    ]


def test_droppable_columns(run):
    rows = [
        make_listing(
            seq,
            net_m2=50 + seq,
            brut_m2=60.0 + 2 * seq,
            banyo_sayisi=[1.0, 2.0, 1.0][seq],
        )
        for seq in range(3)
    ]
    actual = {
        row.column_name: row[1:]
        for row in run(cleaning.droppable_columns, listings=rows).collect()
    }
    assert actual["brut_m2"] == (3, pytest.approx(1), "correlated") and actual[
        "url"
    ] == (3, None, "metadata")
    assert actual["banyo_sayisi"] == (2, pytest.approx(0), "keep")
    assert actual["ilce"] == (1, None, "constant") and actual["fiyat"] == (
        1,
        None,
        "target",
    )


def test_duplicate_listing_groups(run):
    rows = [
        make_listing(1),
        make_listing(2, fiyat=1),
        make_listing(3, ilan_no=1),
        make_listing(4, baslik="other"),
        make_listing(5),
    ]
    assert_same_rows(
        run(cleaning.duplicate_listing_groups, listings=rows),
        [(1, 5, 3, "Merkez Mh.", 20_000, 80)],
    )


def test_documented_floor_features(run):
    floors = ["30 ve üzeri", "Zemin Kat", "Bodrum Kat", "3"]
    rows = [make_listing(seq, bulundugu_kat=floor) for seq, floor in enumerate(floors)]
    assert_same_rows(
        run(features.documented_floor_features, listings=rows),
        [
            (0, 8, 2, 4.0, 0, 0, True),
            (1, 1, 2, 0.5, 0, 1, True),
            (2, 0, 2, 0.0, 0, 0, True),
            (3, 2, 2, 1.0, 1, 0, False),
        ],
    )


def test_price_outlier_impact(run):
    # The quartiles are 20 and 40, so the upper IQR fence is 70.
    rows = [
        make_listing(rent, fiyat=rent, net_m2=200 if rent > 70 else 80)
        for rent in (10, 20, 30, 40, 100)
    ]
    impact_df = run(prices.price_outlier_impact, listings=rows).filter(
        "feature = 'net_m2'"
    )
    assert_same_rows(
        impact_df,
        [("net_m2", 200.0, 80.0, 150.0, 1, 20.0, 100, 100, 40.0, 25.0, "high")],
    )


def test_mean_rent_spread_across_categories(run):
    rows = [
        make_listing(rent, mahalle=neighbourhood, fiyat=rent)
        for neighbourhood, rent in (("a", 10), ("a", 30), ("b", 50), ("c", 25))
    ]
    electric_heating = ("Elektrik / Klima", 28.75)
    assert_same_rows(
        run(prices.dummy_price_spread, listings=rows),
        [
            ("mahalle", 3, "b", 50.0, "a", 20.0, 30.0, 2.5),
            ("isinma", 1, *electric_heating, *electric_heating, 0.0, 1.0),
        ],
    )


def test_union_encoded_scrapes(run):
    scrape = [
        make_listing(seq, mahalle=neighbourhood)
        for seq, neighbourhood in enumerate("aab")
    ]
    feed = [
        make_feed_row(seq, mahalle=neighbourhood)
        for seq, neighbourhood in enumerate("bA")
    ]
    assert_same_rows(
        run(features.union_encoded_scrapes, listings=scrape, listing_feed=feed),
        [
            ("isinma_Elektrik / Klima", "both", 5, 0, 0),
            ("mahalle_A", "feed", 1, 1, 3),
            ("mahalle_a", "scrape", 2, 1, 2),
            ("mahalle_b", "both", 2, 3, 0),
        ],
    )


def test_spelling_variants(run):
    rows = [
        make_listing(seq, mahalle=neighbourhood)
        for seq, neighbourhood in enumerate(["Işık", "Işık", "IŞIK", " Işık", "Isik"])
    ]
    variants_df = run(features.label_spelling_variants, listings=rows)
    assert_same_rows(
        variants_df,
        [("mahalle", "IŞIK", 1, "Işık", 2), ("mahalle", " Işık", 1, "Işık", 2)],
    )


def test_rent_changes(run):
    feed = [
        make_feed_row(seq, ilan_no=listing_id, fiyat=rent)
        for seq, (listing_id, rent) in enumerate([(1, 5), (1, 130), (2, 90)])
    ]
    scrape = [make_listing(listing_id, fiyat=100) for listing_id in (1, 2, 3)]
    changes_df = run(
        prices.rent_changes_since_scrape, listings=scrape, listing_feed=feed
    )
    assert_same_rows(changes_df, [("Merkez Mh.", 2, 1, 1, 10.0)])


def test_train_serve_parity(run):
    rows = [
        make_listing(1, mahalle=KNOWN_PLACE),
        make_listing(2),
        make_listing(3, mahalle=KNOWN_PLACE, kat_sayisi="4"),
    ]
    assert_same_rows(
        run(
            serving.train_serve_parity,
            listings=[*rows, make_listing(4, mahalle=KNOWN_PLACE, net_m2=0)],
        ),
        [
            (1, True, [], []),
            (2, False, ["mahalle"], []),
            (3, False, ["floor_above_total"], []),
            (4, False, ["net_m2"], ["room_density"]),
        ],
    )


def test_form_option_coverage_and_request_feature_shift(run):
    tables = {
        "listings": [make_listing(area, net_m2=area) for area in (60, 70, 80)],
        "price_requests": requests(
            make_request_body(net_m2=90), make_request_body(net_m2=110), "{"
        ),
    }
    age_coverage_df = run(serving.form_option_coverage, **tables).filter(
        "field_name = 'bina_yasi' AND ordinal_code < 3"
    )
    assert_same_rows(
        age_coverage_df.drop("field_name", "option_label"),
        [(0, 0, 0, False), (1, 3, 0, False), (2, 0, 2, True)],
    )
    area_shift_df = run(serving.request_feature_shift, **tables).filter(
        "feature = 'net_m2'"
    )
    assert_same_rows(
        area_shift_df, [("net_m2", 3, 70.0, 10.0, 2, 100.0, math.sqrt(200), 3.0)]
    )


def test_cv_model_ranking(run):
    errors = [0.193368, 0.188143, 0.210015, 0.191151, 0.207547]
    rows = [
        row
        for fold, error in enumerate(errors, 1)
        for row in make_predictions([error, -error], fold=fold)
    ]
    rows += make_predictions([1, -7], model_name="rough")
    best, worst = (
        run(diagnostics.cv_model_ranking, saved_predictions=rows)
        .orderBy("rank_no")
        .collect()
    )
    assert (best.n_folds, round(best.mean_rmse, 6), round(best.std_rmse, 6)) == (
        5,
        0.198045,
        0.008956,
    ) and best.is_best
    # The MSE is 25 and the target variance is 0.25, so R-squared is -99.
    assert worst == (1, "rough", 1, 5.0, 0.0, 4.0, -99.0, 2, False)


def test_generalisation_check(run):
    rows = [row for run_id in range(4) for row in make_predictions([0.184068], run_id)]
    rows += [
        make_predictions([error], run_id, eval_set="test")[0]
        for run_id, error in enumerate([0.165251, 0.19, 0.2])
    ]
    assert_same_rows(
        run(diagnostics.generalisation_check, saved_predictions=rows).select(
            "run_id", "delta", "verdict"
        ),
        [
            (0, -0.018817, "test_lower"),
            (1, 0.005932, "generalises"),
            (2, 0.015932, "test_higher"),
            (3, None, "unknown"),
        ],
    )


def test_trial_running_best(run):
    scores = [
        0.2037,
        0.1904,
        0.1987,
        0.1947,
        0.2074,
        0.1859,
        0.19,
        0.2071,
        0.215,
        0.1885,
        0.1881,
        0.1906,
        0.1863,
    ]
    scores += [0.1903, 0.1843, 0.1841, 0.1843, 0.1838, 0.1838]
    trial_log = [
        {"study_id": 1, "trial": trial, "fold_rmse": [score] * 5}
        for trial, score in enumerate(scores, 1)
    ]
    trials = sorted(run(diagnostics.trial_running_best, trial_log=trial_log).collect())
    assert [row.trial for row in trials if row.is_new_best] == [1, 2, 6, 15, 16, 18]
    assert trials[13].best_so_far == pytest.approx(0.1859)


def test_interval_coverage(run):
    # The 5th and 95th percentiles of 21 evenly spaced values from -1 to 1 are -0.9 and 0.9.
    rows = make_predictions([step / 10 for step in range(-10, 11)]) + make_predictions(
        [0, 0.85, -0.5, 0.95], eval_set="test"
    )
    coverage_df = run(diagnostics.rent_interval_coverage, saved_predictions=rows)
    assert_same_rows(
        coverage_df,
        [(1, "m", 21, 100 * math.expm1(-0.9), 100 * math.expm1(0.9), 4, 75.0)],
    )
