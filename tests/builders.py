"""Builders for test input rows. All data is synthetic, including the malformed text and request bodies."""

import json
import random
import unicodedata
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flatgauge.columns import AMENITIES
from flatgauge.sources.schemas import LOOKUP_SCHEMAS, SCRAPED_SCHEMA

FACT_TABLES = (
    "listings",
    "listing_feed",
    "scrape_files",
    "price_requests",
    "saved_predictions",
    "trial_log",
)
START_TIME = datetime(2030, 1, 1, tzinfo=UTC)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def make_capture(number: int, **overrides: object) -> dict:
    return {
        **dict.fromkeys(SCRAPED_SCHEMA),
        "ilce": "Kuzey",
        "mahalle": "Merkez Mh.",
        "fiyat": 20_000,
        "ilan_no": number,
        "brut_m2": 95.0,
        "net_m2": 80,
        "oda_sayisi": "2+1",
        "bina_yasi": "6-10 arası",
        "bulundugu_kat": "3",
        "kat_sayisi": "12",
        "banyo_sayisi": 1.0,
        **dict.fromkeys(AMENITIES, "Evet"),
        "isinma": "Klima",
        "url": f"https://listings.example/{number}",
        "tarih": START_TIME,
        **overrides,
    }


def make_listing(seq: int, **overrides: object) -> dict:
    return {"seq": seq, **make_capture(seq, **overrides)}


def make_feed_row(feed_seq: int, hours: float = 0, **overrides: object) -> dict:
    return {
        "feed_seq": feed_seq,
        "received_at": START_TIME + timedelta(hours=hours),
        **make_capture(feed_seq, **overrides),
    }


def make_request_body(**overrides: object) -> str:
    """Build a JSON request body that is valid for the sample's form unless the overrides invalidate it."""
    numbers = {"net_m2": 80, "oda_sayisi": 2, "salon_sayisi": 1, "banyo_sayisi": 1}
    codes = {"bina_yasi": 2, "bulundugu_kat": 2, "kat_sayisi": 3}
    labels = {"isinma": "Doğalgaz", "mahalle": "Özbürbağı"}
    return json.dumps(
        {**numbers, **codes, **dict.fromkeys(AMENITIES, True), **labels, **overrides}
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def append_parquet_file(
    sample_dir: str, data_dir: str | Path, table: str, rows: list[dict]
) -> None:
    """Add one Parquet file to a table atomically, as required by the streaming file source."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pq.read_schema(f"{sample_dir}/{table}.parquet")),
        table_dir / "_writing",
    )
    (table_dir / "_writing").rename(table_dir / file_name)


def write_lookups(sample_dir: str, data_dir: Path) -> str:
    for table in LOOKUP_SCHEMAS:
        append_parquet_file(sample_dir, data_dir, table, read_rows(sample_dir, table))
    return str(data_dir)


def write_tables(sample_dir: str, data_dir: Path, **tables: list[dict]) -> str:
    """Write the sample's lookup tables and the given rows to a data directory. All other tables are empty."""
    for table in FACT_TABLES:
        append_parquet_file(sample_dir, data_dir, table, tables.get(table, []))
    return write_lookups(sample_dir, data_dir)


EDGE_CASE_OVERRIDES = [
    dict.fromkeys(SCRAPED_SCHEMA),
    {"ilan_no": None},
    {"url": None},
    {"ilan_no": -1, "url": "a"},
    {"ilan_no": -1, "url": "b"},
    {"ilan_no": -2, "url": "b"},
    {"ilan_no": -3, "url": "a"},
    {"ilan_no": -3, "url": "c"},
    {"url": "A"},
    {"url": ""},
    {},
    {},
    {"mahalle": "MERKEZ MH.", "fiyat": 0, "net_m2": 0},
    {"mahalle": "Merkez Mh. ", "fiyat": -1, "net_m2": -5},
    {"mahalle": "", "isinma": "", "balkon": "evet", "baslik": "NA"},
    {"mahalle": 'a`b.c, "d" ${e}\\\n/', "fiyat": 3_000_000_000},
    {"mahalle": "Fiyatsız", "fiyat": None},
    {"mahalle": "\N{HOUSE BUILDING}"},
    {"mahalle": "\N{FULLWIDTH LATIN CAPITAL LETTER A}"},
    {"mahalle": unicodedata.normalize("NFD", "Çıvlanbağı")},
    {"mahalle": None, "fiyat": 900_000},
    {
        "bulundugu_kat": f"{NO_BREAK_SPACE}30 ve üzeri\t",
        "kat_sayisi": "9" * 40,
        "oda_sayisi": "Stüdyo (2.5+1)",
    },
    {
        "bulundugu_kat": "+04",
        "kat_sayisi": "5.0",
        "oda_sayisi": "2+1\n",
        "bina_yasi": " 3",
    },
    {
        "bulundugu_kat": "Bodrum Kat",
        "kat_sayisi": "-4",
        "oda_sayisi": "10+12",
        "tarih": None,
    },
]


def _make_edge_case_rows() -> dict[str, list[dict]]:
    # IDs and timestamps exceed those in the sample, so ordering the feed by ID still orders it by time.
    base_id, rng = 10**15, random.Random(1)
    hot_key_cases = [{"ilan_no": 7, "fiyat": 10_000 + index} for index in range(500)]
    cases = [*EDGE_CASE_OVERRIDES, *hot_key_cases]
    bodies = [
        None,
        "",
        "[]",
        "null",
        "{}",
        '{"net_m2": 8',
        make_request_body() + " x",
        make_request_body(mahalle=5),
    ]
    bodies += [make_request_body(oda_sayisi=0, salon_sayisi=0)]
    bodies += [
        make_request_body(
            net_m2=" 72.5 ", balkon="OFF", bulundugu_kat=0.0, kat_sayisi=False
        )
    ]
    request = {
        "request_id": base_id - 1,
        "received_at": START_TIME,
        "body_json": make_request_body(),
    }
    prediction = {
        "model_name": "m",
        "eval_set": "oof",
        "fold": 1,
        "mahalle": None,
        "y_true": 0.1,
    }
    params = {
        "rounds": 200,
        "learning_rate": 0.1,
        "tree_depth": 4,
        "row_share": 1.0,
        "feature_share": 1.0,
    }
    params |= {"leaf_l2": 1.0, "min_leaf_rows": 1}
    scores = [
        None,
        [],
        [0.3] * 4,
        [0.3, None, 0.3, 0.3, 0.3],
        [0.3] * 6,
        [0.3] * 5,
        [0.3 - 1e-12] * 5,
        [0.4] * 5,
    ]
    return {
        "listings": [
            make_listing(base_id + index, **overrides)
            for index, overrides in enumerate(cases)
        ],
        "listing_feed": [
            *(
                make_feed_row(base_id + index, index * 7, **overrides)
                for index, overrides in enumerate(cases[:150])
            ),
            *(
                make_feed_row(2 * base_id + index, 2_000 + hours, ilan_no=8)
                for index, hours in enumerate((0, 0, 168, 336.001))
            ),
            *[make_feed_row(3 * base_id, 3_000)] * 150,
        ],
        "price_requests": [
            *(
                {**request, "request_id": base_id + index, "body_json": body}
                for index, body in enumerate(bodies)
            ),
            *[request] * 150,
        ],
        "saved_predictions": [
            *(
                {
                    **prediction,
                    "run_id": 1,
                    "row_no": row_no,
                    "y_pred": 0.1 + (-1) ** row_no / 2,
                }
                for row_no in range(30)
            ),
            {**prediction, "run_id": 2, "row_no": 1, "y_pred": None},
            {
                **prediction,
                "run_id": 3,
                "row_no": 1,
                "y_pred": 1.0,
                "eval_set": "OOF",
                "fold": None,
            },
        ],
        "trial_log": [
            *(
                {"study_id": 1, "trial": trial, **params, "fold_rmse": score}
                for trial, score in enumerate(scores)
            ),
            {"study_id": 2, "trial": 1, **params, "fold_rmse": None},
            *(
                {
                    "study_id": 3,
                    "trial": trial,
                    **params,
                    "fold_rmse": [rng.random()] * 5,
                }
                for trial in range(-100_000, 900_000, 9_000)
            ),
        ],
    }


def write_edge_case_tables(sample_dir: str, data_dir: Path) -> str:
    edge_case_rows = _make_edge_case_rows()
    for table in FACT_TABLES:
        rows = read_rows(sample_dir, table) + edge_case_rows.get(table, [])
        random.Random(2).shuffle(rows)
        for start in range(2):
            append_parquet_file(sample_dir, data_dir, table, rows[start::2])
    return write_lookups(sample_dir, data_dir)
