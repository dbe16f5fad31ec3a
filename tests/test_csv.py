"""Test the CSV jobs against Python's csv module. Malformed records are synthetic."""

import csv
import io
import random
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from flatgauge.frames import create_local_dataframe
from flatgauge.functions.csv_text import BYTE_ORDER_MARK
from flatgauge.functions.text import MISSING_TOKENS
from flatgauge.plans import csv_files
from flatgauge.plans.inputs_sql import PRICED
from flatgauge.session import scoped_settings
from flatgauge.sources import scrape_csv
from flatgauge.sources.csv_export import read_csv, write_csv
from flatgauge.sources.schemas import SCRAPED_SCHEMA
from flatgauge.sources.workspace import Workspace
from tests.builders import make_listing, read_rows, write_tables
from tests.compare import assert_same_rows, query_rows

HEADER = ",".join(SCRAPED_SCHEMA)


def make_edge_case_texts(count):
    rng = random.Random(5)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "NA",
        "ş",
        "\N{HOUSE BUILDING}",
        "'",
    ]
    return ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(count)] + [
        'x, "y"\n' * 20_000
    ]


def record(quoting=csv.QUOTE_MINIMAL, **fields):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        [fields.get(name, "") for name in SCRAPED_SCHEMA]
    )
    return buffer.getvalue().removesuffix("\r\n")


def parse_complete_records(text):
    header, *records = filter(
        None,
        csv.reader(
            io.StringIO(text.removeprefix(BYTE_ORDER_MARK) or HEADER, newline="")
        ),
    )
    numbered_records = enumerate(records if header == list(SCRAPED_SCHEMA) else [], 1)
    return [
        (record_no, fields)
        for record_no, fields in numbered_records
        if len(fields) == len(SCRAPED_SCHEMA)
    ]


def convert(field, type_name):
    if field in MISSING_TOKENS:
        return None
    if type_name == "string":
        return field
    if type_name == "timestamp" and len(field) == 19:
        return datetime.strptime(field, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    if type_name == "double" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", field):
        return float(field)
    if (
        type_name == "bigint"
        and re.fullmatch("-?[0-9]+", field)
        and -(2**63) <= int(field) < 2**63
    ):
        return int(field)
    raise ValueError(field)


def parse_typed_records(files):
    for file_no, text in files.items():
        for record_no, fields in parse_complete_records(text):
            try:
                yield file_no, record_no, *map(convert, fields, SCRAPED_SCHEMA.values())
            except ValueError:
                continue


@pytest.fixture(scope="module")
def files(sample_dir):
    csv.field_size_limit(10**7)
    cast_cases = [
        {"fiyat": text}
        for text in ("27.500 TL", "+5", " 5", "5\n", str(2**63), str(-(2**63)), "007")
    ]
    cast_cases += [
        {"brut_m2": text} for text in ("110,5", "1e3", ".5", "5.", "-5.25", "Infinity")
    ]
    cast_cases += [
        {"tarih": f"2024-02-{suffix}"}
        for suffix in ("29 23:59:59", "30 00:00:00", "01 24:00:00", "1 00:00:00")
    ]
    title_records = [
        record(baslik=text, url=text, ilan_no=str(index))
        for index, text in enumerate(make_edge_case_texts(300))
    ]
    stray_quote = record(baslik="55 TV").replace(" ", '" ')
    return {
        **{
            row["file_no"]: row["csv_text"]
            for row in read_rows(sample_dir, "scrape_files")
        },
        1: BYTE_ORDER_MARK + "\r\n\r\n".join([HEADER, *title_records]),
        2: "\n".join(
            [
                HEADER,
                *(record(**fields) for fields in cast_cases),
                "a,b",
                " ",
                record() + ",",
                record(),
                "",
            ]
        ),
        3: "\n".join(
            [
                record(csv.QUOTE_ALL, **{name: name for name in SCRAPED_SCHEMA}),
                record(csv.QUOTE_ALL, fiyat="NA"),
            ]
        ),
        4: "\n".join([HEADER.replace("fiyat", "kira"), record()]),
        5: HEADER,
        6: "",
        7: "\n".join(
            [HEADER, stray_quote, *(record(fiyat=str(price)) for price in range(998))]
        ),
    }


@pytest.fixture(scope="module")
def csv_dir(files, tmp_path_factory):
    directory = tmp_path_factory.mktemp("scrape")
    for file_no, text in files.items():
        (directory / f"scrape_{file_no}.csv").write_bytes(text.encode())
    return str(directory)


@pytest.fixture(scope="module")
def archive_dir(files, sample_dir, tmp_path_factory):
    rows = [
        {"file_no": file_no, "file_name": "same.csv", "csv_text": text}
        for file_no, text in files.items()
    ]
    return write_tables(
        sample_dir, tmp_path_factory.mktemp("archive"), scrape_files=rows
    )


def test_directory_and_archive_ingestion_match_and_are_idempotent(
    spark, files, csv_dir, archive_dir, tmp_path
):
    for source in (None, csv_dir):
        assert_same_rows(
            csv_files.ingest_scrape_csv(spark, archive_dir, tmp_path, source),
            parse_typed_records(files),
        )
    workspace = Workspace(spark, tmp_path)
    assert_same_rows(workspace.table("ingested").read(), parse_typed_records(files))

    quarantine = {
        (row.file_name, row.record_no): row
        for row in workspace.table("csv_quarantine").read().collect()
    }
    assert quarantine["scrape_2.csv", 1].reason == "fiyat is not a bigint"
    assert quarantine["scrape_2.csv", 18].reason == "2 fields instead of 28"
    assert quarantine["scrape_2.csv", 18].record == "a,b"
    assert quarantine["scrape_4.csv", 1].reason == "unexpected header"


def test_block_reads_of_large_files_match_python_csv(
    spark, files, csv_dir, monkeypatch
):
    monkeypatch.setattr(scrape_csv, "MAX_WHOLE_FILE_BYTES", 100)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert_same_rows(
            csv_files.ingest_scrape_csv(spark, "unused", csv_dir=csv_dir),
            parse_typed_records(files),
        )


def test_whole_file_and_block_reads_match_on_malformed_quoting(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    for file_no in range(30):
        text = "".join(
            rng.choices(['"', '""', ",", "\n", "\r\n", "\r", "x"], k=rng.randrange(300))
        )
        (tmp_path / f"{file_no}.csv").write_bytes(f"{HEADER}\n{text}x".encode())
    whole_file_rows = scrape_csv.read_csv_records(spark, str(tmp_path)).collect()
    monkeypatch.setattr(scrape_csv, "MAX_WHOLE_FILE_BYTES", 0)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        assert_same_rows(
            scrape_csv.read_csv_records(spark, str(tmp_path)), whole_file_rows
        )


def test_record_with_unclosed_quote_is_quarantined_in_chunks(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, record(), '"' + record(), *[record()] * 200])
    )
    monkeypatch.setattr(scrape_csv, "MAX_WHOLE_FILE_BYTES", 1000)
    monkeypatch.setattr(scrape_csv, "MAX_RECORD_BYTES", 1000)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        rows = scrape_csv.read_csv_records(spark, str(tmp_path)).collect()
    assert {(row.record_no, row.reason) for row in rows} == {
        (1, None),
        (2, "record too long"),
    }
    assert (
        max(len(row.record) for row in rows) < 1000
        and sum(len(row.record.split("\n")) for row in rows) == 202
    )


def test_files_without_distinct_numbers_are_numbered_in_order(spark, tmp_path):
    file_names = ["north.csv", "south.csv", "b_2.csv", "a_10.csv"]
    for name in file_names:
        (tmp_path / name).write_text(f"{HEADER}\n{record(baslik=name)}")
    ingested_df = csv_files.ingest_scrape_csv(spark, "unused", csv_dir=str(tmp_path))
    assert_same_rows(ingested_df.select("file_no", "baslik"), enumerate(file_names, 1))


def test_column_types_are_inferred_from_field_values(spark, files, archive_dir):
    def classify_field(field):
        if field in MISSING_TOKENS:
            return "missing"
        if re.fullmatch("-?[0-9]+", field) and -(2**63) <= int(field) < 2**63:
            return "whole"
        return "decimal" if re.fullmatch(r"-?[0-9]+\.[0-9]+", field) else "text"

    expected = []
    for file_no, text in files.items():
        columns = zip(
            *(fields for _, fields in parse_complete_records(text)), strict=True
        )
        for name, column in zip(SCRAPED_SCHEMA, columns, strict=False):
            counts = Counter(map(classify_field, column))
            inferred_type = (
                "string"
                if counts["text"]
                else "double" if counts["decimal"] or counts["missing"] else "bigint"
            )
            expected.append(
                (
                    file_no,
                    name,
                    counts["missing"],
                    counts["whole"],
                    counts["decimal"],
                    counts["text"],
                    inferred_type,
                )
            )
    assert_same_rows(csv_files.infer_csv_column_types(spark, archive_dir), expected)


def test_training_table_matches_sql_features_of_parsed_records(
    spark, files, csv_dir, sample_dir, tmp_path
):
    rows = [
        {
            "seq": file_no * 1_000 + record_no,
            **dict(zip(SCRAPED_SCHEMA, values, strict=True)),
        }
        for file_no, record_no, *values in parse_typed_records(files)
    ]
    data_dir = write_tables(sample_dir, tmp_path / "in", listings=rows)
    actual_df = csv_files.csv_to_training_table(
        spark, data_dir, tmp_path / "out", csv_dir
    )
    assert_same_rows(
        actual_df,
        [
            (*divmod(seq, 1_000), *values)
            for seq, *values in query_rows(data_dir, PRICED)
        ],
    )
    assert {"cleaned", "transformed", "engineered"} < {
        path.name for path in (tmp_path / "out/tables").iterdir()
    }


def test_csv_export_round_trips_text_and_numbers(spark, tmp_path):
    texts = [*make_edge_case_texts(3_000), None]
    rows = [
        (seq, text, seq / 7 * 10.0 ** (seq % 40 - 20), text)
        for seq, text in enumerate(texts)
    ]
    df = create_local_dataframe(
        spark, rows, "seq bigint, a string, number double, b string"
    )
    write_csv(df, str(tmp_path))
    expected = [(seq, a or None, number, b or None) for seq, a, number, b in rows]
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), expected)
    headers = {
        path.read_bytes().decode().partition("\n")[0] for path in tmp_path.glob("*.csv")
    }
    assert headers == {f"{BYTE_ORDER_MARK}seq,a,number,b"}


def test_new_export_replaces_current_version(spark, sample_dir, tmp_path):
    for seq in (1, 2):
        data_dir = write_tables(
            sample_dir, tmp_path / str(seq), listings=[make_listing(seq)]
        )
        csv_files.export_cleaned_csv(spark, data_dir, tmp_path)
    current_dir = Path(
        Workspace(spark, tmp_path)
        .versions("exports/cleaned_csv")
        .current()
        .removeprefix("file:")
    )
    readers = [
        csv.DictReader(path.read_text("utf-8-sig").splitlines())
        for path in current_dir.glob("*.csv")
    ]
    assert [row["seq"] for reader in readers for row in reader] == ["2"]
