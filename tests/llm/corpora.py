"""Builders for test corpora. All text is synthetic, including the PII and low-quality documents."""

import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatgauge.frames import create_local_dataframe
from tests.builders import append_parquet_file, read_rows

TABLES = ("documents", "benchmark", "labels", "pages")
# Names that the operators use for their output and temporary columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "_key",
        "_KEY_",
        "_value",
        "_found",
        "_rank",
        "_row",
        "_ticket",
        "_shift",
        "_limits",
        "_candidates",
    ),
    *(
        "row",
        "one",
        "block",
        "home",
        "start",
        "window",
        "kept",
        "removed",
        "n_words",
        "fingerprint",
        "component_id",
    ),
    *(
        "stratum",
        "slot",
        "shard",
        "row_no",
        "n_tokens",
        "content",
        "payload",
        "redacted",
        "count",
        "a.b c",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "és", "ño", "sch", "ber", "a", "語"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def make_edge_case_texts() -> list[str | None]:
    passage = generate_text(1, 80)
    return [
        *(
            None,
            "",
            " \t\r\n\v\f",
            "x",
            "two words",
            "\N{NO-BREAK SPACE}\x1c\x85\x00",
            "ÉÀ İ ß Σ ΑΣ é ﻿",
        ),
        *(
            passage,
            passage,
            passage.upper(),
            f"{generate_text(2, 30)} {passage} {generate_text(3, 30)}",
            passage.replace(" ", "  "),
        ),
        *(
            "a" * 49,
            "a" * 50,
            "a" * 3000,
            "ab " * 900,
            "é" * 30 + "à",
            "è" * 30 + "\N{HOUSE BUILDING}" * 30,
        ),
        *(
            "same line\n\n \nsame line\nsame line \n \n",
            "<|endoftext|> it's ~ a~b ~~ 12",
            f"{passage}\n{passage}",
        ),
        generate_text(4, 12_000),
    ]


def make_documents_df(
    spark: SparkSession,
    texts: list[str | None],
    doc_ids: list[int | None] | None = None,
) -> DataFrame:
    rows = [
        (doc_id, text, "en")
        for doc_id, text in zip(doc_ids or range(len(texts)), texts, strict=True)
    ]
    return create_local_dataframe(spark, rows, "doc_id long, text string, lang string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(sample_dir: str, data_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows to a data directory, with two files per table. All other tables are empty."""
    for table in TABLES:
        for start in range(2):
            append_parquet_file(
                sample_dir, data_dir, table, tables.get(table, [])[start::2]
            )
    return str(data_dir)


def write_edge_case_corpus(sample_dir: str, data_dir: Path) -> str:
    """Write the sample corpus plus edge cases. A third of all rows are exact or near duplicates of one text."""
    hot_text = generate_text(5, 120)
    texts = [
        *make_edge_case_texts(),
        *[hot_text] * 60,
        *(f"{hot_text} {generate_text(seed, 1)}" for seed in range(60)),
    ]
    items = [
        None,
        "",
        "?!",
        "Two, WORDS",
        "ab " * 25,
        " ".join(generate_text(1, 80).split()[20:45]),
        " ".join(hot_text.split()[:7]),
    ]
    pages = [
        None,
        "",
        "<p>é</p>",
        "<p>é</p>",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(6, 60_000),
        *["<p>hot</p>"] * 20,
    ]
    edge_case_rows = {
        "documents": [
            {"doc_id": 7 * (i - 9) * 10**5 - 1, "text": text}
            for i, text in enumerate(texts)
        ],
        "benchmark": [{"item_id": 95 + i, "text": text} for i, text in enumerate(items)]
        * 2,
        "pages": [
            {"page_id": -i, "url": html and html[:20], "html": html}
            for i, html in enumerate(pages, 1)
        ],
    }
    tables = {
        name: read_rows(sample_dir, name) + edge_case_rows.get(name, [])
        for name in TABLES
    }
    return write_corpus(sample_dir, data_dir, **tables)


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }
