"""Detect and redact personal data (PII) using only built-in functions and no shuffle.

Generators produce overlapping candidate spans, boosted trees score each by its format and context, and a calibrated
threshold per kind selects what to redact. Well-formed email and IP addresses, card numbers and international phone
numbers (the *base* spans) are always selected.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from flatgauge.llm.pii_candidates import find_candidate_spans
from flatgauge.llm.pii_examples import generate_synthetic_examples
from flatgauge.llm.pii_model import MAX_EXAMPLES, SpanModel, train_span_model
from flatgauge.llm.rows import unique_column_name, with_derived_columns
from flatgauge.llm.spans import bind, cumulative_max_end

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@cache
def default_span_model(spark: SparkSession) -> SpanModel:
    """Train a model on synthetic examples, once per session. Annotated text from your own corpus gives a better one."""
    return train_span_model(generate_synthetic_examples(spark, MAX_EXAMPLES))


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``personal_spans`` and ``redacted``, the text with those spans replaced by tags such as ``[EMAIL]``.

    Spans are (start, end, kind, base, score), measured in code points and ordered by start. Among duplicate or nested
    spans, only the base spans and the first outermost span are kept. Overlapping spans share the tag of the first.
    Null text has no spans and stays null.
    """
    candidates_column = unique_column_name(documents, "candidates")
    with_candidates = documents.select(
        "*", explode(array(find_candidate_spans(col("text")))).alias(candidates_column)
    )
    fields = f"one.start, one.end, one.kind, one.base, {model.score_sql} AS score"
    scored = expr(f"transform({candidates_column}, one -> struct({fields}))")

    def is_selected(span: Column) -> Column:
        threshold_checks = [
            when(span["kind"] == kind, span["score"] >= threshold)
            for kind, threshold in model.thresholds.items()
        ]
        return span["base"] | coalesce(*threshold_checks, lit(False))

    def build_output_columns(spans: Column) -> dict[str, Column]:
        redacted = when(size(spans) > 0, _redact_spans(col("text"), spans)).otherwise(
            col("text")
        )
        return {"personal_spans": spans, "redacted": redacted}

    return with_derived_columns(
        with_candidates,
        _drop_nested_spans(F.filter(scored, is_selected)),
        build_output_columns,
    ).drop(candidates_column)


def _drop_nested_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["base"],
            -span["score"],
            span.alias("span"),
        )

    def keep_base_or_outermost(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["base"]
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    return bind(
        sort_array(transform(spans, with_sort_key))["span"],
        lambda sorted_spans: bind(
            cumulative_max_end(sorted_spans),
            lambda max_ends: keep_base_or_outermost(sorted_spans, max_ends),
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with their tags. The text is sliced as UTF-32, so code points can be indexed without a scan."""

    def build_redacted_text(inputs: Column) -> Column:
        utf32_text = inputs["wide"]
        max_ends = inputs["reach"]

        def slice_text(start: Column, length: Column) -> Column:
            return decode(
                concat(
                    lit(_BYTE_ORDER_MARK),
                    substring(utf32_text, 4 * start + 1, 4 * length),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"] - prev_end), tag),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), F.length(text)),
        )

    return bind(
        struct(
            encode(text, "UTF-32").alias("wide"),
            cumulative_max_end(spans).alias("reach"),
        ),
        build_redacted_text,
    )
