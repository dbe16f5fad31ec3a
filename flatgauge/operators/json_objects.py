"""Parse JSON objects into typed columns with strict syntax checks and lenient type coercion.

A typed ``from_json`` would reject "5" for a number and accept 5 for a string. Fields are therefore parsed as variants,
which preserve their JSON type, and coerced individually. A failed coercion yields null for that field only.

Spark's parser enforces limits against malicious input. A document is malformed if any field, even an ignored one, has
a number over 1,000 digits, a name over 50,000 characters, a string over 20 million or about 1,000 nesting levels.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_extract,
    rint,
    schema_of_variant,
    when,
    xxhash64,
)

from flatgauge.frames import prevent_filter_pushdown
from flatgauge.functions.stats import finite_or_null, alias_columns
from flatgauge.sources.schemas import columns_of_type, to_ddl

# Lowercase strings accepted as booleans.
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PADDED_NUMBER_PATTERN = (
    r"(?U)\A\s*+(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_LARGEST_EXACT_DOUBLE = 2.0**53


def with_json_members(
    df: DataFrame, json_col: str, schema: Mapping[str, str]
) -> DataFrame:
    """Add a column per schema field and a ``well_formed`` flag, true if the input is exactly one JSON object.

    Each step is a separate projection, so Spark evaluates it once no matter how often the next step references it.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the input in an array that
    # ends with a sentinel holding the input's hash. The sentinel is the second element only if nothing was skipped.
    sentinel = xxhash64(json_col).cast("string")
    wrapped_json = concat(lit("["), json_col, lit(',{"_end":"'), sentinel, lit('"}]'))
    element_ddl = to_ddl({**dict.fromkeys(schema, "variant"), "_end": "string"})
    members = when(get("_parsed", 1)["_end"] == sentinel, get("_parsed", 0))

    numeric_fields = columns_of_type(schema, "double", "bigint")
    typed_columns = {
        name: _COERCIONS[type_name](name) for name, type_name in schema.items()
    }
    return prevent_filter_pushdown(
        df.withColumn(
            "_parsed",
            from_json(
                wrapped_json, f"array<struct<{element_ddl}>>", _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn("_members", members)
        .withColumns(
            {f"_text_{name}": _value(name).try_cast("string") for name in schema}
        )
        .withColumns(
            {f"_number_{name}": _parse_number(name) for name in numeric_fields}
        )
        .select(
            *df.columns,
            col("_members").isNotNull().alias("well_formed"),
            *alias_columns(typed_columns),
        )
    )


def _value(name: str) -> Column:
    return col(f"_members.{name}")


def _member_text(name: str) -> Column:
    """Return the content of a string value, or the JSON text of any other value."""
    return col(f"_text_{name}")


def _member_number(name: str) -> Column:
    return col(f"_number_{name}")


def _is_string(name: str) -> Column:
    return schema_of_variant(_value(name)) == "STRING"


def _extract_number_text(name: str) -> Column:
    return regexp_extract(_member_text(name), _PADDED_NUMBER_PATTERN, 1)


def _parse_number(name: str) -> Column:
    """Coerce a number, numeric string or boolean (as 1 or 0) to a double."""
    from_boolean = when(
        ~_is_string(name), _member_text(name).try_cast("boolean").cast("double")
    )
    return coalesce(_extract_number_text(name).try_cast("double"), from_boolean)


def _as_double(name: str) -> Column:
    return finite_or_null(_member_number(name))


def _as_bigint(name: str) -> Column:
    double_value = _member_number(name)
    decimal_value = _extract_number_text(name).try_cast("decimal(38,18)")
    from_double = when(
        double_value == rint(double_value), double_value.try_cast("bigint")
    )
    from_decimal = when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))
    return when(F.abs(double_value) < _LARGEST_EXACT_DOUBLE, from_double).otherwise(
        from_decimal
    )


def _as_boolean(name: str) -> Column:
    """Coerce a JSON boolean, the number 1 or 0, or a recognised string (case-insensitive) to a boolean."""
    text = _member_text(name)
    lower_text = lower(text)
    number = text.try_cast("double")
    return (
        when(lower_text.isin(*TRUE_STRINGS), True)
        .when(lower_text.isin(*FALSE_STRINGS), False)
        .when(~_is_string(name) & number.isin(0, 1), number == 1)
    )


def _as_string(name: str) -> Column:
    return when(_is_string(name), _member_text(name))


_COERCIONS = {
    "string": _as_string,
    "double": _as_double,
    "bigint": _as_bigint,
    "boolean": _as_boolean,
}
