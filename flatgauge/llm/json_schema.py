"""Validate JSON values against a JSON Schema using a single column expression on Spark's variant type."""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    transform,
    when,
)

from flatgauge.llm.spans import bind

Schema = Mapping[str, Any] | bool

_ANNOTATIONS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
# Keywords that bound a number, length or size, mapped to (applicable type, predicate).
_BOUNDS = {
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "exclusiveMinimum": ("number", lambda value, bound: value > bound),
    "exclusiveMaximum": ("number", lambda value, bound: value < bound),
    "minLength": ("string", lambda value, bound: value >= bound),
    "maxLength": ("string", lambda value, bound: value <= bound),
    "minItems": ("array", lambda value, bound: value >= bound),
    "maxItems": ("array", lambda value, bound: value <= bound),
}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
KEYWORDS = {
    *_BOUNDS,
    *_OBJECT_KEYWORDS,
    "type",
    "enum",
    "const",
    "pattern",
    "anyOf",
    "items",
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's schema violations as ``path:keyword`` strings. A missing value (SQL null) has none.

    Any keyword other than ``KEYWORDS`` and annotations raises an error, so no rule is silently skipped.
    """

    def collect_violations(variant: Column) -> Column:
        return array_distinct(
            flatten(
                array_compact(
                    array(*_build_checks(variant, schema, path), _empty_violations())
                )
            )
        )

    return bind(
        value,
        lambda variant: when(
            variant.isNotNull(), collect_violations(variant)
        ).otherwise(_empty_violations()),
    )


def _empty_violations() -> Column:
    return array().cast("array<string>")


def _find_element_violations(values: Column, schema: Schema, path: str) -> Column:
    return flatten(
        transform(values, lambda value: find_violations(value, schema, path))
    )


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    spark_type_pattern = {"number": "BIGINT|DECIMAL|DOUBLE", "null": "VOID"}.get(
        type_name, type_name.upper()
    )
    return schema_of_variant(value).rlike(f"^({spark_type_pattern})")


def _build_checks(value: Column, schema: Schema, path: str) -> Iterator[Column]:
    """Yield an array of violations per rule, null or empty if the rule passes or does not apply to the value's type."""

    def check(is_valid: Column, keyword: str, error_path: str = path) -> Column:
        return when(~is_valid, array(lit(f"{error_path}:{keyword}")))

    if isinstance(schema, bool):
        yield check(lit(schema), "forbidden")
        return
    if unsupported := sorted(schema.keys() - KEYWORDS - _ANNOTATIONS):
        raise ValueError(
            f"Unsupported schema keywords at {path}: {', '.join(unsupported)}"
        )

    text = when(_has_type(value, "string"), value.cast("string"))
    items = value.try_cast("array<variant>")
    members = value.try_cast("map<string, variant>")
    number = when(_has_type(value, "number"), value.try_cast("double"))
    measures = {"number": number, "string": length(text), "array": array_size(items)}
    properties = schema.get("properties", {})

    for keyword, rule in schema.items():
        if keyword in _BOUNDS:
            applicable_type, predicate = _BOUNDS[keyword]
            yield check(predicate(measures[applicable_type], rule), keyword)
        elif keyword == "type":
            type_names = [rule] if isinstance(rule, str) else rule
            yield check(
                array_max(array(*(_has_type(value, name) for name in type_names))),
                keyword,
            )
        elif keyword in ("enum", "const"):
            options = rule if keyword == "enum" else [rule]
            normalized_options = [
                to_json(parse_json(lit(json.dumps(option)))) for option in options
            ]
            yield check(to_json(value).isin(normalized_options), keyword)
        elif keyword == "pattern":
            yield check(text.rlike(rule), keyword)
        elif keyword == "anyOf":
            yield check(
                array_min(
                    array(
                        *(size(find_violations(value, subschema)) for subschema in rule)
                    )
                )
                == 0,
                keyword,
            )
        elif keyword == "items":
            yield _find_element_violations(items, rule, f"{path}[]")
        elif keyword == "required":
            yield from (
                check(map_contains_key(members, name), keyword, f"{path}.{name}")
                for name in rule
            )
        elif keyword == "properties":
            yield from (
                find_violations(members[name], subschema, f"{path}.{name}")
                for name, subschema in rule.items()
            )
        elif keyword == "additionalProperties":
            additional_values = map_values(
                map_filter(members, lambda name, _: ~name.isin(list(properties)))
            )
            yield _find_element_violations(additional_values, rule, f"{path}.*")
