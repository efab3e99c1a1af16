"""Strictly typed JSON parsing.

``from_json`` is fast, but too permissive for a feed that must be audited: it ignores text after the
first value, coerces numbers to strings, and drops a whole array for one bad element. Its result is
used only when none of these can have occurred. The few remaining inputs fall back to variant
parsing, which preserves each value's JSON type, and are then cast field by field.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    map_from_arrays,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Prefixes of the type names that schema_of_variant returns for each JSON type.
_VARIANT_TYPE_PREFIXES = {
    "object": ("OBJ",),
    "array": ("ARR",),
    "string": ("STR",),
    "number": ("BIG", "DEC", "DOU"),
    "boolean": ("BOO",),
    "null": ("VOI",),
}
_ACCEPTED_TYPE_PREFIXES = {
    StringType(): _VARIANT_TYPE_PREFIXES["string"],
    DoubleType(): _VARIANT_TYPE_PREFIXES["number"],
    IntegerType(): ("BIG",),
    LongType(): ("BIG",),
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Matches strings that from_json may have coerced from another JSON type.
_NON_STRING_JSON_PATTERN = r"\A(?:[\[{]|(?:-?\d[-+.\deE]*|true|false)\z)"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make variant parsing keep the last value of a duplicate key, as ``from_json`` does.

    Spark exposes this only as a session setting and reads it at execution time, so it is left set.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse ``text`` into a struct with ``schema``; null unless it is exactly one JSON object.

    A field of the wrong JSON type, such as a quoted number, becomes null without affecting other
    fields. The result is a single-row generator and must be selected as a top-level column. Spark
    would inline a plain expression into every filter on it and reparse the text each time.
    """
    element_schema = StructType([*schema, StructField("_end", LongType())])
    envelope_schema = f"items array<{element_schema.simpleString()}>, fault string"
    envelope_json = concat(lit('{"items":'), _wrap_with_sentinel(text), lit("}"))

    def validate_or_reparse(parsed: Column) -> Column:
        value = get(parsed["items"], 0)
        sentinel = get(parsed["items"], 1)["_end"]
        is_well_formed = parsed["fault"].isNull() & (sentinel == xxhash64(text))
        use_fast_path = is_well_formed & _has_unambiguous_strings(value, schema)
        strict_value = _evaluate_once(
            _parse_with_variant_leaves(text, schema),
            lambda variants: _cast_variant_leaves(variants, schema),
        )
        return when(use_fast_path, value.dropFields("_end")).otherwise(strict_value)

    return explode(
        array(
            _evaluate_once(
                from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS),
                validate_or_reparse,
            )
        )
    )


def parse_variant(text: Column | str) -> Column:
    """Parse ``text`` into a variant; null unless it is exactly one JSON value of any type."""
    return _parse_with_variant_leaves(text, VariantType())


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    type_by_prefix = {
        prefix: name
        for name, prefixes in _VARIANT_TYPE_PREFIXES.items()
        for prefix in prefixes
    }
    return map_from_arrays(
        lit(list(type_by_prefix)), lit(list(type_by_prefix.values()))
    )[_variant_type_prefix(value)]


def _wrap_with_sentinel(text: Column | str) -> Column:
    """Wrap ``text`` in a JSON array, followed by its hash as a sentinel the input cannot forge.

    Spark's parsers stop after one value. The sentinel is the second element only if the text has no
    trailing content.
    """
    return concat(lit("["), text, lit(',{"_end":'), xxhash64(text), lit("}]"))


def _parse_with_variant_leaves(text: Column | str, schema: DataType) -> Column:
    """Parse ``text`` using the structure of ``schema``, with a variant at every leaf."""

    def extract_first_element(items: Column) -> Column:
        is_well_formed = try_variant_get(items, "$[1]._end", "bigint") == xxhash64(text)
        return when(
            is_well_formed,
            try_variant_get(items, "$[0]", _to_variant_schema(schema).simpleString()),
        )

    return _evaluate_once(
        try_parse_json(_wrap_with_sentinel(text)), extract_first_element
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _has_unambiguous_strings(value: Column, schema: DataType) -> Column:
    """Return false if ``from_json`` may have coerced any string from another JSON type."""
    if isinstance(schema, StructType):
        field_checks = [
            _has_unambiguous_strings(value[field.name], field.dataType)
            for field in schema
        ]
        return reduce(operator.and_, field_checks)
    if isinstance(schema, ArrayType):
        return value.isNull() | forall(
            value, lambda x: _has_unambiguous_strings(x, schema.elementType)
        )
    if isinstance(schema, StringType):
        return value.isNull() | ~value.rlike(_NON_STRING_JSON_PATTERN)
    return lit(True)


def _cast_variant_leaves(value: Column, schema: DataType) -> Column:
    if isinstance(schema, StructType):
        fields = [
            _cast_variant_leaves(value[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(schema, ArrayType):
        return transform(
            value, lambda element: _cast_variant_leaves(element, schema.elementType)
        )
    return when(
        _variant_type_prefix(value).isin(*_ACCEPTED_TYPE_PREFIXES[schema]),
        value.try_cast(schema),
    )


def _to_variant_schema(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in schema
            ]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_to_variant_schema(schema.elementType))
    return VariantType()


def _variant_type_prefix(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 3)
