"""A census of the fields in JSON files, at any depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    map_entries,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    transform,
    try_divide,
    when,
)

from fareweather.functions.json_values import (
    allow_duplicate_keys,
    json_type,
    parse_variant,
)
from fareweather.functions.numbers import total
from fareweather.session import cut_lineage

# A colon that ends a key, and the plain number or string after it. In valid JSON a quote behind a
# letter or digit always closes a string, so this never matches inside one.
_MEMBER_VALUE_PATTERN = (
    r':(?<=\w":) *+' r'(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}\s])|(")[^"\\\x00-\x1f]*+")'
)

_GROUP_COLUMNS = ("group", "files", "first_landed", "last_landed")
_FIRST_STEPS, _MOST_STEPS = 6, 32


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Per ``field_path`` and ``json_type``, the files that have such a value and when they landed.

    Only bodies that are one JSON object count. A path joins keys with '.', and '[]' stands for
    an array's elements. Files are first grouped by their outline, the text without its values,
    and only the outlines are parsed and taken apart. A step opens one level of nesting, and each
    job takes more steps than the last, so even a very deep file costs only a few jobs.
    """
    allow_duplicate_keys(files.sparkSession)
    counted = Observation()
    level = (
        files.groupBy(_normalize_json_values(col("body")).alias("outline"))
        .agg(
            count("*").alias("files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .withColumns(
            {"group": monotonically_increasing_id(), "value": parse_variant("outline")}
        )
        .filter(json_type(col("value")) == "object")
        .observe(counted, total("files").alias("files"))
        .withColumns(
            {"field_path": lit(None).cast("string"), "json_type": lit("object")}
        )
    )
    passes = []
    steps = _FIRST_STEPS
    opened = inline(_expand_json_value())
    while True:
        for _ in range(steps):
            level = level.select(*_GROUP_COLUMNS, opened)
        seen = Observation()
        level = cut_lineage(level.observe(seen, count("value").alias("unopened")))
        passes.append(
            level.filter("value IS NULL AND field_path IS NOT NULL").drop("value")
        )
        if not seen.get["unopened"]:
            break
        level = level.filter("value IS NOT NULL")
        steps = min(4 * steps, _MOST_STEPS)
    return (
        reduce(DataFrame.union, passes)
        .distinct()
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("files").alias("num_files"),
            try_divide(F.sum("files"), lit(counted.get["files"])).alias("file_share"),
            F.min("first_landed").alias("first_landed"),
            F.max("last_landed").alias("last_landed"),
        )
    )


def _normalize_json_values(text: Column) -> Column:
    """The text with its members' numbers as 0 and strings as "0": valid JSON just if it was."""
    return regexp_replace(text, _MEMBER_VALUE_PATTERN, r":$1\0$1")


def _expand_json_value() -> Column:
    """A row without its ``value``, and a row for everything directly inside that value."""
    path, value = col("field_path"), col("value")

    def row(own_path: Column, kind: Column, content: Column) -> Column:
        return struct(
            own_path.alias("field_path"),
            kind.alias("json_type"),
            content.alias("value"),
        )

    def child(own_path: Column, content: Column) -> Column:
        kind = json_type(content)
        return row(own_path, kind, when(kind.isin("object", "array"), content))

    members = transform(
        map_entries(value.try_cast("map<string, variant>")),
        lambda member: child(concat_ws(".", path, member["key"]), member["value"]),
    )
    elements = transform(
        value.try_cast("array<variant>"),
        lambda element: child(concat(path, lit("[]")), element),
    )
    itself = array(row(path, col("json_type"), lit(None).cast("variant")))
    return coalesce(concat(itself, coalesce(members, elements)), itself)
