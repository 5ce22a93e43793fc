"""Schema inference and undeclared field detection for block documents.

Spark parses each document as a variant and returns its schema as a string, such as
``OBJECT<height: BIGINT, tx: ARRAY<VOID>>``. Documents are grouped by that string (the ``shape``
column), so only the distinct schemas are parsed into field paths.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from ledgerlace import schemas
from ledgerlace.functions.documents import parse_variant
from ledgerlace.plans.checkpoints import materialize_with_settings

# Path segment for array elements. All other segments are field names prefixed with a dot.
ARRAY_PATH_SEGMENT = "[]"

# Maps variant type names to value kinds. Spark reports VARIANT for mixed types.
_KINDS = {
    "OBJECT": "object",
    "ARRAY": "list",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "long",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "VOID": "null",
    "VARIANT": "mixed",
}
_COMPATIBLE_KINDS = {
    "struct": ["object"],
    "array": ["list"],
    "string": ["string"],
    "long": ["long"],
    "double": ["double", "long"],
}
# Field names are case-sensitive, and the last value is used for duplicate keys.
_JSON_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_SCHEMA_TOKEN_PATTERN = re.compile(r"(?:(?:`((?:[^`]|``)*+)`|(\w+)): )?([A-Z]+)(<?)|>")
_PATHS_TYPE = pa.list_(pa.struct({"steps": pa.list_(pa.string()), "kind": pa.string()}))
_FIELD_PATH = "substring(array_join(steps, ''), 2) AS field_path"


def infer_schema(deliveries: DataFrame) -> DataFrame:
    """Return ``(field_path, data_type)`` for each leaf field of the documents that have a height.

    A path with conflicting kinds (object, list, scalar) is reported as a 'string' leaf, and its
    descendants are omitted. Leaves with the same ``field_path`` string are merged.
    """
    paths = (
        _infer_document_schemas(deliveries)
        .selectExpr("inline(paths)")
        .groupBy("steps")
        .agg(F.expr("array_remove(collect_set(kind), 'null') AS kinds"))
        .selectExpr("*", "arrays_overlap(kinds, array('object', 'list')) AS nests")
    )
    mixed_paths = paths.filter("nests AND size(kinds) > 1").selectExpr("steps AS above")
    mixed_descendants = paths.selectExpr(
        "steps", "explode(transform(steps, (step, i) -> slice(steps, 1, i))) AS above"
    ).join(mixed_paths, "above", "left_semi")
    data_type = """CASE kinds WHEN array('long') THEN 'long'
                              WHEN array('double') THEN 'double'
                              WHEN array('double', 'long') THEN 'double'
                              WHEN array('boolean') THEN 'boolean'
                              ELSE 'string' END AS data_type"""
    return (
        paths.filter("NOT nests OR size(kinds) > 1")
        .join(mixed_descendants, "steps", "left_anti")
        .groupBy(F.expr(_FIELD_PATH))
        .agg(F.expr("array_sort(array_distinct(flatten(collect_set(kinds)))) AS kinds"))
        .selectExpr("field_path", data_type)
    )


def find_undeclared_fields(deliveries: DataFrame) -> DataFrame:
    """Return ``(field_path, n_deliveries, first_height, last_height)`` for fields that parsing drops.

    Only valid deliveries and fields with a declared parent are counted. Validity is checked by
    comparing the inferred schema with the declared one, so each document is parsed only once.
    """
    map_literals = (
        F.lit(item)
        for entry in _declared_paths(schemas.BLOCK_DOCUMENT, [])
        for item in entry
    )
    allowed_kinds = F.create_map(*map_literals)
    mismatches = F.filter(
        "paths",
        lambda path: ~F.array_contains(allowed_kinds[path["steps"]], path["kind"]),
    )
    parent = F.expr("slice(steps, 1, size(steps) - 1)")
    has_declared_parent = (F.size("steps") == 1) | allowed_kinds[parent].isNotNull()
    return (
        _infer_document_schemas(deliveries)
        .filter(F.size(mismatches) == 0)
        .selectExpr("shape", "tally", "inline(paths)")
        .filter(has_declared_parent & allowed_kinds[F.col("steps")].isNull())
        .selectExpr("shape", "tally.*", _FIELD_PATH)
        .distinct()
        .groupBy("field_path")
        .agg(
            F.sum("n").alias("n_deliveries"),
            F.min("lowest").alias("first_height"),
            F.max("highest").alias("last_height"),
        )
    )


def _declared_paths(
    data_type: DataType, segments: list[str]
) -> Iterator[tuple[list[str], list[str]]]:
    """Yield each declared path with its compatible value kinds."""
    if segments:
        yield segments, [*_COMPATIBLE_KINDS[data_type.typeName()], "null"]
    if isinstance(data_type, ArrayType):
        yield from _declared_paths(
            data_type.elementType, [*segments, ARRAY_PATH_SEGMENT]
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _declared_paths(field.dataType, [*segments, f".{field.name}"])


def _infer_document_schemas(deliveries: DataFrame) -> DataFrame:
    """Return ``(shape, tally, paths)`` per distinct schema of the JSON objects that have a height."""
    return materialize_with_settings(_JSON_SETTINGS, _group_by_schema, deliveries)


def _group_by_schema(deliveries: DataFrame) -> DataFrame:
    parsed = deliveries.select(
        F.explode(F.array(parse_variant(F.col("body")))).alias("document")
    )
    document_schemas = parsed.filter(
        "try_variant_get(document, '$.height', 'string') IS NOT NULL"
    ).selectExpr(
        "schema_of_variant(document) AS shape",
        "try_variant_get(document, '$.height', 'long') AS height",
    )
    stats = F.expr(
        "struct(count(*) AS n, min(height) AS lowest, max(height) AS highest) AS tally"
    )
    paths = F.arrow_udf(
        _list_paths, "array<struct<steps: array<string>, kind: string>>"
    )("shape")
    return document_schemas.groupBy("shape").agg(stats).withColumn("paths", paths)


def _list_paths(shapes: pa.Array) -> pa.Array:
    return pa.array(
        [list(_parse_schema_paths(schema))[1:] for schema in shapes.to_pylist()],
        _PATHS_TYPE,
    )


def _parse_schema_paths(schema: str) -> Iterator[tuple[list[str], str]]:
    """Yield each path in a schema string with its value kind, starting with the empty root path."""
    parent_segments: list[str] = []
    for token in _SCHEMA_TOKEN_PATTERN.finditer(schema):
        quoted_name, unquoted_name, type_name, open_bracket = token.groups()
        if type_name is None:
            parent_segments.pop()
            continue
        name = unquoted_name if quoted_name is None else quoted_name.replace("``", "`")
        segment = ARRAY_PATH_SEGMENT if name is None else f".{name}"
        yield [*parent_segments, segment][1:], _KINDS[type_name]
        if open_bracket:
            parent_segments.append(segment)
