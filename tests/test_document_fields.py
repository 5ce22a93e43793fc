"""Tests for schema inference and drift on synthetic block documents, with hand-computed results."""

import json

from ledgerlace.jobs import ingest
from ledgerlace.operators import document_fields
from tests.support import rows, make_uploads, write_tables
from tests.test_ingest import VALIDATION_CASES

# Field name -> (JSON value in the first document, value in the second, expected leaf types by path).
FIELD_CASES = {
    "whole": ("1", "-9223372036854775808", {"whole": "long"}),
    "point_zero": ("1", "1.0", {"point_zero": "double"}),
    "exponent": ("1e2", "null", {"exponent": "double"}),
    "too_wide": ("9223372036854775808", "1", {"too_wide": "double"}),
    "flag": ("true", "null", {"flag": "boolean"}),
    "flag_or_number": ("true", "1", {"flag_or_number": "string"}),
    "digits": ('"1"', "1", {"digits": "string"}),
    "only_null": ("null", "null", {"only_null": "string"}),
    "numbers": ("[1, 1.0]", "[]", {"numbers[]": "double"}),
    "empty_list": ("[]", "[]", {"empty_list[]": "string"}),
    "grid": ("[[1], []]", "[[2]]", {"grid[][]": "long"}),
    "object_or_list": ('{"a": 1}', "[1]", {"object_or_list": "string"}),
    "medley": ('[{"a": 1}, 2]', '[{"a": 1}]', {"medley[]": "string"}),
    "cased": (
        '[{"a": 1}, {"A": 1}]',
        "null",
        {"cased[].a": "long", "cased[].A": "long"},
    ),
    "odd": ('{"x: `y`, <z>": 1, "": true}', '{"\\ud800": 1, "é": 1}', {}),
    "twice": ('{"a": "first", "a": 2}', "null", {"twice.a": "long"}),
    "a.b": ("1", "1", {}),
    "a": ('{"b": 1.5}', "{}", {"a.b": "double"}),
}
SPECIAL_CHAR_FIELD_TYPES = {
    "odd.x: `y`, <z>": "long",
    "odd.": "boolean",
    "odd.?": "long",
    "odd.é": "long",
}


def test_infers_field_types_and_paths(spark, tmp_path):
    bodies = [
        '{"height": 1, '
        + ", ".join(
            f'"{name}": {values[doc_index]}' for name, values in FIELD_CASES.items()
        )
        + "}"
        for doc_index in (0, 1)
    ]
    invalid_bodies = [
        '{"no_height": 1}',
        '{"height": null, "x": 1}',
        '{"height": 1, "x": 1} 2',
        '{"height": 1, "x"',
    ]
    source = write_tables(
        tmp_path,
        block_files=make_uploads(
            *bodies, *invalid_bodies, '{"height": 1, "x": 1}]', None
        ),
    )
    expected = {"height": "long", **SPECIAL_CHAR_FIELD_TYPES}
    for _, _, leaf_types in FIELD_CASES.values():
        expected |= leaf_types
    assert rows(ingest.infer_block_schema(spark, source)) == sorted(expected.items())


def test_schema_drift_counts_only_valid_uploads(spark, tmp_path):
    tagged_bodies = [
        body and body.replace("{", f'{{"case{n}": null, ', 1)
        for n, (body, _) in enumerate(VALIDATION_CASES)
    ]
    nested_doc = {
        "height": 9,
        "extra": 1,
        "Hash": "h",
        "tx": [{"fee": {"inside": 1}}, {"fee": 2}],
    }
    source = write_tables(
        tmp_path, block_files=make_uploads(*tagged_bodies, json.dumps(nested_doc))
    )
    valid_indices = [
        n
        for n, (_, status) in enumerate(VALIDATION_CASES)
        if status in ("current", "superseded")
    ]
    expected = [
        ("Hash", 1, 9, 9),
        *((f"case{n}", 1, 1, 1) for n in valid_indices),
        ("extra", 2, 1, 9),
    ]
    assert rows(ingest.schema_drift(spark, source)) == [
        *expected,
        ("tx[].fee", 1, 9, 9),
    ]


def test_identical_document_schemas_are_deduplicated(spark):
    bodies = spark.range(1_000).selectExpr(
        "to_json(struct(id AS height, uuid() AS hash)) AS body"
    )
    assert rows(document_fields._infer_document_schemas(bodies).select("tally.*")) == [
        (1_000, 0, 999)
    ]
