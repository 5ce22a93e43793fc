"""Strict parsing of JSON documents against a declared schema.

On its own, ``from_json`` is too permissive to detect malformed files: it ignores content after
the first value, coerces any value to a string, and coerces some strings to numbers. The document
is therefore wrapped in an envelope with a trailing sentinel, and its string and numeric fields
are parsed as variants, which preserve the original JSON types.
"""

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from ledgerlace.functions.amounts import COIN_DECIMAL_TYPE
from ledgerlace.schemas import BOOLEAN, DOUBLE, TEXT, nullable_struct

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Envelope field name. It is random so that input cannot close or reopen the envelope by injection.
_ENVELOPE_SENTINEL = f"seal{uuid.uuid4().hex}"

_HIGH = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE = rf"(?<!\\)((?:\\\\)*+)(?:{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW})"


def parse_enveloped(body: Column, schema: StructType) -> Column:
    """Parse ``body``; pass the result to :func:`is_valid_document` and :func:`unwrap_document`."""
    element_schema = _with_variant_leaves(schema).add(_ENVELOPE_SENTINEL, BOOLEAN)
    envelope_schema = nullable_struct(
        **{_ENVELOPE_SENTINEL: ArrayType(element_schema)}, error=TEXT
    )
    text = F.concat(
        F.lit(f'{{"{_ENVELOPE_SENTINEL}":['),
        body,
        F.lit(f',{{"{_ENVELOPE_SENTINEL}":true}}]}}'),
    )
    return F.from_json(
        text,
        envelope_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )


def unwrap_document(parsed: Column) -> Column:
    """Extract the document from its envelope. Leaves remain variants; see :func:`cast_parsed_value`."""
    return F.get(parsed[_ENVELOPE_SENTINEL], 0)


def is_valid_document(parsed: Column, schema: StructType) -> Column:
    """Check that the body was exactly one JSON object whose declared fields match the schema."""
    is_well_formed = (
        parsed["error"].isNull()
        & F.get(parsed[_ENVELOPE_SENTINEL], 1)[_ENVELOPE_SENTINEL]
    )
    is_single = (F.array_size(parsed[_ENVELOPE_SENTINEL]) == 2) & unwrap_document(
        parsed
    ).isNotNull()
    return F.coalesce(
        is_well_formed
        & is_single
        & _leaves_match_types(unwrap_document(parsed), schema),
        F.lit(False),
    )


def to_typed_document(parsed: Column, schema: StructType) -> Column:
    """Cast the parsed document to ``schema``, whose field names may differ from the declared ones."""
    return unwrap_document(parsed).dropFields(_ENVELOPE_SENTINEL).cast(schema)


def parse_variant(body: Column) -> Column:
    """Parse ``body`` as a variant. Return null unless it is exactly one JSON value."""
    # An unpaired surrogate in a field name would make the variant unreadable.
    sanitized = F.when(
        body.contains(r"\u"), F.regexp_replace(body, _LONE_SURROGATE, "$1?")
    ).otherwise(body)
    enveloped = F.try_parse_json(
        F.concat(F.lit("["), sanitized, F.lit(f',"{_ENVELOPE_SENTINEL}"]'))
    )

    def unwrap(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(parsed, "$[1]", "string") == _ENVELOPE_SENTINEL
        return F.when(has_sentinel, F.variant_get(parsed, "$[0]", "variant"))

    return F.transform(F.array(enveloped), unwrap)[0]


def cast_parsed_value(value: Column, data_type: DataType) -> Column:
    """Cast part of a parsed document to ``data_type``, which may omit fields.

    Fields named ``value`` hold coin amounts and are cast directly to decimal, never via double.
    """
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: cast_parsed_value(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            (
                value["value"].try_cast(COIN_DECIMAL_TYPE).alias("value")
                if field.name == "value"
                else cast_parsed_value(value[field.name], field.dataType).alias(
                    field.name
                )
            )
            for field in data_type
        ]
        return F.struct(*fields)
    return value.try_cast(data_type.simpleString())


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    if isinstance(data_type, StructType):
        return nullable_struct(
            **{field.name: _with_variant_leaves(field.dataType) for field in data_type}
        )
    return VariantType() if data_type in (TEXT, DOUBLE) else data_type


def _leaves_match_types(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        variant_fields = [
            f for f in data_type if _with_variant_leaves(f.dataType) != f.dataType
        ]
        return reduce(
            and_,
            [
                _leaves_match_types(value[field.name], field.dataType)
                for field in variant_fields
            ],
        )
    if isinstance(data_type, ArrayType):
        matches_type = F.forall(
            value, lambda element: _leaves_match_types(element, data_type.elementType)
        )
    elif data_type == TEXT:
        matches_type = F.schema_of_variant(value).isin("STRING", "VOID")
    else:
        matches_type = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|VOID)")
    return F.coalesce(matches_type, F.lit(True))
