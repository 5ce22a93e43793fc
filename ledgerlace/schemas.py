"""Schemas for block documents and the tables that jobs read."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct type whose fields are all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def lowercase_field_names(data_type: DataType) -> DataType:
    """Return ``data_type`` with all field names lowercased, including nested ones."""
    if isinstance(data_type, ArrayType):
        return ArrayType(lowercase_field_names(data_type.elementType))
    if isinstance(data_type, StructType):
        return nullable_struct(
            **{
                field.name.lower(): lowercase_field_names(field.dataType)
                for field in data_type
            }
        )
    return data_type


def prune_schema(data_type: DataType, paths: Iterable[str]) -> DataType:
    """Return ``data_type`` with only the fields on the dotted ``paths``, such as ``tx.vin.txid``.

    Spark does not prune nested fields through ``explode``; reading with a pruned schema does.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    fields = {}
    for name, subpaths in subpaths_by_field.items():
        field_type = data_type[name].dataType
        fields[name] = (
            field_type if "" in subpaths else prune_schema(field_type, subpaths)
        )
    return nullable_struct(**fields)


# Schema of a block as returned by the node's JSON interface, with the original field name casing.
_INPUT = nullable_struct(
    coinbase=TEXT,
    scriptSig=nullable_struct(asm=TEXT, hex=TEXT),
    sequence=LONG,
    txid=TEXT,
    vout=LONG,
    txinwitness=ArrayType(TEXT),
)
_OUTPUT = nullable_struct(
    n=LONG,
    scriptPubKey=nullable_struct(
        addresses=ArrayType(TEXT), asm=TEXT, hex=TEXT, reqSigs=LONG, type=TEXT
    ),
    value=DOUBLE,
)
_TRANSACTION = nullable_struct(
    hash=TEXT,
    hex=TEXT,
    locktime=LONG,
    size=LONG,
    txid=TEXT,
    version=LONG,
    vin=ArrayType(_INPUT),
    vout=ArrayType(_OUTPUT),
    vsize=LONG,
    weight=LONG,
)
BLOCK_DOCUMENT = nullable_struct(
    bits=TEXT,
    chainwork=TEXT,
    confirmations=LONG,
    difficulty=DOUBLE,
    hash=TEXT,
    height=LONG,
    mediantime=LONG,
    merkleroot=TEXT,
    nTx=LONG,
    nextblockhash=TEXT,
    nonce=LONG,
    previousblockhash=TEXT,
    size=LONG,
    strippedsize=LONG,
    time=LONG,
    tx=ArrayType(_TRANSACTION),
    version=LONG,
    versionHex=TEXT,
    weight=LONG,
)

# Field names are lowercase throughout the library and its tables.
BLOCK = lowercase_field_names(BLOCK_DOCUMENT)

# The 17 block fields that the flat transactions table repeats on every row.
HEADER_COLUMNS = (
    "hash",
    "height",
    *(name for name in BLOCK.names if name not in ("hash", "height", "nonce", "tx")),
)
# List columns of the flat table, each serialized as a single string.
LIST_COLUMNS = (
    "vin_coinbase",
    "vin_txid",
    "vin_vout",
    "vout_value",
    "vout_n",
    "vout_addresses",
)
# Columns of the flat table needed to reconstruct inputs and outputs.
CLUSTERING_COLUMNS = ("txid", "height", "time", "ntx", *LIST_COLUMNS)

# Nested block fields needed to build the ledger; the omitted data is mostly scripts and raw hex.
INPUT_FIELDS = ("tx.vin.coinbase", "tx.vin.txid", "tx.vin.vout")
OUTPUT_FIELDS = (
    "tx.vout.n",
    "tx.vout.value",
    "tx.vout.scriptpubkey.addresses",
    "tx.vout.scriptpubkey.type",
)
LEDGER_FIELDS = (*HEADER_COLUMNS, "tx.txid", *INPUT_FIELDS, *OUTPUT_FIELDS)

HISTOGRAM = nullable_struct(clst_size=LONG, clst_num=LONG)

TABLES = {
    "block_files": nullable_struct(
        delivery_id=LONG, file_name=TEXT, landed_at=TIMESTAMP, body=TEXT
    ),
    "chain_blocks": BLOCK,
    "flat_txs": nullable_struct(
        txid=TEXT,
        **{name: BLOCK[name].dataType for name in HEADER_COLUMNS},
        **dict.fromkeys(LIST_COLUMNS, TEXT),
    ),
    "tx_inputs": nullable_struct(
        txid=TEXT,
        vin_index=LONG,
        height=LONG,
        time=LONG,
        ntx=LONG,
        coinbase=TEXT,
        prev_txid=TEXT,
        prev_n=LONG,
    ),
    "tx_outputs": nullable_struct(
        txid=TEXT,
        n=LONG,
        height=LONG,
        time=LONG,
        value_sat=LONG,
        address=TEXT,
        script_type=TEXT,
    ),
    "stored_clusters": nullable_struct(id=TEXT, component=LONG),
    "explorer_requests": nullable_struct(
        request_id=LONG, requested_at=TIMESTAMP, input_addr=TEXT
    ),
    "watchlist": nullable_struct(case_id=LONG, address=TEXT, added_at=TIMESTAMP),
    "address_tags": nullable_struct(
        tag_id=LONG, address=TEXT, entity=TEXT, category=TEXT, tagged_at=TIMESTAMP
    ),
    "tx_reviews": nullable_struct(
        review_id=LONG, txid=TEXT, is_coinjoin=BOOLEAN, change_n=LONG
    ),
    "tx_audits": nullable_struct(audit_id=LONG, txid=TEXT, is_unusual=BOOLEAN),
}
