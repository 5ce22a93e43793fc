"""Transaction ids, outpoint keys and address labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coinbase txids that occur at multiple heights: two from Bitcoin's main chain, mined before
# BIP 30 prohibited duplicates, and two from the forked chains.
DUPLICATE_TXIDS = (
    "e3bf3d07d4b0375638d5f1db5255fe07ba2c4cb067cd81b84ee974b6585fb468",
    "d5d27987d2a3dfc724e359870c6644b40e497bdc0589a033220fe15429d88599",
    "d1" * 32,
    "d2" * 32,
)

# Delimiter between the addresses of a multi-address output.
MEMBER_SEPARATOR = " | "


def disambiguate_txid(
    txid: Column, height: Column, duplicate_txids: Sequence[str] = DUPLICATE_TXIDS
) -> Column:
    """Return ``txid-height`` for known duplicate txids. Other txids and nulls are unchanged."""
    return F.when(
        txid.isin(list(duplicate_txids)), F.concat_ws("-", txid, height)
    ).otherwise(txid)


def outpoint(txid: Column, n: Column) -> Column:
    """Build an output's display key, ``txid-n``. Return null if either part is null."""
    return F.concat(txid, F.lit("-"), n.cast("string"))


def address_label(addresses: Column) -> Column:
    """Join an output's addresses, in order, into a single label. Return null if it has none."""
    return F.nullif(F.array_join(addresses, MEMBER_SEPARATOR), F.lit(""))


def address_labels(address_lists: Column) -> Column:
    """Return one label per output. Outputs without addresses map to null, preserving positions."""
    return F.transform(address_lists, address_label)
