"""The flat transactions table, with arrays serialized as strings for portability across databases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlace import schemas
from ledgerlace.functions.amounts import coins_text, to_satoshis
from ledgerlace.functions.identifiers import address_labels
from ledgerlace.functions.lists import entries
from ledgerlace.plans.skew import (
    first_per_group,
    skew_join,
    with_row_number,
    with_running_total,
)


def flatten_input_fields(txs: DataFrame) -> DataFrame:
    """Add ``vin_coinbase``, ``vin_txid`` and ``vin_vout`` as comma-separated lists, skipping nulls."""
    fields = ("coinbase", "txid", "vout")
    return txs.withColumns(
        {f"vin_{field}": _join_with_commas(F.col(f"vin.{field}")) for field in fields}
    )


def flatten_output_fields(txs: DataFrame) -> DataFrame:
    """Add ``vout_value``, ``vout_n`` and ``vout_addresses``.

    An output without addresses gets an empty placeholder, as in ``[A, , B | C]``, so that
    subsequent addresses stay aligned with their outputs.
    """
    labels = address_labels(F.col("vout.scriptpubkey.addresses"))
    return txs.withColumns(
        {
            "vout_value": _join_with_commas(F.transform("vout.value", coins_text)),
            "vout_n": _join_with_commas(F.col("vout.n")),
            "vout_addresses": F.concat_ws(
                "", F.lit("["), F.array_join(labels, ", ", ""), F.lit("]")
            ),
        }
    )


def flat_transactions(txs: DataFrame) -> DataFrame:
    """Convert typed transactions to the flat table's 24-column schema."""
    flattened = flatten_output_fields(flatten_input_fields(txs))
    return flattened.select(*schemas.TABLES["flat_txs"].names)


def blocks_not_loaded(blocks: DataFrame, flat_txs: DataFrame) -> DataFrame:
    """Return the blocks that have no rows in the flat table.

    A block's rows are written by one task to one file, so a block is never partially loaded.
    """
    join_key = F.struct("height", "hash").alias("_block")
    loaded_blocks = flat_txs.select(join_key).distinct()
    return (
        blocks.select("*", join_key)
        .join(loaded_blocks, "_block", "left_anti")
        .drop("_block")
    )


def deduplicate_transactions(flat_txs: DataFrame) -> DataFrame:
    """Keep one row per height and non-null txid, preferring most confirmations, then smallest hash."""
    order_by = (F.desc_nulls_last("confirmations"), F.asc_nulls_last("hash"))
    return first_per_group(
        flat_txs.filter("txid IS NOT NULL"), ["height", "txid"], *order_by
    )


def explode_input_entries(flat_txs: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the input lists to one row of strings per position; a coinbase yields one row of nulls."""
    outpoints = F.arrays_zip(
        entries("vin_txid").alias("txid"), entries("vin_vout").alias("n")
    )
    return flat_txs.select(
        "txid", *extra_columns, F.posexplode(outpoints).alias("position", "entry")
    ).selectExpr(
        "txid",
        *extra_columns,
        "bigint(position) AS vin_index",
        "nullif(entry.txid, '') AS prev_txid",
        "nullif(entry.n, '') AS prev_n",
    )


def explode_output_entries(flat_txs: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``vout_n`` to one row per non-empty entry, kept as a string, with its address.

    A legacy writer omitted outputs without addresses from the address list. When the two lists
    differ in length they cannot be aligned, so all outputs of that row get a null address.
    """
    parsed = flat_txs.select(
        "txid",
        *extra_columns,
        entries("vout_n").alias("n"),
        entries(F.translate("vout_addresses", "[]", "")).alias("addresses"),
    )
    flagged = parsed.selectExpr("*", "size(n) = size(addresses) AS addresses_aligned")
    return (
        flagged.selectExpr("*", "posexplode(n) AS (position, entry)")
        .filter("entry <> ''")
        .selectExpr(
            "txid",
            *extra_columns,
            "bigint(position) AS vout_index",
            "entry AS n",
            "if(addresses_aligned, nullif(get(addresses, position), ''), NULL) AS address",
            "addresses_aligned",
        )
    )


def typed_inputs(flat_txs: DataFrame) -> DataFrame:
    """Extract deduplicated inputs from the flat table, using the typed inputs schema."""
    inputs = explode_input_entries(
        flat_txs, "height", "time", "ntx", "vin_coinbase"
    ).selectExpr(
        "txid",
        "vin_index",
        "height",
        "time",
        "ntx",
        "if(vin_index = 0, nullif(vin_coinbase, ''), NULL) AS coinbase",
        "prev_txid",
        "try_cast(prev_n AS bigint) AS prev_n",
    )
    non_empty_inputs = inputs.dropna(
        how="all", subset=["coinbase", "prev_txid", "prev_n"]
    )
    return deduplicate_by_key(non_empty_inputs, ["txid", "vin_index"])


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the earliest row per ``key``, preferring rows with an address.

    This enforces the key uniqueness that the typed tables guarantee.
    """
    address_order = [F.col("address").isNull()] if "address" in df.columns else []
    order_by = [
        "time",
        "height",
        *(name for name in df.columns if name not in ("time", "height", *key)),
    ]
    return first_per_group(df, key, *address_order, *map(F.asc_nulls_last, order_by))


def typed_outputs(flat_txs: DataFrame) -> DataFrame:
    """Extract distinct outputs per height with their earliest ``time``; unparseable numbers are null."""
    with_amounts = flat_txs.withColumn("amounts", entries("vout_value"))
    return (
        explode_output_entries(with_amounts, "height", "time", "amounts")
        .groupBy(
            "txid",
            "height",
            "vout_index",
            F.expr("try_cast(n AS bigint) AS n"),
            to_satoshis(F.expr("get(amounts, int(vout_index))")).alias("value_sat"),
            "address",
            "addresses_aligned",
        )
        .agg(F.min("time").alias("time"))
    )


def differing_heights(old_txs: DataFrame, new_txs: DataFrame) -> DataFrame:
    """Return the heights at which two flat tables differ, using summed row hashes as a checksum."""
    row_hash = F.xxhash64(F.to_json(F.struct(*new_txs.columns))).cast("decimal(20, 0)")
    hashes = old_txs.select("height", (-row_hash).alias("hashed")).union(
        new_txs.select("height", row_hash)
    )
    return (
        hashes.groupBy("height")
        .agg(F.sum("hashed").alias("gap"))
        .filter("gap <> 0")
        .select("height")
    )


def txid_counts(flat_txs: DataFrame, more_than: int = 1) -> DataFrame:
    """Return ``(txid, n, n_blocks)`` for txids whose row count exceeds ``more_than``.

    ``n_blocks`` distinguishes a reload (one block) from a transaction included in competing blocks.
    """
    per_block = flat_txs.groupBy("txid", "hash").count()
    counts = per_block.groupBy("txid").agg(
        F.sum("count").alias("n"), F.count("hash").alias("n_blocks")
    )
    return counts.filter(F.col("n") > more_than)


def limit_transactions(
    flat_txs: DataFrame, max_height: int = 400_000, limit: int = 5_000_000
) -> DataFrame:
    """Return the first ``limit`` rows up to ``max_height``, by height, txid and the other columns.

    A sort followed by a limit would send millions of wide rows through one task. Instead,
    cumulative row counts identify the cutoff height, and only the rows at that height are sorted.
    """
    eligible = flat_txs.filter(F.col("height") <= max_height)
    if eligible.count() <= limit:
        return eligible
    counts = eligible.groupBy("height").count()
    running_totals = with_running_total(counts, [], ["height"], F.col("count"), "upto")
    cutoff = running_totals.filter(F.col("upto") > limit).orderBy("height").first()
    n_remaining = limit - (cutoff["upto"] - cutoff["count"])

    order_by = ["txid", *(name for name in flat_txs.columns if name != "txid")]
    cutoff_rows = with_row_number(
        eligible.filter(F.col("height") == cutoff["height"]), [], order_by, "_number"
    )
    within_limit = cutoff_rows.filter(F.col("_number") <= n_remaining).drop("_number")
    return eligible.filter(F.col("height") < cutoff["height"]).unionByName(within_limit)


def alignment_audit(flat_txs: DataFrame) -> DataFrame:
    """Return ``(height, n_txs, n_misaligned, n_spenders)`` for heights with misaligned address lists."""
    is_misaligned = "regexp_count(vout_addresses, ',') <> regexp_count(vout_n, ',')"
    txs = flat_txs.groupBy("height", "txid").agg(
        F.expr(f"bool_or({is_misaligned}) AS misaligned")
    )
    heights = txs.groupBy("height").agg(
        F.count("*").alias("n_txs"), F.count_if("misaligned").alias("n_misaligned")
    )
    prev_txid = F.explode(F.array_distinct(entries("vin_txid")))
    spends = flat_txs.select(
        F.col("txid").alias("spender"), prev_txid.alias("txid")
    ).filter("txid <> ''")
    spender_counts = (
        skew_join(spends, txs.filter("misaligned"), "txid")
        .groupBy("height")
        .agg(F.count_distinct("spender").alias("n_spenders"))
    )
    return (
        heights.filter("n_misaligned > 0")
        .join(spender_counts, "height", "left")
        .fillna(0, "n_spenders")
    )


def _join_with_commas(values: Column) -> Column:
    return F.concat_ws(",", values.cast("array<string>"))
