"""Case reports on the owners of watchlisted addresses and the recipients of their payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.operators.accounts import address_balances
from ledgerlace.operators.ledger import Ledger
from ledgerlace.operators.owners import Ownership
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import skew_join


def get_watchlist_addresses(watchlist: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(case_id, address)`` pairs."""
    return watchlist.select("case_id", "address").dropna().distinct()


def case_dossiers(ownership: Ownership, watchlist: DataFrame) -> DataFrame:
    """Report the address count, holdings and number of other cases for each owner in each case."""
    watchlist_with_owner = ownership.with_owner(get_watchlist_addresses(watchlist))
    case_owners = materialize(
        watchlist_with_owner.groupBy("case_id", "owner").agg(
            F.count("*").alias("n_listed")
        )
    )
    owners = case_owners.groupBy("owner").agg(F.expr("count(*) - 1 AS n_other_cases"))
    owner_addresses = materialize(
        skew_join(
            ownership.clusters.toDF("address", "owner"), owners, "owner", "left_semi"
        )
        .filter("address <> owner")
        .unionByName(owners.selectExpr("owner", "owner AS address"))
    )
    ledger = ownership.ledger
    owner_outputs = skew_join(
        ledger.stored_outputs, owner_addresses, "address", "left_semi"
    )
    holdings = (
        owner_addresses.join(
            address_balances(Ledger(ledger.stored_inputs, owner_outputs)),
            "address",
            "left",
        )
        .groupBy("owner")
        .agg(
            F.expr("count(*) AS n_addresses"),
            F.expr("coalesce(sum(received_sat), 0) AS received_sat"),
            F.expr("coalesce(sum(balance_sat), 0) AS balance_sat"),
        )
    )
    owner_summaries = holdings.join(owners, "owner")
    return skew_join(case_owners, owner_summaries, "owner").select(
        *case_owners.columns, *owner_summaries.columns[1:]
    )


def watchlist_exposure(ownership: Ownership, watchlist: DataFrame) -> DataFrame:
    """Return owners paid by watchlisted owners, with those payments' share of their total received."""
    watched_owners = ownership.with_owner(watchlist.select("address"))
    watched_owners = watched_owners.selectExpr(
        "owner AS src", "true AS watched"
    ).distinct()
    payment_totals = (
        ownership.payments()
        .groupBy("src", "dst")
        .agg(F.sum("value_sat").alias("value_sat"))
    )
    return (
        skew_join(payment_totals, watched_owners, "src", "left")
        .groupBy(F.col("dst").alias("owner"))
        .agg(
            F.expr("sum(if(watched, value_sat, 0)) AS watched_sat"),
            F.expr("count(watched) AS n_sources"),
            F.expr("sum(value_sat) AS received_sat"),
        )
        .filter("watched_sat > 0")
        .selectExpr("*", "try_divide(watched_sat, received_sat) AS share")
    )
