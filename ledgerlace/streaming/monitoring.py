"""Streaming jobs that join against the static table of stored clusters.

Each run buckets that table by address once, and each batch reads only the buckets for its own addresses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ledgerlace.functions.dates import ceil_to_epoch_second
from ledgerlace.operators.explorer import distinct_members, resolve_components
from ledgerlace.plans.buckets import bucket_by_key, build_bucket_filter
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import skew_join, union_all
from ledgerlace.schemas import BOOLEAN, LONG, TEXT, nullable_struct
from ledgerlace.sources.keyed_table import KeyedTable
from ledgerlace.sources.stores import FolderStore
from ledgerlace.streaming.runner import Runner

ALERT_SCHEMA = nullable_struct(
    case_id=LONG,
    txid=TEXT,
    n=LONG,
    address=TEXT,
    time=LONG,
    value_sat=LONG,
    direct=BOOLEAN,
)


def raise_alerts(
    runner: Runner, outputs: DataFrame, watchlist: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Append one alert per case and output that pays a watched address or its cluster.

    A watchlist entry applies to outputs at or after its ``added_at``. ``direct`` flags payments to the
    watched address itself. Outputs are joined to cases on component, which avoids expanding clusters
    for each case. Replaying a batch leaves the alerts it has already written unchanged.
    """
    since = F.min(ceil_to_epoch_second(F.col("added_at"))).alias("since")
    entries = watchlist.filter("address IS NOT NULL")
    watched_addresses = materialize(
        bucket_by_key(entries.groupBy("case_id", "address").agg(since), ["address"])
    )
    clustered_entries = skew_join(
        entries, resolve_components(clusters).toDF("address", "component"), "address"
    )
    watched_components = materialize(
        clustered_entries.groupBy("case_id", "component").agg(since)
    )
    members = skew_join(
        distinct_members(clusters),
        watched_components.select("component").distinct(),
        "component",
    )
    watched_members = materialize(
        bucket_by_key(members.withColumnRenamed("id", "address"), ["address"])
    )
    alert_index = _index_alerts(runner.target)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= alert_index.latest_version():
            return
        bucket_filter = build_bucket_filter(batch.select("address"))
        pruned_addresses = watched_addresses.filter(bucket_filter).select(
            "address", "case_id", "since"
        )
        pruned_members = watched_members.filter(bucket_filter).select(
            "address", "component"
        )
        candidate_addresses = (
            union_all([pruned_addresses, pruned_members]).select("address").distinct()
        )
        payments = materialize(
            skew_join(batch, candidate_addresses, "address", "left_semi").distinct()
        )
        direct_matches = skew_join(payments, pruned_addresses, "address")
        cluster_matches = skew_join(
            skew_join(payments, pruned_members, "address"),
            watched_components,
            "component",
        )
        alerts = (
            union_all([direct_matches, cluster_matches])
            .filter("time >= since")
            .groupBy("case_id", *payments.columns)
            .agg(F.expr("bool_or(component IS NULL) AS direct"))
        )
        new_alerts = materialize(
            alerts.join(
                alert_index.read(batch_id, keys=payments), alert_index.key, "left_anti"
            )
        )
        runner.target.write_batch("alerts", batch_id, new_alerts)
        alert_index.commit(batch_id, new_alerts)

    output_stream = outputs.select("txid", "n", "address", "time", "value_sat").dropna()
    runner.for_each_batch("alerts", output_stream, process_batch)
    return runner.target.read_batches("alerts", ALERT_SCHEMA).drop("batch")


def _index_alerts(store: FolderStore) -> KeyedTable:
    """Index the keys of all written alerts by output, so a batch can deduplicate without a full scan."""
    key_schema = nullable_struct(case_id=LONG, txid=TEXT, n=LONG)
    index = store.keyed_table(
        "raised_alerts", key_schema, key_schema.names, lookup=["txid", "n"]
    )
    last_indexed_id = index.latest_version()
    for batch_id in store.batch_ids("alerts"):
        if batch_id > last_indexed_id:
            index.commit(
                batch_id,
                store.read_batches("alerts", ALERT_SCHEMA).filter(
                    f"batch = {batch_id}"
                ),
            )
    return index


def maintain_lookup_demand(
    runner: Runner, requests: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Maintain daily counts of requests and distinct requested addresses per component."""
    demand_schema = nullable_struct(
        day=DateType(), component=LONG, n_requests=LONG, n_addresses=LONG
    )
    store = runner.target
    demand = store.keyed_table(
        "lookup_demand",
        demand_schema,
        ["day", "component"],
        lookup=["day", "component"],
    )
    seen_requests = store.keyed_table(
        "counted_requests",
        nullable_struct(request_id=LONG),
        ["request_id"],
        ["request_id"],
    )
    key_schema = nullable_struct(day=DateType(), id=TEXT)
    seen_addresses = store.keyed_table(
        "asked_addresses", key_schema, key_schema.names, lookup=key_schema.names
    )
    bucketed_clusters = materialize(
        bucket_by_key(clusters.select("id", "component").dropna(), ["id"])
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_requests = materialize(seen_requests.unseen(batch, before=batch_id))
        new_addresses = materialize(
            seen_addresses.unseen(new_requests.select("day", "id"), before=batch_id)
        )
        counts = new_requests.groupBy("day", "id").agg(F.count("*").alias("n_requests"))
        counts = counts.join(
            new_addresses.selectExpr("*", "1L AS n_addresses"), ["day", "id"], "left"
        ).fillna(0)
        pruned_clusters = bucketed_clusters.filter(
            build_bucket_filter(new_requests.select("id"))
        )
        matched_clusters = skew_join(
            pruned_clusters, new_requests.select("id").distinct(), "id", "left_semi"
        )
        increments = materialize(
            skew_join(counts, resolve_components(matched_clusters), "id", "left")
        )
        demand.commit(batch_id, demand.with_increments(increments, before=batch_id))
        seen_addresses.commit(batch_id, new_addresses)
        seen_requests.commit(batch_id, new_requests)

    request_stream = requests.selectExpr(
        "request_id", "date(requested_at) AS day", "input_addr AS id"
    ).dropna()
    runner.for_each_batch("lookup_demand", request_stream, process_batch)
    return demand.read()
