"""Rank transactions by how far they deviate from their sender's baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.functions.dates import SECONDS_PER_DAY
from ledgerlace.models.behaviour import Behaviour, EncodedOwnership
from ledgerlace.plans.checkpoints import checkpoint
from ledgerlace.plans.skew import assign_global_row_numbers, with_group_totals, with_lag

_TIME_OF_DAY_ANGLE = f"2 * pi() * pmod(sent_at, {SECONDS_PER_DAY}) / {SECONDS_PER_DAY}"

# SQL expressions for each feature group. Time of day uses a cyclical (cos, sin) encoding.
FEATURE_GROUPS = {
    "amount": ["log1p(out_sat)"],
    "fee": ["log1p(abs(in_sat - out_sat) / (n_inputs + n_outputs))"],
    "inputs": ["ln(n_inputs)"],
    "outputs": ["ln(n_outputs)"],
    "round_amounts": ["double(n_chosen > 0)"],
    "keeping_change": ["double(n_outputs > 1)"],
    "coin_age": ["input_rest"],
    "pause": ["log1p((sent_at - sent_before) / 3600)"],
    "time_of_day": [f"cos({_TIME_OF_DAY_ANGLE})", f"sin({_TIME_OF_DAY_ANGLE})"],
}
_METRIC_COLUMNS = (
    "sent_at",
    "in_sat",
    "out_sat",
    "n_inputs",
    "n_outputs",
    "n_chosen",
    "input_rest",
)

# Variance floor: changes under about 25% are not anomalous, even for a very consistent sender.
MIN_VARIANCE = 0.05


def score_transactions(behaviour: Behaviour, ownership: EncodedOwnership) -> DataFrame:
    """Return ``(txid, sender, n_sender_txs, score, reason, rank)`` for each transaction with a sender.

    Each feature gets a leave-one-out z-score against the sender's other transactions, so an outlier
    cannot distort its own baseline. Ledger-wide statistics count as one extra observation per
    sender, which smooths short histories. ``score`` is the root mean square of the deviations
    across feature groups, and ``reason`` is the group that deviates most.
    """
    features = {
        f"{group}_{i}": sql
        for group, exprs in FEATURE_GROUPS.items()
        for i, sql in enumerate(exprs)
    }
    txs = behaviour.transactions.join(ownership.senders(), "txid")
    txs = behaviour.txids.decode(
        txs.selectExpr("txid", "txid AS name", "sender", *_METRIC_COLUMNS), "name"
    )
    txs = with_lag(
        txs, ["sender"], ["sent_at", "name"], "sent_at", "sent_before", drop=["name"]
    )
    snapshot = checkpoint(
        txs.selectExpr(
            "txid", "sender", *(f"{sql} AS {name}" for name, sql in features.items())
        ),
        *(
            F.expr(
                f"struct(nvl(avg({name}), 0), nvl(avg({name} * {name}), 0)) AS {name}"
            )
            for name in features
        ),
    )
    with_sender_stats = with_group_totals(
        snapshot.rows,
        "sender",
        F.count("*").alias("n_sender_txs"),
        *(
            F.expr(
                f"struct(count({name}) AS n, sum({name}) AS sum, sum({name} * {name}) AS squares) AS all_{name}"
            )
            for name in features
        ),
    )

    def build_deviation_expr(group: str) -> str:
        names = [f"{group}_{i}" for i in range(len(FEATURE_GROUPS[group]))]
        sum_of_squares = " + ".join(
            _squared_z_score_sql(name, *snapshot.measured[name]) for name in names
        )
        return f"struct(nvl(({sum_of_squares}) / {len(names)}, 0) AS size, '{group}' AS habit)"

    deviations_expr = (
        f"array({', '.join(map(build_deviation_expr, FEATURE_GROUPS))}) AS surprises"
    )
    scored = with_sender_stats.selectExpr(
        "txid", "sender", "n_sender_txs", deviations_expr
    ).selectExpr(
        "txid",
        "sender",
        "n_sender_txs",
        f"round(sqrt(aggregate(surprises.size, 0D, (a, b) -> a + b) / {len(FEATURE_GROUPS)}), 6) AS score",
        "array_max(surprises).habit AS reason",
    )
    decoded = behaviour.txids.decode(ownership.decode(scored, "sender"), "txid")
    ranked, _ = assign_global_row_numbers(decoded, [F.desc("score"), "txid"], "rank")
    return ranked


def _squared_z_score_sql(
    column: str, ledger_mean: float, ledger_mean_square: float
) -> str:
    """Build SQL for the squared z-score of ``column``.

    Ledger-wide statistics replace the current row in the sender's baseline.
    """
    mean = (
        f"((all_{column}.sum - {column} + {ledger_mean}D) / nullif(all_{column}.n, 0))"
    )
    mean_square = f"((all_{column}.squares - {column} * {column} + {ledger_mean_square}D) / nullif(all_{column}.n, 0))"
    return f"pow({column} - {mean}, 2) / greatest({mean_square} - pow({mean}, 2), {MIN_VARIANCE}D)"
