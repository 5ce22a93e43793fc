"""Helpers for building test tables and comparing results. All test ids and addresses are synthetic."""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlace import schemas
from ledgerlace.jobs import sql


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Append the given rows to each named table as one Parquet file; missing columns are null."""
    for name, table_rows in tables.items():
        table = pa.Table.from_pylist(table_rows, to_arrow_schema(schemas.TABLES[name]))
        temp_path = base_dir / f"{name}.parquet" / ".unfinished"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))
    return str(base_dir)


def make_tx(
    txid: str, spends: str = "", pays: Iterable = (), height: int = 1, time: int = 0
) -> dict:
    """Build a transaction that spends outpoints such as "f:0 f:1", or a coinbase if there are none.

    ``pays`` lists the outputs as addresses or ``(address, amount)`` pairs.
    """
    tx_fields = {"txid": txid, "height": height, "time": time}
    outpoints = [outpoint.split(":") for outpoint in spends.split()]
    inputs = [
        {"prev_txid": prev_txid, "prev_n": int(n)} for prev_txid, n in outpoints
    ] or [{"coinbase": "cb"}]
    outputs = [
        output if isinstance(output, tuple) else (output, 1000) for output in pays
    ]
    return {
        "tx_inputs": [
            {**tx_fields, "vin_index": i, **fields} for i, fields in enumerate(inputs)
        ],
        "tx_outputs": [
            {**tx_fields, "n": n, "address": address, "value_sat": value}
            for n, (address, value) in enumerate(outputs)
        ],
    }


def make_ledger_tables(*txs: dict) -> dict[str, list[dict]]:
    return {
        name: [row for tx in txs for row in tx[name]]
        for name in ("tx_inputs", "tx_outputs")
    }


def block_json(height: int, *txids: str, **header) -> str:
    """Build a JSON block of coinbase transactions, each paying 50 coins to its uppercased txid."""
    txs = [
        {
            "txid": txid,
            "vin": [{"coinbase": "cb"}],
            "vout": [
                {"n": 0, "value": 50, "scriptPubKey": {"addresses": [txid.upper()]}}
            ],
        }
        for txid in txids
    ]
    return json.dumps(
        {"hash": f"h{height}", "height": height, "tx": txs, **header}, indent=2
    )


def make_uploads(*bodies: str | None, first_id: int = 1) -> list[dict]:
    return [
        {"delivery_id": delivery_id, "file_name": "block.json", "body": body}
        for delivery_id, body in enumerate(bodies, first_id)
    ]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(data: Iterable[tuple]) -> list[tuple]:
    return sorted(data, key=lambda row: [(0,) if x is None else (1, x) for x in row])


def create_df(spark, data: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python workers are needed."""
    arrow_schema = to_arrow_schema(spark.createDataFrame([], schema).schema)
    records = [dict(zip(arrow_schema.names, row)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        path = Path(source) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, job: str, source: str) -> None:
    """Assert that column names, types and rows match the result of the job's SQL in DuckDB."""
    actual = df.toArrow()
    expected = connect_duckdb(source).sql(sql.get_job_sql(job)).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_equal(a, b) -> bool:
    return a == b or (
        isinstance(a, float) and isinstance(b, float) and math.isclose(a, b)
    )


def reference_connected_components(memberships: Iterable[tuple]) -> dict[str, str]:
    """Map each id in ``(link, id)`` pairs to the smallest id in its component, by depth-first search."""
    members = defaultdict(set)
    links = defaultdict(set)
    for link, member in memberships:
        links[member].add(link)
        members[link].add(member)
    members.pop(None, None)
    labels: dict[str, str] = {}
    for start in sorted(links):
        stack = [start]
        while stack:
            member = stack.pop()
            if member not in labels:
                labels[member] = start
                stack.extend(
                    neighbour
                    for link in links[member]
                    for neighbour in members.pop(link, ())
                )
    return labels


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_operator_row_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Return the operator names and output row counts from the executed plan of ``df``."""
    stack = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    while stack:
        node = stack.pop()
        if node.metrics().contains("numOutputRows"):
            row_counts.append(
                (node.nodeName(), node.metrics().apply("numOutputRows").value())
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return row_counts


def count_scanned_rows(df: DataFrame) -> int:
    return sum(
        n_rows
        for name, n_rows in get_operator_row_counts(df)
        if name.startswith("Scan parquet")
    )


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute ``df`` and return the column names and bytes written for each shuffle."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffle_metrics = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            bytes_written = node.metrics().apply("shuffleBytesWritten").value()
            shuffle_metrics.append((list(node.schema().fieldNames()), bytes_written))
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_metrics
