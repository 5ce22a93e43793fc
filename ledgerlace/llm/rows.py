"""Helpers for adding result columns to a document DataFrame with arbitrary existing column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlace.plans.skew import skew_join


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column_name), F.lit(""))


def row_key() -> Column:
    """Build the composite ``row_key`` column, which identifies a document and sorts by id, nulls last.

    The key includes a hash of the text to distinguish rows with duplicate or null ids.
    """
    key_fields = (
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*key_fields).alias("row_key")


def id_fold(n_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of its id modulo ``n_folds``.

    A null id is treated as an empty string, which maps to fold 0.
    """
    return (
        F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
        % n_folds
    )


def majority_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per document, true if most of its 0/1 ``label_column`` values are 1.

    Null ids and values are ignored, and documents with a tied vote are dropped.
    """
    votes = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("vote")
    ).dropna()
    positive_rates = votes.groupBy("doc_id").agg(F.avg("vote").alias("share"))
    return positive_rates.filter("share <> 0.5").selectExpr(
        "doc_id", "share > 0.5 AS label"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it in a loop."""
    return F.transform(F.array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row: a generator stops predicate pushdown from duplicating it.
    """
    field_names = df.select(struct_column).schema[0].dataType.names
    temp_names = [unique_column_name(df, name) for name in field_names]
    expanded = df.select("*", F.inline(F.array(struct_column)).alias(*temp_names))
    return expanded.drop(*field_names).withColumnsRenamed(
        dict(zip(temp_names, field_names))
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, output_column: str
) -> DataFrame:
    """Left join ``findings (row_key, found)``, adding ``found`` as ``output_column`` (null if unmatched)."""
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key())
    return skew_join(keyed_docs, findings, "row_key", "left").select(
        "row.*", F.col("found").alias(output_column)
    )
