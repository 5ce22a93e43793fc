"""Train/test splitting, random forest training and holdout evaluation."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlace.plans.checkpoints import Checkpoint, checkpoint, materialize
from ledgerlace.plans.codes import Codebook
from ledgerlace.plans.skew import first_per_group

SEED = 7
HOLDOUT_MODULUS = 5
EXAMPLES_PER_TASK = 25_000
# Sentinel for null features. Real features are non-negative, so trees can isolate it with a split.
MISSING = -1


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each transaction."""
    return first_per_group(reviews, ["txid"], F.desc("review_id"))


def assign_split(label_column: str, label_id_column: str) -> Column:
    """Assign the split: 'unlabelled' for null labels, 'test' for every fifth label id, else 'train'."""
    return (
        F.when(F.col(label_column).isNull(), "unlabelled")
        .when(F.col(label_id_column) % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
        .alias("role")
    )


def feature_array(expressions: Sequence[str]) -> Column:
    """Build ``features`` from SQL ``expressions``, rounded so summation order does not affect them."""
    rounded_exprs = [
        f"coalesce(rint(double({sql}) * 4096) / 4096, {MISSING})" for sql in expressions
    ]
    return F.expr(f"array({', '.join(rounded_exprs)}) AS features")


def with_vector(df: DataFrame) -> DataFrame:
    """Add ``vector``, the ``features`` array converted to an MLlib vector."""
    return df.withColumn("vector", array_to_vector(F.col("features")))


def order_deterministically(examples: Checkpoint, *key_columns: str) -> DataFrame:
    """Repartition and sort by ``key_columns`` so a seeded fit does not depend on the input layout."""
    n_partitions = max(1, math.ceil(examples.count / EXAMPLES_PER_TASK))
    return with_vector(
        examples.rows.repartition(n_partitions, *key_columns).sortWithinPartitions(
            *key_columns
        )
    )


def with_class_chances(
    examples: DataFrame,
    key_columns: Sequence[str],
    codebook: Codebook,
    max_depth: int = 8,
) -> DataFrame:
    """Replace ``features`` with ``chances``, a map from each label string to its predicted probability.

    Trains a random forest on the rows whose ``role`` is 'train'. If there are none, the map is empty.
    ``codebook`` decodes the first of ``key_columns``, so the fit does not depend on the encoding.
    """
    examples = materialize(examples)
    train = examples.filter("role = 'train'").selectExpr(
        *key_columns, "features", "string(label) AS class"
    )
    train = codebook.decode_selection(train, key_columns[0])
    train = checkpoint(
        train, F.min("class").alias("first"), F.max("class").alias("last")
    )
    if train.measured["first"] == train.measured["last"]:
        single_class_entry = (
            [F.lit(train.measured["first"]), F.lit(1.0)] if train.count else []
        )
        probabilities = F.create_map(*single_class_entry).cast("map<string,double>")
        return examples.withColumn("chances", probabilities).drop("features")

    indexer = StringIndexer(
        inputCol="class", outputCol="class_index", stringOrderType="alphabetAsc"
    )
    classifier = RandomForestClassifier(
        featuresCol="vector",
        labelCol="class_index",
        numTrees=40,
        maxDepth=max_depth,
        minInstancesPerNode=2,
        seed=SEED,
    )
    indexer_model, model = (
        Pipeline(stages=[indexer, classifier])
        .fit(order_deterministically(train, *key_columns))
        .stages
    )
    scored = model.transform(with_vector(examples))
    probabilities = F.map_from_arrays(
        F.lit(indexer_model.labels), vector_to_array(F.col("probability"))
    )
    return scored.select(*examples.columns, probabilities.alias("chances")).drop(
        "features"
    )


def accuracy_report(predictions: DataFrame, is_correct_sql: str) -> DataFrame:
    """Return a single ``(n_test, accuracy)`` row for the test split."""
    return predictions.filter("role = 'test'").selectExpr(
        "count(*) AS n_test",
        f"try_divide(count_if({is_correct_sql}), count(*)) AS accuracy",
    )
