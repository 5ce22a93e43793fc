"""Document toxicity scoring with a supervised subword model."""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlace.llm.batches import map_slices, to_utf8_bytes
from ledgerlace.llm.rows import id_fold, majority_labels, with_struct_fields
from ledgerlace.llm.subwords import (
    NgramBags,
    SubwordModel,
    TrainingConfig,
    fit_subword_model,
)
from ledgerlace.plans.checkpoints import checkpoint, checkpoint_scope, materialize
from ledgerlace.plans.skew import union_all

THRESHOLD = 0.5

_CLASS_FILTERS = ("NOT label", "label")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for model evaluation."""
    return id_fold(5) == 0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_bytes: int = 24 * 1024**2,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train on the full text of a deterministic sample of the documents in ``labels (doc_id, toxic)``.

    Training runs on the driver, so the sample is capped at ``max_examples`` documents and
    ``max_bytes`` of text, with each class getting half of each limit. Texts are deduplicated.
    Null labels and ids are ignored, duplicate labels are resolved by majority vote, and ties are
    dropped. If only one class is present, every text is scored as that class. With no examples,
    every text is scored as non-toxic.
    """
    labelled = majority_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    with checkpoint_scope():
        sampled_labels = materialize(_stratified_sample(labelled, max_examples // 2))
        texts = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        distinct_texts = texts.select(
            "label", to_utf8_bytes("text").alias("text")
        ).distinct()
        examples = materialize(distinct_texts.withColumn("ticket", F.xxhash64("text")))
        class_dfs = map(examples.where, _CLASS_FILTERS)
        class_samples = [
            _within(class_df, max_examples // 2, max_bytes // 2)
            for class_df in class_dfs
        ]
        sample = (
            union_all(class_samples)
            .toArrow()
            .sort_by([("label", "ascending"), ("ticket", "ascending")])
        )
    return fit_subword_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), config
    )


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score`` (the probability of toxicity) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    The score depends only on the text. A text that is null or has no words is scored from the
    model's bias alone. No shuffle is required.
    """
    scored = with_struct_fields(docs, F.struct(_predict_toxicity(model).alias("score")))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(_predict_toxicity(model) < THRESHOLD)


def _stratified_sample(labelled: DataFrame, rows_per_class: int) -> DataFrame:
    """Return the ``rows_per_class`` documents with the lowest id hashes in each class."""
    snapshot = checkpoint(
        labelled,
        *(
            F.count_if(F.expr(predicate)).alias(predicate)
            for predicate in _CLASS_FILTERS
        ),
    )
    id_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5

    def sample_class(predicate: str) -> DataFrame:
        # Hashes are uniform, so this prefilter keeps about twice the rows needed regardless of class size.
        is_candidate = id_hash <= 2 * rows_per_class / max(
            1, snapshot.measured[predicate]
        )
        return (
            snapshot.rows.filter(predicate)
            .filter(is_candidate)
            .orderBy(id_hash, "doc_id")
            .limit(rows_per_class)
        )

    return union_all(map(sample_class, _CLASS_FILTERS))


def _within(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Take examples in hash (``ticket``) order up to both limits, skipping any text over ``max_bytes``."""
    eligible = examples.filter(F.length("text") <= max_bytes)
    sizes = eligible.select("ticket", F.length("text")).orderBy("ticket").take(max_rows)
    running_totals = accumulate(size for _, size in sizes)
    cutoff = max(
        (
            text_hash
            for (text_hash, _), total in zip(sizes, running_totals)
            if total <= max_bytes
        ),
        default=None,
    )
    return eligible.filter(F.col("ticket") <= F.lit(cutoff).cast("long"))


def _predict_toxicity(model: SubwordModel) -> Column:
    def score_batches(batches: Iterator[pa.BinaryArray]) -> Iterator[pa.Array]:
        margins = model.bucket_margins()
        for texts in batches:
            yield pa.array(model.probabilities(NgramBags(texts), margins))

    return map_slices("text", score_batches, pa.float64())
