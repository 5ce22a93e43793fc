"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, encode and decode.

Each stage takes the Spark session, the previous stage's output and the source table directory.
Its result is written to the shared checkpoint directory and read back for the next stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlace.llm.decontamination import drop_contaminated
from ledgerlace.llm.lines import drop_repeated_lines
from ledgerlace.llm.pieces import encode, read_piece_model
from ledgerlace.llm.simhash import drop_near_duplicates
from ledgerlace.llm.toxicity import drop_toxic, fit_toxicity, is_held_out
from ledgerlace.plans.checkpoints import checkpoint_step
from ledgerlace.sources.stores import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled source documents."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(
        _select_document_columns(docs),
        fit_toxicity(read_table(spark, sf_dir, "documents"), labels),
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each frequently repeated line only in its last document. Updates ``n_chars`` and drops no rows."""
    cleaned = drop_repeated_lines(
        _select_document_columns(docs), min_chars=40, min_docs=5, keep="largest"
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _select_document_columns(cleaned.withColumn("n_chars", n_chars))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near duplicates. Null and empty texts form a single group."""
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=3, max_distance=3
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        _select_document_columns(docs),
        read_table(spark, sf_dir, "benchmark"),
        window_words=10,
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ``ids``, its token count and the SHA-256 of the decoded text.

    Null or empty text produces no ids and decodes to the empty string.
    """
    encoded = encode(
        _select_document_columns(docs), read_piece_model(), with_decoded=True
    )
    new_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(new_columns).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        stage_checkpoint = checkpoint_step(partial(stage, spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = stage_checkpoint.rows
        previous_checkpoint = stage_checkpoint
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select only the columns of the ``documents`` table, preserving nulls."""
    return docs.select(*DOCUMENT_COLUMNS)
