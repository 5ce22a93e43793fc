"""Jobs that run each operator on a full table: ``documents``, ``pages``, ``labels`` or ``benchmark``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlace.llm.decontamination import find_contamination
from ledgerlace.llm.extraction import extract_main_text
from ledgerlace.llm.likelihood import Vocabulary, score_likelihood
from ledgerlace.llm.lines import drop_repeated_lines
from ledgerlace.llm.passages import drop_repeated_passages
from ledgerlace.llm.pieces import encode, read_piece_model
from ledgerlace.llm.quality import apply_quality_rules, learn_quality_rules
from ledgerlace.llm.rows import id_fold, text_or_empty
from ledgerlace.llm.simhash import near_duplicate_groups
from ledgerlace.llm.text_statistics import with_text_statistics
from ledgerlace.llm.toxicity import fit_toxicity, is_held_out, score_toxicity
from ledgerlace.llm.warc_reader import read_warc
from ledgerlace.llm.warc_writer import PAGE_ID_FIELD, write_warc
from ledgerlace.plans.checkpoints import materialize, new_folder
from ledgerlace.plans.skew import skew_join
from ledgerlace.sources.stores import read_table


def extract_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, source, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def group_near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words, max_distance
    )


def judge_quality(spark: SparkSession, source: str) -> DataFrame:
    """Learn quality rules from the labelled documents and apply them to every document."""
    docs_with_stats = with_text_statistics(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    statistics = materialize(docs_with_stats.drop("text"))
    rules = learn_quality_rules(statistics, read_table(spark, source, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(statistics, rules)
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def rate_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for model evaluation."""
    docs = read_table(spark, source, "documents")
    model = fit_toxicity(
        docs, read_table(spark, source, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def report_contamination(
    spark: SparkSession, source: str, window_words: int = 10
) -> DataFrame:
    """Report each document's benchmark contamination: matched word counts, spans and items."""
    docs = read_table(spark, source, "documents")
    items = read_table(spark, source, "benchmark")
    return find_contamination(docs, items, window_words=window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.to_json("spans").alias("spans"),
    )


def tokenize_documents(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Round-trip every document through SentencePiece and return digests of the ids and decoded text."""
    encoded = encode(
        read_table(spark, source, "documents"),
        read_piece_model(model_file),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rate_likelihood(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Score every document with a subword language model trained on six of seven folds."""
    vocabulary = Vocabulary.from_sentencepiece(read_piece_model(model_file))
    return score_likelihood(
        read_table(spark, source, "documents"), vocabulary, held_out=id_fold(7) == 2
    )


def dedup_lines(
    spark: SparkSession, source: str, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Keep each widely repeated line only in its highest-id document and return digests of the cleaned texts."""
    cleaned = drop_repeated_lines(
        read_table(spark, source, "documents"), min_chars, min_docs, keep="largest"
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def dedup_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and return each cleaned text with its removed spans."""
    cleaned = drop_repeated_passages(read_table(spark, source, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_chars", "removed_spans")


def archive_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every page to WARC archives in ``target``, read them back and return a record manifest.

    Sizes and digests are computed from the payloads read back. A revisit record reports those of
    the response it refers to.
    """
    output_dir = target or new_folder(spark, "archives")
    write_warc(read_table(spark, source, "pages"), output_dir)
    fields = F.col("fields")
    records = materialize(
        read_warc(spark, output_dir).select(
            fields[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "holder"
            ),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    responses = (
        records.filter("record_type = 'response'").drop("record_type").distinct()
    )
    resolved = skew_join(
        records.select("page_id", "record_type", "holder"),
        responses.withColumnRenamed("page_id", "original"),
        "holder",
        "left",
    )
    refers_to = "if(record_type = 'revisit', original, NULL) AS refers_to"
    return resolved.selectExpr(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )
