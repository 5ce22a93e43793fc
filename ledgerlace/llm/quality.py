"""Document quality filtering with two fixed rules and a decision list learned from labelled statistics.

Uses only native Spark expressions and aggregations, so no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlace.llm.decision_lists import DecisionList, learn_decision_list
from ledgerlace.llm.rows import majority_labels
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import skew_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Rule features in addition to n_words, as (numerator, denominator) columns from with_text_statistics.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def fails_base_rules() -> Column:
    """Return a predicate that is true for texts that are too short or too repetitive."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn rules that reject low-quality text from all labelled documents that pass the base rules.

    ``statistics`` is the output of ``with_text_statistics``. In ``labels (doc_id, quality)``, 1 is
    good and 0 is poor. Null labels and ids are ignored, multiple labels are resolved by majority vote,
    and ties count as unlabelled. Unless both classes are present, the list is empty and rejects nothing.
    """
    count_columns = sorted({column for pair in RATIOS.values() for column in pair})
    candidates = statistics.filter(~fails_base_rules()).select("doc_id", *count_columns)
    examples = skew_join(candidates, majority_labels(labels, "quality"), "doc_id")
    features = {name: F.try_divide(*pair) for name, pair in RATIOS.items()} | {
        "n_words": F.col("n_words")
    }
    return learn_decision_list(
        materialize(examples), features, ~F.col("label"), F.col("doc_id")
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by`` (the first matching learned rule, if any).

    Null or empty text fails the base rules. Learned rules apply only to texts that pass the base rules.
    """
    base_failed = fails_base_rules()
    rejected_by = F.when(~base_failed, rules.first_match())
    is_kept = ~base_failed & rejected_by.isNull()
    return statistics.withColumns(
        {"base_failed": base_failed, "kept": is_kept, "rejected_by": rejected_by}
    )
