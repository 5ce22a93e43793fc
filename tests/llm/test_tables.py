"""Test all operators on empty tables and on input columns that collide with their own column names."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlace.jobs.catalog import discover_jobs
from ledgerlace.llm import jobs
from ledgerlace.llm.decontamination import drop_contaminated, find_contamination
from ledgerlace.llm.likelihood import Vocabulary, score_likelihood
from ledgerlace.llm.lines import drop_repeated_lines
from ledgerlace.llm.passages import drop_repeated_passages
from ledgerlace.llm.pieces import encode, read_piece_model
from ledgerlace.llm.quality import apply_quality_rules, learn_quality_rules
from ledgerlace.llm.simhash import drop_near_duplicates, near_duplicate_groups
from ledgerlace.llm.text_statistics import with_text_statistics
from ledgerlace.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import make_documents_df, generate_text
from tests.support import rows

JOBS = discover_jobs(jobs)

CLASHING_NAMES = """
    row row_key found digest number numbers fingerprint component_id leader first count label rank word n
    sums held_out Score predicted kept n_words n_lines n_dropped ids decoded spans item_ids removed_spans
    window _spread _rank _score __score _hits _dropped _passages _text _n_words with.dot
""".split()


def labels(docs):
    return docs.withColumns({"quality": F.col("doc_id") % 2, "toxic": F.lit(0)})


def items(docs):
    return docs.filter("doc_id = 9").withColumn("item_id", F.lit(1))


def judge(docs):
    stats_df = with_text_statistics(docs)
    return apply_quality_rules(stats_df, learn_quality_rules(stats_df, labels(docs)))


OPERATORS = {
    "near_duplicate_groups": near_duplicate_groups,
    "drop_near_duplicates": drop_near_duplicates,
    "quality_rules": judge,
    "score_toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, labels(docs))
    ),
    "drop_toxic": lambda docs: drop_toxic(docs, fit_toxicity(docs, labels(docs))),
    "find_contamination": lambda docs: find_contamination(docs, items(docs)),
    "drop_contaminated": lambda docs: drop_contaminated(docs, items(docs)),
    "encode": lambda docs: encode(docs, read_piece_model(), with_decoded=True),
    "score_likelihood": lambda docs: score_likelihood(
        docs, Vocabulary.of({}), F.lit(False), em_steps=0
    ),
    "drop_repeated_lines": drop_repeated_lines,
    "drop_repeated_passages": drop_repeated_passages,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_extra_columns_are_preserved_or_replaced_without_affecting_results(
    spark, operator
):
    docs_df = make_documents_df(
        spark,
        [*((n, generate_text(1, 30)) for n in range(6)), (9, generate_text(2, 30))],
        partitions=1,
    )
    wide_df = docs_df.withColumns(
        dict.fromkeys(CLASHING_NAMES, F.create_map(F.lit("k"), F.lit("v")))
    )
    with ThreadPoolExecutor(2) as pool:
        baseline, result = pool.map(
            lambda df: operator(df).toArrow(), [docs_df, wide_df]
        )
    assert rows(result.select(baseline.column_names)) == rows(baseline)
    if "text" in baseline.column_names:
        passthrough = result.drop_columns(baseline.column_names)
        expected_columns = [
            name for name in CLASHING_NAMES if name.lower() not in baseline.column_names
        ]
        assert passthrough.column_names == expected_columns
        assert all(value == [("k", "v")] for row in rows(passthrough) for value in row)


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, sample, tmp_path, job):
    for name in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert rows(job(spark, str(tmp_path))) == []
