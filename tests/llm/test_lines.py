"""Test line deduplication against a Python reference, and the pre-shuffle filter for unique lines."""

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlace.llm import jobs, statements
from ledgerlace.llm.lines import drop_repeated_lines
from ledgerlace.llm.repeat_filter import find_duplicate_candidates
from tests.llm.support import (
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sort_rows, rows


def reference_dedup(docs: list[tuple], select_canonical_id) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    canonical_ids = {
        line: select_canonical_id(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    cleaned = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        cleaned.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(cleaned)


@pytest.mark.parametrize(
    "keep, choose, filter_bytes", [("smallest", min, 1_000_000), ("largest", max, 8)]
)
def test_dedup_matches_reference_on_edge_cases_and_thresholds(
    spark, keep, choose, filter_bytes
):
    notice = "A notice that is long enough to count as a shared line"
    rare_line = generate_text(8, 10)
    docs = make_edge_case_documents() + [
        *(
            (100 + n, f"{generate_text(n, 9)}\n \t{notice}\r\n{'é' * 39}\n{'É' * 40}\n")
            for n in range(5)
        ),
        *((110 + n, f"{rare_line}\n{rare_line}\n{'é' * 40}") for n in (0, 1, 2, 3, 3)),
        *[(120, f"{notice.upper()}\nown\n{notice}")] * 2,
        (99, f"{notice}\n" * 20_000),
        (105, notice),
        (None, f"{notice}\n{rare_line}"),
    ]
    cleaned_df = drop_repeated_lines(
        make_documents_df(spark, docs), keep=keep, max_filter_bytes=filter_bytes
    )
    assert rows(cleaned_df) == reference_dedup(docs, choose)


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN id % 30000 ELSE id END AS value"
    values_df = spark.range(0, 60_000, numPartitions=5).selectExpr(value_expr)
    value_counts = dict(rows(values_df.groupBy("value").count()))
    candidate_counts = dict(
        rows(
            find_duplicate_candidates(values_df, F.xxhash64("value"), 60_000)
            .groupBy("value")
            .count()
        )
    )
    duplicate_counts = {
        value: count for value, count in value_counts.items() if count > 1
    }
    assert (
        len(duplicate_counts) > 100
        and duplicate_counts.items() <= candidate_counts.items()
    )
    assert len(candidate_counts) - len(duplicate_counts) < 0.01 * len(value_counts)


def test_sample_documents_match_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    expected = rows(connection.sql(statements.DEDUPLICATED_LINES_SQL).to_arrow_table())
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert rows(jobs.dedup_lines(spark, sample)) == expected
