"""Tests comparing the automaton with a brute-force n-gram search. The benchmark items are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from ledgerlace.llm import jobs
from ledgerlace.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import create_df, sort_rows, rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_search(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    results = []
    for doc_id, text in docs:
        words = reference_tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if (ngram := words[start : start + size]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                bool(hit_positions),
                sorted(map(str, item_ids)),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize(
    "max_bytes", [1_000_000, 2_500], ids=["one automaton", "several"]
)
def test_matches_reference_on_edge_cases(spark, max_bytes):
    question = generate_text(7, 25).split()
    items = [
        *[(9, " ".join(question))] * 2,
        (10, " ".join(question[:12])),
        (11, "TWO, words?"),
        (12, "la " * 11),
        (13, " ".join(generate_text(0, 60_000).split()[-15:])),
        (None, "one"),
        (14, None),
        (15, "?!"),
        (16, "àéî"),
    ]
    docs = make_edge_case_documents() + [
        (100, " ".join(question[:9])),
        (101, "x" + " ".join(question[:10])),
        (102, "_\n".join(question[:10]).replace("a", "A")),
        (103, " ".join([*question[:11], "inserted", *question[11:], "two", "words"])),
    ]
    input_dfs = make_documents_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
    result = find_contamination(*input_dfs, max_automaton_bytes=max_bytes)
    assert rows(result.drop("text", "spans")) == reference_search(docs, items)


def test_spans_are_offsets_into_original_text(spark):
    items = create_df(
        spark,
        [("q1", "What is é?", "A letter")],
        "item_id string, question string, answer string",
    )
    text = "😀 -- WHAT...is\n\té !! perhaps  a   Letter, or a letterbox"
    result = find_contamination(
        make_documents_df(spark, [(1, text)]), items, ["question", "answer"]
    ).first()
    assert [text[start:end] for start, end in result.spans] == [
        "WHAT...is\n\té",
        "a   Letter",
    ]
    assert (result.n_hit, result.item_ids) == (5, ["q1"])


def test_drops_only_contaminated_rows(spark):
    docs = make_documents_df(spark, [(1, "a b c"), (2, "c b a"), (None, None)])
    assert rows(
        drop_contaminated(docs, create_df(spark, [(1, "B C")], ITEMS_SCHEMA))
    ) == [(None, None), (2, "c b a")]
    assert rows(drop_contaminated(docs, create_df(spark, [], ITEMS_SCHEMA))) == rows(
        docs
    )


def test_report_matches_reference_on_sample_data(spark, sample):
    docs = read_stored_rows(sample, "documents", "doc_id", "text")
    items = read_stored_rows(sample, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, contaminated, ids in reference_search(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert rows(jobs.report_contamination(spark, sample).drop("spans")) == expected
