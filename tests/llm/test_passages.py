"""Test content-defined chunking and passage deduplication."""

import random
import textwrap

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ledgerlace.llm import jobs
from ledgerlace.llm.passages import (
    GEAR_SHIFT,
    find_chunk_boundaries,
    drop_repeated_passages,
    gear_hashes,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import rows


def chunks(text: str) -> list[bytes]:
    bounds, _ = find_chunk_boundaries(text.encode(), 14)
    return [text.encode()[start:stop] for start, stop in zip(bounds, bounds[1:])]


def assert_only_duplicates_removed(docs: list[tuple], cleaned: list[tuple]) -> None:
    """Assert that exactly the reported spans were removed and their 16-byte ASCII windows all occur earlier."""
    first_occurrence = {}
    for (doc_id, original), (_, deduped, n_removed, spans) in zip(
        sorted(docs), cleaned, strict=True
    ):
        for start in range(len(original)):
            first_occurrence.setdefault(original[start : start + 16], (doc_id, start))
        removed_offsets = {
            offset for span in spans for offset in range(span["start"], span["end"])
        }
        assert deduped == "".join(
            char
            for offset, char in enumerate(original)
            if offset not in removed_offsets
        )
        assert n_removed == len(removed_offsets)
        for span in spans:
            starts = [
                n
                for n in range(span["start"], span["end"] - 15)
                if original[n : n + 16].isascii()
            ]
            assert all(
                first_occurrence[original[n : n + 16]] < (doc_id, n) for n in starts
            )


@given(st.binary(max_size=80))
def test_vectorized_gear_hashes_match_sequential_rolling_hash(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            (rolling_hash << GEAR_SHIFT)
            + int(gear_hashes(np.array([byte], np.uint8))[0])
        ) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.text(" \nabé漢😀", max_size=300))
def test_chunks_are_size_bounded_valid_utf8_and_lossless(text):
    assert "".join(chunk.decode() for chunk in chunks(text)) == text
    assert all(len(chunk.split()) <= 14 for chunk in chunks(text))


@given(st.text(" abé漢😀", max_size=300), st.text(" \t\r\n", min_size=1, max_size=20))
def test_chunk_boundaries_ignore_whitespace_differences(text, whitespace):
    reformatted = whitespace + f"{text}.".replace(" ", whitespace) + whitespace
    assert [chunk.split() for chunk in chunks(reformatted)] == [
        chunk.split() for chunk in chunks(f"{text}.")
    ]


def test_insertion_changes_only_adjacent_chunks():
    prefix = generate_text(1, 1_000)
    suffix = generate_text(2, 1_000)
    assert (
        len(
            set(chunks(f"{prefix} {suffix}"))
            - set(chunks(f"new {prefix} word {suffix}"))
        )
        <= 6
    )


def test_duplicate_passages_are_removed_only_from_later_documents(spark):
    docs = []
    for n in range(200):
        passage = generate_text(n, 51)
        docs.append(
            (
                n,
                f"{generate_text(1_000 + n, n % 30)} {passage} {generate_text(2_000 + n, 30)}",
            )
        )
        docs.append(
            (
                1_000 + n,
                f"{generate_text(3_000 + n, 30)} {passage}\n{generate_text(4_000 + n, n % 30)}",
            )
        )
        docs.append(
            (
                2_000 + n,
                f"{generate_text(5_000 + n, 30)} {generate_text(n, 19)} {generate_text(6_000 + n, 30)}",
            )
        )
    cleaned = rows(drop_repeated_passages(make_documents_df(spark, docs)))
    assert [doc_id for doc_id, _, n_removed, _ in cleaned if n_removed] == list(
        range(1_000, 1_200)
    )
    assert_only_duplicates_removed(docs, cleaned)


def test_dedup_ignores_whitespace_differences(spark):
    docs = {}
    for n in range(40):
        halves = generate_text(n, 25), generate_text(100 + n, 26)
        passage = " ".join(halves)
        whitespace_variants = [
            "\n".join(halves),
            textwrap.fill(passage, 80),
            passage.replace(" ", " \r\n\t"),
        ]
        for copy_index, text in enumerate([passage, passage, *whitespace_variants]):
            docs[10 * n + copy_index] = text
    for doc_id, text, n_removed, _ in rows(
        drop_repeated_passages(make_documents_df(spark, docs.items()))
    ):
        assert (text, n_removed) == (
            ("", len(docs[doc_id])) if doc_id % 10 else (docs[doc_id], 0)
        )


def test_preserves_whitespace_around_line_wrapped_duplicate(spark):
    passage = generate_text(1, 150)
    prefix = f"  {generate_text(2, 30)}\t漢 😀\n\n"
    suffix = f"\r\n{generate_text(3, 15)}  {generate_text(4, 15)}\n"
    original = prefix + textwrap.fill(passage, 80, subsequent_indent="  ") + suffix
    one_word_per_line = (
        f"{generate_text(5, 30)} "
        + passage.replace(" ", "\n ")
        + f"\n{generate_text(6, 30)}"
    )
    cleaned = rows(
        drop_repeated_passages(
            make_documents_df(spark, enumerate([passage, original, one_word_per_line]))
        )
    )
    _, deduped, n_removed, [span] = cleaned[1]
    assert deduped == original[: span["start"]] + original[
        span["end"] :
    ] and n_removed == len(original) - len(deduped)
    assert deduped.startswith(prefix) and deduped.endswith(suffix)
    assert len(original.split()) - len(deduped.split()) >= 120
    [span] = cleaned[2][3]
    assert one_word_per_line[span["end"]] == "\n"


def test_handles_edge_cases_and_large_duplicate_cluster(spark):
    cjk_text = "".join(random.Random(0).choices("漢字かな交じり文日本語中国", k=200))
    repeated_text = f"{generate_text(5, 80)} {generate_text(5, 80)}"
    duplicates = [(n, generate_text(6, 40)) for n in range(100, 400)]
    docs = [
        *make_edge_case_documents(),
        (60, repeated_text),
        (61, cjk_text),
        (62, cjk_text),
        (63, "ha " * 100),
        *duplicates,
    ]
    cleaned = rows(drop_repeated_passages(make_documents_df(spark, docs)))
    changed = {doc_id: text for doc_id, text, n_removed, _ in cleaned if n_removed}
    assert changed.keys() == {None, 60, 62, 63, *range(101, 400)}
    assert changed[None] == changed[62] == changed[399] == ""
    assert (
        changed[60].startswith(generate_text(5, 80)) and len(changed[60].split()) < 110
    )
    unchanged = [
        (doc_id, text) for doc_id, text, n_removed, _ in cleaned if not n_removed
    ]
    assert len(cleaned) == len(docs) and set(unchanged) <= set(docs)


def test_removes_only_duplicates_from_sample_documents(spark, samples):
    source = str(samples / "sf0.001")
    cleaned = rows(jobs.dedup_passages(spark, source))
    assert 0 < sum(bool(n_removed) for _, _, n_removed, _ in cleaned) < len(cleaned) / 2
    assert_only_duplicates_removed(
        read_stored_rows(source, "documents", "doc_id", "text"), cleaned
    )
