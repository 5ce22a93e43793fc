"""Deduplicate lines that appear in many documents, such as notices and licences.

Bloom filters first select candidate duplicates. Only the candidates are shuffled, as SHA-256
digests, to confirm the duplicates, count their documents and choose which document keeps each line.
"""

from functools import partial
from hashlib import sha256
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlace.llm.batches import map_texts
from ledgerlace.llm.repeat_filter import MAX_FILTER_BYTES, find_duplicate_candidates
from ledgerlace.llm.rows import (
    bind_once,
    row_key,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    join_findings,
)
from ledgerlace.plans.checkpoints import checkpoint, materialize
from ledgerlace.plans.skew import skew_join

_LINE_DIGESTS_TYPE = pa.list_(
    pa.struct({"digest": pa.binary(), "numbers": pa.list_(pa.int32())})
)


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    keep: Literal["smallest", "largest"] = "smallest",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove duplicate lines from each ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are split on \\n. A line's deduplication key is the line trimmed of ASCII whitespace, with
    A-Z lower-cased. If a key has at least ``min_chars`` code points and appears under at least
    ``min_docs`` distinct ids, its lines are removed from every document except the one with the
    smallest or largest id, depending on ``keep``.

    No row is dropped, even if all its lines are. A null or empty text counts as one empty line and
    is unchanged. Rows with the same id count as one document, so they all keep the lines assigned to
    it. Rows with a null id do not count towards ``min_docs`` and never keep a duplicate line.
    """
    if min_docs < 2:
        raise ValueError("A shared line needs at least two documents.")
    agg_func = {"smallest": F.min, "largest": F.max}[keep]
    line_digests = map_texts(
        "text", partial(_hash_lines, min_chars=min_chars), _LINE_DIGESTS_TYPE
    )
    lines = checkpoint(docs.select(row_key(), F.inline(line_digests)))
    candidates = materialize(
        find_duplicate_candidates(
            lines.rows, F.xxhash64("digest"), lines.count, max_filter_bytes
        )
    )
    lines.release()

    digest_doc_pairs = candidates.select("digest", "row_key.doc_id").distinct()
    canonical_doc_id = agg_func("doc_id").alias("keeper")
    doc_counts = digest_doc_pairs.groupBy("digest").agg(
        F.count("doc_id").alias("n_docs"), canonical_doc_id
    )
    duplicates = skew_join(
        candidates, doc_counts.filter(f"n_docs >= {min_docs}"), "digest"
    )
    dropped_by_row = duplicates.filter(
        "row_key.doc_id IS DISTINCT FROM keeper"
    ).groupBy("row_key")
    lines_to_drop = dropped_by_row.agg(
        F.flatten(F.collect_set("numbers")).alias("found")
    )
    indices_column = unique_column_name(docs, "dropped")
    return _drop_lines(
        join_findings(docs, lines_to_drop, indices_column), indices_column
    )


def _hash_lines(text: bytes, min_chars: int) -> list[tuple[bytes, list[int]]]:
    """Return the digest and line indices of each distinct key with at least ``min_chars`` code points."""
    indices_by_digest: dict[bytes, list[int]] = {}
    for i, line in enumerate(text.lower().split(b"\n")):
        if len((key := line.strip()).decode()) >= min_chars:
            indices_by_digest.setdefault(sha256(key).digest(), []).append(i)
    return list(indices_by_digest.items())


def _drop_lines(docs: DataFrame, indices_column: str) -> DataFrame:
    """Remove the lines listed in ``indices_column``, then drop that column."""
    dropped_indices = F.col(indices_column)

    def build_result(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        cleaned_text = F.array_join(
            F.transform(retained_indices, lambda i: lines[i]), "\n"
        )
        return F.struct(
            F.when(dropped_indices.isNull(), F.col("text"))
            .otherwise(cleaned_text)
            .alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(dropped_indices), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )

    return with_struct_fields(
        docs, bind_once(F.split(text_or_empty(), "\n"), build_result)
    ).drop(indices_column)
