"""Test the corpus pipeline on known cases. The documents and insults are synthetic test data."""

from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ledgerlace.llm.pieces import read_piece_model
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import create_df, sort_rows, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "All rights are reserved by the owners of this made-up site"
QUESTION = generate_text(900, 20)
LONG_TEXT = generate_text(901, 20_000)

CLEAN_DOCS = [(n, generate_text(n, 40)) for n in range(60)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 20)} blockhead {generate_text(-n - 1_000, 20)} blockhead")
    for n in range(100, 130)
]
DOCS_WITH_NOTICE = [(n, f"{generate_text(n, 40)}\n{NOTICE}") for n in range(200, 205)]
OTHER_DOCS = [
    (299, f"blockhead blockhead blockhead\n{NOTICE}"),
    (300, LONG_TEXT),
    (301, f"{LONG_TEXT} more"),
    (400, f"{generate_text(400, 30)} {QUESTION.replace('a', 'A')}"),
    (500, None),
    (501, ""),
    (None, generate_text(502, 40)),
    CLEAN_DOCS[0],
]


def write_source(spark, source_dir, docs: list[tuple]) -> str:
    doc_rows = [
        (doc_id, text, None, "web", text and len(text) or 0, "extra")
        for doc_id, text in docs
    ]
    label_rows = [(n, 1, 0) for n, _ in CLEAN_DOCS[:50]] + [
        (n, 1, 1) for n, _ in TOXIC_DOCS[:25]
    ]
    tables = {
        "documents": (doc_rows, f"{DOCUMENTS_SCHEMA}, ids string"),
        "labels": (label_rows, "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, QUESTION), (None, None)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        create_df(spark, data, schema).write.parquet(
            str(source_dir / f"{name}.parquet")
        )
    return str(source_dir)


def decoded_sha256(processor: SentencePieceProcessor, ids: list[int]) -> str:
    return sha256((processor.decode(ids) or "").encode()).hexdigest()


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + TOXIC_DOCS + DOCS_WITH_NOTICE + OTHER_DOCS,
    )


def test_pipeline_filters_bad_documents_and_encodes_clean_ones(spark, source):
    # The toxic document with the notice is dropped first, so the highest remaining doc_id keeps the notice.
    without_notice = [(n, generate_text(n, 40)) for n, _ in DOCS_WITH_NOTICE[:-1]]
    retained_docs = [
        *CLEAN_DOCS,
        *without_notice,
        DOCS_WITH_NOTICE[-1],
        (300, LONG_TEXT),
        (500, None),
        (None, generate_text(502, 40)),
    ]
    processor = SentencePieceProcessor(model_proto=read_piece_model())
    expected = [
        (n, text, None, "web", len(text or ""), processor.encode(text or ""))
        for n, text in retained_docs
    ]
    expected = [
        (*row, len(row[-1]), decoded_sha256(processor, row[-1])) for row in expected
    ]
    assert rows(corpus_pipeline.run(spark, source)) == sort_rows(expected)


def test_final_stage_hashes_decoded_text_for_every_document(spark, source):
    # Text containing SentencePiece's word-boundary marker does not round-trip, so hashing the input would be wrong.
    docs_df = create_df(
        spark,
        [(n, text, None, "web", 0) for n, text in enumerate(EDGE_CASE_TEXTS)],
        DOCUMENTS_SCHEMA,
    )
    processor = SentencePieceProcessor(model_proto=read_piece_model())
    expected = [
        decoded_sha256(processor, processor.encode(text or ""))
        for text in EDGE_CASE_TEXTS
    ]
    result_df = corpus_pipeline.encode_pieces(spark, docs_df, source)
    assert rows(result_df.select("doc_id", "decoded_sha256")) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_returns_documents_schema_for_empty_input(spark, source, name, stage):
    docs_df = spark.read.parquet(f"{source}/documents.parquet").limit(0)
    result_df = stage(spark, docs_df, source)
    assert result_df.dtypes == docs_df.drop("ids").dtypes and rows(result_df) == []


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_source(spark, tmp_path, []))) == []
