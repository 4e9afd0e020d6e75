"""Tests that encoding deduplicated chunks matches SentencePiece's output on full texts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from aftercare.llm.pieces import encode_pieces
from tests.compare import assert_rows
from tests.llm.corpus import documents, edge_case_rows


@pytest.fixture(scope="module")
def model_file(tokenizer_folder):
    return tokenizer_folder / "piece_bpe_32k.model"


def test_ids_and_decoded_texts_match_sentencepiece(spark, model_file):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "   ",
        "▁",
        "\n",
        "\r",
        "the",
        "ing",
        "é",
        "}",
        ";",
        "1",
        "漢",
        "\U0001fae0",
    ]
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(parts, k=rng.randint(1, 25))))
        for n in range(1_000)
    ]
    tokenizer = SentencePieceProcessor(model_file=str(model_file))
    encoded = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    docs = documents(spark, rows, "ids", "decoded", "block", "rows")
    result = encode_pieces(docs, str(model_file), decode=True, block_bytes=10_000)
    assert_rows(
        result, [(doc_id, ids, tokenizer.decode(ids)) for doc_id, ids in encoded]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_and_null_input(spark, model_file, rows):
    assert_rows(
        encode_pieces(documents(spark, rows), str(model_file)),
        [(doc_id, []) for doc_id, _ in rows],
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(
    spark, model_file, tmp_path
):
    invalid_model = tmp_path / "crossing.model"
    invalid_model.write_bytes(
        model_file.read_bytes().replace("▁Harbor".encode(), "Har▁bor".encode())
    )
    with pytest.raises(ValueError, match="cross white space"):
        encode_pieces(documents(spark, []), str(invalid_model))
