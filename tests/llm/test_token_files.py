"""Tests for seekable token files: round trips, random access and corruption detection."""

import io
import random
from collections import Counter

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from aftercare.llm.seekable import CorruptFile, Frame, TokenFile, checksum, write_frames
from aftercare.llm.token_files import (
    TokenLayout,
    read_token_files,
    write_ids,
    write_texts,
)
from tests.compare import make_df
from tests.llm.corpus import documents, edge_case_rows

ENCODED_SCHEMA = "doc_id long, ids array<int>"


def read_back(spark, folder, doc_ids=None):
    rows = (
        read_token_files(spark, str(folder), doc_ids)
        .orderBy("start", "n_tokens")
        .collect()
    )
    assert all(len(row.ids) == 4 * row.n_tokens for row in rows)
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def test_per_word_encoding_matches_full_text_encoding(
    spark, tokenizer_folder, tmp_path
):
    rng = random.Random(0)
    tokenizer_path = str(tokenizer_folder / "word_bpe_49k.json")
    parts = [
        " ",
        "\n",
        "\u00a0",
        ".",
        ",",
        "!",
        "'",
        "s",
        "The",
        "é",
        "\u0301",
        "Σ",
        "1",
        "<|endoftext|>",
    ]
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(parts, k=rng.randint(1, 25))))
        for n in range(1_000)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    )
    write_texts(
        documents(spark, rows, "ids", "word"),
        tokenizer_path,
        str(tmp_path / "t"),
        block_bytes=10_000,
    )
    assert (
        Counter((doc_id, *ids) for doc_id, _, ids in read_back(spark, tmp_path / "t"))
        == expected
    )


def test_rejects_tokenizer_that_encodes_whitespace(spark, tokenizer_folder, tmp_path):
    with pytest.raises(ValueError, match="one by one"):
        write_texts(
            documents(spark, []),
            str(tokenizer_folder / "byte_bpe_50k.json"),
            str(tmp_path / "t"),
        )


def test_files_are_standard_zstd_with_all_documents_in_order(spark, tmp_path):
    rows = [(7 * n % 101, list(range(n, 3 * n))) for n in range(101)] + [
        (500, [65_535, 0] * 600_000)
    ]
    encoded_df = make_df(spark, ENCODED_SCHEMA, rows).repartition(4)
    folder = tmp_path / "token files"
    manifest = write_ids(
        encoded_df, str(folder), TokenLayout(id_bytes=2, end_id=2, file_count=5)
    )

    ordered = [(doc_id, [*ids, 2]) for doc_id, ids in sorted(rows)]
    offsets = np.cumsum([0] + [len(ids) for _, ids in ordered])
    assert read_back(spark, folder) == [
        (doc_id, offset, ids) for (doc_id, ids), offset in zip(ordered, offsets)
    ]
    assert sorted(row.documents for row in manifest.collect()) == [20, 20, 20, 21, 21]
    compressed = b"".join(path.read_bytes() for path in sorted(folder.glob("*.zst")))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token_id for _, ids in ordered for token_id in ids
    ]


def test_preserves_null_and_duplicate_rows(spark, tmp_path):
    rows = [(5, [70_000]), (None, [1, 2]), (5, [70_000]), (0, None), (-3, [9]), (8, [])]
    encoded_df = make_df(spark, ENCODED_SCHEMA, rows).selectExpr(
        "*", "'clash' AS file", "'clash' AS data"
    )
    write_ids(encoded_df, str(tmp_path / "t"))
    expected = [
        (None, 0, [1, 2]),
        (-3, 2, [9]),
        (0, 3, []),
        (5, 3, [70_000]),
        (5, 4, [70_000]),
        (8, 5, []),
    ]
    assert read_back(spark, tmp_path / "t") == expected
    assert read_back(spark, tmp_path / "t", [0, 5, 99]) == expected[2:5]
    with pytest.raises(FileExistsError):
        write_ids(encoded_df, str(tmp_path / "t"))


def test_empty_input(spark, tmp_path):
    assert (
        write_ids(make_df(spark, ENCODED_SCHEMA, []), str(tmp_path / "t")).count() == 0
    )
    assert read_back(spark, tmp_path / "t") == []


@pytest.mark.parametrize("ids", [[65_536], [-1], [None]])
def test_out_of_range_or_null_token_id_fails_job(spark, tmp_path, ids):
    with pytest.raises(Exception, match="ArrowInvalid"):
        write_ids(
            make_df(spark, ENCODED_SCHEMA, [(1, ids)]),
            str(tmp_path / "t"),
            TokenLayout(id_bytes=2),
        )
    assert not (tmp_path / "t" / "manifest").exists()


def test_only_requested_frames_are_read(spark, tmp_path):
    rows = [(n, [n] * 50) for n in range(10)]
    write_ids(
        make_df(spark, ENCODED_SCHEMA, rows),
        str(tmp_path / "t"),
        TokenLayout(file_count=2),
    )
    first_file, second_file = sorted((tmp_path / "t").glob("*.zst"))
    # Deliberately corrupt the frame of document 0 and empty the second file.
    first_file.write_bytes(b"????" + first_file.read_bytes()[4:])
    second_file.write_bytes(b"")
    assert read_back(spark, tmp_path / "t", [3]) == [(3, 150, [3] * 50)]
    with pytest.raises(Exception, match="CorruptFile"):
        read_back(spark, tmp_path / "t", [0])


def test_detects_checksum_mismatches_and_truncated_files():
    payload = b"\x01\x00\x02\x00"
    stream = io.BytesIO()
    frames = [
        Frame(n, zstandard.compress(payload), len(payload), checksum(payload) ^ n)
        for n in range(2)
    ]
    write_frames(stream, frames, id_bytes=2)
    assert stream.getvalue().endswith(bytes.fromhex("03000000 80 b1ea928f"))
    assert TokenFile(stream).read(0).tolist() == [1, 2]
    with pytest.raises(CorruptFile, match="checksum"):
        TokenFile(stream).read(1)
    for truncated in (stream.getvalue()[:-1], stream.getvalue()[1:], b""):
        with pytest.raises(CorruptFile):
            TokenFile(io.BytesIO(truncated))
