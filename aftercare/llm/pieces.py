"""SentencePiece encoding and decoding, using a lookup table of distinct chunks to encode.

SentencePiece replaces each space with the marker U+2581. If no piece contains a marker after another
character, no piece can cross a word boundary. A text's token ids are then the concatenated ids of its
chunks, where a chunk is a run of markers plus the characters up to the next marker. Each distinct chunk
in the corpus is tokenized once, and its ids are joined back by position.
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from aftercare.llm import arrays
from aftercare.llm.blocks import BLOCK_BYTES, WordBlocks, encode_distinct_words
from aftercare.llm.tasks import Columns, sanitize_text

WORD_BOUNDARY_MARKER = "▁"
# Serialized protobuf for ``normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}``.
# Appending it to a model overrides those two fields.
_KEEP_MARKERS_PROTO = bytes.fromhex("1a04 1800 2000")


@lru_cache(maxsize=2)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model, num_threads=1)


@lru_cache(maxsize=2)
def _load_chunk_processor(model: bytes) -> SentencePieceProcessor:
    """Load a processor for text that already contains word boundary markers."""
    return SentencePieceProcessor(
        model_proto=model + _KEEP_MARKERS_PROTO, num_threads=1
    )


def _check_chunkable(processor: SentencePieceProcessor) -> None:
    pieces = [
        processor.id_to_piece(piece_id) for piece_id in range(processor.vocab_size())
    ]
    if WORD_BOUNDARY_MARKER not in pieces or any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) for piece in pieces
    ):
        raise ValueError(
            "Pieces of this model can cross white space, so its words cannot be segmented one by one"
        )


def _split_chunks(normalized_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = arrays.to_bytes(normalized_texts)
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-3] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary[3:] &= ~is_boundary[:-3]
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary(data, chunk_offsets).view(pa.string()), np.searchsorted(
        chunk_offsets, offsets
    )


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each document with SentencePiece, returning ``doc_id`` and ``ids`` without BOS or EOS tokens.

    Returns one row per input row, preserving duplicate rows and null document ids. A null or
    empty text has no tokens and decodes to an empty string. Other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        model_file: Path to a local SentencePiece model. Models whose pieces can span whitespace are rejected.
        decode: Whether to also return ``decoded``, the text that SentencePiece decodes from the ids.
        block_bytes: Approximate maximum bytes of text that a task holds in memory at once.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    _check_chunkable(_load_processor(model.value))

    def normalize_and_split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalize = _load_processor(model.value).normalize
        return _split_chunks(
            pa.array([normalize(text) for text in texts.to_pylist()], pa.string())
        )

    def encode_chunks(chunks: list[str]) -> list[list[int]]:
        return _load_chunk_processor(model.value).encode(chunks)

    def build_output(rows: pa.StructArray, ids: pa.ListArray) -> Columns:
        columns = {"doc_id": rows.field("doc_id"), "ids": ids}
        if decode:
            columns["decoded"] = [
                _load_processor(model.value).decode(seq.values.to_numpy().tolist())
                for seq in ids
            ]
        return columns

    blocks = WordBlocks.store(
        docs.select("doc_id", sanitize_text()), normalize_and_split, block_bytes
    )
    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return encode_distinct_words(
        blocks,
        encode_chunks,
        _load_processor(model.value).vocab_size(),
        build_output,
        schema,
    )
