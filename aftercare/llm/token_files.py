"""Write a tokenized corpus to seekable Zstandard files, and read it back in full or by document id.

The output folder contains files sorted by ascending ``doc_id`` and a Parquet ``manifest`` table,
written last, with one row per file. Tasks access the folder through ``pyarrow.fs``.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aftercare.llm import arrays
from aftercare.llm.blocks import BLOCK_BYTES, WordBlocks, encode_distinct_words
from aftercare.llm.seekable import Frame, TokenFile, checksum, write_frames
from aftercare.llm.tasks import (
    Columns,
    arrow_schema,
    create_shared_file,
    ship_package,
    sanitize_text,
)
from aftercare.llm.text import split_words
from aftercare.operators.skew import shuffle_partitions
from aftercare.sources import files
from aftercare.sources.tables import write_table

_FRAME_SCHEMA = "file int, doc_id long, data binary, size long, checksum long"
_MANIFEST_SCHEMA = (
    "name string, first_id long, last_id long, documents long, tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_SAMPLED_IDS_PER_FILE = 64
_TOKENS_PER_BATCH = 1 << 20
_PROBE_TEXT = " Two  words,\tor three\n\nlines: it's 12 34, e.g. U.S.A.,said Dr. No... "


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def _split_words_and_punctuation(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and before a comma or period that follows a-z, which yields far fewer distinct words."""
    words, offsets = split_words(texts)
    data, byte_offsets = arrays.to_bytes(words)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(",")) | (data[1:] == ord("."))) & (
        data[:-1] - ord("a") < 26
    )
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, byte_offsets[offsets]
    )


@dataclass(frozen=True)
class TokenLayout:
    """Output layout of the token files.

    Attributes:
        id_bytes: Bytes per token id, 2 or 4. A null or out-of-range token id fails the job.
        end_id: Optional end-of-document token id, appended to each document.
        file_count: Number of files, with roughly equal document counts. Defaults to one per shuffle partition.
    """

    id_bytes: int = 4
    end_id: int | None = None
    file_count: int | None = None

    def files_for(self, docs: DataFrame) -> int:
        return self.file_count or shuffle_partitions(docs)


def _file_boundaries(docs: DataFrame, file_count: int) -> np.ndarray:
    """Compute ``doc_id`` range boundaries up front, so retried tasks assign documents to the same files."""
    ids_df = docs.select(F.col("doc_id").cast("long")).dropna()
    sample = np.sort(
        ids_df.orderBy(F.xxhash64("doc_id"))
        .limit(_SAMPLED_IDS_PER_FILE * file_count)
        .toArrow()["doc_id"]
    )
    return (
        np.unique(sample[np.arange(1, file_count) * len(sample) // file_count])
        if len(sample)
        else sample
    )


def _make_frame_encoder(
    docs: DataFrame, layout: TokenLayout
) -> Callable[[pa.StructArray, pa.ListArray], Columns]:
    """Return a function that encodes a batch of document rows and their token ids as compressed frames."""
    boundaries = _file_boundaries(docs, layout.files_for(docs))

    def encode_frames(rows: pa.StructArray, token_lists: pa.ListArray) -> Columns:
        doc_ids, (token_ids, offsets) = rows.field("doc_id"), arrays.from_lists(
            token_lists
        )
        token_ids = token_ids.cast(
            pa.from_numpy_dtype(f"<u{layout.id_bytes}")
        ).to_numpy()
        if layout.end_id is not None:
            token_ids = np.insert(token_ids, offsets[1:], layout.end_id)
            offsets = offsets + np.arange(len(offsets))
        uncompressed = arrays.to_binary(token_ids, offsets).to_pylist()
        return {
            "file": np.searchsorted(boundaries, doc_ids.fill_null(0), "right")
            * np.asarray(doc_ids.is_valid()),
            "doc_id": doc_ids,
            "data": list(
                map(
                    zstandard.ZstdCompressor(write_checksum=True).compress, uncompressed
                )
            ),
            "size": list(map(len, uncompressed)),
            "checksum": list(map(checksum, uncompressed)),
        }

    return encode_frames


def write_ids(
    encoded_df: DataFrame, folder: str, layout: TokenLayout = TokenLayout()
) -> DataFrame:
    """Write the ``ids`` of each ``doc_id`` to a folder that must not already exist, and return the manifest.

    Documents are compressed before the shuffle and sort. Null ``ids`` produce an empty document.
    Rows with a null ``doc_id`` sort first. Rows with a duplicate ``doc_id`` are all written, ordered
    by their compressed bytes. Other columns are ignored, and empty input produces an empty manifest.
    """
    encode_frames = _make_frame_encoder(encoded_df, layout)
    schema = arrow_schema(_FRAME_SCHEMA)

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in arrays.portions(
                arrays.from_lists(batch["ids"])[1], _TOKENS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pydict(
                    encode_frames(*batch[start:end].columns), schema
                )

    return _write(
        encoded_df.select(F.struct("doc_id").alias("row"), "ids").mapInArrow(
            compress_batches, _FRAME_SCHEMA
        ),
        folder,
        layout,
    )


def write_texts(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    layout: TokenLayout = TokenLayout(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize ``text`` with a ``tokenizers`` file, adding no special tokens, and write it as in :func:`write_ids`.

    Each distinct word is encoded once, so the tokenizer must drop whitespace and split letters from
    punctuation. Tokenizers that fail a spot check of this are rejected. Null or empty text yields no ids.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode(words: list[str]) -> list[list[int]]:
        encode_word = _load_tokenizer(tokenizer_broadcast.value).encode
        return [encode_word(word, add_special_tokens=False).ids for word in words]

    if (
        sum(
            encode(
                _split_words_and_punctuation(pa.array([_PROBE_TEXT]))[0].to_pylist()
            ),
            [],
        )
        != encode([_PROBE_TEXT])[0]
    ):
        raise ValueError(
            "This tokenizer gives other ids if words are encoded one by one"
        )
    blocks = WordBlocks.store(
        docs.select("doc_id", sanitize_text()),
        _split_words_and_punctuation,
        block_bytes,
    )
    vocab_size = _load_tokenizer(tokenizer_broadcast.value).get_vocab_size()
    return _write(
        encode_distinct_words(
            blocks, encode, vocab_size, _make_frame_encoder(docs, layout), _FRAME_SCHEMA
        ),
        folder,
        layout,
    )


def _open(folder_uri: str, name: str) -> pa.NativeFile:
    fs, folder = FileSystem.from_uri(folder_uri)
    return fs.open_input_file(f"{folder}/{name}")


def _write(frames_df: DataFrame, folder: str, layout: TokenLayout) -> DataFrame:
    spark = frames_df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    ship_package(spark)
    uri = files.qualify_path(spark, folder)
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for file_id, file_rows in groupby(rows, itemgetter(0)):
            name = f"tokens-{file_id:08}.zst"
            with create_shared_file(uri, name) as stream:
                write_frames(
                    stream, (Frame(*row[1:]) for row in file_rows), layout.id_bytes
                )
            with _open(uri, name) as stream:
                token_file = TokenFile(stream)
            manifest_row = (
                name,
                *token_file.doc_ids[[0, -1]].tolist(),
                len(token_file.doc_ids),
                token_file.starts[-1],
            )
            yield pa.record_batch([[value] for value in manifest_row], schema=schema)

    sorted_df = frames_df.repartitionById(
        layout.files_for(frames_df), "file"
    ).sortWithinPartitions("file", "doc_id", "data")
    manifest = (
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .toArrow()
        .sort_by("name")
    )
    manifest = manifest.append_column(
        "start", pa.array(arrays.lengths_to_offsets(manifest["tokens"].to_numpy())[:-1])
    )
    return write_table(spark.createDataFrame(manifest), f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of the stored width. If
    ``doc_ids`` is given, files are pruned by id range and only the matching frames are
    read. Unknown ids are ignored. A checksum mismatch fails the job.
    """
    ship_package(spark)
    uri = files.qualify_path(spark, folder)
    schema = arrow_schema(_DOCUMENT_SCHEMA)
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))

    def should_read_file(first_id: int | None, last_id: int | None) -> bool:
        if requested_ids is None or last_id is None:
            return requested_ids is None
        num_below_range = (
            0 if first_id is None else np.searchsorted(requested_ids, first_id)
        )
        return np.searchsorted(requested_ids, last_id, "right") > num_below_range

    def read_file(file: TokenFile, base_offset: int) -> Iterator[pa.RecordBatch]:
        positions = np.arange(len(file.doc_ids))
        if requested_ids is not None:
            positions = positions[
                np.isin(file.doc_ids.data, requested_ids) & ~file.doc_ids.mask
            ]
        lengths = np.diff(file.starts)
        for start, end in arrays.portions(
            arrays.lengths_to_offsets(lengths[positions]), _TOKENS_PER_BATCH
        ):
            chunk = positions[start:end]
            token_ids = [
                file.read(position).astype("<u4").tobytes() for position in chunk
            ]
            yield pa.record_batch(
                [
                    file.doc_ids[chunk],
                    base_offset + file.starts[chunk],
                    lengths[chunk],
                    token_ids,
                ],
                schema=schema,
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            if should_read_file(manifest_row["first_id"], manifest_row["last_id"]):
                with _open(uri, manifest_row["name"]) as stream:
                    yield from read_file(TokenFile(stream), manifest_row["start"])

    manifest_df = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    file_id = F.regexp_extract("name", "[0-9]+", 0).cast("int")
    return manifest_df.repartitionById(max(manifest_df.count(), 1), file_id).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )
