"""Join every word in a corpus to a corpus-wide value without shuffling the corpus.

Documents are materialized once in dictionary-encoded blocks of bounded size, each holding a
vocabulary and one code per word position. Only a block's distinct keys are shuffled to their
shards, and the per-key results are shuffled back. The blocks are bucketed and need no shuffle.
A key is sent to its shard at most once per block, regardless of its frequency.

All keys from one block to one shard are packed into a single row, and results come back in the same
order, so neither needs a position column. Materializing the blocks keeps that order stable across task retries.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from aftercare.llm import arrays
from aftercare.llm.tasks import (
    ROW_BYTES,
    Columns,
    arrow_schema,
    ship_package,
    iter_batch_slices,
)
from aftercare.operators.skew import shuffle_partitions
from aftercare.session import temporary_settings
from aftercare.sources.workspace import materialize_bucketed

BLOCK_BYTES = 16 << 20
SHARD_BYTES = 16 << 20
_BATCH_WORDS = 1 << 17
# By default, one Arrow batch sent to Python can hold several blocks of text, with three copies off-heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class Block:
    """Dictionary-encoded documents and their passthrough columns.

    The words of document ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    number: int
    rows: pa.StructArray
    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def select(self, positions: np.ndarray) -> "Block":
        """Return a block containing only the documents at the given positions."""
        lengths = np.diff(self.offsets)[positions]
        codes = self.codes[arrays.concat_ranges(self.offsets[positions], lengths)]
        return Block(
            self.number,
            self.rows.take(positions),
            self.vocabulary,
            codes,
            arrays.lengths_to_offsets(lengths),
        )

    def portions(self, target_words: int = _BATCH_WORDS) -> Iterator["Block"]:
        """Split the block at document boundaries into chunks of about ``target_words`` words."""
        for start, end in arrays.portions(self.offsets, target_words):
            offsets = self.offsets[start : end + 1]
            codes = self.codes[offsets[0] : offsets[-1]]
            yield Block(
                self.number,
                self.rows[start:end],
                self.vocabulary,
                codes,
                offsets - offsets[0],
            )

    def concatenate(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per vocabulary entry, concatenate the lists for each document's words."""
        values, offsets = arrays.from_lists(lists.take(self.codes))
        return arrays.to_lists(values, offsets[self.offsets])


def _pack(column: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Serialize the values between each pair of consecutive boundaries into one binary value.

    Strings and unsigned integer lists are terminated by a sentinel, the maximum value of their
    element type, which must not occur in the data. UTF-8 never contains the byte 255.
    """
    if pa.types.is_primitive(column.type):
        return arrays.to_binary(column.to_numpy(), boundaries)
    values, offsets = (
        arrays.from_lists(column)
        if pa.types.is_list(column.type)
        else arrays.to_bytes(column)
    )
    values = np.asarray(values)
    return arrays.to_binary(
        np.insert(values, offsets[1:], np.iinfo(values.dtype).max),
        offsets[boundaries] + boundaries,
    )


def _unpack(data: np.ndarray, data_type: pa.DataType) -> pa.Array:
    if pa.types.is_primitive(data_type):
        return pa.array(data.view(data_type.to_pandas_dtype()))
    values = (
        data.view(data_type.value_type.to_pandas_dtype())
        if pa.types.is_list(data_type)
        else data
    )
    is_end = values == np.iinfo(values.dtype).max
    offsets = arrays.lengths_to_offsets(np.diff(np.flatnonzero(is_end), prepend=-1) - 1)
    return (arrays.to_lists if pa.types.is_list(data_type) else arrays.to_binary)(
        values[~is_end], offsets
    ).view(data_type)


def _unpack_column(packed: pa.ChunkedArray, data_type: pa.DataType) -> pa.Array:
    return _unpack(arrays.to_bytes(packed.combine_chunks())[0], data_type)


def _group_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], block_bytes // 8):
            buffer.append(batch[batch_slice])
            buffered_bytes += buffer[-1].nbytes + ROW_BYTES * len(buffer[-1])
            if buffered_bytes >= block_bytes:
                yield buffer
                buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _compress_codes(codes: np.ndarray) -> bytes:
    """Compress dictionary codes that were assigned in order of first occurrence."""
    # The code of a first occurrence can be derived from the earlier codes, so store it as 0.
    encoded = np.where(
        arrays.run_start_mask(np.maximum.accumulate(codes)), 0, codes + 1
    )
    # Split into byte planes: bytes of the same significance are similar and compress far better together.
    return zstandard.compress(
        np.concatenate(
            [(encoded >> shift).astype(np.uint8) for shift in (24, 16, 8, 0)]
        ),
        1,
    )


def _decompress_codes(compressed: pa.Buffer) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    codes = np.zeros(byte_planes.shape[1], np.int32)
    for plane in byte_planes:
        codes <<= 8
        codes |= plane
    first_occurrences = np.flatnonzero(codes == 0)
    codes -= 1
    codes[first_occurrences] = np.arange(len(first_occurrences))
    return codes


def _dictionary_encode_words(
    batches: list[pa.RecordBatch], splitter: Splitter
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the dictionary code of each word, the vocabulary, and the word count of each text."""
    words, offsets = zip(*(splitter(batch["text"]) for batch in batches), strict=True)
    encoded = pc.dictionary_encode(pa.chunked_array(words)).combine_chunks()
    return (
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.concatenate([np.diff(bounds) for bounds in offsets]),
    )


def _encode_block(
    block_id: int, batches: list[pa.RecordBatch], splitter: Splitter
) -> Columns:
    codes, vocabulary, lengths = _dictionary_encode_words(batches, splitter)
    packed_vocabulary = _pack(vocabulary, np.array([0, len(vocabulary)]))[0].as_py()
    rows = pa.concat_arrays(
        [batch.drop_columns("text").to_struct_array() for batch in batches]
    )
    row_offsets = np.array([0, len(rows)])
    return {
        "block": [block_id],
        "rows": arrays.to_lists(rows, row_offsets),
        "lengths": arrays.to_binary(lengths, row_offsets),
        "vocabulary": [zstandard.compress(packed_vocabulary, 1)],
        "codes": [_compress_codes(codes)],
        "words": [len(codes)],
        "vocabulary_bytes": [len(packed_vocabulary)],
    }


def _decode_block(encoded: pa.RecordBatch | pa.Table, row: int) -> Block:
    # Arrow's memory pool would otherwise retain the previous block's memory, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    packed_vocabulary = np.frombuffer(
        zstandard.decompress(encoded["vocabulary"][row].as_buffer()), np.uint8
    )
    block = Block(
        encoded["block"][row].as_py(),
        encoded["rows"][row].values,
        _unpack(packed_vocabulary, pa.string()),
        _decompress_codes(encoded["codes"][row].as_buffer()),
        arrays.lengths_to_offsets(
            np.frombuffer(encoded["lengths"][row].as_py(), np.int64)
        ),
    )
    return (
        block.select(encoded["positions"][row].values.to_numpy())
        if "positions" in encoded.schema.names
        else block
    )


@dataclass(frozen=True)
class WordBlocks:
    """A materialized corpus, with one row in ``table`` per :class:`Block`."""

    table: DataFrame

    @classmethod
    def store(
        cls, docs: DataFrame, splitter: Splitter, block_bytes: int = BLOCK_BYTES
    ) -> "WordBlocks":
        """Split each row's non-null ``text`` into words and materialize them as blocks. Other columns pass through."""
        ship_package(docs.sparkSession)
        ddl = (
            f"block long, rows array<{docs.drop('text').schema.simpleString()}>, lengths binary, "
            "vocabulary binary, codes binary, words long, vocabulary_bytes long"
        )
        schema = arrow_schema(ddl)

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, group in enumerate(
                _group_batches(batches, block_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                yield pa.RecordBatch.from_pydict(
                    _encode_block(block_id, group, splitter), schema
                )

        with temporary_settings(docs.sparkSession, _SMALL_BATCH_CONF):
            return cls(
                materialize_bucketed(docs.mapInArrow(encode_blocks, ddl), "block")
            )

    def rows(self) -> DataFrame:
        """Return each document's passthrough columns, its ``block`` and its ``position`` in that block."""
        exploded_df = self.table.select(
            "block", F.posexplode("rows").alias("position", "row")
        )
        return exploded_df.select("block", "position", "row.*")

    def only(self, rows_df: DataFrame) -> "WordBlocks":
        """Filter the corpus to the given subset of its :meth:`rows`."""
        positions_df = rows_df.groupBy("block").agg(
            F.sort_array(F.collect_list("position")).alias("positions")
        )
        return WordBlocks(self.table.join(positions_df, "block"))

    def map(
        self, map_fn: Callable[[Iterator[Block]], Iterator[Columns]], ddl: str
    ) -> DataFrame:
        """Apply ``map_fn`` to the blocks in each partition and return the resulting rows."""
        schema = arrow_schema(ddl)

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for columns in map_fn(
                _decode_block(batch, row)
                for batch in batches
                for row in range(len(batch))
            ):
                yield pa.RecordBatch.from_pydict(columns, schema)

        return self.table.mapInArrow(map_blocks, ddl)

    def keys(
        self, list_keys: Callable[[Block], Columns], schema: pa.Schema
    ) -> "BlockKeys":
        """Hash-partition each block's distinct keys into shards.

        The first column of ``schema`` is the key: either the block's words, or at most one 64-bit hash
        per word position plus one per document. The remaining columns are numeric, such as a count.
        """
        size_expr = (
            "vocabulary_bytes"
            if pa.types.is_string(schema.types[0])
            else "8 * (words + length(lengths) / 8)"
        )
        min_shards = (
            self.table.selectExpr(f"ceil(sum({size_expr}) / {SHARD_BYTES})").first()[0]
            or 0
        )
        return BlockKeys(
            self, list_keys, schema, max(min_shards, shuffle_partitions(self.table))
        )


def _sort_by_shard(keys: pa.Array, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys by shard, and the sorted shard ids."""
    hashes = (
        arrays.hash_strings(keys) if pa.types.is_string(keys.type) else keys.to_numpy()
    )
    shard_ids = (((hashes >> 32) * num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _unpack_batch(packed: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_unpack_column(packed[field.name], field.type) for field in schema],
        schema=schema,
    )


@dataclass(frozen=True)
class BlockKeys:
    """The keys of all blocks, in shards of bounded size. A key appears in its shard once per block that emits it."""

    blocks: WordBlocks
    list_keys: Callable[[Block], Columns]
    schema: pa.Schema
    shards: int

    def reduce(
        self, reduce_fn: Callable[[pa.RecordBatch], Columns], ddl: str
    ) -> DataFrame:
        """Apply ``reduce_fn`` to each shard and return the resulting rows."""
        schema = self.schema
        output_schema = arrow_schema(ddl)

        def reduce_shard(packed_keys: pa.Table) -> pa.Table:
            return pa.Table.from_pydict(
                reduce_fn(_unpack_batch(packed_keys, schema)), output_schema
            )

        return self._by_shard().applyInArrow(reduce_shard, ddl)

    def join_back(
        self,
        value_fn: Callable[[pa.RecordBatch], pa.Array],
        value_type: pa.DataType,
        finalize_fn: Callable[[Block, pa.Array, pa.Array], Iterator[Columns]],
        ddl: str,
    ) -> DataFrame:
        """Compute a value for each key and join the values back to their blocks.

        ``value_fn`` takes a shard and returns a number or a list of unsigned integers for each of its rows.
        ``finalize_fn`` builds the output rows from a block, its keys and the value of each key.
        """
        list_keys = self.list_keys
        schema = self.schema
        num_shards = self.shards
        output_schema = arrow_schema(ddl)
        values_ddl = "block long, shard int, answers binary"
        values_schema = arrow_schema(values_ddl)

        def compute_shard_values(packed_keys: pa.Table) -> pa.Table:
            values = value_fn(_unpack_batch(packed_keys, schema)).cast(value_type)
            packed_values = _pack(
                values, arrays.lengths_to_offsets(packed_keys["size"].to_numpy())
            )
            return pa.table(
                [packed_keys["block"], packed_keys["shard"], packed_values],
                schema=values_schema,
            )

        def finalize_block(encoded: pa.Table, shard_values: pa.Table) -> pa.Table:
            block = _decode_block(encoded, 0)
            keys = pa.RecordBatch.from_pydict(list_keys(block), schema).column(0)
            inverse_order = np.empty(len(keys), np.int32)
            inverse_order[_sort_by_shard(keys, num_shards)[0]] = np.arange(
                len(keys), dtype=np.int32
            )
            values = _unpack_column(
                shard_values.sort_by("shard")["answers"], value_type
            ).take(inverse_order)
            batches = [
                pa.RecordBatch.from_pydict(columns, output_schema)
                for columns in finalize_fn(block, keys, values)
            ]
            return pa.Table.from_batches(batches, output_schema)

        values_df = self._by_shard().applyInArrow(compute_shard_values, values_ddl)
        return (
            self.blocks.table.groupBy("block")
            .cogroup(values_df.groupBy("block"))
            .applyInArrow(finalize_block, ddl)
        )

    def _by_shard(self) -> GroupedData:
        list_keys = self.list_keys
        schema = self.schema
        num_shards = self.shards

        def pack_keys(blocks: Iterator[Block]) -> Iterator[Columns]:
            for block in blocks:
                keys = pa.RecordBatch.from_pydict(list_keys(block), schema)
                order, shard_ids = _sort_by_shard(keys.column(0), num_shards)
                offsets = np.append(
                    np.flatnonzero(arrays.run_start_mask(shard_ids)), len(shard_ids)
                )
                packed = {
                    name: _pack(keys[name].take(order), offsets)
                    for name in schema.names
                }
                sizes = np.diff(offsets)
                yield {
                    "block": np.full(len(sizes), block.number),
                    "shard": shard_ids[offsets[:-1]],
                    "size": sizes,
                    **packed,
                }

        packed_ddl = ", ".join(f"{name} binary" for name in schema.names)
        packed_df = self.blocks.map(
            pack_keys, f"block long, shard int, size long, {packed_ddl}"
        )
        return packed_df.repartitionById(num_shards, "shard").groupBy("shard")


def encode_distinct_words(
    blocks: WordBlocks,
    encode_fn: Callable[[list[str]], list[list[int]]],
    vocabulary_size: int,
    finalize_fn: Callable[[pa.StructArray, pa.ListArray], Columns],
    ddl: str,
) -> DataFrame:
    """Encode each distinct word in the corpus once and join its token ids back to every occurrence.

    ``finalize_fn`` builds output rows from the passthrough columns and token ids of a batch of documents.
    """
    dtype = np.min_scalar_type(vocabulary_size)

    def encode_shard(shard: pa.RecordBatch) -> pa.Array:
        codes, words = arrays.factorize(shard["word"])
        chunks = [
            arrays.to_int_list_array(encode_fn(words[span].to_pylist()), dtype)
            for span in iter_batch_slices(words)
        ]
        return pa.concat_arrays(chunks).take(codes)

    def assemble_documents(
        block: Block, _: pa.Array, token_ids: pa.ListArray
    ) -> Iterator[Columns]:
        return (
            finalize_fn(chunk.rows, chunk.concatenate(token_ids))
            for chunk in block.portions()
        )

    keys = blocks.keys(
        lambda block: {"word": block.vocabulary}, pa.schema({"word": pa.string()})
    )
    return keys.join_back(
        encode_shard, pa.list_(pa.from_numpy_dtype(dtype)), assemble_documents, ddl
    )
