"""Detect short benchmark items in long documents using size-partitioned MinHash.

The Jaccard similarity of an item and a whole document is tiny even if the document contains it.
Following LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each partition
derives its search parameters from the containment threshold. A document is split into windows the size
of the partition's largest item, and each window's MinHash values are looked up in the item index.

If a document contains a fraction ``t`` of an item's ``q`` shingles, at any positions, one hash function
detects it in windows of ``u`` shingles with probability at least ``t * q / (q + u)``. Each partition uses
as many hash functions as its smallest item requires. Candidates are verified against exact word shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.llm import arrays
from aftercare.llm.tasks import iter_batch_slices, sanitize_text, with_text_columns
from aftercare.llm.text import SPACE, fold, hash_shingles
from aftercare.sources.workspace import materialize

_MATCHES_TYPE = "array<struct<item_id: long, containment: double>>"
_FILTER_SLOTS_PER_KEY = 16


@dataclass(frozen=True)
class ContainmentSettings:
    """Matching, recall and index size settings for containment search.

    Attributes:
        threshold: Minimum fraction of an item's distinct shingles that a document must contain.
        miss_rate: Maximum false negative probability for an item whose containment equals the threshold.
        index_bytes: Approximate limit on item text per broadcast index. Larger inputs use multiple indexes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4
    index_bytes: int = 8 << 20


class _ShingledBatch:
    """A batch of texts normalized to lowercase alphanumeric words, with their hashed shingles."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        self._codes, self._bounds = fold(texts, "LMN")
        word_ends = np.flatnonzero(self._codes == SPACE)
        word_hashes = arrays.hash_spans(
            self._codes, np.append(0, word_ends + 1)[:-1], word_ends
        )
        shingles, self.offsets = hash_shingles(
            word_hashes, np.searchsorted(word_ends, self._bounds), shingle_words
        )
        self._shingles = shingles.astype(np.uint32)

    def words(self, text_idx: int) -> list[str]:
        return (
            self._codes[self._bounds[text_idx] : self._bounds[text_idx + 1]]
            .tobytes()
            .decode("utf-32-le")
            .split()
        )

    def minima(self, starts: np.ndarray, num_hashes: int) -> np.ndarray:
        """Return a key per hash function and shingle window, combining the function's index and its MinHash value."""
        keys = np.empty((num_hashes, len(starts)), np.uint64)
        for hash_idx, seed in enumerate(arrays.generate_seeds(num_hashes).tolist()):
            permuted = (self._shingles ^ np.uint32(seed >> 32)) * np.uint32(
                seed & 0xFFFFFFFF
            )
            keys[hash_idx] = np.minimum.reduceat(permuted, starts) + np.uint64(
                hash_idx << 32
            )
        return keys


def _exact_shingles(words: list[str], shingle_words: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(shingle_words)), strict=False))


class _SizePartition:
    """A sorted MinHash index of items whose sizes are within a factor of two."""

    def __init__(
        self,
        texts: pa.Array,
        item_indices: np.ndarray,
        sizes: np.ndarray,
        settings: ContainmentSettings,
    ):
        self._window = int(sizes.max())
        hit_rate = settings.threshold * sizes.min() / (sizes.min() + self._window)
        self._functions = math.ceil(
            math.log(settings.miss_rate) / math.log1p(-hit_rate)
        )
        batches = (
            _ShingledBatch(texts[batch_slice], settings.shingle_words)
            for batch_slice in iter_batch_slices(texts)
        )
        keys = np.hstack(
            [batch.minima(batch.offsets[:-1], self._functions) for batch in batches]
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = item_indices.astype(np.int32)[order % len(item_indices)]
        self._is_used = np.zeros(
            1 << (_FILTER_SLOTS_PER_KEY * len(keys)).bit_length(), bool
        )
        self._is_used[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._is_used) - 1)

    def candidates(self, docs: _ShingledBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the document index and candidate item indices for each window MinHash value found in this partition."""
        window_counts = -(-np.diff(docs.offsets) // self._window)
        keys = docs.minima(
            arrays.concat_ranges(docs.offsets[:-1], window_counts, self._window),
            self._functions,
        ).ravel()
        filter_hits = np.flatnonzero(self._is_used[self._slots(keys)])
        starts, ends = (
            np.searchsorted(self._keys, keys[filter_hits], side)
            for side in ("left", "right")
        )
        doc_indices = arrays.segment_ids(arrays.lengths_to_offsets(window_counts))[
            filter_hits % window_counts.sum()
        ]
        for doc_idx, start, stop in np.unique(
            np.column_stack([doc_indices, starts, ends])[ends > starts], axis=0
        ).tolist():
            yield doc_idx, self._items[start:stop]


class ItemIndex:
    """An index of benchmark items for containment search."""

    def __init__(self, ids: pa.Array, texts: pa.Array, settings: ContainmentSettings):
        self._ids = ids.to_pylist()
        self._settings = settings
        self._wording = []
        for batch_slice in iter_batch_slices(texts):
            batch = _ShingledBatch(texts[batch_slice], settings.shingle_words)
            self._wording += [
                " ".join(batch.words(text_idx))
                for text_idx in range(batch_slice.stop - batch_slice.start)
            ]
        sizes = np.array(
            [len(self._shingles(item_idx)) for item_idx in range(len(ids))], np.int64
        )
        size_buckets = np.frexp(sizes)[1]
        groups = [
            np.flatnonzero(size_buckets == bucket)
            for bucket in np.unique(size_buckets[sizes > 0])
        ]
        self._partitions = [
            _SizePartition(texts.take(group), group, sizes[group], settings)
            for group in groups
        ]

    def _shingles(self, item_idx: int) -> set[tuple[str, ...]]:
        return _exact_shingles(
            self._wording[item_idx].split(), self._settings.shingle_words
        )

    def search(self, texts: pa.Array) -> list[list[tuple[int | None, float]]]:
        """Return the id and exact containment score of every item found in each text."""
        docs = _ShingledBatch(texts, self._settings.shingle_words)
        hits = sorted(
            (
                hit
                for partition in self._partitions
                for hit in partition.candidates(docs)
            ),
            key=itemgetter(0),
        )
        matches = [[] for _ in range(len(texts))]
        for doc_idx, doc_hits in groupby(hits, itemgetter(0)):
            doc_shingles = _exact_shingles(
                docs.words(doc_idx), self._settings.shingle_words
            )
            for item_idx in np.unique(
                np.concatenate([item_indices for _, item_indices in doc_hits])
            ).tolist():
                item_shingles = self._shingles(item_idx)
                containment = len(item_shingles & doc_shingles) / len(item_shingles)
                if containment >= self._settings.threshold:
                    matches[doc_idx].append((self._ids[item_idx], containment))
        return matches


def _broadcast_indexes(
    items: DataFrame, settings: ContainmentSettings
) -> Iterator[Broadcast]:
    items = materialize(
        items.select(F.col("item_id").cast("long"), sanitize_text()).distinct()
    )
    total_bytes = items.selectExpr("sum(octet_length(text) + 64)").first()[0] or 1
    num_shards = math.ceil(total_bytes / settings.index_bytes)
    for shard_id in range(num_shards):
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        ).toArrow()
        index = ItemIndex(
            shard["item_id"].combine_chunks(), shard["text"].combine_chunks(), settings
        )
        yield items.sparkSession.sparkContext.broadcast(index)


def _add_matches(docs: DataFrame, index: Broadcast) -> DataFrame:
    result_df = with_text_columns(
        docs,
        lambda texts: {"found": index.value.search(texts)},
        f"found {_MATCHES_TYPE}",
    )
    return result_df.withColumn("matches", F.concat("matches", "found"))


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Add ``matches``, a sorted array of the ``item_id`` and ``containment`` of each item found in a document.

    Case and punctuation are ignored. Null items and items shorter than one shingle are too short to
    identify and never match; the same applies to documents. Items are deduplicated, and a null
    ``item_id`` is reported as null. Each document is searched using only its ``text``, without a
    shuffle. An existing ``matches`` column is replaced.
    """
    initial_df = docs.select(
        F.struct("*").alias("row"),
        "text",
        F.array().cast(_MATCHES_TYPE).alias("matches"),
    )
    result_df = reduce(_add_matches, _broadcast_indexes(items, settings), initial_df)
    return result_df.select(
        F.col("row").dropFields("matches").alias("row"), "matches"
    ).select("row.*", F.sort_array("matches").alias("matches"))
