"""Near-duplicate clustering using weighted MinHash LSH over TF-IDF shingles.

1. Remove exact duplicates, so repeated documents do not affect the weights or add work.
2. Compute each shingle's document frequency over the distinct texts. A shingle found in ``df`` of ``N``
   texts has weight ``(1 + log(tf)) * (1 + log(N / df) / log(N))`` in a text that contains it ``tf`` times.
   Sublinear TF stops one heavily repeated phrase from making unrelated texts similar. The IDF factor is
   between 1 and 2 for any corpus size, so text shared by thousands of near duplicates outweighs their edits.
3. Prune texts with too much weight in unique shingles to reach the similarity threshold. Compute
   MinHash signatures for the rest, and assign each text to one LSH bucket per band.
4. Compare each text with the pivot (most representative text) of each of its buckets. This resolves a
   large cluster in linear time. A text that does not match the pivot may still match others in the bucket.
   Those candidate pairs are pruned with an exact prefix filter (Xiao et al., 2008) and then compared.

The resulting clusters are the same as those from an all-pairs comparison within every bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercare.llm import arrays
from aftercare.llm.blocks import BLOCK_BYTES, Block, WordBlocks
from aftercare.llm.tasks import Columns, sanitize_text
from aftercare.llm.text import hash_shingles, split_words
from aftercare.llm.weighted_minhash import (
    band_keys,
    intersection_weight,
    weighted_samples,
)
from aftercare.operators.components import connected_components
from aftercare.operators.skew import salted_join
from aftercare.session import temporary_settings
from aftercare.sources.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
_ROUNDING_TOLERANCE = 1e-6
_PAIRS_PER_SPLIT = 200
_SKETCH_SCHEMA = (
    "node long, total double, shared double, buckets array<long>, "
    "prefix array<struct<shingle: long, reach: double>>, shingles binary, weights binary"
)
# Each step is materialized, so its shuffle files can be removed without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and LSH settings. With the default bands, 99.96% of pairs at the threshold share a bucket."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    band_samples: int = 5
    block_bytes: int = BLOCK_BYTES


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each distinct (id, text) pair.

    A cluster is a connected component of the near-duplicate graph. Its ``class_id`` is its lowest
    ``doc_id``, and that document is marked ``kept``. Null ids sort last, and ties are broken by text digest.
    Duplicate rows count as one document. Words are lowercased before comparison. A text shorter than a
    shingle is one shingle, so null, empty and blank texts form one cluster. Other columns are ignored.
    """
    return _assign_clusters(docs, settings).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the row that :func:`cluster_near_duplicates` keeps for each cluster, with all its columns.

    Among rows with the same id and text, an arbitrary one is kept. The texts are not shuffled if at most
    ``broadcast_rows`` documents need to be dropped.
    """
    duplicates = _assign_clusters(docs, settings).filter("NOT kept OR repeats > 1")
    duplicate_keys = materialize(
        duplicates.select(F.struct("doc_id", "digest").alias("key"), "kept")
    )
    key_count, any_kept = duplicate_keys.agg(F.count("*"), F.max("kept")).first()
    if key_count <= broadcast_rows:
        duplicate_keys = F.broadcast(duplicate_keys)
    key = F.struct(docs["doc_id"].cast("long").alias("doc_id"), _text_digest())
    unique_docs = docs.join(duplicate_keys, key == duplicate_keys["key"], "left_anti")
    if not any_kept:
        return unique_docs
    repeated_docs = docs.join(
        duplicate_keys,
        (key == duplicate_keys["key"]) & duplicate_keys["kept"],
        "left_semi",
    )
    keyed_docs = repeated_docs.select(key.alias("key"), F.struct("*").alias("row"))
    return unique_docs.union(
        keyed_docs.groupBy("key").agg(F.first("row").alias("row")).select("row.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")


def _assign_clusters(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        node = F.monotonically_increasing_id().alias("node")
        rows = docs.select(
            node, F.col("doc_id").cast("long"), _text_digest(), sanitize_text()
        )
        blocks = WordBlocks.store(
            rows, lambda texts: split_words(pc.utf8_lower(texts)), settings.block_bytes
        )
        location = F.struct("node", "block", "position")
        distinct_docs = materialize(
            blocks.rows()
            .groupBy("doc_id", "digest")
            .agg(F.count("*").alias("repeats"), F.min(location).alias("place"))
        )
        texts = materialize(
            distinct_docs.groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.min("place").alias("place"),
            )
            .select("digest", "doc_id", "copies", "place.*")
        )
        sketches = materialize(
            _build_sketches(blocks.only(texts), texts.count(), settings)
        )
        texts = materialize(
            _with_component(
                texts,
                _cluster_sketches(sketches, settings.threshold - _ROUNDING_TOLERANCE),
            )
        )

    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest"))
    clusters = texts.groupBy("component").agg(
        representative.alias("first"), F.sum("copies").alias("class_size")
    )
    text_clusters = salted_join(
        texts.select("digest", "component"),
        clusters,
        ["component"],
        "inner",
        ["digest"],
    )
    return salted_join(
        distinct_docs, text_clusters, ["digest"], "inner", ["doc_id"]
    ).selectExpr(
        *distinct_docs.columns,
        "first.doc_id AS class_id",
        "class_size",
        "doc_id <=> first.doc_id AND digest = first.digest AS kept",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _shingle_sets(
    block: Block, width: int
) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each sub-block with its sorted distinct shingles per text, their counts, and the text offsets."""
    word_hashes = arrays.hash_strings(block.vocabulary)
    for sub_block in block.portions():
        shingles, offsets = hash_shingles(
            word_hashes[sub_block.codes], sub_block.offsets, width
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = arrays.run_start_mask(shingles)
        is_run_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        yield sub_block, shingles[starts], np.diff(
            starts, append=len(shingles)
        ), np.searchsorted(starts, offsets)


def _count_texts(shard: pa.RecordBatch) -> pa.Array:
    shingles = shard["shingle"].to_numpy()
    order = np.argsort(shingles)
    group_ids = np.cumsum(arrays.run_start_mask(shingles[order]))
    counts = np.empty(len(order), np.float32)
    counts[order] = np.bincount(group_ids, shard["texts"].to_numpy()[order])[group_ids]
    return pa.array(counts)


def _prefix_shingles(
    shingles: np.ndarray, weights: np.ndarray, doc_freq: np.ndarray, threshold: float
) -> list[tuple]:
    """Return ``(shingle, reach)`` for each shingle that could be the rarest one shared with a near duplicate.

    With shingles ordered rarest first, the pair's overlap is at most the suffix weight from that shingle on.
    ``reach`` is the maximum total weight the other text can have for that overlap to meet the threshold.
    """
    order = np.argsort(doc_freq, kind="stable")
    suffix_weights = np.cumsum(weights[order[::-1]], dtype=np.float64)[::-1]
    in_prefix = (suffix_weights >= threshold * suffix_weights[0]) & (
        doc_freq[order] > 1
    )
    max_other_weight = (
        suffix_weights[in_prefix] * (1 + 1 / threshold) - suffix_weights[0]
    )
    return list(
        zip(
            shingles[order[in_prefix]].view(np.int64).tolist(),
            max_other_weight.tolist(),
            strict=True,
        )
    )


def _build_sketches(
    blocks: WordBlocks, text_count: int, settings: NearDuplicateSettings
) -> DataFrame:
    """Build a sketch for each text that may have a near duplicate, with its LSH ``buckets`` and shared shingles.

    ``total`` is the weight of all the text's shingles, and ``shared`` is the weight of those found in other texts.
    ``prefix`` is the result of :func:`_prefix_shingles`.
    """
    threshold = settings.threshold - _ROUNDING_TOLERANCE
    sample_count = settings.bands * settings.band_samples

    def count_block_shingles(block: Block) -> Columns:
        shingles = np.concatenate(
            [hashes for _, hashes, _, _ in _shingle_sets(block, settings.shingle_words)]
        )
        shingles.sort()
        runs = pc.run_end_encode(shingles)
        return {
            "shingle": runs.values,
            "texts": np.diff(runs.run_ends, prepend=np.int32(0)).view(np.uint32),
        }

    def sketch_block(
        block: Block, keys: pa.Array, doc_counts: pa.Array
    ) -> Iterator[Columns]:
        is_shared = doc_counts.to_numpy() > 1
        doc_freq_lookup = keys.to_numpy()[is_shared], doc_counts.to_numpy()[is_shared]
        for sub_block, shingles, term_freq, offsets in _shingle_sets(
            block, settings.shingle_words
        ):
            doc_freq = arrays.look_up(*doc_freq_lookup, shingles, 1)
            idf = 2 - np.log(doc_freq) / math.log(max(text_count, 2))
            weights = (1 + np.log(term_freq, dtype=np.float32)) * idf
            total_weight = arrays.segment_sums(weights, offsets)
            shared_weight = arrays.segment_sums(weights * (doc_freq > 1), offsets)
            is_candidate = shared_weight >= threshold * total_weight
            in_sketch = (doc_freq > 1) & np.repeat(is_candidate, np.diff(offsets))
            sketch_offsets = arrays.lengths_to_offsets(
                arrays.segment_sums(in_sketch, offsets)[is_candidate]
            )
            spans = list(
                map(slice, offsets[:-1][is_candidate], offsets[1:][is_candidate])
            )
            signatures = [
                weighted_samples(shingles[span], weights[span], sample_count)
                for span in spans
            ]
            yield {
                "node": sub_block.rows.field("node").filter(is_candidate),
                "total": total_weight[is_candidate],
                "shared": shared_weight[is_candidate],
                "buckets": [
                    band_keys(signature, settings.bands) for signature in signatures
                ],
                "prefix": [
                    _prefix_shingles(
                        shingles[span], weights[span], doc_freq[span], threshold
                    )
                    for span in spans
                ],
                "shingles": arrays.to_binary(shingles[in_sketch], sketch_offsets),
                "weights": arrays.to_binary(weights[in_sketch], sketch_offsets),
            }

    keys = blocks.keys(
        count_block_shingles, pa.schema({"shingle": pa.uint64(), "texts": pa.uint32()})
    )
    return keys.join_back(_count_texts, pa.float32(), sketch_block, _SKETCH_SCHEMA)


def _compute_similarities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def unpack(sketches: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for shingles, weights in zip(
            sketches.field("shingles"), sketches.field("weights"), strict=True
        ):
            yield np.frombuffer(shingles.as_py(), np.uint64), np.frombuffer(
                weights.as_py(), np.float32
            )

    for batch in batches:
        left, right = batch["node_sketch"], batch["other_sketch"]
        intersection = np.array(
            [
                intersection_weight(*a, *b)
                for a, b in zip(unpack(left), unpack(right), strict=True)
            ]
        )
        union = (
            left.field("total").to_numpy()
            + right.field("total").to_numpy()
            - intersection
        )
        yield batch.select(["node", "other"]).append_column(
            "similarity", pa.array(intersection / union)
        )


def _score_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Compute and materialize the exact weighted Jaccard ``similarity`` of each (``node``, ``other``) pair."""

    def select_sketches(side: str) -> DataFrame:
        return sketches.selectExpr(
            f"node AS {side}", f"struct(total, shingles, weights) AS {side}_sketch"
        )

    with_other_sketch = salted_join(
        pairs, select_sketches("other"), ["other"], "inner", ["node"], _PAIRS_PER_SPLIT
    )
    sketch_pairs = with_other_sketch.join(select_sketches("node"), "node")
    return materialize(
        sketch_pairs.mapInArrow(
            _compute_similarities, "node long, other long, similarity double"
        )
    )


def _find_components(scored_pairs: DataFrame, threshold: float) -> DataFrame:
    edges = scored_pairs.filter(F.col("similarity") >= threshold)
    return connected_components(
        edges.selectExpr("0 AS corpus", "node AS a", "other AS b"), "corpus"
    )


def _cluster_sketches(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near duplicate."""
    members = sketches.select(
        "node", "total", "shared", F.explode("buckets").alias("bucket")
    )
    pivot_node = F.expr("max_by(node, struct(shared / total, node)) AS other")
    pivots = (
        members.groupBy("bucket")
        .agg(pivot_node, F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    members = salted_join(members, pivots, ["bucket"], "inner", ["node"]).filter(
        "node != other"
    )
    scores = _score_pairs(
        materialize(members.select("node", "other").distinct()), sketches
    )
    components = _find_components(scores, threshold)

    nodes = scores.groupBy("node").agg(
        (F.min("similarity") < threshold).alias("is_stray")
    )
    pairs = materialize(
        _filter_by_shared_bucket(
            _remaining_candidate_pairs(_with_component(nodes, components), sketches),
            sketches,
        )
    )
    return (
        components
        if pairs.isEmpty()
        else _find_components(scores.union(_score_pairs(pairs, sketches)), threshold)
    )


def _remaining_candidate_pairs(nodes: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pair each text that failed a pivot comparison (``is_stray``) with candidates in other components.

    The two texts must share a prefix shingle, and neither's ``total`` weight may exceed the other's ``reach``.
    """
    prefixes = materialize(
        nodes.join(sketches, "node").select(*nodes.columns, "total", F.inline("prefix"))
    )
    # Prune before the self-join: most entries in a large cluster fail even the loosest bounds for their shingle.
    shingle_bounds = prefixes.groupBy("shingle").agg(
        F.expr("struct(min(total) AS total, max(reach) AS reach) AS any_text"),
        F.expr(
            "struct(min(IF(is_stray, total, NULL)) AS total, max(IF(is_stray, reach, NULL)) AS reach) AS any_stray"
        ),
        F.expr("bool_or(is_stray) AND min(component) < max(component) AS is_open"),
    )

    def within_bounds(other: str) -> Column:
        return F.expr(f"total <= {other}.reach AND {other}.total <= reach")

    candidates = materialize(
        salted_join(
            prefixes, shingle_bounds.filter("is_open"), ["shingle"], "inner", ["node"]
        )
        .filter(
            within_bounds("any_stray") | (F.col("is_stray") & within_bounds("any_text"))
        )
        .select(*prefixes.columns)
    )
    pivot_mismatches = candidates.filter("is_stray").selectExpr(
        "shingle", "struct(*) AS stray"
    )
    return (
        salted_join(
            candidates,
            pivot_mismatches,
            ["shingle"],
            "inner",
            ["node"],
            _PAIRS_PER_SPLIT,
        )
        .filter(
            within_bounds("stray")
            & F.expr(
                "component != stray.component AND (NOT is_stray OR node < stray.node)"
            )
        )
        .selectExpr("node", "stray.node AS other")
        .distinct()
    )


def _filter_by_shared_bucket(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    for side in ("node", "other"):
        pairs = pairs.join(
            sketches.selectExpr(f"node AS {side}", f"buckets AS {side}_buckets"), side
        )
    return pairs.filter("arrays_overlap(node_buckets, other_buckets)").select(
        "node", "other"
    )
