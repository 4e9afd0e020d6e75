"""Allow or block URLs by host and path, using rule lists too large for a task's heap.

Spark writes the rules to shard files sorted by 64-bit xxHash. Tasks memory-map the shards, so
workers on the same node share one copy and load only the pages that a lookup accesses. Each batch of
URLs is probed by vectorized binary search, and hash matches are verified against the stored rule.

If the index is too large to replicate to every executor, the lookup keys are shuffled by shard instead.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercare.functions.ascii import ascii_lower
from aftercare.llm import arrays
from aftercare.llm.tasks import (
    Columns,
    create_shared_file,
    map_text_batches,
    ship_package,
    sanitize_text,
    with_text_columns,
)
from aftercare.operators.skew import salted_join
from aftercare.sources import files
from aftercare.sources.workspace import materialize, new_scratch_path

MAX_REPLICATED_BYTES = 8 << 30
SHARD_BYTES = 64 << 20
# The seed used by Spark's ``xxhash64``.
_XXHASH_SEED = 42
_DECISION_SCHEMA = "rule string, verdict string"
_AUTHORITY_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def hash_keys(keys: pa.Array) -> np.ndarray:
    """Hash each string to the same value as Spark's ``xxhash64``."""
    hashes = (
        xxhash.xxh64_intdigest(key, _XXHASH_SEED)
        for key in keys.cast(pa.binary()).to_pylist()
    )
    return np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)


def probe_shard(
    shard: pa.RecordBatch, keys: pa.Array, key_hashes: np.ndarray
) -> np.ndarray:
    """Return each key's row index in a shard sorted by ``digest``, or -1. Hash collisions are resolved by ``rule``."""
    starts, ends = (
        np.searchsorted(shard["digest"].to_numpy(), key_hashes, side)
        for side in ("left", "right")
    )
    key_idx = np.repeat(np.arange(len(keys)), ends - starts)
    row_idx = arrays.concat_ranges(starts, ends - starts)
    is_match = np.asarray(pc.equal(shard["rule"].take(row_idx), keys.take(key_idx)))
    row_indices = np.full(len(keys), -1)
    row_indices[key_idx[is_match]] = row_idx[is_match]
    return row_indices


@lru_cache(maxsize=2 * MAX_REPLICATED_BYTES // SHARD_BYTES)
def _mmap_shard(name: str) -> pa.RecordBatch:
    return pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)


@lru_cache(maxsize=1)
def _fetch_shard(folder_uri: str, name: str) -> pa.RecordBatch:
    fs, folder = FileSystem.from_uri(folder_uri)
    with fs.open_input_file(f"{folder}/{name}") as stream:
        return pa.ipc.open_file(stream).get_batch(0)


@dataclass(frozen=True)
class RuleIndex:
    """A sharded rule index: the shard files and the distinct path lengths for each host label count."""

    folder_uri: str
    is_copied: bool
    shard_count: int
    names: dict[int, str]
    path_lengths: dict[int, list[int]]

    def look_up(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: whether each key matches a rule, and whether that rule is a block rule."""
        codes, keys = arrays.factorize(keys)
        key_hashes = hash_keys(keys)
        shard_ids = key_hashes % self.shard_count
        is_match, is_blocked = np.zeros((2, len(keys)), bool)
        for shard_id in sorted(self.names.keys() & set(shard_ids.tolist())):
            shard = (
                _mmap_shard(self.names[shard_id])
                if self.is_copied
                else _fetch_shard(self.folder_uri, self.names[shard_id])
            )
            key_indices = np.flatnonzero(shard_ids == shard_id)
            row_indices = probe_shard(
                shard, keys.take(key_indices), key_hashes[key_indices]
            )
            is_match[key_indices] = row_indices >= 0
            is_blocked[key_indices[row_indices >= 0]] = shard["blocks"].take(
                row_indices[row_indices >= 0]
            )
        return is_match[codes], is_blocked[codes]

    def probes(self, locations: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield candidate URL indices and lookup keys for each (label count, path length), fewest labels first."""
        hosts, paths = pc.extract_regex(
            locations, r"(?s)^(?P<host>[^/]*)(?P<path>.*)$"
        ).flatten()
        dot_counts = pc.count_substring(hosts, ".").to_numpy()
        lengths = pc.utf8_length(paths).to_numpy()
        for num_labels, prefix_lengths in sorted(self.path_lengths.items()):
            domains = pc.extract_regex(
                hosts, rf"(?:^|\.)(?P<domain>[^.]*(?:\.[^.]*){{{num_labels - 1}}})$"
            ).field(0)
            for prefix_length in prefix_lengths:
                url_indices = np.flatnonzero(
                    (dot_counts >= num_labels - 1) & (lengths >= prefix_length)
                )
                prefixes = pc.utf8_slice_codeunits(
                    paths.take(url_indices), 0, prefix_length
                )
                yield url_indices, pc.binary_join_element_wise(
                    domains.take(url_indices), prefixes, ""
                )

    def judge(self, locations: pa.Array) -> Columns:
        """Return the longest matching ``rule`` and its ``verdict`` for each location (host plus path)."""
        rules, verdicts = np.full((2, len(locations)), None, object)
        best_lengths = np.zeros(len(locations), np.int64)
        for url_indices, keys in self.probes(locations):
            is_match, is_blocked = self.look_up(keys)
            lengths = pc.utf8_length(keys).to_numpy()
            is_best = is_match & (lengths >= best_lengths[url_indices])
            best_lengths[url_indices[is_best]] = lengths[is_best]
            rules[url_indices[is_best]] = keys.filter(is_best).to_pylist()
            verdicts[url_indices[is_best]] = np.where(
                is_blocked[is_best], "block", "allow"
            )
        return {"rule": rules, "verdict": verdicts}


def build_rule_index(
    rules_df: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    copied_bytes: int = MAX_REPLICATED_BYTES,
) -> RuleIndex:
    """Build a session-scoped index from rows of ``host``, ``path`` and ``verdict``.

    A null or empty path matches all paths. A rule is dropped if its host is missing or contains a
    slash, its non-empty path lacks a leading slash, or its verdict is not ``allow`` or ``block``. If a
    rule has both verdicts, ``block`` takes precedence. An index of up to ``copied_bytes`` is replicated
    to every executor's local disk; a larger one stays in shared storage.
    """
    spark = rules_df.sparkSession
    valid_df = rules_df.select(
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path"),
        "verdict",
    ).filter(
        "verdict IN ('allow', 'block') AND host RLIKE '^[^/]+$' AND (path = '' OR startswith(path, '/'))"
    )
    deduped_df = materialize(
        valid_df.groupBy("host", "path").agg(
            F.expr("bool_or(verdict = 'block') AS blocks")
        )
    )
    index_bytes = (
        deduped_df.selectExpr(
            "sum(octet_length(host) + octet_length(path) + 12)"
        ).first()[0]
        or 0
    )
    ship_package(spark)
    uri = files.qualify_path(spark, new_scratch_path(spark, "url-rules"))
    index_id = uuid.uuid4().hex
    shard_count = index_bytes // shard_bytes + 1

    def write_shard(table: pa.Table) -> pa.Table:
        name = f"rules-{index_id}-{table['shard'][0].as_py()}.arrow"
        sorted_table = table.drop_columns("shard").sort_by("digest").combine_chunks()
        with create_shared_file(uri, name) as stream, pa.ipc.new_file(
            stream, sorted_table.schema
        ) as writer:
            writer.write_table(sorted_table)
        return pa.table({"shard": table["shard"][:1], "name": [name]})

    hashed_df = deduped_df.selectExpr(
        "host || path AS rule", "xxhash64(host || path) AS digest", "blocks"
    )
    rules_by_shard = hashed_df.withColumn(
        "shard", F.pmod("digest", F.lit(shard_count))
    ).groupBy("shard")
    shard_files = dict(
        rules_by_shard.applyInArrow(write_shard, "shard long, name string").collect()
    )
    if is_replicated := index_bytes <= copied_bytes:
        for name in shard_files.values():
            spark.sparkContext.addFile(f"{uri}/{name}")
    path_lengths_df = deduped_df.groupBy(
        F.size(F.split("host", r"\.")).alias("labels")
    ).agg(F.collect_set(F.length("path")))
    return RuleIndex(
        uri, is_replicated, shard_count, shard_files, dict(path_lengths_df.collect())
    )


def _url_part(group: int) -> Column:
    return F.regexp_extract(sanitize_text("url"), _AUTHORITY_PATH_PATTERN, group)


def _match_rules_by_shard(parsed_df: DataFrame, index: RuleIndex) -> DataFrame:
    def generate_probes(batch: pa.RecordBatch) -> Columns:
        url_indices, keys = zip(*index.probes(batch["text"]), strict=True)
        return {
            "location": batch["text"].take(np.concatenate(url_indices)),
            "text": pa.concat_arrays(keys),
        }

    def filter_matches(batch: pa.RecordBatch) -> Columns:
        is_match, is_blocked = index.look_up(batch["text"])
        matches = batch.filter(is_match)
        verdicts = np.where(is_blocked[is_match], "block", "allow")
        return {
            "location": matches["location"],
            "rule": matches["text"],
            "verdict": verdicts,
        }

    keyed_df = parsed_df.select(
        F.struct("*").alias("row"), F.concat("host", "path").alias("location")
    )
    keyed_df = materialize(
        keyed_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    probes_df = map_text_batches(
        keyed_df.selectExpr("location AS text").distinct(),
        generate_probes,
        "location string, text string",
    )
    sharded_df = probes_df.withColumn(
        "shard", F.pmod(F.xxhash64("text"), F.lit(index.shard_count))
    ).hint("rebalance", "shard")
    matches_df = map_text_batches(
        sharded_df.sortWithinPartitions("shard"),
        filter_matches,
        f"location string, {_DECISION_SCHEMA}",
    )
    longest_match_expr = "max_by(struct(rule, verdict), struct(length(rule), length(substring_index(rule, '/', 1)))) AS best"
    joined_df = salted_join(
        keyed_df,
        matches_df.groupBy("location").agg(F.expr(longest_match_expr)),
        ["location"],
        "left",
        ["row_no"],
    )
    return joined_df.select(
        F.col("row").dropFields("rule", "verdict").alias("row"), "best"
    ).select("row.*", "best.*")


def apply_url_rules(
    pages_df: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each ``url``, the matching ``rule``, and its ``verdict``.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, with
    ties broken by the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.
    A URL that is null or lacks ``://`` gets an empty host and path. Rows are evaluated independently,
    and a replicated index requires no shuffle. Existing columns with the same names are replaced.
    """
    parsed_df = pages_df.withColumns(
        {"host": ascii_lower(_url_part(1)), "path": _url_part(2)}
    )
    if index.is_copied:
        result_df = with_text_columns(
            parsed_df, index.judge, _DECISION_SCHEMA, F.concat("host", "path")
        )
    else:
        result_df = _match_rules_by_shard(parsed_df, index)
    return result_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
