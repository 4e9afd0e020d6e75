"""Document scoring with a log-bilinear language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words plus an end token. Training tokens are counted
exactly, and the most frequent get their own embeddings. The rest share one out-of-vocabulary (OOV)
embedding and split its probability in proportion to their smoothed counts, with some mass reserved
for unseen words. The probabilities of all possible tokens therefore sum to one at every position.

Training runs for one epoch, split into a few rounds. In each round, every task trains a local copy
of the model on a slice of its tokens, and the parameters are then averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercare.llm import arrays
from aftercare.llm.blocks import BLOCK_BYTES, Block, BlockKeys, WordBlocks
from aftercare.llm.log_bilinear import LogBilinearModel, Trainer, WordClasses
from aftercare.llm.tasks import Columns, sanitize_text
from aftercare.llm.text import split_words
from aftercare.sources.workspace import materialize

# Uppercase, so it cannot collide with a word in the lowercased text.
_END_TOKEN = "END"
_SMOOTHING = 0.5
_MAX_VOCAB_WORD_LENGTH = 64
_PARAMETER_SLICES = 256
_SCORES_SCHEMA = (
    "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double"
)


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. Model size is independent of corpus size.

    Attributes:
        vocabulary: Maximum number of tokens with their own embedding.
        history: Number of preceding tokens used as context.
        noise_samples: Number of noise words, and of noise classes, sampled per token.
        rounds: Number of rounds of parameter averaging across tasks.
    """

    vocabulary: int = 16_384
    history: int = 2
    dimensions: int = 16
    noise_samples: int = 8
    learning_rate: float = 0.3
    rounds: int = 3
    block_bytes: int = BLOCK_BYTES


@dataclass(frozen=True)
class _Vocabulary:
    """Model tokens sorted by descending count, with corpus totals. A null entry represents all OOV tokens."""

    tokens: pa.Array
    smoothed_counts: np.ndarray
    rare: int
    train_tokens: int

    def numbers(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.tokens).fill_null(self.rare).to_numpy()


def _split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(
        pc.binary_join_element_wise(pc.ascii_lower(texts), _END_TOKEN, " ")
    )


def _training_mask(block: Block) -> np.ndarray:
    return np.repeat(np.asarray(block.rows.field("trained_on")), np.diff(block.offsets))


def _count_block_tokens(block: Block) -> Columns:
    counts = np.bincount(
        block.codes[_training_mask(block)], minlength=len(block.vocabulary)
    )
    return {"token": block.vocabulary, "uses": counts}


def _sum_shard_counts(shard: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    codes, tokens = arrays.factorize(shard["token"])
    return codes, tokens, np.bincount(codes, shard["uses"].to_numpy()).astype(np.int64)


def _build_vocabulary(keys: BlockKeys, max_size: int) -> _Vocabulary:
    def count_shard(shard: pa.RecordBatch) -> Columns:
        _, tokens, counts = _sum_shard_counts(shard)
        return {"token": tokens, "uses": counts}

    counts_df = materialize(
        keys.reduce(count_shard, "token string, uses long").filter("uses > 0")
    )
    n_tokens, n_distinct = counts_df.selectExpr(
        "coalesce(sum(uses), 0)", "count(*)"
    ).first()
    top_rows = (
        counts_df.filter(F.length("token") <= _MAX_VOCAB_WORD_LENGTH)
        .orderBy(F.desc("uses"), "token")
        .limit(max_size)
        .collect()
    )
    vocab_counts = np.array([row.uses for row in top_rows]) + _SMOOTHING
    oov_count = n_tokens + _SMOOTHING * (n_distinct + 1) - vocab_counts.sum()
    oov_id = int((vocab_counts >= oov_count).sum())
    tokens = [row.token for row in top_rows]
    tokens.insert(oov_id, None)
    return _Vocabulary(
        pa.array(tokens, pa.string()),
        np.insert(vocab_counts, oov_id, oov_count),
        oov_id,
        n_tokens,
    )


def _average_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, weights = {}, {}
    for batch in batches:
        for slice_id, n_tokens, values in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            sums[slice_id] = sums.get(slice_id, 0) + n_tokens * np.frombuffer(
                values, np.float32
            ).astype(np.float64)
            weights[slice_id] = weights.get(slice_id, 0) + n_tokens
    for slice_id, total in sums.items():
        yield pa.RecordBatch.from_pydict(
            {"slice": [slice_id], "values": [(total / weights[slice_id]).tobytes()]}
        )


def _train_round(
    blocks: WordBlocks,
    vocab_bc: Broadcast,
    model: LogBilinearModel,
    round_idx: int,
    settings: ModelSettings,
) -> LogBilinearModel:
    model_bc = blocks.table.sparkSession.sparkContext.broadcast(model)

    def train_partition(partition_blocks: Iterator[Block]) -> Iterator[Columns]:
        local_model = model_bc.value.with_parameters(model_bc.value.parameters)
        n_tokens = 0
        trainer = Trainer(
            local_model,
            settings.noise_samples,
            settings.learning_rate / math.sqrt(round_idx + 1),
        )
        for block in partition_blocks:
            word_ids = vocab_bc.value.numbers(block.vocabulary)[block.codes]
            train_idx = np.flatnonzero(_training_mask(block))[
                round_idx :: settings.rounds
            ]
            rng = np.random.default_rng([round_idx, block.number])
            trainer.learn(
                local_model.histories(word_ids, block.offsets).take(train_idx, axis=0),
                word_ids[train_idx],
                rng,
            )
            n_tokens += len(train_idx)
        if n_tokens:
            slices = [
                part.tobytes()
                for part in np.array_split(local_model.parameters, _PARAMETER_SLICES)
            ]
            yield {
                "slice": range(len(slices)),
                "tokens": [n_tokens] * len(slices),
                "values": slices,
            }

    replicas_df = blocks.map(train_partition, "slice long, tokens long, values binary")
    slices = sorted(
        replicas_df.repartition("slice")
        .mapInArrow(_average_slices, "slice long, values binary")
        .collect()
    )
    model_bc.destroy()
    return (
        model.with_parameters(np.frombuffer(b"".join(values for _, values in slices)))
        if slices
        else model
    )


def score_documents(
    docs_df: DataFrame, train_on: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where ``train_on`` is true, then score all rows.

    Returns one row per input row, with ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens`` (corpus total) and two log10 probabilities of the full text:
    ``unigram_score`` from counts with add-0.5 smoothing, and ``score`` from the model.

    A null or empty text is a single end token. A null ``train_on`` is treated as false. With no training
    rows, every token is unseen and has probability 1. Rows are not deduplicated, ids may be null, and
    other columns are ignored. ``score`` varies slightly with the input partitioning.
    """
    sc = docs_df.sparkSession.sparkContext
    input_df = docs_df.select(
        "doc_id",
        F.coalesce(train_on, F.lit(False)).alias("trained_on"),
        sanitize_text(),
    )
    blocks = WordBlocks.store(input_df, _split_tokens, settings.block_bytes)
    keys = blocks.keys(
        _count_block_tokens, pa.schema({"token": pa.string(), "uses": pa.uint32()})
    )
    vocab_bc = sc.broadcast(_build_vocabulary(keys, settings.vocabulary))
    model = LogBilinearModel(
        WordClasses(vocab_bc.value.smoothed_counts),
        settings.history,
        settings.dimensions,
    )
    for round_idx in range(settings.rounds):
        model = _train_round(blocks, vocab_bc, model, round_idx, settings)
    model_bc = sc.broadcast(model)

    def get_corpus_counts(shard: pa.RecordBatch) -> pa.Array:
        codes, _, counts = _sum_shard_counts(shard)
        return pa.array(counts[codes])

    def score_block(
        block: Block, _: pa.Array, corpus_counts: pa.Array
    ) -> Iterator[Columns]:
        vocab = vocab_bc.value
        counts = corpus_counts.to_numpy()
        vocab_ids = vocab.numbers(block.vocabulary)
        unigram_log_probs = np.log10(
            (counts + _SMOOTHING) / vocab.smoothed_counts.sum()
        )
        oov_correction = np.log10(
            (counts + _SMOOTHING) / vocab.smoothed_counts[vocab_ids]
        )
        for chunk in block.portions():
            word_ids = vocab_ids[chunk.codes]
            log_probs = model_bc.value.log_probabilities(
                model_bc.value.histories(word_ids, chunk.offsets), word_ids
            )
            yield {
                "doc_id": chunk.rows.field("doc_id"),
                "trained_on": chunk.rows.field("trained_on"),
                "n_tokens": np.diff(chunk.offsets),
                "n_known": arrays.segment_sums(counts[chunk.codes] > 0, chunk.offsets),
                "train_tokens": np.full(len(chunk.rows), vocab.train_tokens),
                "unigram_score": arrays.segment_sums(
                    unigram_log_probs[chunk.codes], chunk.offsets
                ),
                "score": arrays.segment_sums(
                    log_probs / math.log(10) + oov_correction[chunk.codes],
                    chunk.offsets,
                ),
            }

    return keys.join_back(get_corpus_counts, pa.int64(), score_block, _SCORES_SCHEMA)
