"""Language identification with character n-gram models.

Each language has its own Kneser-Ney model, and a text is assigned the language with the lowest
cross-entropy per character. Even the best model may fit poorly, for example when the language is not
in the training data. Rejection is therefore calibrated on labelled texts held out from trial models:
a text is rejected if it fits worse than all but a given fraction of them (a conformal p-value).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.llm import arrays
from aftercare.llm.kneser_ney import CharacterModel, hash_ngrams
from aftercare.llm.tasks import (
    Columns,
    map_text_batches,
    sanitize_text,
    with_text_columns,
)
from aftercare.llm.text import SPACE, fold
from aftercare.sources.workspace import materialize

UNDETERMINED = "und"
_SAMPLE_HASH_BUCKETS = 1 << 40
# Beyond roughly this many characters, cross-entropy varies more with topic than with sampling noise.
_STABLE_TEXT_LENGTH = 1_000


@dataclass(frozen=True)
class LanguageSettings:
    """Model size limits, independent of corpus size.

    Attributes:
        order: Number of characters per n-gram.
        sample_documents: Approximate maximum number of training texts, split evenly across languages.
        max_grams: Maximum number of highest-order n-grams across all models. Those with the lowest
            relative frequency in their language are pruned first.
    """

    order: int = 4
    sample_documents: int = 8_000
    max_grams: int = 500_000


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the id of the n-gram ending at each character, and the text offsets."""
    code_points, offsets = fold(texts, "LM")
    if len(code_points) == 0:
        return np.zeros((0, order), np.uint32), np.zeros(0, np.int32), offsets
    windows = sliding_window_view(
        np.insert(code_points, np.repeat(offsets[:-1], order - 1), SPACE), order
    )
    starts = arrays.concat_ranges(
        offsets[:-1] + (order - 1) * np.arange(len(texts)), np.diff(offsets)
    )
    ngram_ids, unique_hashes = arrays.factorize(hash_ngrams(windows)[starts])
    window_idx = np.empty(len(unique_hashes), np.int64)
    window_idx[ngram_ids] = starts
    return windows[window_idx], ngram_ids, offsets


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, their median cross-entropies and the sorted nonconformity scores of held-out texts."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    usual_entropies: np.ndarray
    misfits: np.ndarray

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cross-entropy in bits per character for each text and language, and the text lengths."""
        ngrams, ngram_ids, offsets = _extract_ngrams(texts, self.order)
        bits = [
            arrays.segment_sums(
                -np.log2(model.probabilities(ngrams))[ngram_ids], offsets
            )
            for model in self.models
        ]
        lengths = np.maximum(np.diff(offsets), 1)
        return np.column_stack(bits) / lengths[:, None], lengths

    def misfit(
        self, lang_ids: np.ndarray, entropies: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return nonconformity scores: cross-entropy above the language median, scaled by its spread at that length."""
        return (entropies - self.usual_entropies[lang_ids]) / np.sqrt(
            1 / lengths + 1 / _STABLE_TEXT_LENGTH
        )

    def predict(self, texts: pa.Array, false_rejection_rate: float) -> Columns:
        """Compute the columns that :func:`identify_languages` adds."""
        entropies, lengths = self.cross_entropies(texts)
        best_lang_ids = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        # Characters in a text are not independent, so scale the evidence by the square root of the length.
        odds = np.exp2((min_entropies[:, None] - entropies) * np.sqrt(lengths)[:, None])
        tail_counts = len(self.misfits) - np.searchsorted(
            self.misfits, self.misfit(best_lang_ids, min_entropies, lengths)
        )
        is_outlier = (1 + tail_counts) / (1 + len(self.misfits)) <= false_rejection_rate
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        lang_pred = np.where(
            has_letter, np.array(self.languages, object)[best_lang_ids], UNDETERMINED
        )
        is_unknown = lang_pred == UNDETERMINED
        return {
            "lang_pred": lang_pred,
            "score": np.where(is_unknown, 0, 1 / odds.sum(axis=1)),
            "cross_entropy": pa.array(min_entropies, mask=is_unknown),
            "rejected": is_unknown | is_outlier,
        }


def _sample_texts(labelled_df: DataFrame, size: int) -> DataFrame:
    """Sample distinct texts per language by hash, so the result is independent of ids and partitioning."""
    labelled_df = labelled_df.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text()
    )
    counts = dict(
        labelled_df.groupBy("lang").agg(F.approx_count_distinct("text")).collect()
    )
    thresholds = F.array(
        *[
            F.lit(_SAMPLE_HASH_BUCKETS * size / len(counts) / count)
            for count in counts.values()
        ]
    ).cast("array<double>")
    lang_threshold = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"), thresholds
    )[F.col("lang")]
    sample_df = labelled_df.filter(
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_HASH_BUCKETS)) < lang_threshold
    ).distinct()
    return materialize(
        sample_df.withColumn("held_back", F.pmod(F.hash("text"), F.lit(4)) == 0)
    )


def _count_ngrams(sample_df: DataFrame, settings: LanguageSettings) -> pa.Table:
    """Count each ``lang`` and ``gram`` pair in the full sample (``whole``) and without held-out texts (``trial``)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        ngrams, ngram_ids, offsets = _extract_ngrams(batch["text"], settings.order)
        lang_ids, languages = arrays.factorize(batch["lang"])
        text_ids = arrays.segment_ids(offsets)
        pair_ids, pair_keys = arrays.factorize(
            ngram_ids.astype(np.int64) * len(languages) + lang_ids[text_ids]
        )
        pair_ngram_ids, lang_ids = np.divmod(pair_keys.to_numpy(), len(languages))
        return {
            "lang": languages.take(lang_ids),
            "gram": arrays.to_binary(
                ngrams[pair_ngram_ids], np.arange(len(pair_keys) + 1) * settings.order
            ),
            "whole": np.bincount(pair_ids),
            "trial": np.bincount(
                pair_ids[~np.asarray(batch["held_back"])[text_ids]],
                minlength=len(pair_keys),
            ),
        }

    partial_df = map_text_batches(
        sample_df, count_batch, "lang string, gram binary, whole long, trial long"
    )
    counts_df = materialize(
        partial_df.groupBy("lang", "gram").agg(
            *[F.sum(name).alias(name) for name in ("whole", "trial")]
        )
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("whole").alias("total"))
    lang_total = totals_df.selectExpr(
        "map_from_entries(collect_list(struct(lang, total)))"
    ).scalar()[F.col("lang")]
    return (
        counts_df.orderBy((F.col("whole") / lang_total).desc(), "lang", "gram")
        .limit(settings.max_grams)
        .toArrow()
    )


def _estimate_models(
    ngram_counts: pa.Table, count_column: str, order: int
) -> LanguageModels:
    ngrams = (
        arrays.to_bytes(ngram_counts["gram"].combine_chunks())[0]
        .view(np.uint32)
        .reshape(-1, order)
    )
    labels = ngram_counts["lang"].to_numpy()
    counts = ngram_counts[count_column].to_numpy()
    languages = sorted(set(labels)) or [UNDETERMINED]
    # Reserve one extra symbol for characters not seen in the sample.
    alphabet_size = len(np.unique(ngrams)) + 1
    lang_masks = [(labels == language) & (counts > 0) for language in languages]
    models = [
        CharacterModel(ngrams[mask], counts[mask], alphabet_size) for mask in lang_masks
    ]
    return LanguageModels(
        languages, models, order, np.zeros(len(languages)), np.zeros(0)
    )


def _calibrate(
    models: LanguageModels, trial_models: LanguageModels, holdout_df: DataFrame
) -> LanguageModels:
    trial_models_bc = holdout_df.sparkSession.sparkContext.broadcast(trial_models)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        entropies, lengths = trial_models_bc.value.cross_entropies(batch["text"])
        return {
            "language": entropies.argmin(axis=1),
            "entropy": entropies.min(axis=1),
            "length": lengths,
        }

    scored_df = map_text_batches(
        holdout_df, score_batch, "language long, entropy double, length long"
    ).filter("length > 1")
    lang_ids, entropy, length = (
        column.to_numpy() for column in scored_df.toArrow().columns
    )
    if len(entropy) == 0:
        return models
    groups = (entropy[lang_ids == lang_id] for lang_id in range(len(models.languages)))
    centred = replace(
        models,
        usual_entropies=np.array(
            [np.median(group if len(group) else entropy) for group in groups]
        ),
    )
    return replace(centred, misfits=np.sort(centred.misfit(lang_ids, entropy, length)))


def fit_languages(
    labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModels:
    """Fit models on deduplicated ``text`` and ``lang`` pairs, ignoring rows with a null label or no letters."""
    sample_df = _sample_texts(labelled_df, settings.sample_documents)
    ngram_counts = _count_ngrams(sample_df, settings)
    models, trial_models = (
        _estimate_models(ngram_counts, name, settings.order)
        for name in ("whole", "trial")
    )
    return _calibrate(models, trial_models, sample_df.filter("held_back"))


def identify_languages(
    docs_df: DataFrame, models: LanguageModels, false_rejection_rate: float = 0.01
) -> DataFrame:
    """Add the ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` columns.

    ``score`` is the confidence, from 0 to 1, relative to the other languages. A rejected text still
    gets the closest language, and ties go to the language that sorts first. A text that is null or
    has no letters is labelled ``und`` with score 0 and rejected, as is every text if no language was
    trained. Each prediction depends only on the row's ``text``. Existing columns with these names
    are overwritten.
    """
    models_bc = docs_df.sparkSession.sparkContext.broadcast(models)
    ddl = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_text_columns(
        docs_df, lambda texts: models_bc.value.predict(texts, false_rejection_rate), ddl
    )
