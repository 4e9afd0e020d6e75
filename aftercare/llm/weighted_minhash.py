"""Improved consistent weighted sampling (Ioffe, 2010) for estimating weighted Jaccard similarity."""

import numpy as np

from aftercare.llm.arrays import look_up, mix64, generate_seeds

_FEATURES_PER_BATCH = 256
_UNIFORM_BITS = 21


def _uniform(bits: np.ndarray, field_idx: int) -> np.ndarray:
    """Convert one of three bit fields in each random 64-bit value to a uniform float in the open interval (0, 1)."""
    field_values = (bits >> (field_idx * _UNIFORM_BITS)).astype(np.int32) & (
        2**_UNIFORM_BITS - 1
    )
    return (field_values.astype(np.float32) + 0.5) * np.float32(2.0**-_UNIFORM_BITS)


def weighted_samples(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute ``num_samples`` weighted MinHash samples of a set of 64-bit features with positive weights.

    Two sets produce the same sample with probability equal to their weighted Jaccard similarity.
    Random values are derived by hashing each feature, so they are identical across tasks.
    """
    seeds = generate_seeds(num_samples)[:, None]
    sample_indices = np.arange(num_samples)
    min_scores = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    for start in range(0, len(features), _FEATURES_PER_BATCH):
        batch_slice = slice(start, start + _FEATURES_PER_BATCH)
        bits = mix64(features[batch_slice] ^ seeds)
        scale_bits = mix64(bits + seeds)
        step = -np.log(_uniform(bits, 0) * _uniform(bits, 1))
        scale = -np.log(_uniform(scale_bits, 0) * _uniform(scale_bits, 1))
        shift = _uniform(bits, 2)
        quantized_log_weights = np.floor(
            np.log(weights[batch_slice], dtype=np.float32) / step + shift
        )
        scores = np.log(scale) - step * (quantized_log_weights - shift + 1)
        min_idx = sample_indices, scores.argmin(axis=1)
        batch_samples = bits[min_idx] + quantized_log_weights[min_idx].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(scores[min_idx] < min_scores, batch_samples, samples)
        min_scores = np.minimum(scores[min_idx], min_scores)
    return samples


def band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive samples to a signed 64-bit key."""
    return mix64(samples).reshape(num_bands, -1).sum(axis=1).view(np.int64)


def intersection_weight(
    features: np.ndarray,
    weights: np.ndarray,
    other_features: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each feature shared by two sorted feature sets."""
    return float(
        np.minimum(weights, look_up(other_features, other_weights, features, 0)).sum(
            dtype=np.float64
        )
    )
