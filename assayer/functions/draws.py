"""Vectorized random sampling, seeded per row so that task retries produce the same results."""

import numpy as np

# Increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31), strict=True):
        values *= np.uint64(multiplier)
        values ^= values >> shift
    return values


def sample_poisson(
    seeds: np.ndarray, means: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw a row of `num_samples` Poisson samples per seed, using that row's mean, which must be positive."""
    states = seeds.astype(np.uint64)[:, None] + np.arange(
        num_samples, dtype=np.uint64
    ) * np.uint64(GOLDEN_GAMMA)
    samples = (mix64(states) >> 11) * 2.0**-53
    for mean in np.unique(means):
        half_width = 10 * np.sqrt(mean) + 10
        support = np.arange(max(int(mean - half_width), 0), int(mean + half_width))
        cum_weights = np.exp(np.log(mean / np.maximum(support, 1)).cumsum()).cumsum()
        samples[means == mean] = support[
            np.searchsorted(cum_weights / cum_weights[-1], samples[means == mean])
        ]
    return samples
