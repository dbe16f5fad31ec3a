"""Exact binomial confidence bounds on an error rate."""

import math

import numpy as np


def log_binomial_tail(errors: int, trials: int, rate: float) -> float:
    """The logarithm of the chance of at most this many errors, for a rate strictly between 0 and 1."""
    counts = np.arange(errors + 1)
    log_coeffs = np.concatenate(
        [[0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    return float(
        np.logaddexp.reduce(
            log_coeffs + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        )
    )


def clopper_pearson_upper_bound(
    errors: int, trials: int, failure_chance: float
) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the error rate at confidence ``1 - failure_chance``."""
    low, high = 0.0, 1.0
    while errors < trials and high - low > 1e-9 * high:
        mid = (low + high) / 2
        if log_binomial_tail(errors, trials, mid) > math.log(failure_chance):
            low = mid
        else:
            high = mid
    return high


def min_required_trials(rate: float, failure_chance: float) -> int:
    """Return the minimum number of error-free trials needed to bound the error rate by ``rate``."""
    return math.ceil(math.log(failure_chance) / math.log1p(-rate))
