"""Deterministic random sampling based on a hash of each row's key.

Unlike ``rand()``, the values are stable across task retries and file layouts.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

# Larger counts have probabilities below the resolution of a 53-bit uniform sample.
_POISSON_TERMS = 18
POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(n) for n in range(_POISSON_TERMS))
)


def salt(namespace: str, seed: int) -> Column:
    """Return the hash that seeds all samples for a namespace and seed."""
    return xxhash64(lit(f"{namespace}:{seed}"))


def uniform_draw(namespace: str, seed: int, *key: Column | str) -> Column:
    """Sample uniformly from [0, 1) per key. Samples in different namespaces are independent."""
    key_hash = xxhash64(lit(f"{namespace}:{seed}"), *key)
    return shiftrightunsigned(key_hash, 11) / float(2**53)


def poisson_draw(namespace: str, seed: int, *key: Column | str) -> Column:
    """Sample from Poisson(1) per key, approximating a row's count in a large bootstrap sample."""
    uniform = uniform_draw(namespace, seed, *key)
    count = lit(_POISSON_TERMS)
    for k, cumulative_prob in reversed(list(enumerate(POISSON_CDF))):
        count = when(uniform < cumulative_prob, k).otherwise(count)
    return count
