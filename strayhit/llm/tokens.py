"""Shared utilities for the tokenization operators.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers, the
layout that trainers memory-map. Read them with `numpy.frombuffer(value, TOKEN_ID_DTYPE)`.
"""

import os
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import SparkSession

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_CACHE_MAX_ENTRIES = 500_000
_CACHE_MAX_KEY_BYTES = 48


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class EncodingCache:
    """Caches the token ids of short strings in each Python worker, across tasks.

    A worker reuses its copy of a broadcast variable for tasks of the same job, so the cache is an
    initially empty broadcast dictionary. When full, it evicts the newest entries: frequent strings
    tend to appear early, so the newest are the rare ones.
    """

    def __init__(self, spark: SparkSession):
        self._known = spark.sparkContext.broadcast({})

    def encode(
        self,
        strings: Sequence[bytes],
        encode_uncached: Callable[[list[bytes]], list[bytes]],
    ) -> list[bytes]:
        """Return the token ids of each string, calling `encode_uncached` for cache misses."""
        cache = self._known.value
        if len(cache) > _CACHE_MAX_ENTRIES:
            for _ in range(len(cache) - _CACHE_MAX_ENTRIES * 3 // 4):
                cache.popitem()
        encoded = list(map(cache.get, strings))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            miss_indices,
            encode_uncached([strings[i] for i in miss_indices]),
            strict=True,
        ):
            encoded[i] = ids
            if len(strings[i]) <= _CACHE_MAX_KEY_BYTES:
                cache[strings[i]] = ids
        return encoded
