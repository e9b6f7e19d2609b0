"""Word shingle hashing for the fingerprinting operators."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so hashes can be reproduced in SQL.
SEED = 42

_CHUNK_BYTES = 1 << 19
_WHITESPACE_RE = re.compile(rb"\s")


def iter_shingle_hashes(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 of every ``length``-word shingle, including duplicates, in bounded chunks.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with single spaces. A text
    with fewer than ``length`` words yields one shingle, and a text with no words yields none.
    """
    words, start, is_short = [], 0, True
    while start < len(text):
        separator = _WHITESPACE_RE.search(text, start + _CHUNK_BYTES)
        end = separator.end() if separator else len(text)
        words += text[start:end].lower().split()
        start, n_shingles = end, len(words) - length + 1
        if n_shingles > 0:
            shingles = map(
                b" ".join, zip(*(words[offset:] for offset in range(length)))
            )
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n_shingles
            )
            words, is_short = words[n_shingles:], False
    if is_short and words:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
