"""Words of whole Arrow columns as numbers, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.arrow_batches import offsets, ranges

SHINGLE_WORDS = 5
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered_words(texts: pa.Array, number: Callable[[list[str]], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each lower-case word of all texts, and how many words each text has.

    ``number`` maps distinct words to numbers; words of the number 0 are left out."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    distinct = words.flatten().dictionary_encode()
    values = number(distinct.dictionary.to_pylist())
    found = values[distinct.indices.to_numpy()] if len(distinct) else np.empty(0, values.dtype)
    kept = found != 0
    before = offsets(kept)
    ends = words.offsets.to_numpy() - words.offsets[0].as_py()
    return found[kept], np.diff(before[ends])


def shingles(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of five words, and how many each text has.  A text of fewer words is
    one shingle, a text without words has none."""
    each = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    begins = offsets(counts)[:-1]
    at, end = ranges(begins, each), np.repeat(begins + counts, each)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for n, factor in enumerate(FACTORS):
        total += np.where(at + n < end, padded[at + n], np.uint64(0)) * factor
    return mix(total), each
