"""Words of many texts as numbers, for numpy work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

#: Characters worked on at once; this bounds a task's memory whatever the batch size.
SLICE_CHARACTERS = 1_000_000


class WordSlice(NamedTuple):
    """The words of the texts ``first`` to ``first + len(sizes)``, one after the other."""

    first: int
    sizes: np.ndarray  # words in each text
    codes: np.ndarray  # for each word its place in ``distinct``
    distinct: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def word_slices(texts: list[str | None], find: Callable[[str], list[str]]) -> Iterator[WordSlice]:
    """Number the words that ``find`` gets from each text; null texts have none."""
    words: list[str] = []
    sizes: list[int] = []
    first = characters = 0
    for i, text in enumerate(texts):
        own = find(text) if text else []
        words += own
        sizes.append(len(own))
        characters += len(text or "")
        if characters >= SLICE_CHARACTERS or i == len(texts) - 1:
            codes, distinct = pd.factorize(np.array(words, object))
            yield WordSlice(first, np.array(sizes), codes, distinct)
            words, sizes, first, characters = [], [], i + 1, 0


def hash_words(distinct: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(distinct, categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one splitmix64 step)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbours; windows that run past the end are left out."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = mix(total ^ hashes[i:i + n]) if i else hashes[:n].copy()
    return total
