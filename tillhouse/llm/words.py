"""Vectorised word tokenisation for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.hashing import GOLDEN_RATIO_64, hash_bytes, mix64

# The characters that separate words.
WHITE_SPACE = "\t\n\x0b\x0c\r "


class WordBatch:
    """The dictionary-encoded words of a batch of texts, in order.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. Text ``t`` has ``counts[t]``
    words, starting at offset ``starts[t]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        self.vocabulary = encoded.dictionary
        self.codes = codes[is_word]
        self.owners = tokens.value_parent_indices().to_numpy()[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.starts = np.cumsum(self.counts) - self.counts

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.codes)) + self.owners * (width - 1)
        padded = np.zeros(len(self.codes) + len(self.counts) * (width - 1), np.uint64)
        padded[positions] = hash_bytes(
            self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )[self.codes]
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            hashes *= GOLDEN_RATIO_64
            hashes += padded[offset : offset + len(hashes)]
        return mix64(hashes[positions])

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram of ``width`` words within their text."""
        return (
            np.arange(len(self.codes)) + width
            <= (self.starts + self.counts)[self.owners]
        )
