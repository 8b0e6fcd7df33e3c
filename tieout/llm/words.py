"""Vectorized word tokenization."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII letters and digits, and every byte of a non-ASCII character.
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text i's words, in order, are `values[firsts[i]:firsts[i + 1]]`."""

    values: pa.LargeBinaryArray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split `texts`, which must not contain nulls, on non-alphanumeric ASCII characters."""
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        _, offsets, content = padded.buffers()
        text_bounds = np.frombuffer(offsets, np.int32, len(padded) + 1)
        word_mask = _IS_WORD_BYTE[np.frombuffer(content, np.uint8, text_bounds[-1])]
        word_bounds = np.append(
            np.flatnonzero(np.diff(word_mask, prepend=False)), len(word_mask)
        )
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_bounds) - 1,
            [None, pa.py_buffer(word_bounds), content],
        )
        words = words_and_separators.take(np.arange(0, len(words_and_separators), 2))
        return cls(words, np.searchsorted(word_bounds[:-1:2], text_bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.firsts, word_idx, side="right") - 1
