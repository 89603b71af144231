"""Vectorized word splitting for a batch of texts, backed by flat arrays."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from logweir.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    run_start_mask,
    concat_ranges,
)

# Schema for word spans: code point offsets (end-exclusive), first word index and word count.
SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"


def _build_byte_classes(separators: str, punctuation: str = "") -> bytes:
    return bytes(
        0 if chr(byte) in separators else 1 + (chr(byte) in punctuation)
        for byte in range(256)
    )


# A word is a maximal run of bytes with the same nonzero class.
WHITESPACE_DELIMITED = _build_byte_classes(string.whitespace)
WORDS_AND_PUNCTUATION = _build_byte_classes(string.whitespace, string.punctuation)
ALPHANUMERIC = _build_byte_classes(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)

_LANE_MASKS = np.array([2 ** (8 * length) - 1 for length in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words:
    """The words in a batch of non-null texts, indexed consecutively across the batch.

    Text `i` contains words `bounds[i]` to `bounds[i + 1]`, end-exclusive. If `lower` is set, word
    comparison is case-insensitive for ASCII letters.
    """

    def __init__(
        self,
        texts: pa.Array,
        byte_classes: bytes = WHITESPACE_DELIMITED,
        lower: bool = False,
    ):
        # Append a space to each text so that its last word does not merge with the next text.
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        _, offsets, data = padded.buffers()
        self._offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
        self._original = data[: self._offsets[-1]].to_pybytes()
        self._bytes = self._original.lower() if lower else self._original

        class_ids = np.frombuffer(self._bytes.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(run_start_mask(class_ids))
        word_runs = np.flatnonzero(class_ids[boundaries])
        self._starts = boundaries[word_runs]
        self._ends = boundaries[word_runs + 1]
        self.bounds = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every `length`-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def count_marked(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the codes and the vocabulary of distinct words."""
        offsets = np.zeros(2 * len(self) + 1, np.int32)
        offsets[1::2], offsets[2::2] = self._starts, self._ends
        separators_and_words = pa.StringArray.from_buffers(
            2 * len(self), pa.py_buffer(offsets), pa.py_buffer(self._bytes)
        )
        words = separators_and_words.take(
            np.arange(1, 2 * len(self), 2)
        ).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, vectorized across words in eight-byte lanes."""
        lanes = np.ndarray(
            len(self._bytes), "<u8", self._bytes + bytes(8), strides=(1,)
        )
        lengths = self._ends - self._starts
        first_lane = lanes[self._starts] & _LANE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(lengths.astype(np.uint64) * GOLDEN_RATIO_64 + first_lane)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            lane = (
                lanes[self._starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + lane)
            pending = pending[remaining_bytes > 8]
        byte_ranges = zip(self._starts[pending].tolist(), self._ends[pending].tolist())
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self._bytes[start:end])
            for start, end in byte_ranges
        ]
        return hashes

    def cut(self, mask: np.ndarray) -> tuple[pa.ListArray, list[str | None]]:
        """Return each text's spans of masked words (`SPANS_TYPE`) and the text with them removed.

        The remaining text is None if the text has no masked words.
        """
        text_indices = self.owners()
        boundaries = np.append(
            np.flatnonzero(run_start_mask(mask, text_indices)), len(self)
        )
        masked_runs = np.flatnonzero(mask[boundaries[:-1]])
        start_word = boundaries[masked_runs]
        end_word = boundaries[masked_runs + 1]
        span_rows = text_indices[start_word]
        byte_starts = self._starts[start_word]
        byte_ends = self._ends[end_word - 1]

        continuation_bytes = np.flatnonzero(
            np.frombuffer(self._original, np.uint8) >> 6 == 0b10
        )
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (self._offsets[span_rows], byte_starts, byte_ends)
        )
        spans = pa.StructArray.from_arrays(
            [
                start - text_start,
                end - text_start,
                start_word - self.bounds[span_rows],
                end_word - start_word,
            ],
            ["start", "end", "first_word", "n_words"],
        )

        kept_texts: list[str | None] = [None] * len(self.counts)
        for row_idx, first_span, num_spans in zip(
            *np.unique(span_rows, return_index=True, return_counts=True)
        ):
            kept_ranges = zip(
                [
                    self._offsets[row_idx],
                    *byte_ends[first_span : first_span + num_spans],
                ],
                [
                    *byte_starts[first_span : first_span + num_spans],
                    self._offsets[row_idx + 1] - 1,
                ],
            )
            kept_texts[row_idx] = b"".join(
                self._original[low:high] for low, high in kept_ranges
            ).decode()
        return (
            to_list_array(spans, np.bincount(span_rows, minlength=len(kept_texts))),
            kept_texts,
        )
