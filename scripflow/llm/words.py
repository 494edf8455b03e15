"""Vectorized tokenization and word hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_BYTE = 0x20
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Code point ranges (end-exclusive) of scripts that are written without spaces.
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0F00),  # Thai and Lao
    (0x1000, 0x10A0),  # Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x3005, 0x3100),  # Hiragana, Katakana and iteration marks
    (0x3400, 0xA000),  # Han
    (0xF900, 0xFB00),  # Han compatibility forms
    (0xFF66, 0xFFA0),  # Half-width Katakana
    (0x20000, 0x323B0),  # Han supplements
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate `texts`, each prefixed with a space, and return the bytes and text offsets.

    Each offset points at a text's prefix, except the last, which marks the end of the buffer.
    """
    prefixed = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
    offsets = np.frombuffer(prefixed.buffers()[1], np.int32, len(prefixed) + 1).astype(
        np.int64
    )
    return np.frombuffer(prefixed.buffers()[2], np.uint8, offsets[-1]), offsets


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == SPACE_BYTE) | (data - np.uint8(0x09) <= 4)


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a Unicode letter, combining mark or digit."""
    mask = ((data | 0x20) - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        chars = data[non_ascii].tobytes().decode("utf-8", "surrogateescape")
        code_points = np.frombuffer(
            chars.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        is_word_char, byte_widths = np.zeros((2, code_points.max() + 1), np.uint8)
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
            is_word_char[code_point] = unicodedata.category(chr(code_point))[0] in "LMN"
            byte_widths[code_point] = len(
                chr(code_point).encode("utf-8", "surrogateescape")
            )
        mask[non_ascii] = np.repeat(is_word_char[code_points], byte_widths[code_points])
    return mask


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts, as ordered byte ranges in the `concat_text_bytes` buffer."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> WordSpans:
        """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
        data, offsets = concat_text_bytes(pc.ascii_lower(texts))
        return cls.runs(data, offsets, ~is_whitespace(data))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> WordSpans:
        """Tokenize into lowercase alphanumeric runs, preserving code point positions."""
        data, offsets = concat_text_bytes(pc.utf8_lower(texts))
        return cls.runs(data, offsets, is_alphanumeric(data))

    @classmethod
    def runs(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> WordSpans:
        """Build one span per run of consecutive bytes selected by `word_mask`."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
        return cls(data, offsets, boundaries[::2].copy(), boundaries[1::2].copy())

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = expand_runs((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        offset = 8 * (chunk_idx + 1)
        chunks = uint64_view[self.starts[word_idx] + offset]
        chunks &= LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(chunks) + offset.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles and the shingle count of each text.

        A text with fewer than `width` words yields one shingle. A text with no words yields none.
        """
        counts = np.minimum(self.counts, np.maximum(self.counts - width + 1, 1))
        text_idx, position = expand_runs(counts)
        padded = np.zeros(len(self.hashes) + width * len(counts), np.uint64)
        padded[np.arange(len(self.hashes)) + width * self.owners] = self.hashes
        shingle_starts = self.offsets[text_idx] + width * text_idx + position
        hashes = padded[shingle_starts]
        for step in range(1, width):
            hashes = hashes * GOLDEN_GAMMA + padded[shingle_starts + step]
        return mix64(hashes), counts

    def only(self, selection: np.ndarray) -> WordSpans:
        """Return the spans of the selected words."""
        return replace(self, starts=self.starts[selection], ends=self.ends[selection])

    def with_unspaced_cut(self) -> WordSpans:
        """Split words so that each character of a script without spaces is its own token."""
        lead_idx = np.flatnonzero(self.data >= 0xE0)
        if not len(lead_idx):
            return self
        widths = 3 + (self.data[lead_idx] >= 0xF0)
        char_idx, byte_offset = expand_runs(widths)
        chars = self.data[lead_idx[char_idx] + byte_offset].tobytes().decode()
        code_points = np.frombuffer(chars.encode("utf-32-le"), np.uint32)
        unspaced = (
            np.searchsorted(np.ravel(UNSPACED_SCRIPT_RANGES), code_points, "right") % 2
            == 1
        )
        cuts = np.union1d(lead_idx[unspaced], (lead_idx + widths)[unspaced])
        cuts = cuts[
            np.searchsorted(self.starts, cuts)
            > np.searchsorted(self.ends, cuts, "right")
        ]
        starts, ends = (
            np.sort(np.append(bounds, cuts)) for bounds in (self.starts, self.ends)
        )
        return replace(self, starts=starts, ends=ends)

    def prefixes(self, max_chars: int) -> WordSpans:
        """Truncate each word to at most `max_chars` code points."""
        is_continuation = np.append(~is_code_point_start(self.data), False)
        prefix_ends = self.starts
        for _ in range(max_chars):
            prefix_ends = np.minimum(prefix_ends + 1, self.ends)
            unaligned = np.flatnonzero(is_continuation[prefix_ends])
            while len(unaligned):
                prefix_ends[unaligned] += 1
                unaligned = unaligned[is_continuation[prefix_ends[unaligned]]]
        return replace(self, ends=np.minimum(prefix_ends, self.ends))

    def spans(self, index: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the selected words within their texts."""
        continuation_idx = np.flatnonzero(~is_code_point_start(self.data))
        offsets = (
            self.text_offsets[self.owners[index]] + 1,
            self.starts[index],
            self.ends[index],
        )
        text_starts, starts, ends = (
            x - np.searchsorted(continuation_idx, x) for x in offsets
        )
        return starts - text_starts, ends - text_starts
