"""Vectorised word splitting and hashing, using flat arrays instead of per-word Python objects."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_WHITESPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Common non-ASCII spaces, quotes and dashes, and their UTF-8 lead bytes.
_UNICODE_PUNCTUATION = (
    "[\u00a0-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf"
    "\u2000-\u206f\u3000-\u3003\ufeff-\uff0f\uff1a-\uff1f]"
)
_UNICODE_PUNCTUATION_LEAD_BYTES = b"\xc2\xe2\xe3\xef"

# Words up to this length are hashed in vectorised 8-byte steps; longer ones individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _make_translation_table(separators: bytes, fold_case: bool) -> bytes:
    upper, lower = (_UPPER, _LOWER) if fold_case else (b"", b"")
    return bytes.maketrans(separators + upper, b" " * len(separators) + lower)


# Word-splitting modes, as byte translation tables that map every separator to a space.
VERBATIM = _make_translation_table(_WHITESPACE, fold_case=False)
CASE_FOLDED = _make_translation_table(_WHITESPACE, fold_case=True)
ALPHANUMERIC = _make_translation_table(_NOT_ALPHANUMERIC, fold_case=True)
ALPHABETIC = _make_translation_table(
    _NOT_ALPHANUMERIC + string.digits.encode(), fold_case=True
)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``. ``data`` needs 8 bytes of end padding."""
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = _mix(hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        lane = (
            lanes[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = _mix(hashes[pending] ^ lane)
        pending = pending[remaining > 8]
    for span in pending.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window in O(log ``width``) steps. Combined ranges may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``width`` consecutive hashes."""
    return sliding_reduce(
        hashes, width, lambda left, right: _mix(left * _HASH_MULTIPLIER + right)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]`` and spans
    the words ``first[t]:first[t + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = VERBATIM):
        padded, offsets = flatten_texts(
            pc.binary_join_element_wise("", texts.cast("string"), " ")
        )
        self.data = np.frombuffer(
            padded.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = self.data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = offsets + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    @classmethod
    def normalised(
        cls, texts: pa.Array, translation_table: bytes = ALPHANUMERIC
    ) -> "Words":
        """Split texts in any script into lowercase words with punctuation removed."""
        data, _ = flatten_texts(texts)
        if any(
            (data == lead_byte).any() for lead_byte in _UNICODE_PUNCTUATION_LEAD_BYTES
        ):
            texts = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
        return cls(pc.utf8_lower(texts), translation_table)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))
