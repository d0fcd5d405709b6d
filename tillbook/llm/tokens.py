"""Encode text with a ``tokenizers`` file, caching each distinct word's token ids per worker."""

import os
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tillbook.llm.batches import iter_slices
from tillbook.llm.words import SPACE, flatten_texts, hash_spans

TOKEN_ID_DTYPE = np.dtype("<u4")

# Cap each worker's cache at about 60 MB. Frequent words appear early, before it fills up.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32
_CACHE_SLOTS = 2**22

# Encode in chunks of this size, since intermediate arrays are many times larger than the input.
_STEP_BYTES = 2**18

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: 256 + rank for rank, byte in enumerate(_UNPRINTABLE)}

# ASCII punctuation that does not appear in special tokens such as <|end_of_text|>.
_PUNCTUATION = "!\"#$%&'()*+,-./:;=?@[]^{}"
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))

# All Unicode versions agree on which code points are letters below this one (the end of Cyrillic).
_STABLE_LETTERS_LIMIT = chr(0x530)


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Check whether encoding each word with its leading space matches encoding the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.startswith("<")
            and not set(token.content) & set(f" \n{_PUNCTUATION}")
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _mark_word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of text starts and of bytes where the tokenizer always starts a new word.

    These bytes are a space or newline after a visible character, punctuation after a Latin letter,
    a space before a word, and the start of a word after a single newline.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Non-ASCII whitespace has a lead byte of 0xC2 or 0xE1 to 0xE3.
    begins_word = is_letter | ((data > 0xC2) & (data - np.uint8(0xE1) > 2))
    begins_word &= ~text_starts[:-1]
    # Characters with lead byte 0xC3 are letters, except the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_visible = is_letter | (data - np.uint8(ord("!")) <= ord("~") - ord("!"))
    is_space = data == SPACE
    is_newline = data == ord("\n")
    is_punct = np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    mask = text_starts.copy()
    mask[1:-1] |= (is_space | is_newline)[1:] & is_visible[:-1] | is_punct[
        1:
    ] & is_letter[:-1]
    mask[:-2] |= is_space[:-1] & begins_word[1:]
    mask[2:-1] |= is_visible[:-2] & is_newline[1:-1] & begins_word[2:]
    return mask


class _BinaryBuffer:
    """An append-only buffer of binary values that avoids a second copy. Entry 0 is empty."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_texts(values)
        self._bounds.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.tobytes()


class _CachingTokenizer:
    """A tokenizer that caches token ids per text piece in a hash table backed by flat arrays."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _splits_at_spaces(self._tokenizer)
        self._merge = self._tokenizer.model.tokenize
        # Unused slots point to entry 0, the empty piece.
        self._entry_at = np.zeros(_CACHE_SLOTS, np.int32)
        self._pieces = _BinaryBuffer()
        self._ids = _BinaryBuffer()

    def _encode(self, piece: bytes) -> bytes:
        text = piece.decode()
        if (
            self.by_word
            and text.removeprefix(" ").isalpha()
            and max(text) < _STABLE_LETTERS_LIMIT
        ):
            byte_level_text = piece.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            ids = [token.id for token in self._merge(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece. ``pieces`` must be distinct."""
        data, offsets = flatten_texts(pieces)
        slots = (
            hash_spans(np.pad(data, (0, 8)), offsets[:-1], offsets[1:]) % _CACHE_SLOTS
        ).view(np.int64)
        entries = self._entry_at[slots]
        is_miss = np.asarray(pc.not_equal(self._pieces.take(entries), pieces))
        encoded = pa.array(
            map(self._encode, np.asarray(pieces.filter(is_miss))), pa.large_binary()
        )
        ids = pc.replace_with_mask(self._ids.take(entries), is_miss, encoded)
        if len(self._pieces) < _MAX_CACHED_WORDS:
            cacheable = np.flatnonzero(
                (entries == 0) & (np.diff(offsets) <= _MAX_CACHED_WORD_BYTES)
            )
            new_entries = len(self._pieces) + np.arange(len(cacheable))
            self._pieces.extend(pieces.take(cacheable))
            self._ids.extend(ids.take(cacheable))
            self._entry_at[slots[cacheable]] = new_entries
        return ids


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    The tokenizer file is read on construction and serialised with the encoder, so executors do not
    need their own copy.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _memory(self) -> _CachingTokenizer:
        return _CachingTokenizer(self._definition)

    def _ids_and_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = self._memory
        data, text_offsets = flatten_texts(texts)
        text_starts = np.zeros(len(data) + 1, bool)
        text_starts[text_offsets] = True
        splits = np.flatnonzero(
            _mark_word_starts(data, text_starts) if tokenizer.by_word else text_starts
        )
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
        dict_array = pieces.dictionary_encode()
        id_bytes, piece_offsets = flatten_texts(
            tokenizer.ids_of(dict_array.dictionary).take(dict_array.indices)
        )
        ids = id_bytes.view(np.uint32).astype(TOKEN_ID_DTYPE, copy=False)
        return (
            ids,
            np.diff(piece_offsets[np.searchsorted(splits, text_offsets)])
            // TOKEN_ID_DTYPE.itemsize,
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, appending ``end_id`` to each text if given."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        chunks = [texts[rows] for rows in iter_slices(texts, _STEP_BYTES)] or [texts]
        ids, counts = map(np.concatenate, zip(*map(self._ids_and_counts, chunks)))
        offsets = np.cumulative_sum(counts, include_initial=True)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast an encoder. Each worker reuses it and its cache until it runs an unrelated task."""
    return spark.sparkContext.broadcast(Encoder(path))


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive offsets into binary values of little-endian uint32."""
    byte_offsets = ((offsets - offsets[0]) * TOKEN_ID_DTYPE.itemsize).astype(np.int64)
    values = ids[offsets[0] : offsets[-1]].astype(TOKEN_ID_DTYPE, copy=False)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
