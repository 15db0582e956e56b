"""Encode batches of texts to token ids using a `tokenizers` definition file.

Byte-level BPE never merges across pre-tokenizer boundaries, and words repeat heavily in a corpus.
Texts are therefore split at guaranteed pre-tokenizer boundaries, and only words missing from the
worker's cache are sent to the tokenizer. The ids are identical to encoding each text in full.
"""

import json
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.ragged import Ragged, ranges, sizes_to_offsets
from tillbook.llm.words import byte_windows, leading_bytes, mix64

# Per-worker cache size: about 70 MB.
CACHE_SLOTS = 1 << 21
CACHE_MAX_TOKENS = 1 << 23

_MAX_CACHED_WORD_BYTES = 15
_WORDS_PER_CALL = 512

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class TextEncoder:
    """Encodes whole texts, treating special tokens as plain text and nulls as empty strings."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Ragged:
        rows = [
            self.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(rows), np.uint32)
        return Ragged.of_sizes(ids, np.fromiter(map(len, rows), np.int64))


class WordEncoder(TextEncoder):
    """Encodes word by word, using a direct-mapped cache from word bytes to token ids."""

    def __init__(
        self, definition: str, slots: int = CACHE_SLOTS, tokens: int = CACHE_MAX_TOKENS
    ):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # Each slot holds the word as a two-part key, plus the packed pool offset and token count.
        self.table = np.zeros((slots, 3), np.uint64)
        self.pool = np.zeros(tokens, np.min_scalar_type(len(self.token_bytes)))
        self.pool_used = 0

    def encode(self, texts: pa.Array) -> Ragged:
        text = Ragged.from_binary(texts)
        self._make_room(len(text.values))
        words = Ragged(text.values, _find_safe_split_points(text))
        starts = words.bounds[:-1]
        lengths = words.sizes
        windows = byte_windows(text.values)
        key_low = leading_bytes(windows, starts, lengths)
        key_high = leading_bytes(windows, starts + 8, np.minimum(lengths - 8, 7))
        key_high |= (np.minimum(lengths, _MAX_CACHED_WORD_BYTES + 1) << 56).view(
            np.uint64
        )
        slots = (mix64(key_low + mix64(key_high)) % np.uint64(len(self.table))).view(
            np.int64
        )

        entries = self.table.take(slots, axis=0)
        pool_spans = entries[:, 2].astype(np.int64)
        misses = np.flatnonzero(
            (entries[:, 0] != key_low) | (entries[:, 1] != key_high)
        )
        if len(misses):
            pool_spans[misses] = self._learn(words.to_binary().take(misses))
            to_cache = misses[lengths[misses] <= _MAX_CACHED_WORD_BYTES]
            to_cache = to_cache[np.unique(slots[to_cache], return_index=True)[1]]
            updates = [
                key_low[to_cache],
                key_high[to_cache],
                pool_spans[to_cache].view(np.uint64),
            ]
            self.table[slots[to_cache]] = np.column_stack(updates)

        counts = pool_spans & 0xFFFFFFFF
        ids = self.pool[ranges(pool_spans >> 32, counts)].astype(np.uint32)
        return Ragged(
            ids, sizes_to_offsets(counts)[np.searchsorted(starts, text.bounds)]
        )

    def _make_room(self, max_tokens: int) -> None:
        if self.pool_used + max_tokens > len(self.pool):
            self.table[:] = 0
            self.pool = np.zeros(max(len(self.pool), max_tokens), self.pool.dtype)
            self.pool_used = 0

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize `words` into the pool and return each word's packed offset and token count."""
        encoded = words.dictionary_encode()
        id_batches = [
            self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
            for batch in batched(
                encoded.dictionary.cast(pa.string()).to_pylist(), _WORDS_PER_CALL
            )
        ]
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        byte_offsets = Ragged.from_binary(encoded.dictionary).bounds
        offsets = self.pool_used + np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]), byte_offsets
        )
        self.pool[self.pool_used : self.pool_used + len(ids)] = ids
        self.pool_used += len(ids)
        return (offsets[:-1] << 32 | np.diff(offsets))[encoded.indices.to_numpy()]


def _find_safe_split_points(text: Ragged) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer splits regardless of wider context.

    Splits are safe before a word's leading space, between a letter and a full stop or comma, and
    on either side of a single newline.
    """
    data = text.values
    visible = data > ord(" ")
    starts_visible = visible.copy()
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        starts_visible &= data != lead_byte
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    single_newline = (
        (visible & (data < 0x80))[:-2] & (data[1:-1] == ord("\n")) & starts_visible[2:]
    )

    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & starts_visible[1:]
    is_split[1:-1] |= is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_split[1:-2] |= single_newline
    is_split[2:-1] |= single_newline
    # Don't split before a text's last byte: its lookahead byte belongs to the next text.
    is_split[text.bounds[1:] - 1] = False
    is_split[text.bounds] = True
    return np.flatnonzero(is_split)


def encoder_for(definition: str) -> TextEncoder:
    """Create an encoder from a tokenizer's JSON `definition`."""
    return (
        WordEncoder(definition)
        if _is_plain_byte_level(definition)
        else TextEncoder(definition)
    )


def _is_plain_byte_level(definition: str) -> bool:
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )


@lru_cache(maxsize=1)
def lasting_encoder_for(definition: str) -> TextEncoder:
    """Return an encoder cached per process, so later tasks reuse it and its word cache."""
    return encoder_for(definition)
