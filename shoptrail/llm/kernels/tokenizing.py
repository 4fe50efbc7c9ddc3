"""Encode batches of texts as token ids with the ``tokenizers`` library.

A tokenizer spends most of its time on words it has already seen. Texts are therefore split into *pieces* at
boundaries that no token can cross, and the library is only called for pieces missing from the worker's cache.
"""

import json
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shoptrail.llm.kernels.arrays import (
    counts_to_bounds,
    lists,
    pack,
    concat_ranges,
    unpack,
)
from shoptrail.llm.kernels.words import hash_ranges, byte_mask

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}
_ASCII_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_PIECES_PER_CALL = 256


def _splits_at_words(config: dict) -> bool:
    """Check whether a tokenizer uses standard byte-level pre-tokenization, which attaches a space to the next word
    and separates letters from punctuation, and has no added token that could span those boundaries.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or config["model"].get("dropout")
        )
        and not any(
            set(token["content"]) & set(" ,.") or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


class _TokenCache:
    """A direct-mapped cache (about 100 MB) of token ids for recent pieces, keyed by each piece's 64-bit hash."""

    SLOTS = 1 << 22
    CAPACITY = 1 << 23

    def __init__(self):
        self.entries = np.zeros(
            self.SLOTS, [("hash", np.uint64), ("start", np.int32), ("count", np.int32)]
        )
        self.ids = np.empty(self.CAPACITY, np.int32)
        self.used = 0

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (self.SLOTS - 1)

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Cache the token ids of new pieces, growing past the capacity if needed, and return their entries."""
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], ids])
        self.ids[self.used : self.used + len(ids)] = ids
        entries = np.empty(len(hashes), self.entries.dtype)
        entries["hash"], entries["start"], entries["count"] = (
            hashes,
            self.used + counts_to_bounds(counts)[:-1],
            counts,
        )
        self.entries[self.slots(hashes)] = entries
        self.used += len(ids)
        return entries


class Encoder:
    """A caching encoder whose ids match whole-text tokenization. Texts are not split for unknown tokenizer types."""

    def __init__(self, tokenizer_json: str, end_id: int, special_tokens_as_text: bool):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._special_tokens_as_text = special_tokens_as_text
        config = json.loads(tokenizer_json)
        self._splits_at_words = _splits_at_words(config)
        ambiguous_bytes = _SPACE_LEAD_BYTES | {
            token["content"].encode()[0] for token in config["added_tokens"]
        }
        self._opens_word = bytes(
            byte > ord(" ") and byte not in ambiguous_bytes for byte in range(256)
        )
        self._tokenizer: Tokenizer | None = None
        self._memory: _TokenCache | None = None

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Find split points: between texts, before a word's leading space, and between a letter and a comma or period."""
        is_split = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_split[:-2] = (data[:-1] == ord(" ")) & byte_mask(
                data[1:], self._opens_word
            )
            is_split[1:-1] |= byte_mask(data[:-1], _ASCII_LETTER) & (
                (data[1:] == ord(",")) | (data[1:] == ord("."))
            )
        is_split[text_bounds] = True
        return np.flatnonzero(is_split)

    def _tokenize(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all pieces and the token count of each piece."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = self._special_tokens_as_text
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        ids, counts = [], np.zeros(len(pieces), np.int64)
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
        return np.array(ids, np.int32), counts

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text with the end-of-text id appended."""
        if self._memory is None or self._memory.used > _TokenCache.CAPACITY:
            self._memory = _TokenCache()
        data, text_bounds = unpack(texts)
        split_points = self._cuts(data, text_bounds)
        starts = split_points[:-1]
        lengths = np.diff(split_points)
        hashes = hash_ranges(data, starts, lengths)
        entries = self._memory.entries.take(self._memory.slots(hashes))

        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_idx = misses[first_idx]
        pieces = pack(
            data[concat_ranges(starts[new_idx], lengths[new_idx])],
            counts_to_bounds(lengths[new_idx]),
        ).cast(pa.string())
        entries[misses] = self._memory.add(
            new_hashes, *self._tokenize(pieces.to_numpy(False).tolist())
        )[inverse]

        ids = self._memory.ids[concat_ranges(entries["start"], entries["count"])]
        bounds = counts_to_bounds(entries["count"])[
            np.searchsorted(split_points, text_bounds)
        ]
        return lists(
            np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))
        )
