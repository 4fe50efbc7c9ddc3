"""Align two tokenizations of the same texts into groups of tokens that cover the same bytes."""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.kernels.arrays import (
    counts_to_bounds,
    find_run_bounds,
    run_indices,
    pack,
    concat_ranges,
    reduce_runs,
    unpack,
)

# Groups with more links than this have their ids deduplicated before pairing.
_MAX_UNMERGED_LINKS = 64


def decode_byte_level_vocab(tokenizer_json: str) -> list[bytes]:
    """Return the bytes for each id of a byte-level tokenizer, which maps unprintable bytes to U+0100 and up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
    config = json.loads(tokenizer_json)
    id_to_bytes = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    for token_text, token_id in config["model"]["vocab"].items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(
                char_to_byte[character] for character in token_text
            )
    return [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]


def decode_sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    """Return the bytes for each SentencePiece id, decoding U+2581 as a space and ``<0xHH>`` as a raw byte."""
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in pieces
    ]


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts, with per-text offsets."""

    ids: np.ndarray
    bounds: np.ndarray

    def only(self, mask: np.ndarray) -> "Tokens":
        """Keep the tokens of the texts selected by ``mask``. Other texts stay in the batch with no tokens."""
        counts = np.diff(self.bounds)
        return Tokens(
            self.ids[np.repeat(mask, counts)], counts_to_bounds(counts * mask)
        )


class Vocabulary:
    """A mapping from token ids to their bytes."""

    def __init__(self, entries: Sequence[bytes]):
        self.size = len(entries)
        self.lengths = np.array(list(map(len, entries)))
        self._entries = pa.array(entries, pa.binary())
        self._stored_type = "<u2" if self.size <= 1 << 16 else "<u4"
        # Each id as a decimal string, null-padded to eight bytes. The last byte is reserved for a separator.
        self.decimals = np.arange(self.size).astype("S7").astype("S8").view("<u8")

    def spells(self, tokens: Tokens, texts: pa.Array) -> np.ndarray:
        """Check whether each text's tokens decode to exactly its original bytes."""
        data, token_bounds = unpack(self._entries.take(tokens.ids))
        return pc.equal(
            pack(data, token_bounds[tokens.bounds]), texts.cast(pa.binary())
        ).to_numpy(False)

    def packed(self, tokens: Tokens) -> pa.BinaryArray:
        """Serialize each text's ids as little-endian uint16, or uint32 if the vocabulary size requires it."""
        return pack(tokens.ids.astype(self._stored_type), tokens.bounds)

    def unpacked(self, column: pa.Array) -> Tokens:
        """Deserialize a column produced by :meth:`packed`."""
        ids, bounds = unpack(column, self._stored_type)
        return Tokens(ids.astype(np.int64), bounds)


class TokenLinks(NamedTuple):
    """Linked (A id, B id) pairs, with link counts in ``times`` and per-text offsets in ``bounds``."""

    a: np.ndarray
    b: np.ndarray
    times: np.ndarray
    bounds: np.ndarray


def _get_group_members(
    ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, dedup_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the ids in the given groups, the token count each represents, and the size of each group. Ids are
    deduplicated within the groups selected by ``dedup_mask``.
    """
    members = ids[concat_ranges(starts, sizes)]
    if not dedup_mask.any():
        return members, np.ones(len(members), np.int64), sizes
    group_ids = run_indices(sizes)
    members = members[np.lexsort((members * dedup_mask[group_ids], group_ids))]
    run_bounds = find_run_bounds(group_ids, members)
    return (
        members[run_bounds[:-1]],
        np.diff(run_bounds),
        np.bincount(group_ids[run_bounds[:-1]]),
    )


class TokenGroups:
    """Two tokenizations of the same bytes, split into groups at their shared token boundaries."""

    def __init__(
        self, a: Tokens, b: Tokens, a_vocabulary: Vocabulary, b_vocabulary: Vocabulary
    ):
        self._a = a
        self._b = b
        self._vocabularies = (a_vocabulary, b_vocabulary)
        a_ends = counts_to_bounds(a_vocabulary.lengths[a.ids])
        b_ends = counts_to_bounds(b_vocabulary.lengths[b.ids])
        boundary_counts = np.zeros(a_ends[-1] + 1, np.int8)
        boundary_counts[a_ends] = 1
        boundary_counts[b_ends] += 1
        self._a_cuts, self._b_cuts = (
            np.flatnonzero(boundary_counts[ends] == 2) for ends in (a_ends, b_ends)
        )
        self._a_sizes, self._b_sizes = np.diff(self._a_cuts), np.diff(self._b_cuts)
        self._bounds = np.searchsorted(self._a_cuts, a.bounds)

    def sizes(self) -> dict[str, np.ndarray]:
        """Return the number of A tokens, B tokens, groups and links in each text."""
        return {
            "n_a": np.diff(self._a.bounds),
            "n_b": np.diff(self._b.bounds),
            "n_groups": np.diff(self._bounds),
            "n_links": reduce_runs(np.add, self._a_sizes * self._b_sizes, self._bounds),
        }

    def notation(self) -> pa.StringArray:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a_positions = np.arange(len(self._a.ids)) + np.repeat(
            self._b_cuts[:-1], self._a_sizes
        )
        b_positions = np.arange(len(self._b.ids)) + np.repeat(
            self._a_cuts[1:], self._b_sizes
        )
        fields = np.empty(len(a_positions) + len(b_positions), "<u8")
        sides = zip(
            (a_positions, b_positions),
            (self._a, self._b),
            self._vocabularies,
            strict=True,
        )
        for positions, tokens, vocabulary in sides:
            fields[positions] = vocabulary.decimals[tokens.ids]
        text_bounds = self._a.bounds + self._b.bounds
        separators = fields.view(np.uint8)[7::8]
        separators[:] = ord(",")
        separators[a_positions[self._a_cuts[1:] - 1]] = ord("|")
        separators[b_positions[self._b_cuts[1:] - 1]] = ord(";")
        separators[text_bounds[text_bounds > 0] - 1] = 0
        texts = np.split(fields, text_bounds[1:-1])
        return pa.array(
            [text.tobytes().translate(None, b"\0") for text in texts], pa.string()
        )

    def _irregular_links(self, group_ids: np.ndarray) -> TokenLinks:
        """Cross join each group's A and B ids, deduplicating large groups so long misaligned repeats stay cheap."""
        a_sizes = self._a_sizes[group_ids]
        b_sizes = self._b_sizes[group_ids]
        is_large = a_sizes * b_sizes > _MAX_UNMERGED_LINKS
        a_ids, a_counts, a_sizes = _get_group_members(
            self._a.ids, self._a_cuts[group_ids], a_sizes, is_large
        )
        b_ids, b_counts, b_sizes = _get_group_members(
            self._b.ids, self._b_cuts[group_ids], b_sizes, is_large
        )
        fanout = np.repeat(b_sizes, a_sizes)
        left = run_indices(fanout)
        right = concat_ranges(
            np.repeat(counts_to_bounds(b_sizes)[:-1], a_sizes), fanout
        )
        bounds = counts_to_bounds(a_sizes * b_sizes)[
            np.searchsorted(group_ids, self._bounds)
        ]
        return TokenLinks(
            a_ids[left], b_ids[right], a_counts[left] * b_counts[right], bounds
        )

    def links(self, a_to_b: np.ndarray) -> tuple[Tokens, TokenLinks]:
        """Return the A ids of groups that match one-to-one under ``a_to_b``, and the links of all other groups."""
        first_a = self._a.ids[self._a_cuts[:-1]]
        first_b = self._b.ids[self._b_cuts[:-1]]
        # Mapped tokens have identical bytes, so a group that starts with such a pair contains nothing else.
        is_exact_match = a_to_b[first_a] == first_b
        matched_groups = np.flatnonzero(is_exact_match)
        matched_tokens = Tokens(
            first_a[matched_groups], np.searchsorted(matched_groups, self._bounds)
        )
        return matched_tokens, self._irregular_links(np.flatnonzero(~is_exact_match))
