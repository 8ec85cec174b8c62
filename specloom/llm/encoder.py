"""Caching wrapper for a pretrained tokenizer: distinct words are encoded once, then served by vectorized lookups."""

import unicodedata
from collections.abc import Sequence
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from specloom.llm.arrays import SpanHasher, concat_ranges, find_runs_from_breaks
from specloom.llm.batches import iter_blocks
from specloom.llm.characters import to_code_points, to_lower_case

ID_TYPE = np.dtype("<u4")

# How the tokenizer treats a character: dropped, lowercased within a word, used as a word boundary, or anything else.
_BLANK, _LETTER, _WORD_END, _OTHER = range(4)

# End of the Latin, Greek and Cyrillic blocks. Words with higher code points go through the full tokenizer pipeline.
_ALPHABET_CODE_POINT_LIMIT = 0x530

# Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# Use span hashes only for short spans, since collisions can be crafted for long ones.
_MAX_HASHED_SPAN_LENGTH = 64


class Encoder:
    """Caching encoder that produces the same token ids as the tokenizer, without adding special tokens.

    Character handling is detected by probing the tokenizer. Texts are encoded word by word only if it drops
    whitespace; otherwise they are encoded whole. The cache has ``2**slot_bits`` slots and is keyed by 64-bit hashes.
    """

    def __init__(self, tokenizer_json: bytes, slot_bits: int = 22):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " Two  words,\t1 2\n. .\r\n'll\x0b\u0301a\x0cé "
        per_word_ids = [
            token_id
            for word in probe.encode().split()
            for token_id in self._ids(word.decode())
        ]
        self.encodes_by_word = per_word_ids == self._ids(probe)
        self._roles = np.array(
            [*map(self._role, map(chr, range(_ALPHABET_CODE_POINT_LIMIT))), _OTHER],
            np.uint8,
        )

        self._slot_bits = slot_bits
        self._slots = np.zeros(
            2**slot_bits, [("key", np.uint64), ("start", np.int32), ("size", np.int32)]
        )
        self._pool = np.zeros(2 * len(self._slots), ID_TYPE)
        self._pool_size = 0

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids for each text."""
        if not self.encodes_by_word:
            return [np.array(self._ids(text), ID_TYPE) for text in texts]
        return [
            np.concatenate(parts)
            for parts in zip(*map(self._encode_by_word, iter_blocks(texts)))
        ]

    def _encode_by_word(self, texts: Sequence[str]) -> list[np.ndarray]:
        if self._pool_size > 2 * len(self._slots):
            self._slots[:], self._pool_size = 0, 0
        code_points, starts, ends, is_word = self._cut(
            to_code_points("\n".join(["", *texts, ""]))
        )
        pool_starts, sizes = self._look_up(code_points, starts, ends, is_word)
        text_ends = starts.searchsorted(
            np.cumsum([len(text) + 1 for text in texts], dtype=int)
        )
        return np.split(
            self._pool[concat_ranges(pool_starts, sizes)],
            np.append(0, sizes.cumsum())[text_ends],
        )[:-1]

    def _cut(self, code_points: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split into spans at whitespace and after letter-only words that follow whitespace; lowercase those words."""
        roles = self._roles.take(code_points, mode="clip")
        starts, lengths = find_runs_from_breaks(roles[1:] != roles[:-1])
        roles = roles[starts]
        follows_whitespace = np.roll(roles, 1) == _BLANK
        is_word = (
            (roles == _LETTER) & follows_whitespace & (np.roll(roles, -1) != _OTHER)
        )
        boundaries = np.flatnonzero(
            (roles == _BLANK) | follows_whitespace | np.roll(is_word, 1)
        )
        spans = np.flatnonzero(roles[boundaries] != _BLANK)
        code_points = np.where(
            is_word.repeat(lengths), to_lower_case(code_points), code_points
        )
        return (
            code_points,
            starts[boundaries[spans]],
            starts[boundaries[spans + 1]],
            is_word[boundaries[spans]],
        )

    def _look_up(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        is_word: np.ndarray,
    ) -> tuple:
        """Return each span's offset in the token id pool and its token count, encoding and caching misses first."""
        keys = SpanHasher(code_points).spans(starts, ends)
        text = code_points.tobytes().decode("utf-32-le")
        for span in np.flatnonzero(ends - starts > _MAX_HASHED_SPAN_LENGTH):
            keys[span] = xxh3_64_intdigest(code_points[starts[span] : ends[span]])
        entries = self._slots.take((keys >> (64 - self._slot_bits)).view(np.int64))
        misses = np.flatnonzero(entries["key"] != keys)
        _, first_indices, inverse_indices = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        uncached = misses[first_indices]

        tokenize = self._tokenizer.model.tokenize
        encoded = [
            (
                [token.id for token in tokenize(_to_byte_level(text[start:end]))]
                if is_alpha
                else self._ids(text[start:end])
            )
            for start, end, is_alpha in zip(
                starts[uncached].tolist(),
                ends[uncached].tolist(),
                is_word[uncached].tolist(),
            )
        ]
        entries[misses] = self._remember(keys[uncached], encoded)[inverse_indices]
        return entries["start"], entries["size"]

    def _remember(self, keys: np.ndarray, encoded: list[list[int]]) -> np.ndarray:
        entries = np.zeros(len(keys), self._slots.dtype)
        entries["key"], entries["size"] = keys, [*map(len, encoded)]
        entries["start"] = self._pool_size + entries["size"].cumsum() - entries["size"]
        start, self._pool_size = (
            self._pool_size,
            self._pool_size + entries["size"].sum(),
        )
        if self._pool_size > len(self._pool):
            self._pool = np.resize(self._pool, self._pool_size)
        self._pool[start : self._pool_size] = np.fromiter(
            chain.from_iterable(encoded), ID_TYPE
        )
        self._slots[keys >> (64 - self._slot_bits)] = entries
        return entries

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _role(self, character: str) -> int:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            return [
                part
                for part, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        if character.encode().isspace():
            return _BLANK
        if unicodedata.combining(character) or not (normalizer and pre_tokenizer):
            return _OTHER
        if pre_tokenize("{0}{0}a{0}".format(character)) == [
            _to_byte_level("{0}{0}a{0}".format(character.lower()[0]))
        ]:
            return _LETTER
        return (
            _WORD_END
            if pre_tokenize(f"a{character}a") == ["a", *pre_tokenize(f"{character}a")]
            else _OTHER
        )


def _to_byte_level(word: str) -> str:
    """Convert a word to its byte-level vocabulary representation."""
    return (
        word
        if word.isascii()
        else word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
    )
