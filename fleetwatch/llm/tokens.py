"""Tokenize whole texts inside Spark tasks, with each distinct word piece encoded once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters up to U+00FF: letters, digits and other numbers.  Their classes never change.
LETTER, NUMBER = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾"
SPACES = r"\s\v\x{85}\x{a0}"
# Where byte-level BPE vocabularies of this family cut a text before merging, as Arrow's and as Python's patterns.
CUTS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACES}{LETTER}{NUMBER}]+|[{SPACES}]"
PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^\s{LETTER}{NUMBER}]+|\s+(?!\S)|\s+")
BEYOND = re.compile("[^\x00-\xff]")
# Words that Arrow's patterns can't cut: characters beyond U+00FF, or several of white space in a row.
ODD = rf"[^\x00-\x{{ff}}]|[{SPACES}][{SPACES}]"
# Texts with white space before a space, or with control characters, are encoded in one go.
UNEVEN = r"[\s\v\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] |[\x00-\x08\x0e-\x1f]"
CUT = "\x01"
# Byte-level vocabularies write bytes that don't print as the characters from U+0100 on.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
ALPHABET = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTED)}


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """The ids that a tokenizer file gives for whole texts, special tokens not added.

    A text is cut before its spaces and at the borders between letters, digits and
    signs, where the tokenizer cuts it anyway, and only pieces not met lately are
    encoded.  At most ``limit`` pieces are remembered, so memory is bounded.
    """

    def __init__(self, path: str, limit: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.folds = self.tokenizer.normalizer is not None  # lower case, white space dropped
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.limit = limit

    def _pieces(self, words: pa.Array) -> pa.ListArray:
        """The pieces of each word, after an empty one."""
        cut = pc.replace_substring_regex(pc.utf8_lower(words) if self.folds else words, CUTS, CUT + r"\0")
        odd = pc.match_substring_regex(words, ODD)
        if pc.any(odd).as_py():
            apart = [[w] if BEYOND.search(w) else PIECE.findall(w.lower() if self.folds else w) for w in words.filter(odd).to_pylist()]
            cut = pc.replace_with_mask(cut, odd, pa.array([CUT + CUT.join(pieces) for pieces in apart]))
        return pc.split_pattern(cut, CUT)

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces.  Runs of letters are never cut further, so they go straight to the model."""
        merge, code, other = self.tokenizer.model.tokenize, self.dtype.char, []
        for piece in pieces:
            plain = piece.isascii()
            if not piece.lstrip(" ").isalpha() or not plain and BEYOND.search(piece):
                other.append(piece)
                continue
            symbols = piece.replace(" ", "Ġ") if plain else piece.encode().decode("latin-1").translate(ALPHABET)
            self.known[piece] = array(code, [token.id for token in merge(symbols)]).tobytes()
        for k in range(0, len(other), 512):
            part = other[k : k + 512]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, self.dtype)
            ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(part)), side="right")
            start = 0
            for piece, end in zip(part, ends.tolist()):
                self.known[piece] = ids[start:end].tobytes()
                start = end

    def _ids(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of different pieces."""
        texts = pieces.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        if len(self.known) > self.limit:
            self.known.clear()
        self._learn([p for p in texts if p not in self.known])
        found = [self.known[p] for p in texts]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) // self.dtype.itemsize
        return _lists(np.concatenate([[0], ends]), pa.array(np.frombuffer(b"".join(found), self.dtype)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and the number of ids of each text."""
        uneven = pc.match_substring_regex(texts, UNEVEN)
        even = pc.if_else(uneven, "", texts)
        # a space belongs to the word after it, unless the vocabulary has no white space
        words = pc.split_pattern(even, " ") if self.folds else pc.split_pattern(pc.replace_substring(even, " ", CUT + " "), CUT)
        coded = words.flatten().dictionary_encode()
        pieces = self._pieces(coded.dictionary)
        parts = pieces.flatten().dictionary_encode()
        lists = _joined(pieces.offsets, self._ids(parts.dictionary).take(parts.indices))
        taken = _joined(words.offsets, lists.take(coded.indices))
        ids, counts = taken.flatten().to_numpy(), taken.value_lengths().to_numpy()
        if not pc.any(uneven).as_py():
            return ids, counts
        ends = np.cumsum(counts)
        parts = [ids[a:b] for a, b in zip(ends - counts, ends)]
        for row in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)).tolist():
            parts[row] = np.array(self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids, self.dtype)
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))


def _lists(borders: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), values)


def _joined(offsets: pa.Array, lists: pa.ListArray) -> pa.ListArray:
    """Neighbouring lists made one, from each of ``offsets`` to the next."""
    borders = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(), dtype=np.int64)])
    return _lists(borders[offsets.to_numpy() - offsets[0].as_py()], lists.flatten())


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, kept from task to task."""
    return Encoder(path)


def forget() -> None:
    """Give back what this worker keeps from tokenizing, before it turns to other work."""
    encoder.cache_clear()
    pa.default_memory_pool().release_unused()


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 12 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of about ``most`` bytes in ``column``, so that long texts don't add up."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()) // most
        starts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts[:-1], starts[1:]):
            yield batch.slice(a, b - a)


def encode_documents(batch: pa.RecordBatch, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a batch's texts, each closed by ``end_id``, and the start of each text's ids, plus the end."""
    ids, counts = encoder(path).encode(batch["text"])
    ends = np.cumsum(counts)
    starts = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
    return np.insert(ids, ends, end_id), starts
