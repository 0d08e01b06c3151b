"""Token ids of whole texts, encoded word by word with a memory of recent words.

The tokenizer drops white space and never merges across it, so a text's ids are those of
its white-space-separated parts in a row. Most parts recur, which saves most of the work.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from churnscope.llm.words import SPACES, Texts, word_hashes, word_starts

REMEMBERED = 600_000

#: Characters that normalise to themselves but for case: ASCII, Latin letters with accents, dashes and quotes.
_PLAIN = re.compile("[\\n\x21-\x7eÀ-ſ‐-‧]*")
_LETTERS = "a-zß-öø-ſ"

#: Byte-level vocabularies write visible Latin-1 bytes as themselves and the others from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {byte: 0x100 + k for k, byte in enumerate(sorted({*range(256)} - _VISIBLE))}


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Rows:
    """Integer rows of different lengths, stored end to end."""

    def __init__(self):
        self.begins = self.lengths = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.int32)

    def add(self, lengths: np.ndarray, values: np.ndarray) -> None:
        self.begins = np.concatenate([self.begins, len(self.values) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.values = np.concatenate([self.values, values.astype(np.int32, copy=False)])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the given rows in a row, and where each row ends."""
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        at = np.repeat(self.begins[rows] - (ends - lengths), lengths)
        at += np.arange(len(at))
        return self.values[at], ends


class TextEncoder:
    """Encodes columns of texts with the tokenizer file at `path`.

    The file must define a BPE tokenizer that lower-cases, drops white space and splits by a
    pattern. Parts in plain Latin letters are split here and go to the BPE model piece by
    piece; all others, and special tokens, go through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = re.compile("\n|" + pattern.replace(r"\p{L}", _LETTERS).replace(r"\p{N}", "0-9")).findall
        self.special = [token["content"] for token in spec["added_tokens"]]
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[int, int] = {}
        self.part_ids = _Rows()
        self.pieces: dict[str, list[int]] = {}

    def _is_plain(self, text: str) -> bool:
        return _PLAIN.fullmatch(text) is not None and not any(token in text for token in self.special)

    def _piece(self, piece: str) -> list[int]:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
        self.pieces[piece] = ids = [token.id for token in self.tokenizer.model.tokenize(letters)]
        return ids

    def _encode_plain(self, parts: list[str]) -> list[list[int]]:
        known, rows, row = self.pieces.get, [], []
        for piece in self.split("\n".join(parts).lower() + "\n"):
            if piece == "\n":
                rows.append(row)
                row = []
            else:
                row += known(piece) or self._piece(piece)
        return rows

    def _learn(self, parts: list[str]) -> None:
        if self._is_plain("\n".join(parts)):
            rows = self._encode_plain(parts)
        else:
            plain = [part for part in parts if self._is_plain(part)]
            other = [part for part in parts if not self._is_plain(part)]
            known = dict(zip(plain, self._encode_plain(plain))) if plain else {}
            known |= zip(other, (e.ids for e in self.tokenizer.encode_batch(other, add_special_tokens=False)))
            rows = [known[part] for part in parts]
        self.part_ids.add(*_flat(rows))

    def _parts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The part numbers of all texts in a row, and each text's bounds in them."""
        if len(self.numbers) > REMEMBERED or len(self.pieces) > REMEMBERED:
            self._forget()
        hashes, bounds = word_hashes(texts, fold_case=False)
        distinct, first, part = np.unique(hashes, return_index=True, return_inverse=True)
        known = self.numbers.get
        numbers = np.fromiter((known(key, -1) for key in distinct.tolist()), np.int64, len(distinct))
        fresh = np.flatnonzero(numbers < 0)
        if len(fresh):
            starts = word_starts(texts)
            begins = starts[first[fresh]].tolist()
            ends = np.append(starts, len(texts.data))[first[fresh] + 1]
            ends = np.minimum(ends, texts.bounds[np.searchsorted(texts.bounds, starts[first[fresh]], side="right")]).tolist()
            data = texts.data.tobytes()
            self._learn([data[begin:end].rstrip(SPACES).decode() for begin, end in zip(begins, ends)])
            numbers[fresh] = np.arange(len(self.numbers), len(self.numbers) + len(fresh))
            self.numbers.update(zip(distinct[fresh].tolist(), numbers[fresh].tolist()))
        return numbers[part], bounds

    def counts(self, texts: Texts) -> np.ndarray:
        """Number of ids of each text."""
        numbers, bounds = self._parts(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self.part_ids.lengths[numbers])])[bounds])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's bounds in them."""
        numbers, bounds = self._parts(texts)
        values, ends = self.part_ids.take(numbers)
        return values, np.concatenate([[0], ends])[bounds]


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return lengths, np.fromiter((value for row in rows for value in row), np.int32, int(lengths.sum()))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file, so that tasks share what it remembers."""
    return TextEncoder(path)
