"""Token ids of whole texts, tokenising each distinct white-space-free chunk once per Python worker.

The vocabulary drops white space and never merges across it, so a text's ids are the ids of its
chunks in order.  Natural text repeats its chunks, which makes a bounded memo several times faster
than encoding every text afresh.
"""

from __future__ import annotations

import json
import os

import numpy as np
import regex
from tokenizers import Tokenizer

from kestrel.llm.memo import Memo

#: Python's ``str.split`` takes these for white space, the tokenizer does not.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Letters that are already composed and whose lower case does not depend on their neighbours.
_PLAIN = regex.compile(r"[!-~¡-¬®-įı-ɏ]+")


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ChunkTokens(Memo):
    """Maps a chunk without white space to its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.letters = _byte_letters()
        self.model = self.tokenizer.model
        self.pieces: dict[str, bytes] = {}

    def clear(self) -> None:
        super().clear()
        self.pieces.clear()

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            spelled = "".join(map(self.letters.__getitem__, piece.encode()))
            found = np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
            self.pieces[piece] = found
        return found

    def __missing__(self, chunk: str) -> bytes:
        self.make_room()
        if _PLAIN.fullmatch(chunk):
            ids = b"".join(map(self._piece, self.split(chunk.lower())))
        else:
            ids = self._encode(chunk)
        if len(chunk) <= 100:
            self[chunk] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The ids of a whole text, equal to encoding it in one call without special tokens."""
        if any(s in text for s in _SEPARATORS):
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.split()))


_loaded: dict[tuple[str, float], ChunkTokens] = {}


def chunk_tokens(path: str) -> ChunkTokens:
    """The memo of this Python worker for the vocabulary at ``path``; it outlives single tasks."""
    key = (path, os.path.getmtime(path))
    if key not in _loaded:
        _loaded[key] = ChunkTokens(path)
    return _loaded[key]
