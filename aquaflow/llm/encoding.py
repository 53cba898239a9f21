"""Token ids of whole texts, with each distinct word encoded once.

For vocabularies of the word-end kind, whose rules never cross white space, a
text's ids are its words' ids in a row.  Words repeat far more often than
texts, so a task keeps the ids of the words it has met.
"""

from __future__ import annotations

import codecs
import os
import string
import sys
from array import array

from tokenizers import Tokenizer

#: Words whose ids a task keeps; beyond it the memory starts anew.
KEPT_WORDS = 500_000

#: Marks that may follow a word; the vocabulary's rules split them off as one piece.
_MARKS = string.punctuation.replace("'", "")
#: Byte-level vocabularies write unprintable bytes as the characters from 256 on.
_HIDDEN = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
_BYTE_TEXT = "".join(chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))
#: Characters that Python splits at and the vocabulary's rules don't.
_OTHER_SPACES = "\x1c\x1d\x1e\x1f"


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class WordEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, path: str, plain_specials: bool = False):
        """``plain_specials``: strings of special tokens in a text are ordinary text."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        return packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        core = word.rstrip(_MARKS)
        if not core.isalpha():
            return self._piece(word)
        text = core.lower()
        if not core.isascii():
            if max(core) > "ɏ" or "İ" in core:
                return self._piece(word)
            text = codecs.charmap_decode(text.encode(), "strict", _BYTE_TEXT)[0]
        ids = packed([t.id for t in self.model.tokenize(text)])
        if len(core) == len(word):
            return ids
        marks = word[len(core):]
        if marks not in self.known:
            self.known[marks] = self._piece(marks)
        return ids + self.known[marks]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if any(c in text for c in _OTHER_SPACES):
            return self._piece(text)
        words = text.split()
        known = self.known
        ids = list(map(known.get, words))
        if None in ids:
            if len(known) > KEPT_WORDS:
                known.clear()
            at = -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                word = words[at]
                ids[at] = known.get(word) or known.setdefault(word, self._word(word))
        return b"".join(ids)


_ENCODERS: dict[tuple[str, bool], WordEncoder] = {}


def encoder(path: str, plain_specials: bool = False) -> WordEncoder:
    """The worker's encoder for a vocabulary file; later tasks find its words known."""
    key = path, plain_specials
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(path, plain_specials)
    return _ENCODERS[key]
