"""Word-wise encoding with a public tokenizer file.

The tokenizer drops white space and never joins characters across it, so the ids of a text are the
ids of its white-space separated words in order.  Each task therefore encodes a word once and looks
it up afterwards, which is several times faster than encoding every text from scratch.
"""

from __future__ import annotations

import os
from array import array
from unicodedata import is_normalized

from tokenizers import Tokenizer, pre_tokenizers

WORD_TOKENIZER = "word_bpe_49k.json"
# Words kept by one task; beyond it the memo starts anew, so its memory does not follow the input.
MEMO_WORDS = 700_000
# Longer "words" (unbroken junk) are encoded each time instead of being kept.
MEMO_BYTES = 64

_encoders: dict[str, WordEncoder] = {}


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class WordEncoder(dict):
    """Maps a word's UTF-8 bytes to its token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self._full = Tokenizer.from_file(path)
        # Lower-case words of letters need neither normalising nor splitting: this skips both.
        self._plain = Tokenizer(self._full.model)
        self._plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(word) <= MEMO_BYTES:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        # A closing mark after an ASCII letter is a token run of its own.
        if len(word) > 1 and word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        text = word.decode("utf-8", "replace")
        if text.isascii():
            lower = text.lower()
            if lower.isalpha():
                return _packed(token.id for token in self._full.model.tokenize(lower))
        elif text.isalpha() and text.islower() and is_normalized("NFC", text):
            return _packed(self._plain.encode(text, add_special_tokens=False).ids)
        return _packed(self._full.encode(text, add_special_tokens=False).ids)

    def text_ids(self, text: bytes) -> bytes:
        """The ids of a whole text, four bytes each."""
        return b"".join(map(self.__getitem__, text.split()))


def _packed(ids) -> bytes:
    out = array("I", ids)
    if out.itemsize != 4:
        raise RuntimeError("token ids need 32-bit unsigned integers")
    return out.tobytes()


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
