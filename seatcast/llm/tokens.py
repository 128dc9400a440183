"""Token ids of whole texts, encoded word by word from a cache.

The word-level vocabulary drops white space and never joins two words, so a text's ids
are the ids of its words in order. Words repeat far more often than texts, which makes
one lookup per word several times as fast as encoding each text. A special token's name
inside a text becomes that token's id, as the tokenizers library does by default.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words that an encoder's cache holds at most; it then starts anew. The ids stay the same.
CACHED_WORDS = 600_000
#: Bytes up to which a word is cached.
CACHED_LENGTH = 64

#: Letters whose lower case and composed form are themselves, and one closing mark: such
#: words need no normalising, and the vocabulary's model splits them directly.
_PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,|]?)")


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the others follow from code point 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes UTF-8 texts into arrays of unsigned 16-bit ids."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known: dict[bytes, bytes] = {}

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if plain := _PLAIN.fullmatch(text.lower() if text.isascii() else text):
            ids = [t.id for part in plain.groups() if part
                   for t in self.model.tokenize(part.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint16).tobytes()

    def encode(self, text: bytes) -> np.ndarray:
        known, words = self.known, text.split()
        try:
            return np.frombuffer(b"".join([known[w] for w in words]), np.uint16)
        except KeyError:
            pass
        parts = []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) <= CACHED_LENGTH:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    known[word] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.uint16)


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """This process's encoder: the tasks that a worker runs in turn share its cache."""
    return WordEncoder(path)
