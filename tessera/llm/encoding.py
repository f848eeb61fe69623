"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

SEPARATORS = re.compile("[\x1c-\x1f]")  # white space for Python, not for tokenizers
PROBE = "Two words, <b>3rd</b> l'été (x-ray)"


class TokenEncoder:
    """Encodes texts as unsigned ids of ``kind``, and remembers the ids of words.

    If white space leaves no trace in the ids, a text's ids are those of its
    words, so each word is encoded once in a while instead of every time.  Other
    tokenizers encode whole texts.  The memory starts anew at ``max_words``.
    """

    def __init__(self, path: str, max_words: int = 690_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        self.by_word = self.whole(PROBE) == b"".join(map(self.whole, PROBE.split()))

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def learn(self, words: list[str], together: int = 400) -> None:
        """Encode words, many in one text, and tell them apart by where their tokens begin."""
        for i in range(0, len(words), together):
            group = words[i:i + together]
            found = self.tokenizer.encode(" ".join(group), add_special_tokens=False)  # one at a time: its result is large
            ids = np.array(found.ids, self.kind).tobytes()
            size = self.kind().itemsize
            ends = np.cumsum([len(w) + 1 for w in group])
            cuts = (np.searchsorted([o[0] for o in found.offsets], ends) * size).tolist()
            begin = 0
            for word, end in zip(group, cuts):
                self.known[word] = ids[begin:end]
                begin = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens."""
        if not self.by_word:
            found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
            return [np.array(f.ids, self.kind).tobytes() for f in found]
        if len(self.known) > self.max_words:
            self.known = {}
        words = [None if SEPARATORS.search(t) else t.split() for t in texts]
        self.learn(list(set().union(*(w for w in words if w)).difference(self.known)))
        get = self.known.__getitem__
        return [self.whole(t) if w is None else b"".join(map(get, w)) for t, w in zip(texts, words)]


_encoders: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """The encoder of this process for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    return _encoders[path]
