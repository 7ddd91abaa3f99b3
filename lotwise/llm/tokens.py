"""Token ids of whole texts, with each distinct word tokenized once per worker."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

MAX_KNOWN_WORDS = 1_000_000
MARKS = ".,;:!?"


class WordTokenizer:
    """Ids of a tokenizer that drops white space, ignores case and never joins words across it.

    ``encode`` gives exactly the ids that the tokenizer gives for the whole text, as little-endian
    unsigned 32-bit integers. It looks up the text's words in a bounded cache; texts with control
    characters or special-token strings go to the tokenizer as they are.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}
        self._marks = {m: self._direct([m])[0] for m in MARKS}
        self._zero = int(np.frombuffer(self._direct(["0"])[0], "<u4")[0])

    def _direct(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        if len(self._known) > MAX_KNOWN_WORDS:
            self._known.clear()
        marked = {w for w in words if w[-1] in MARKS and w[:-1].isalpha()}
        plain = {w for w in words if w.isalpha()} | {w[:-1] for w in marked if w[:-1] not in self._known}
        rest = [w for w in words if w not in marked and w not in plain]
        self._known.update(zip(rest, self._direct(rest)))
        plain = list(plain)
        for i in range(0, len(plain), 1000):  # letters only, so a 0 between two words is never part of one
            block = plain[i : i + 1000]
            ids = np.frombuffer(self._direct([" 0 ".join(block)])[0], "<u4")
            cuts = np.flatnonzero(ids == self._zero)
            starts, ends = [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)]
            self._known.update((w, ids[a:b].tobytes()) for w, a, b in zip(block, starts, ends, strict=True))
        self._known.update((w, self._known[w[:-1]] + self._marks[w[-1]]) for w in marked)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        split: list[list[str] | None] = []
        texts = list(texts)
        for text in texts:
            if "<|" in text or any(c in text for c in "\x1c\x1d\x1e\x1f"):
                split.append(None)
                continue
            try:
                text.encode("latin-1")
                text = text.lower()
            except UnicodeEncodeError:
                pass  # lower-casing may depend on more than one character here: left to the tokenizer
            split.append(text.split())
        known = self._known
        if new := {w for words in split if words for w in words if w not in known}:
            if len(known) > MAX_KNOWN_WORDS:
                new = {w for words in split if words for w in words}
            self._learn(new)
        return [self._direct([text])[0] if words is None else b"".join(map(known.__getitem__, words))
                for text, words in zip(texts, split)]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker process's tokenizer: later tasks find the words that earlier ones have learned."""
    return WordTokenizer(definition)
