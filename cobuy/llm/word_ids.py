"""Token ids of whole texts from a tokenizer whose tokens never span white space.

Such a tokenizer gives a word the same ids wherever it stands. So each distinct
word of a slice is encoded once, by the tokenizers library, and the texts' ids
are put together from those. Words met before are remembered within bounds, for
as long as the Python worker lives.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from cobuy.llm.words import split_words

REMEMBERED = 300_000
SLICE_BYTES = 8 << 20


#: Latin letters, in composed form, with or without closing punctuation.
LATIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
#: The printable character that stands for each byte in the vocabulary of a byte-level BPE.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_MARKS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class WordEncoder:
    """Encodes texts word by word; ``path`` is a tokenizer file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # plain words may go straight to the BPE model if the steps before it only fold their case
        samples = ["Word", "straße,", "ÉCOLE", "naïve...", "x", "We're", "end?!"]
        self.direct = all(self._encode_latin(m) == self._encode_fully([w])[0] for w in samples if (m := LATIN.fullmatch(w)))

    def _encode_fully(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_latin(self, match: re.Match) -> bytes:
        tokenize = self.tokenizer.model.tokenize
        letters = match[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_MARKS)
        tokens = tokenize(letters) + tokenize(match[2]) if match[2] else tokenize(letters)
        return array("I", [t.id for t in tokens]).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words. Of two generations of words, the older goes when the other is full."""
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        found, others = list(map(recent.get, words)), []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            word = words[i]
            ids = older.get(word)
            if ids is None:
                match = LATIN.fullmatch(word) if self.direct else None
                if not match:
                    others.append(i)
                    continue
                ids = self._encode_latin(match)
            found[i] = recent[word] = ids
        for part in (others[i:i + 5000] for i in range(0, len(others), 5000)):
            for i, ids in zip(part, self._encode_fully([words[i] for i in part])):
                found[i] = recent[words[i]] = ids
        return found

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, ``end`` after each text, and where each text's ids start (one more than texts)."""
        codes, starts, vocabulary = split_words(texts)
        parts = [*self._encode_words(vocabulary.to_numpy(zero_copy_only=False).tolist()), np.uint32(end).tobytes()]
        flat = np.frombuffer(b"".join(parts), np.uint32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        codes = np.insert(codes, starts[1:], len(parts) - 1)
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        places = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - lengths), lengths)
        places += np.arange(len(places))
        return flat[places], np.concatenate(([0], ends))[starts + np.arange(len(starts))]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for ``path``, kept from task to task."""
    return WordEncoder(path)
