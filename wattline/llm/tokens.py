"""Token ids of whole texts from a ``tokenizers`` file, one word at a time.

For a tokenizer that drops white space, the ids of a text are those of its
words in order.  Corpora repeat words far more often than texts, so each
worker process encodes a distinct word once and keeps its ids.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa

from .words import ranges, split_words

# Words whose ids one worker process keeps; the store starts afresh beyond it.
MAX_KEPT_WORDS = 400_000
ENDINGS = ".,"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file: other content, other version."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


class WordTokenizer:
    """Encodes batches of texts with a tokenizer whose pre-tokenizer drops
    white space and splits letters from punctuation (word-end BPE)."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kept: dict[str, bytes] = {}

    def _letters(self, word: str) -> bytes:
        """Ids of a word of ASCII letters, which is one piece for the model."""
        word = word.lower()
        ids = self.kept.get(word)
        if ids is None:
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()
            self.kept[word] = ids
        return ids

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if len(self.kept) > MAX_KEPT_WORDS:
            self.kept = {}
        kept, out, rest = self.kept, [], []
        for i, word in enumerate(words):
            ids = kept.get(word)
            if ids is None:
                stem = word.rstrip(ENDINGS)
                if stem.isascii() and stem.isalpha():
                    ending = word[len(stem):]
                    ids = self._letters(stem)
                    if ending:
                        if ending not in kept:
                            kept[ending] = self._encode([ending])[0]
                        ids += kept[ending]
                else:
                    rest.append(i)
            out.append(ids)
        for i, ids in zip(rest, self._encode([words[i] for i in rest])):
            out[i] = kept[words[i]] = ids
        return out

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _parts(self, texts: pa.Array):
        words = split_words(texts)
        parts = self._word_ids(words.distinct.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        each = sizes[words.codes]
        total = np.concatenate([[0], np.cumsum(each)])
        return words, parts, sizes, each, total[words.bounds]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text (null counts as empty)."""
        return np.diff(self._parts(texts)[-1])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(bounds, ids)``: text ``i`` has the ids ``ids[bounds[i]:bounds[i + 1]]``."""
        words, parts, sizes, each, bounds = self._parts(texts)
        flat = np.frombuffer(b"".join(parts), "<u4")
        starts = np.cumsum(sizes) - sizes
        return bounds, flat[ranges(starts[words.codes], each)]


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
