"""Token ids of text batches, each different word tokenized once per worker.

For tokenizers that drop white space and ignore case, as word-end BPE does:
a text's ids are then the ids of its words in a row.  Words also end where an
ASCII letter or digit meets a stop mark, since such tokenizers never join the
two; "word", "Word" and "word," share one lookup.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from reportkit.llm.words import Words, read_words

# Every worker process has a cache of its own, so it is kept to some 30 MB: frequent
# words are soon back after a fresh start, and rare ones gain nothing from being kept.
SLOTS = 1 << 20
POOL_TOKENS = 1 << 21     # ids kept by a worker before it starts afresh
JOINED_WORDS = 256
SPECIAL = b"<|"           # begins a special token, whose case counts

_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,!?;:")] = True


class WordTokens:
    """Ids of words, looked up by hash; what is not there yet is tokenized and kept."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"    # Spark runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        separator = self.tokenizer.encode("\x01", add_special_tokens=False).ids
        self.separator = separator[0] if len(separator) == 1 else None
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.at = np.zeros(SLOTS, np.int32)
        self.sizes = np.zeros(SLOTS, np.int32)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has; ordinary words go
        through the tokenizer many at a time."""
        if self.separator is None or any("\x01" in w for w in words):
            each = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
            return np.concatenate([np.empty(0, np.uint32), *each]), np.array([len(x) for x in each])
        parts = [" \x01 ".join(words[i:i + JOINED_WORDS]) + " \x01"
                 for i in range(0, len(words), JOINED_WORDS)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(
            parts, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.separator)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _add(self, words: list[str], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = self._tokenize(words)
        at = self.used + np.cumsum(sizes) - sizes
        end = self.used + int(sizes.sum())
        if end > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(end, len(self.pool)), np.uint32)])
        self.pool[self.used:end] = ids
        self.used = end
        slot = (hashes % np.uint64(SLOTS)).astype(np.int64)
        # One word wins a slot that several want; the assignments below agree on which.
        _, last = np.unique(slot[::-1], return_index=True)
        last = len(slot) - 1 - last
        self.keys[slot[last]], self.at[slot[last]], self.sizes[slot[last]] = hashes[last], at[last], sizes[last]
        return at, sizes

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin and end."""
        data = words.data
        cut = np.flatnonzero(_STOP[data[1:]] & _ALNUM[data[:-1]]) + 1
        starts = np.sort(np.concatenate([words.starts, cut]))
        ends = np.sort(np.concatenate([words.ends, cut]))
        edges = np.append(words.starts, len(data))[words.first]
        first = np.searchsorted(starts, edges)
        pieces = Words(words.row, data, starts, ends, first, words.offsets)
        hashes = pieces.hashes(lower=SPECIAL not in data.tobytes())
        if self.used > POOL_TOKENS:
            self._clear()
        different, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        slot = (different % np.uint64(SLOTS)).astype(np.int64)
        at, sizes = self.at[slot], self.sizes[slot]
        new = np.flatnonzero(self.keys[slot] != different)
        if len(new):
            content = data.tobytes()
            texts = [content[starts[i]:ends[i]].decode() for i in sample[new]]
            at[new], sizes[new] = self._add(texts, different[new])
        lengths = sizes[which].astype(np.int64)
        begin = np.cumsum(lengths) - lengths
        ids = self.pool[np.repeat(at[which] - begin, lengths) + np.arange(lengths.sum())]
        return ids, np.append(begin, len(ids))[first]


@lru_cache(maxsize=2)
def word_tokens(definition: str) -> WordTokens:
    """The tokenizer of this worker process, with what it has seen so far."""
    return WordTokens(definition)


def text_ids(texts: pa.Array, definition: str) -> Iterator[np.ndarray]:
    """Token ids of each text of a string column; a missing text has none."""
    tokens = word_tokens(definition)
    for words in read_words(texts):
        ids, bounds = tokens.encode(words)
        for begin, end in zip(bounds[:-1], bounds[1:]):
            yield ids[begin:end]
