"""Token ids of many texts, encoding each distinct word once.

Merging letters into tokens is the slow part of a byte-pair encoding, and most
words of a corpus repeat.  Texts are cut at places where the tokenizer itself
always cuts; equal parts are found with numpy and only new ones are encoded.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

from revlens.llm.blocks import Block, text_blocks
from revlens.llm.hashing import BYTE_VALUES, Sequence

#: Distinct parts that a Python worker remembers at most; it then starts afresh.
REMEMBERED = 2_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_GRAPH = np.zeros(256, bool)
_GRAPH[33:127] = True
#: ASCII marks.  An apostrophe isn't one: it may belong to the letters behind it.
_MARK = _GRAPH & ~_LETTER
_MARK[[*range(48, 58), 39]] = False


def cuts(block: Block) -> np.ndarray:
    """Where parts begin: at words, marks, line ends and documents.

    No token of a tokenizer that keeps letters, digits, marks and white space
    apart, but for one space before a word, reaches across these places.
    """
    data = np.concatenate([np.zeros(2, np.uint8), block.data, np.zeros(2, np.uint8)])
    here, before, after = data[2:-2], data[1:-3], data[3:-1]
    # The letters from U+00C0 to U+00FF are 0xC3 and another byte; two of those are signs.
    sign = (after == 0x97) | (after == 0xB7)
    letter = _LETTER[here] | ((here == 0xC3) & ~sign)
    letter_before = _LETTER[before] | ((data[:-4] == 0xC3) & (before != 0x97) & (before != 0xB7))
    cut = (here == 32) & (_GRAPH[after] | (after == 0xC3))
    cut |= _MARK[here] & letter_before
    cut |= letter & _MARK[before]
    cut |= (here == 10) & (_GRAPH[before] | letter_before)
    cut |= (before == 10) & (_GRAPH[here] | (here == 0xC3))
    cut[block.starts[block.ends > block.starts]] = True
    return np.flatnonzero(cut)


class _Letters(dict):
    """How a tokenizer writes each character before it merges: byte-level ones spell UTF-8 in other letters."""

    def __init__(self, splitter):
        self.splitter = splitter

    def __missing__(self, code: int) -> str:
        found = self.splitter.pre_tokenize_str(chr(code))
        self[code] = found[0][0] if found else chr(code)
        return self[code]


class WordEncoder:
    """Encodes like ``tokenizer.encode(text, add_special_tokens=False)``.

    The string of an added token, such as an end mark, gives that token's id.  A
    text with such a string is encoded as a whole.
    """

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(file)
        self.normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if splitter is None or [len(splitter.pre_tokenize_str(t)) for t in ("aéb", "ab.,", "a b", ".\na")] not in (
                [1, 2, 2, 3], [1, 2, 2, 2]):
            raise ValueError(f"{file} has tokens that reach across words; parts can't be encoded one by one")
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(t.normalized for t in added):
            raise ValueError(f"{file} has added tokens that stand for normalized text; they can't be looked up in raw texts")
        self.added = [t.content.encode() for t in added]
        # Words go to the model without a search for added tokens, unless one could be a word.
        self.wordlike = any(t.content.strip().isalpha() for t in added)
        self.letters = _Letters(splitter)
        self.lowers = self.normalizer is not None and self.normalizer.normalize_str("aB") == "ab"
        self.forget()

    def forget(self) -> None:
        self.keys, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, parts: list[str]) -> None:
        """Remember the ids of new parts, given with their sorted keys."""
        ids: list[list[int] | None] = []
        slow = []
        for part in parts:
            letters = part[1:] if part[0] == " " else part
            if letters.isalpha() and not self.wordlike and (self.normalizer is None or self.lowers and part.isascii()):
                word = letters.lower() if self.lowers else part
                ids.append([t.id for t in self.tokenizer.model.tokenize(word.translate(self.letters))])
            else:
                slow.append(len(ids))
                ids.append(None)
        for i, e in zip(slow, self.tokenizer.encode_batch_fast([parts[i] for i in slow], add_special_tokens=False)):
            ids[i] = e.ids
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        begin = len(self.pool) + np.cumsum(count) - count
        self.pool = np.append(self.pool, np.fromiter((x for one in ids for x in one), np.uint32, int(count.sum())))
        at = np.searchsorted(self.keys, keys)
        self.keys, self.begin, self.count = (np.insert(old, at, new) for old, new in (
            (self.keys, keys), (self.begin, begin), (self.count, count)))

    def _starts(self, block: Block) -> np.ndarray:
        """Where parts begin; a text with an added token is one part."""
        start = cuts(block)
        raw = block.data.tobytes()
        found = [m.start() for token in self.added if token in raw for m in re.finditer(re.escape(token), raw)]
        if not found:
            return start
        whole = np.zeros(len(block.ids), bool)
        whole[block.doc_of(np.array(found))] = True
        doc = block.doc_of(start)
        return start[~whole[doc] | (start == block.starts[doc])]

    def encode(self, block: Block, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's texts, each with ``end_id`` behind it, and where each text's ids end."""
        start = self._starts(block)
        stop = np.append(start[1:], len(block.data))
        keys, first, index = np.unique(Sequence(BYTE_VALUES[block.data]).spans(start, stop[:len(start)]),
                                       return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = first[np.append(self.keys, np.uint64(0))[at] != keys] if len(self.keys) else first
        if len(new):
            raw = block.data.tobytes()
            self._learn(keys[index[new]], [raw[a:b].decode() for a, b in zip(start[new].tolist(), stop[new].tolist())])
        known = np.searchsorted(self.keys, keys)[index]
        count = self.count[known]
        total = int(count.sum())
        flat = self.pool[np.repeat(self.begin[known] - np.cumsum(count) + count, count) + np.arange(total)]
        per_text = np.bincount(block.doc_of(start), weights=count, minlength=len(block.ids)).astype(np.int64)
        out = np.full(total + len(per_text), end_id, np.uint32)
        out[np.arange(total) + np.repeat(np.arange(len(per_text)), per_text)] = flat
        return out, np.cumsum(per_text + 1)


@functools.lru_cache(maxsize=2)
def word_encoder(file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; it keeps its words from task to task."""
    return WordEncoder(file)


def encoded(batches, file: str, end_id: int, block_bytes: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, all token ids, where each document's end) for blocks of (doc_id, text) batches.

    Encoding takes about fifty times the memory of a block, and a worker keeps much of it for its later tasks.
    """
    for block in text_blocks(batches, block_bytes):
        yield block.ids, *word_encoder(file).encode(block, end_id)
