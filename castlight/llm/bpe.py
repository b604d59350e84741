"""Byte-level BPE as a streaming transducer with bounded lookahead.

Whether two tokens stay apart can depend on text far to the right, but only
through a chain of merges of ever higher priority. The merge list therefore
fixes how many bytes are ever needed: ``ByteBPE.lookahead``. A token followed by
that many bytes is stable and can be emitted, so an unbroken run of any length
is encoded in windows of constant size, each starting where the last stable
token ended. Ordinary words are far shorter, and their ids are remembered.

The result equals that of the ``tokenizers`` library for the same file, for
vocabularies with the byte-level split pattern and no normalizer. Special tokens
written out in a text become their own ids, as they do there.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import regex
import tiktoken

# The byte-level pre-tokenizer's pieces.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# A piece never goes on from other characters into a space, so texts can be cut there.
_CUT = re.compile(r"(?<=\S)(?= )")
SPACE_BEFORE_SPACE = re.compile(r"\s ")

_BLOCK = 1 << 16       # characters of a text, or bytes of a long piece, handled at a time
_REMEMBERED = 300_000  # words whose ids are kept in each generation of the memory
_LONG_WORD = 64        # longer ones are not remembered


def _byte_symbols() -> dict[str, int]:
    """The vocabulary file's character for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Memory(dict):
    """Results of ``encode`` for recent words: two generations, the older one discarded whole."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode, self._older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.pop(word, None)
        if ids is None:
            ids = self._encode(word)
        if len(word) <= _LONG_WORD:
            if len(self) >= _REMEMBERED:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class ByteBPE:
    """Encoder and decoder for one vocabulary file in the ``tokenizers`` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols, vocab = _byte_symbols(), spec["model"]["vocab"]
        self._bytes = {i: bytes(symbols[c] for c in token) for token, i in vocab.items()}
        of_byte = {self._bytes[vocab[symbol]]: vocab[symbol] for symbol in symbols}
        self._first = [of_byte[bytes([b])] for b in range(256)]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        # Ranks by (left id, right id), the smallest merging first, and what each rank makes.
        self._ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._merged = [vocab[a + b] for a, b in pairs]
        self.lookahead = self._sufficient_lookahead()
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._bytes |= {i: text.encode() for text, i in self._special.items()}
        self._split_special = re.compile(
            "(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self.vocabulary = max(self._bytes) + 1
        self._words, self._pieces = _Memory(self._encode_word), _Memory(self._encode_match)

    def _sufficient_lookahead(self) -> int:
        """Bytes after a token beyond which no text can change it.

        A merge is kept from happening, or made possible, only by a merge of
        higher priority that takes the end of its right part. ``reach`` is the
        length of the longest such chain; merges come in order of priority, so
        one pass finds it.
        """
        parts = {self._merged[rank]: right for (_, right), rank in self._ranks.items()}
        longest: dict[int, int] = {}  # by the left part of the merges seen so far
        most = 0
        for left, right in self._ranks:
            reach, end = 0, right
            while end is not None:
                reach, end = max(reach, longest.get(end, 0)), parts.get(end)
            reach += len(self._bytes[right])
            longest[left] = max(longest.get(left, 0), reach)
            most = max(most, reach)
        return most + max(map(len, self._bytes.values()))

    def _merge_short(self, data: bytes) -> list[int]:
        ids, rank_of, merged = [self._first[b] for b in data], self._ranks, self._merged
        none = len(merged)
        ranks = [rank_of.get(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            ids[at:at + 2] = [merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of.get((ids[at - 1], ids[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of.get((ids[at], ids[at + 1]), none)
        return ids

    def _merge_long(self, data: bytes) -> list[int]:
        """The same merges in the same order, from a heap over a linked list."""
        ids, ranks, n = [self._first[b] for b in data], self._ranks, len(data)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:]))
                if pair in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, (left, right) = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has merged elsewhere
            ids[i], ids[j] = self._merged[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (ids[a], ids[b]) in ranks:
                    heapq.heappush(heap, (ranks[ids[a], ids[b]], a, (ids[a], ids[b])))
        return [i for i in ids if i >= 0]

    def _encode_piece(self, data: bytes) -> Iterator[list[int]]:
        """Ids of one piece, window by window, each emitted once it is stable."""
        if len(data) <= 32:
            yield self._merge_short(data)
            return
        at, window = 0, self.lookahead + _BLOCK
        while at + window < len(data):
            stable, end = [], at
            for i in self._merge_long(data[at:at + window]):
                if end + len(self._bytes[i]) > at + _BLOCK:
                    break
                stable.append(i)
                end += len(self._bytes[i])
            yield stable
            at = end
        yield self._merge_long(data[at:])

    def _encode_match(self, piece: str) -> bytes:
        return b"".join(struct.pack(f"<{len(ids)}I", *ids)
                        for ids in self._encode_piece(piece.encode()))

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join([self._pieces[match.group()] for match in PIECES.finditer(chunk)])

    def _encode_word(self, word: str) -> bytes:
        return self._encode_chunk(" " + word)

    def _encode_unspaced(self, text: str) -> Iterator[bytes]:
        """Ids of a long text that cannot be cut at spaces, a block at a time."""
        held, size = [], 0
        for match in PIECES.finditer(text):
            if len(piece := match.group()) <= _BLOCK:
                held.append(self._pieces[piece])
                size += len(piece)
            if len(piece) > _BLOCK or size > _BLOCK:
                yield b"".join(held)
                held, size = [], 0
            if len(piece) > _BLOCK:
                for ids in self._encode_piece(piece.encode()):
                    yield struct.pack(f"<{len(ids)}I", *ids)
        yield b"".join(held)

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        at = 0
        while at < len(text):
            cut = _CUT.search(text, at + _BLOCK)
            end = cut.start() if cut else len(text)
            block, at = text[at:end], end
            if len(block) > 2 * _BLOCK:
                yield from self._encode_unspaced(block)
            elif SPACE_BEFORE_SPACE.search(block):
                chunks = _CUT.split(block)
                yield b"".join(self._words[c[1:]] if c[:1] == " " else self._encode_chunk(c)
                               for c in chunks)
            else:
                first, *words = block.split(" ")
                yield self._encode_chunk(first) + b"".join(map(self._words.__getitem__, words))

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of ``text`` as little-endian 32-bit integers, in blocks as they become stable."""
        if not self._special or not any(token in text for token in self._special):
            yield from self._encode_plain(text)
            return
        for part in self._split_special.split(text):
            if part in self._special:
                yield np.array([self._special[part]], "<u4").tobytes()
            else:
                yield from self._encode_plain(part)

    def decode(self, blocks: Iterator[bytes]) -> Iterator[str]:
        """Text of the ids in ``blocks``; a character may begin in one and end in the next.

        Bytes that are not valid UTF-8 become U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for block in blocks:
            ids = np.frombuffer(block, "<u4").tolist()
            yield machine.decode(b"".join(map(self._bytes.__getitem__, ids)))
        yield machine.decode(b"", final=True)


    def compiled(self) -> tiktoken.Encoding:
        """The same vocabulary as a compiled encoder, for jobs that only need the ids."""
        ranks = {token: i for i, token in self._bytes.items() if i not in self._special.values()}
        return tiktoken.Encoding("byte-level", pat_str=PIECES.pattern, mergeable_ranks=ranks,
                                 special_tokens=self._special)


@lru_cache(maxsize=2)
def load(path: str) -> ByteBPE:
    """The encoder for ``path``, built once in each Python worker."""
    return ByteBPE(path)
