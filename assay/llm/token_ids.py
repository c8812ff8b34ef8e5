"""Token ids of whole text columns under a byte-level BPE tokenizer.

A token never joins text with white space after it, so a text can be cut before most of its spaces and
the pieces tokenised apart. Most pieces are frequent words: each task remembers the ids of those it has
seen, and only new pieces go through the tokenizer.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

from assay.llm.text_arrays import EXACT, Block, span_hashes

#: How the tokenizer splits text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces remembered, as a power of two, and the most token ids kept for them.
SLOT_BITS, POOL_TOKENS = 19, 1 << 22

_BYTES = np.arange(256)
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
#: First bytes of characters that are no white space; other lead bytes may be either.
_NO_SPACE = _VISIBLE | (_BYTES >= 0xC3) & (_BYTES <= 0xE0) | (_BYTES >= 0xE4)


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible ones themselves, others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class TokenIds:
    """Encodes blocks of texts; the string of an added token, such as an end-of-text mark, becomes that token's id."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            model = json.load(file)
        added = {token["content"]: token["id"] for token in model.get("added_tokens", ())}
        self.added = {content.encode(): id_ for content, id_ in added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(b"|".join(map(re.escape, longest_first))) if added else None
        letter = byte_of_character()
        ranks = {bytes(letter[c] for c in token): rank for token, rank in model["model"]["vocab"].items() if token not in added}
        self.encoding = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        self.width[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.spans = np.zeros((1 << SLOT_BITS, 2), np.int64)
        self.pool, self.used = np.zeros(1 << 20, np.uint32), 0

    def _remember(self, ids: np.ndarray) -> int:
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(len(self.pool), len(ids)), np.uint32)])
        self.pool[start:self.used] = ids
        return start

    def _added_spans(self, block: Block) -> np.ndarray:
        """Start and end of each added token's string; none spans two rows."""
        raw = block.data.tobytes()
        if not self.added_pattern or not self.added_pattern.search(raw):
            return np.zeros((0, 2), np.int64)
        rows = zip(block.bounds.tolist(), block.bounds[1:].tolist())
        return np.array([m.span() for a, b in rows for m in self.added_pattern.finditer(raw, a, b)], np.int64).reshape(-1, 2)

    def _encode(self, text: bytes) -> np.ndarray:
        if text in self.added:
            return np.array([self.added[text]], np.uint32)
        return np.array(self.encoding.encode_ordinary(text.decode()), np.uint32)

    def _new_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where in the pool the ids of these pieces now are."""
        spans = np.zeros((len(starts), 2), np.int64)
        follows = (data[starts] == 0x20) & (ends - starts > 1) & _NO_SPACE[data[np.minimum(starts + 1, len(data) - 1)]]
        for k in np.flatnonzero(~follows):
            ids = self._encode(data[starts[k]:ends[k]].tobytes())
            spans[k] = self._remember(ids), len(ids)
        if follows.any():  # these can be tokenised in a row and told apart by their bytes
            raw = data.tobytes()
            ids = self._encode(b"".join([raw[a:b] for a, b in zip(starts[follows].tolist(), ends[follows].tolist())]))
            stops = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum((ends - starts)[follows])) + 1
            counts = np.diff(stops, prepend=0)
            spans[follows] = np.stack([self._remember(ids) + stops - counts, counts], 1)
        return spans

    def encode(self, block: Block, last_id: int) -> tuple[np.ndarray, list[int]]:
        """The ids of every row, each followed by ``last_id``, and where each row's ids start, and the end."""
        data, bounds = block.data, block.bounds
        if self.used > POOL_TOKENS:
            self._forget()
        cut = data == 0x20
        cut[1:] &= _VISIBLE[data[:-1]] | np.append(_NO_SPACE[data[2:]], False)[:max(len(data) - 1, 0)]
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        added = self._added_spans(block)
        for start, end in added.tolist():
            cut[start:end] = False
        cut[added[added < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys = span_hashes(data, starts, ends, EXACT)
        slots = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        spans = self.spans[slots]
        new = np.flatnonzero(self.keys[slots] != keys)
        if len(new):
            _, first, of = np.unique(keys[new], return_index=True, return_inverse=True)
            made = self._new_spans(data, starts[new[first]], ends[new[first]])
            spans[new] = made[of]
            self.keys[slots[new[first]]], self.spans[slots[new[first]]] = keys[new[first]], made
        pieces = np.searchsorted(starts, bounds)
        tokens = np.concatenate([[0], np.cumsum(spans[:, 1])])
        order = np.repeat(spans[:, 0] - tokens[:-1], spans[:, 1]) + np.arange(tokens[-1])
        ids = np.insert(self.pool[order], tokens[pieces[1:]], last_id).astype("<u4")
        return ids, (tokens[pieces] + np.arange(len(bounds))).tolist()
