"""Benchmark passages in training documents, found with a generalised suffix automaton of the test items.

The automaton holds every run of words of every item. A document's words stream through it, and the
state tells the longest run ending at each word that some item also has. Where that run reaches the
window length, the window's words are hit. Items shorter than a window count when they occur whole.

Items are taken in blocks of bounded size, one automaton each, so executors never hold more than one
block's automaton however many items there are. A filter of bounded size, made of all items, first leaves
out the documents that can't hold a window, so only the few others are gone through block by block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from assay.llm.arrow_columns import with_arrow_columns
from assay.llm.columns import free_name
from assay.llm.stored import stored
from assay.llm.text_arrays import Words, blocks, mix, words

#: Words in a row that count as copied.
WINDOW = 10
#: Characters of items in one automaton, on average.
BLOCK_CHARS = 500_000
#: Documents of which a larger share of words is hit are dropped whole.
MAX_COVERAGE = 0.5
_FILTER_BITS = 24


class SuffixAutomaton:
    """All runs of words of the added items; words are given as integers."""

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.added: list[tuple[str, list[int]]] = []

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the runs ``state`` has followed by ``word``, divided off if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, item: str, run: list[int]) -> None:
        last = 0
        for word in run:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state != -1 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state != -1:
                self.link[new] = self._split(state, word)
            last = new
        if run:
            self.added.append((item, run))

    def walk(self, run: Iterable[int]) -> Iterable[tuple[int, int]]:
        """For each word: the state and length of the longest run ending there that an item has."""
        state = length = 0
        for word in run:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def _holder(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def finish(self) -> SuffixAutomaton:
        """Note at each state which items have a window that ends there."""
        self.windows: dict[int, set[str]] = {}
        self.shorter: dict[int, tuple[int, set[str]]] = {}
        for item, run in self.added:
            size = min(len(run), self.window)
            for state, length in self.walk(run):
                if length >= size:
                    at = self._holder(state, size)
                    if size == self.window:
                        self.windows.setdefault(at, set()).add(item)
                    elif length == len(run):
                        self.shorter.setdefault(at, (size, set()))[1].add(item)
        return self

    def hits(self, run: list[int]) -> Iterable[tuple[int, int, set[str]]]:
        """Every window that occurs in the run: its last word's position, its length, the items that have it."""
        for end, (state, length) in enumerate(self.walk(run)):
            if length >= self.window:
                yield end, self.window, self.windows[self._holder(state, self.window)]
            while self.shorter and state > 0:
                size, items = self.shorter.get(state, (0, None))
                if items and size <= length:
                    yield end, size, items
                state = self.link[state]


def _pairs(run: np.ndarray) -> np.ndarray:
    """The filter's bit for each pair of neighbouring words."""
    return (mix(run[:-1] * np.uint64(3) + run[1:]) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


@dataclass
class PairFilter:
    """Packed bits of the word pairs that items have, and the words of the shortest window."""

    bits: np.ndarray
    shortest: int

    def runs(self, found: Words) -> np.ndarray:
        """Start and end of the runs of words, within rows, that are long enough and of which items may have every pair."""
        if self.shortest < 2:
            runs = np.stack([found.rows[:-1], found.rows[1:]], 1)
            return runs[runs[:, 1] > runs[:, 0]]
        joined = np.zeros(len(found.hashes) + 1, bool)
        at = _pairs(found.hashes)
        joined[1:-1] = self.bits[at >> 3] >> (at & 7) & 1
        joined[found.rows] = False
        edges = np.flatnonzero(joined[1:] != joined[:-1]) + 1
        runs = np.stack([edges[::2] - 1, edges[1::2]], 1)
        return runs[runs[:, 1] - runs[:, 0] >= self.shortest]


def pair_filter(items: DataFrame, window: int) -> PairFilter:
    """The filter of all ``text`` of the items, put together from what each task has seen."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = words(block)
                counts = np.diff(found.rows)
                at = np.unique(_pairs(found.hashes))
                part, bits = at >> 5, np.left_shift(1, at & 31)
                parts, first = np.unique(part, return_index=True)
                values = np.bitwise_or.reduceat(bits, first) if len(at) else bits
                shortest = min(counts[counts > 0].min(initial=window), window)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(parts, 0)), pa.array(np.append(values, 0)), pa.array(np.full(len(parts) + 1, shortest))],
                                                 names=["part", "bits", "shortest"])

    made = (items.select("text").mapInArrow(pairs, "part long, bits long, shortest long")
            .groupBy("part").agg(F.bit_or("bits").alias("bits"), F.min("shortest").alias("shortest")).toArrow())
    bits = np.zeros(1 << _FILTER_BITS - 5, np.uint32)
    bits[made["part"].to_numpy()] = made["bits"].to_numpy().astype(np.uint32)
    return PairFilter(bits.view(np.uint8), min(made["shortest"].to_pylist(), default=window))


def _candidates(pairs: PairFilter) -> Callable[[pa.Array], list[pa.Array]]:
    """The number of each text's words, and whether a window may occur in it."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        counts, may = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for block in blocks(texts):
            found = words(block)
            counts.append(np.diff(found.rows))
            rows = np.searchsorted(found.rows, pairs.runs(found)[:, 0], "right") - 1
            may.append(np.bincount(rows, minlength=len(block)) > 0)
        return [pa.array(np.concatenate(counts)), pa.array(np.concatenate(may))]

    return compute


class ItemFinder:
    """Finds the hit words of whole text columns; only runs that could hold a window are walked through."""

    def __init__(self, items: list[tuple[str, str]], pairs: PairFilter, window: int = WINDOW):
        self.automaton, self.pairs = SuffixAutomaton(window), pairs
        for block in blocks(pa.array([text for _, text in items], pa.string())):
            found = words(block)
            for row in range(len(block)):
                self.automaton.add(items[block.first_row + row][0], found.hashes[found.rows[row]:found.rows[row + 1]].tolist())
        self.automaton.finish()

    def find(self, found: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words are hit, and the items found in each row that has any."""
        hit, items = np.zeros(len(found.hashes), bool), {}
        for start, end in self.pairs.runs(found).tolist():
            for last, size, which in self.automaton.hits(found.hashes[start:end].tolist()):
                hit[start + last + 1 - size:start + last + 1] = True
                items.setdefault(int(np.searchsorted(found.rows, start, "right")) - 1, set()).update(which)
        return hit, items


def _hit_columns(finder: ItemFinder) -> Callable[[pa.Array], list[pa.Array]]:
    """The hit words and the items found of each text."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        hits, items = [], []
        for block in blocks(texts):
            found = words(block)
            hit, of_row = finder.find(found)
            for row in range(len(block)):
                items.append(sorted(of_row.get(row, ())))
                hits.append(np.flatnonzero(hit[found.rows[row]:found.rows[row + 1]]) if row in of_row else [])
        return [pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]

    return compute


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of the documents (default: all) with ``n_words``, ``hit_words`` and ``items``.

    ``hit_words`` are the positions of the words inside any occurrence of a window, ``items`` the ids,
    as strings, of the items whose windows occur. Items that share an id count as one, and a null id as
    an empty one. A null or wordless text, of a document or an item, matches nothing. The names of
    the new columns must be free in ``docs``, or they are replaced.
    """
    chosen = items.where(F.col(item_text).isNotNull()).select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text")).distinct()
    pairs = pair_filter(chosen, window)
    new = StructType([StructField("hit_words", ArrayType(LongType())), StructField("items", ArrayType(StringType()))])
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", *new.names)]
    may = free_name(docs, "may_hold_item")
    first = StructType([StructField("n_words", LongType()), StructField(may, BooleanType())])

    def filtered(columns: list[str]) -> DataFrame:
        return with_arrow_columns(docs, [text], first, lambda: _candidates(pairs), columns)

    none = [F.array().cast(field.dataType).alias(field.name) for field in new]
    clean = filtered(kept).where(~F.col(may)).select(*[F.col(f"`{c}`") for c in kept], "n_words", *none)
    sought = free_name(docs, "text_to_search")
    found = stored(filtered(list(dict.fromkeys([*kept, text]))).where(may).select(
        *[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias(sought), "n_words", *none), "candidates")
    chars = chosen.agg(F.sum(F.length("text"))).first()[0] or 0
    n = math.ceil(chars / BLOCK_CHARS)
    for k in range(n):
        finder = ItemFinder([tuple(r) for r in chosen.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()], pairs, window)
        more = StructType([StructField(f"{field.name} more", field.dataType) for field in new])
        both = with_arrow_columns(found, [sought], more, lambda f=finder: _hit_columns(f))
        found = stored(both.withColumns({name: F.array_sort(F.array_union(name, f"{name} more")) for name in new.names}).drop(*more.names), "items-found")
    return clean.unionByName(found.drop(sought))


def _without_words() -> Callable[[pa.Array, pa.Array], list[pa.Array]]:
    def compute(texts: pa.Array, hits: pa.Array) -> list[pa.Array]:
        hits, cleaned = hits.to_pylist(), texts.to_pylist()
        for row, at in enumerate(hits):
            if not at:
                continue
            block = next(blocks(texts.slice(row, 1)))
            found, at = words(block), np.array(at)
            first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            last = np.append(first[1:], len(at)) - 1
            cut = np.stack([found.starts[at[first]], found.ends[at[last]]], 1).ravel()
            edges = [0, *cut.tolist(), len(block.data)]
            cleaned[row] = b"".join(block.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
        return [pa.array(cleaned, pa.string())]

    return compute


def remove_items(docs: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = MAX_COVERAGE,
                 window: int = WINDOW) -> DataFrame:
    """The documents, in their own columns, without the passages they share with items.

    A passage goes from its first hit word to its last. Documents of which more than ``max_coverage`` of
    the words are hit go whole. All other rows and texts stay as they are, nulls included.
    """
    row = "document"
    others = F.struct(F.lit(0).alias("no column"), *[F.col(f"`{c}`") for c in docs.columns if c != text])
    packed = docs.select(others.alias(row), F.col(text).alias("text"))
    found = find_items(packed, items, "text", window=window)
    hit = found.where((F.size("hit_words") > 0) & (F.size("hit_words") <= max_coverage * F.col("n_words")))
    cleaned = with_arrow_columns(hit, ["text", "hit_words"], StructType([StructField("text", StringType())]),
                                 _without_words, [row])
    cleaned = found.where(F.size("hit_words") == 0).select(row, "text").unionByName(cleaned)
    return cleaned.select(*[F.col("text").alias(c) if c == text else F.col(row)[c].alias(c) for c in docs.columns])
