"""Sharding, line dedup, decontamination and packing of small made-up documents."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assay.llm.decontamination import find_items, remove_items
from assay.llm.hilbert_packing import hilbert_key, pack
from assay.llm.jobs import default_tokenizer
from assay.llm.kd_shards import TIE_CELLS, _cell, kd_shards, number_slots
from assay.llm.line_dedup import drop_boilerplate
from assay.llm.text_arrays import blocks
from assay.llm.token_ids import TokenIds
from tests.llm.corpora import DOCUMENTS, documents, prose

ODD = [None, "", " ", "é — ü", "one", prose(1, 20_000)]


def test_shards_are_near_equal_and_like_documents_stay_together(spark):
    docs = documents(spark, [prose(k, 5 + k % 50) for k in range(2000)], [f"s{min(k % 7, 3)}" for k in range(2000)])
    sharded = kd_shards(docs, ["source", "lang", "n_chars"], size=F.length("text"), tie=F.col("doc_id"), shards=7)
    slots = number_slots(sharded, "shard", ["doc_id"])
    rows = slots.groupBy("shard").agg(F.sum(F.length("text")).alias("bytes"), F.count("*").alias("n"), F.min("slot").alias("low"),
                                      F.max("slot").alias("high"), F.countDistinct("slot").alias("slots"), F.countDistinct("source").alias("sources")).collect()
    assert len(rows) == 7 and sum(r.n for r in rows) == 2000
    assert max(r.bytes for r in rows) - min(r.bytes for r in rows) < 1500
    assert all(r.low == 0 and r.high == r.n - 1 == r.slots - 1 for r in rows)
    assert sum(r.sources for r in rows) < 7 * 4
    assert sharded.columns == [*docs.columns, "shard"]


def _recursive_shards(rows: list[tuple], shares: list[dict], node: int, leaves: int) -> dict:
    """Leaves by row of the same tree, split one node after another; rows are (key, bytes, tie, cells)."""
    if leaves == 1 or not rows:
        return {row[0]: node for row in rows}
    total, half, found = sum(size for _, size, _, _ in rows), leaves // 2, []
    for dim, share in enumerate(shares):
        used, before = sorted({row[3][dim] for row in rows}), 0
        for cell in used:
            here = sum(size for _, size, _, cells in rows if cells[dim] == cell)
            if before <= total * (half / leaves) < before + here:
                found.append((share[used[-1]] - share[used[0]], dim, cell, total * (half / leaves) - before))
            before += here
    _, dim, cell, left = max(found)
    last, upto, here = -1, 0, [row for row in rows if row[3][dim] == cell]
    for tie in sorted({row[2] for row in here}):
        size = sum(row[1] for row in here if row[2] == tie)
        upto += size
        last = tie if upto - size / 2 <= left else last
    first = [row for row in rows if row[3][dim] < cell or row[3][dim] == cell and row[2] <= last]
    return (_recursive_shards(first, shares, node, half)
            | _recursive_shards([row for row in rows if row not in first], shares, node + half, leaves - half))


def test_shards_are_those_of_a_recursive_split(spark):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, concat('s', id % 7)) AS source", "if(id % 5 = 0, NULL, id * id) AS n_chars", "id % 11 * 50 + 8 AS bytes")
    tie = F.pmod(F.xxhash64("doc_id", F.lit("tie")), F.lit(TIE_CELLS)).cast("int")
    rows = [tuple(r) for r in docs.select("doc_id", "bytes", tie, F.array(_cell(docs, "source"), _cell(docs, "n_chars"))).collect()]
    total = sum(row[1] for row in rows)
    shares = [{cell: sum(row[1] for row in rows if row[3][dim] < cell) / total for cell in {row[3][dim] for row in rows}} for dim in (0, 1)]
    found = kd_shards(docs, ["source", "n_chars"], size=F.col("bytes"), tie=F.col("doc_id"), shards=21)
    assert {r.doc_id: r.shard for r in found.collect()} == _recursive_shards(rows, shares, 0, 21)


def test_a_tree_has_thousands_of_leaves(spark):
    docs = spark.range(60_000).selectExpr("id", "id % 100 AS kind", "cast(NULL AS string) AS nothing")
    found = kd_shards(docs, ["kind", "nothing"], size=F.lit(10), tie=F.col("id"), shards=5000)
    sizes = [r["count"] for r in found.groupBy("shard").count().collect()]
    assert len(sizes) == 5000 and max(sizes) <= 24


def test_target_bytes_set_the_number_of_shards(spark):
    docs = documents(spark, ["x" * 100] * 50 + [None, ""])
    shards = kd_shards(docs, ["source", "n_chars"], size=F.coalesce(F.length("text"), F.lit(0)), tie=F.col("doc_id"), target_bytes=1000)
    assert shards.select("shard").distinct().count() == 5
    assert kd_shards(spark.createDataFrame([], DOCUMENTS), ["source"], size=F.lit(1), tie=F.col("doc_id"), shards=3).count() == 0


def test_boilerplate_is_relative_to_its_site(spark):
    texts = [f"Menu\r\nstory {k}\n\nShare" if k % 2 else f"story {k}" for k in range(40)] + ["Menu\nstory"] + [None, "", "copy\nof one"] + ["copy\nof one"] * 9
    sources = ["a"] * 40 + ["b"] + [None] * 2 + ["a"] * 10
    left = {r.doc_id: r for r in drop_boilerplate(documents(spark, texts, sources), max_share=0.2).collect()}
    assert left[1].text == "story 1\n" and left[1].lines_dropped == 2
    assert left[2].text == "story 2" and left[40].text == "Menu\nstory"
    assert left[41].text is None and left[42].text == "" and left[45].text == "copy\nof one"
    assert drop_boilerplate(spark.createDataFrame([], DOCUMENTS)).count() == 0


def _windows(items: dict[str, str], size: int) -> dict[tuple[str, ...], set[str]]:
    found: dict[tuple[str, ...], set[str]] = {}
    for item, text in items.items():
        run = text.split()
        for k in range(max(1, len(run) - size + 1) if run else 0):
            found.setdefault(tuple(run[k:k + size]), set()).add(item)
    return found


def test_hits_equal_a_search_for_every_window(spark):
    rng = random.Random(4)
    items = {str(k): " ".join(rng.choices("abc", k=rng.randrange(0, 9))) for k in range(12)}
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(0, 40))) for _ in range(80)]
    windows = _windows(items, 4)
    expected = []
    for k, text in enumerate(texts):
        run, hit, which = text.split(), set(), set()
        for size in range(1, 5):
            for at in range(len(run) - size + 1):
                if found := windows.get(tuple(run[at:at + size])):
                    hit.update(range(at, at + size))
                    which |= found
        expected.append((k, len(run), sorted(hit), sorted(which)))
    table = spark.createDataFrame([*items.items(), ("null", None)], "item_id string, text string")
    assert sorted(map(tuple, find_items(documents(spark, texts), table, window=4, keep=["doc_id"]).collect())) == expected


def test_passages_are_cut_out_and_mostly_copied_documents_go(spark):
    passage = "The first, second and third of all the ten or twelve words!"
    items = spark.createDataFrame([(1, passage)], "item_id int, text string")
    docs = documents(spark, [f"Before it. {passage.upper()} {prose(2, 30)}", passage, "clean é", *ODD])
    left = {r.doc_id: r.text for r in remove_items(docs, items).collect()}
    assert left == {0: f"Before it. ! {prose(2, 30)}", 2: "clean é"} | {k + 3: text for k, text in enumerate(ODD)}
    assert remove_items(docs, items).columns == docs.columns
    assert remove_items(docs, items.limit(0)).count() == docs.count()
    assert remove_items(docs.limit(0), items).count() == 0


def test_token_ids_equal_the_tokenizers_own():
    rng = random.Random(1)
    parts = ["a", "é", " ", "  ", "\n", "\t", "\xa0", " ", "—", "'s", "!", "12", "\x1c", "日本", "😀", "<|endoftext|>", "\r\n", " the"]
    texts = ["", None, " a", *("".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(5000))]
    tokenizer, own = Tokenizer.from_file(default_tokenizer()), TokenIds(default_tokenizer())
    expected = [e.ids + [0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found = []
    for block in blocks(pa.array(texts, pa.string())):
        ids, bounds = own.encode(block, 0)
        found += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == expected


def test_packed_pieces_hold_every_token_once(spark):
    docs = documents(spark, [prose(k, 40 * (k % 9)) for k in range(60)] + ODD)
    pieces = pack(docs, default_tokenizer(), keep=["doc_id"], sequence_tokens=256).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for row in docs.collect():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == row.doc_id)
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        assert [at for at, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]
    assert sum(sum(n for _, n in parts) < 256 for parts in sequences.values()) <= 8
    assert pack(docs.limit(0), default_tokenizer()).count() == 0


def test_hilbert_neighbours_are_one_step_apart():
    axes = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_key(axes, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(axes[np.argsort(keys)], axis=0)).sum(1) == 1).all()
