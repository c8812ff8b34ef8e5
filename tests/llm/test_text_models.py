"""What the quality and toxicity models and line dedup promise for any row order, length and site. All texts are made up."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest

from assay.llm import decontamination
from assay.llm.decontamination import find_items, remove_items
from assay.llm.line_dedup import drop_boilerplate
from assay.llm.ordinal_quality import HASH_BITS, OrdinalModel, fit_ordinal, grade
from assay.llm.toxicity import Folding, Lexicon, density, fit_lexicon, fold, score_toxicity
from tests.llm.corpora import DOCUMENTS, documents, prose


def test_a_grade_depends_on_the_text_alone(spark):
    model = OrdinalModel(np.random.default_rng(4).normal(size=1 << HASH_BITS), np.array([-0.5, 0.5]))
    texts = ["ok", "one", "é", None, "", "fine words", "x" * 300_000] * 3
    random.Random(1).shuffle(texts)
    grades = {}
    for r in grade(documents(spark, texts).coalesce(1), model, keep=["text"]).collect():
        grades.setdefault(r.text or "", set()).add((r.expected_grade, *r.tails))
    assert all(len(values) == 1 for values in grades.values()) and grades["ok"] == grades[""]
    assert grade(spark.createDataFrame([], DOCUMENTS), model).count() == 0


def test_a_model_of_repeated_rows_tells_them_apart(spark):
    sample = spark.createDataFrame([("good clear words", 1), ("zzz qqq", 0)] * 50, "text string, label int")
    graded = {r.text: r.expected_grade for r in grade(sample, fit_ordinal(sample, 2)).collect()}
    assert graded["good clear words"] > 0.7 and graded["zzz qqq"] < 0.3


def _plain_density(folded: str, lexicon: Lexicon) -> float:
    words, total = folded.split(), 0.0
    harmless = set()
    for phrase in (exception.split() for exception in lexicon.exceptions):
        harmless |= {k + j for k in range(len(words)) if words[k:k + len(phrase)] == phrase for j in range(len(phrase))}
    for k, word in enumerate(words):
        if k not in harmless:
            total += max([weight for entry, weight in lexicon.entries.items() if word.startswith(entry)], default=0.0)
    return total / np.sqrt(folded.count(" ") + 10)


def test_matches_equal_a_search_for_every_entry():
    lexicon = Lexicon({"tra": 1.5, "trash": 2.5, "clow": 2.0, "scum": 3.0}, ["trash can", "clown fish", "trace", "can trash can scum"])
    patterns, rng = lexicon.automaton(), random.Random(6)
    for _ in range(2000):
        folded = fold(" ".join(rng.choices(["trash", "can", "clown", "fish", "scum", "trace", "tray", "fine"], k=rng.randrange(12))), Folding())
        assert density(folded, patterns) == pytest.approx(_plain_density(folded, lexicon))


def test_a_million_matches_take_seconds():
    lexicon = Lexicon({"trash": 2.0}, ["trash can"])
    begin = time.monotonic()
    assert density(fold("trash can trash " * 350_000, Folding()), lexicon.automaton()) > 1
    assert time.monotonic() - begin < 30


def test_every_harmless_word_is_an_exception(spark):
    # Toxic rows share a made-up beginning with many harmless words of the clean ones.
    harmless = [f"blorg{a}{b}" for a in "abcdefgh" for b in "stuvwxyz"]
    rows = [(f"blorgish blorgish{k % 3}", 1) for k in range(400)] + [(" ".join(harmless), 0)] * 6 + [("calm words", 0)] * 800
    lexicon = fit_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert lexicon.entries and set(harmless) <= set(lexicon.exceptions)
    assert score_toxicity(spark.createDataFrame([], DOCUMENTS), lexicon).count() == 0


def test_dropped_lines_equal_a_count_per_site(spark):
    rng, texts, sites = random.Random(8), [], []
    for site, pages in {"one": 1, "two": 2, "three": 3, "many": 60, None: 9}.items():
        for k in range(pages):
            lines = [f"story {site} {k}", *[line for line, share in (("Menu", 0.9), ("Share", 0.4), ("Rare", 0.05)) if rng.random() < share]]
            texts.append("\n".join(lines))
            sites.append(site)
    texts, sites = texts + [texts[-1]] * 5 + [prose(1, 50_000)], sites + [sites[-1]] * 5 + ["one"]
    pages = Counter(site for _, site in set(zip(texts, sites)))
    holders = Counter((line, site) for text, site in set(zip(texts, sites)) for line in set(text.split("\n")))
    boilerplate = {(line, site) for (line, site), n in holders.items()
                   if n >= 5 and n > 0.05 * pages[site] or n >= 2 and n > 0.5 * pages[site]}
    found = {r.doc_id: r for r in drop_boilerplate(documents(spark, texts, sites).withColumnRenamed("items", "lines_dropped")).collect()}
    for k, (text, site) in enumerate(zip(texts, sites)):
        assert found[k].text == "\n".join(line for line in text.split("\n") if (line, site) not in boilerplate)
    assert ("Menu", "three") in boilerplate and found[0].lines_dropped == "mine"


def test_blocks_of_items_find_what_one_block_finds(spark, monkeypatch):
    texts = [prose(k, 60, 500) for k in range(40)]
    docs = documents(spark, [f"{prose(100 + k, 30)} {texts[k % 40]} {prose(k, 5)}" for k in range(60)] * 2 + [prose(7, 300), None, ""])
    items = spark.createDataFrame([*enumerate(texts), (99, None), (98, "short one"), (97, "")], "item_id long, text string")
    whole = sorted(map(str, find_items(docs, items, keep=["doc_id"]).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 2_000)
    assert sorted(map(str, find_items(docs, items, keep=["doc_id"]).collect())) == whole and len(whole) == 123
    assert remove_items(docs, items).where("text like '%short%'").isEmpty()
