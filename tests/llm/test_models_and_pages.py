"""The fitted models on held-out rows, and a round trip through WARC archives. All texts are made up."""

from __future__ import annotations

import gzip
import io

import pytest
from pyspark.sql import functions as F

from assay.llm.html_text import extract_text, text_blocks, trained_model
from assay.llm.labelled_pages import labelled_pages
from assay.llm.ordinal_quality import fit_ordinal, grade
from assay.llm.toxicity import Folding, fit_lexicon, fold, score_toxicity
from assay.llm.warc import read_archives, read_records, record, resolve_revisits, write_archives
from assay.session import scratch_path
from tests.llm.corpora import documents, prose

PAGES = "page_id long, url string, html string"


def test_folding_undoes_disguises():
    assert fold("Yоu ID1OT, st­up1d!", Folding()) == " you idiot stupid "


@pytest.mark.parametrize("letters, plain", [
    ("АВСЕНІЈКМОРԚЅТУѴԜХ", "abcehijkmopqstyvwx"), ("авсенһіјкморԛѕтуѵԝх", "abcehhijkmopqstyvwx"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx"), ("αβεηικνορτυχω", "abenikvoptuxw"), ("𝐌Ｍ", "mm")])
def test_look_alike_letters_hide_no_word(letters, plain):
    for letter, meant in zip(letters, plain, strict=True):
        assert fold(f"{letter}ORON x{letter}", Folding()) == f" {meant}oron x{meant} ", letter


def test_lexicon_finds_held_out_toxic_texts_and_spares_exceptions(spark):
    texts = [(prose(k, 40) + (" you idiot, what a loser" if k % 3 == 0 else " an idiom"), int(k % 3 == 0)) for k in range(120)]
    lexicon = fit_lexicon(spark.createDataFrame(texts, "text string, label int"), phrases=("sore loser",))
    held_out = [prose(900, 50) + " yоu 1d10t, what a l0ser", prose(901, 50), prose(902, 30) + " idiom", prose(903, 10) + " sore loser", None, "", "?!", prose(1, 30_000)]
    scores = [r.score for r in score_toxicity(documents(spark, held_out), lexicon).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 and max(scores[1:]) < 0.5 and min(scores) >= 0
    empty = fit_lexicon(spark.createDataFrame([], "text string, label int"))
    assert score_toxicity(documents(spark, ["idiot"]), empty).first().score < 0.5


def test_grades_of_held_out_texts_keep_their_order(spark):
    def text(k: int) -> str:
        return [prose(k, 60).upper() + "!!", prose(k, 60).replace(" ", " | "), prose(k, 60)][k % 3]

    model = fit_ordinal(spark.createDataFrame([(text(k), k % 3) for k in range(150)], "text string, label int"), grades=3)
    found = grade(documents(spark, [text(k) for k in range(300, 360)] + [None, ""]), model).orderBy("doc_id").collect()
    assert sum(round(r.expected_grade) == r.doc_id % 3 for r in found[:60]) > 48
    assert all((r.tails[0] >= 0.5) == (r.doc_id % 3 > 0) for r in found[:60])
    assert all(r.tails[0] >= r.tails[1] for r in found)
    even = fit_ordinal(spark.createDataFrame([], "text string, label int"), grades=3)
    assert grade(documents(spark, ["x"]), even).first().expected_grade == 1.0


def test_article_blocks_of_unseen_pages():
    right = total = 0
    for page, main in labelled_pages(150, seed=77):
        blocks = text_blocks(page)
        labels = trained_model().label(blocks)
        right += sum(any(text in block.text for text in main) == bool(label) for block, label in zip(blocks, labels))
        total += len(blocks)
    assert right / total > 0.98


def test_extracted_text_is_clean(spark):
    article = "<h1>A &amp; B</h1><p>First  line<br>goes\non with <b>bold</b>ness, and quite a few more words.<p>Second &lt;one&gt; has many words as well.</p>"
    page = (f"<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav><!-- <p>no</p> -->"
            f"<article>{article}</article><div class='comments'><p>I disagree with all of it.</p></div><footer>&copy; me</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<<p <"), (5, "u", "<p>" * 3000)], PAGES)
    text = {r.page_id: r.text for r in extract_text(pages, trained_model()).collect()}
    assert text[1] == "A & B First line goes on with boldness, and quite a few more words. Second <one> has many words as well."
    assert text[2] == text[3] == text[5] == ""


@pytest.mark.parametrize("page, texts", [
    ("<head><title>T</title><meta charset=utf-8><body><p>One</p>", ["One"]),
    ("<head><title>T</title><link href=x><p>One</p><svg><title>T</title></svg>", ["One"]),
    ("<head><title>T</head><body><p>One</p>", ["One"]),
    ("<p>One <svg viewBox='0 0 1 1'/>two</p><p>Three <svg><style/><svg><text>no</text></svg><text>no</text></svg></p>", ["One two", "Three"]),
    ("<p>One <math display='block'/>two</p><p>Three</p>", ["One two", "Three"]),
    ("<p>If <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>x=\\frac12</annotation></math> then</p>", ["If x = 1 2 then"]),
    ("<div><canvas></div><p>One</p><canvas>no</canvas><p>Two <select><option>no</select></p>", ["One", "Two"]),
    ("<title-bar>One</title-bar><p>Two</p>", ["One", "Two"]),
])
def test_silent_elements_end_where_they_should(page, texts):
    assert [block.text for block in text_blocks(page)] == texts


def test_archives_hold_each_payload_once_and_read_back(spark):
    html = ["<p>same</p>", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n", "<p>same</p>", None, "", "é" * 70_000, "<p>same</p>"]
    pages = spark.createDataFrame([(k, "http://x.example/ü b\r\n" if k else None, text) for k, text in enumerate(html)], PAGES)
    folder = scratch_path(spark, "warc")
    records = resolve_revisits(pages)
    found = {r.page_id: r for r in read_archives(write_archives(records, folder), folder).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {0: 6, 1: None, 2: 6, 3: 4, 4: None, 5: None, 6: None}
    assert [found[k].record_type for k in range(7)] == ["revisit", "response", "revisit", "revisit", "response", "response", "response"]
    assert [found[k].payload_bytes for k in range(7)] == [len((text or "").encode()) for text in html]
    assert found[4].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # of nothing
    assert resolve_revisits(pages, min_bytes=12).where(F.col("response").isNotNull()).count() == 0
    none = write_archives(records.limit(0), folder)
    assert none.count() == 0 and read_archives(none, folder).count() == 0


def test_a_damaged_payload_is_an_error():
    whole = record(1, "http://x.example/", b"payload", "00" * 20, None, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(whole)))))


def test_copies_dealt_to_several_tasks_find_their_response(spark):
    pages = [(k, "u", None if k % 10 == 0 else "<p>common</p>" if k % 3 else f"<p>{k // 2}</p>") for k in range(400)] + [(None, None, "<p>common</p>"), (7, "u", "<p>common</p>")]
    last = {}
    for page_id, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    want = sorted((str(page_id), html or "", None if last[html or ""] == page_id else last[html or ""]) for page_id, _, html in pages)
    found = resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"), copies_together=20).collect()
    assert sorted((str(r.page_id), bytes(r.payload).decode(), r.response) for r in found) == want
