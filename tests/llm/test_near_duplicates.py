"""Near duplicates of texts and of embeddings, against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from assay.llm.components import connected_components
from assay.llm.embedding_dedup import link_embeddings
from assay.llm.minhash_dedup import (SHINGLE_WORDS, drop_near_duplicates, near_duplicates, similarities, similarity)
from assay.llm.text_arrays import blocks, shingles, words
from tests.llm.corpora import DOCUMENTS, documents, prose


def _edited(text: str, every: int) -> str:
    return " ".join("edit" if k % every == every // 2 else word for k, word in enumerate(text.split()))


def _set(text: str) -> bytes:
    values, _ = shingles(words(next(blocks(pa.array([text])))), SHINGLE_WORDS)
    return np.sort(values).tobytes()


def _groups(links: list[tuple[int, int]], n: int) -> list[int]:
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_groups_equal_those_of_all_pairs(spark):
    texts = [prose(k, 120) for k in range(12)]
    texts += [_edited(texts[k], every) for k in range(4) for every in (11, 23, 40, 60)] + [texts[0], texts[0], "too short", "too short"]
    sets = [_set(text) for text in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if similarity(sets[a], sets[b]) >= 0.8]
    found = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(_groups(links, len(texts))))
    assert {r.class_id for r in found if r.doc_id in (0, len(texts) - 4, len(texts) - 3)} == {0}


def test_a_large_group_keeps_links_that_only_some_pairs_have(spark):
    base = prose(1, 150)
    texts = [_edited(base, 10 + k % 40) + f" own{k}" for k in range(300)]
    sets = [_set(text) for text in texts]
    near = similarities(sets) >= 0.8
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(np.tril(near, -1)))]
    found = near_duplicates(documents(spark, texts)).collect()
    assert [r.group_id for r in sorted(found)] == _groups(links, len(texts))


def test_block_similarities_equal_single_ones():
    sets = [_set(text) for text in ("a b c d e f g", "a b c d e f g a b c d e", "x y z", "a b c d e f", " ".join(["a"] * 40))]
    both = similarities(sets)
    for a in range(len(sets)):
        for b in range(a):
            assert abs(both[a, b] - similarity(sets[a], sets[b])) < 1e-9


def test_one_of_each_group_stays_and_odd_rows_survive(spark):
    text = prose(5, 60)
    docs = documents(spark, [text, text, None, "", "... !!!", "", text + " more", prose(6, 30_000)])
    docs = docs.unionAll(docs.where("doc_id = 0"))  # a repeated row
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3, 4, 5, 7]
    assert drop_near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_copies_of_a_text_without_words_are_one_group(spark):
    docs = documents(spark, ["--- ***", "--- ***", "?!", "", "", None, None, "--- ***"])
    assert {r.doc_id: r.group_id for r in near_duplicates(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 0}
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [0, 2, 3, 4, 5, 6]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(1, 60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 1 for k in range(1, 60)}


def test_embeddings_link_like_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 32))
    vectors = np.concatenate([centres[k % 6] + 0.1 * rng.standard_normal(32) for k in range(240)]).reshape(240, 32)
    vectors[5] = vectors[11] = vectors[17] = vectors[23]
    labels = [k % 2 for k in range(240)]
    rows = [(k, vectors[k].tolist(), labels[k]) for k in range(240)]
    odd = [(240, None, 1), (241, [0.0] * 32, 1), (242, [float("nan")] * 32, 1), (243, vectors[0].tolist(), None), (244, [], 0), (245, [None] * 32, 0)]
    found = link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    groups = _groups([(int(a), int(b)) for a, b in zip(*np.nonzero(near))], 240)
    assert near.any()
    assert sorted(found) == ([(k, near[k].sum(), groups[k], groups[k] == k) for k in range(240)] + [(k, 0, k, True) for k in range(240, 246)])
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
