"""Jobs of this subpackage over a folder of stored tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.byte_bpe import decode_ids, encode_texts
from assay.llm.decontamination import find_items
from assay.llm.embedding_dedup import link_embeddings
from assay.llm.hilbert_packing import pack
from assay.llm.html_text import extract_text, trained_model
from assay.llm.kd_shards import kd_shards, number_slots
from assay.llm.labelled import labelled_sample
from assay.llm.line_dedup import drop_boilerplate
from assay.llm.minhash_dedup import near_duplicates
from assay.llm.ordinal_quality import fit_ordinal, grade
from assay.llm.stored import stored
from assay.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from assay.llm.warc import read_archives, resolve_revisits, write_archives
from assay.session import scratch_path

SHARDS = 24
#: Labelled documents that a model is fitted on, at most.
LABELLED = 8_000
#: Rated documents that the quality model is fitted on, at most.
RATED = 4_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes that keep like documents together."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "lang", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    sharded = kd_shards(docs, ["source", "lang", "size"], size=F.col("size"),
                        tie=F.struct("doc_id", "text_crc32"), shards=SHARDS)
    return number_slots(sharded, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def drop_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are boilerplate on its source."""
    return drop_boilerplate(_table(spark, folder, "documents")).select("doc_id", "source", "text", "lines_dropped")


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: how many of its words lie in passages of benchmark items, and of which items."""
    found = find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def pack_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 1,024 tokens, neighbours in wording side by side."""
    pieces = pack(_table(spark, folder, "documents"), tokenizer_path or default_tokenizer(), keep=["doc_id"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encode_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """How many token ids every document has, and digests of the ids and of the text decoded from them."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = stored(encode_texts(_table(spark, folder, "documents"), ranks_path, keep=["doc_id"]), "token-ids")
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("token_ids"), ranks_path), 256).alias("decoded_sha256"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """The toxicity lexicon of at most ``LABELLED`` training documents; a fifth of all ids is held out."""
    return fit_lexicon(labelled_sample(docs, labels.where(~held_out()), F.col("toxic"), LABELLED))


def held_out() -> Column:
    """Whether a document's id puts it among the fifth that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out."""
    docs = _table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, _table(spark, folder, "labels")), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def grade_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade: 0 poor text, 1 good text that is toxic, 2 good text.

    ``kept`` selects the documents that are good text more likely than not.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    rating = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.coalesce("toxic", F.lit(0)))
    model = fit_ordinal(labelled_sample(docs, labels.where(~held_out()), rating, RATED), grades=3)
    return grade(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "expected_grade", F.col("tails")[0].alias("p_good"),
        F.col("tails")[1].alias("p_good_and_clean"), (F.col("tails")[0] >= 0.5).alias("kept"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from WARC archives that hold each payload once."""
    archives = scratch_path(spark, "warc")
    files = write_archives(resolve_revisits(_table(spark, folder, "pages")), archives)
    return read_archives(files, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    return extract_text(pages, trained_model(), keep=["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))


def link_near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's near duplicates under its label: their number and the group's smallest id."""
    return link_embeddings(_table(spark, folder, "embeddings"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates; ``kept`` marks the one of each group that stays."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"), "text_key")
