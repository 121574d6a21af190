"""The operators applied to whole tables, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.llm import bpe, domain_scores, exact_dedup, html_text, language, mixing, ranked_search, repeats, sharding, simhash, toxicity, vectors
from connscope.llm.common import read_table, with_ids


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document each text is kept as, white space aside."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    near = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, bits=4)
    return near.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, repeating, takes of each document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), weights=(1, 2, 3), max_repeat=3.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts side by side."""
    placed = sharding.shard(read_table(spark, data_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The byte-level tokenizer at ``path``, else the one in the folder that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer(spark, vocabulary)).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document passages of 400 bytes or more that occur elsewhere take up."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=400)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings at a cosine of 0.9 or more."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no model learns labels from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document reads like those labelled good than like the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    good = read_table(spark, data_dir, "labels").where((F.col("quality") == 1) & ~held_out()).select("doc_id")
    return domain_scores.score(docs, with_ids(docs, good, "doc_id")).withColumn("held_out", held_out())


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, learnt from the labels of the documents that aren't held out."""
    scored = toxicity.score(read_table(spark, data_dir, "documents"), toxicity_labels(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), most=50)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the three quarters of them that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    aside = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    guessed = language.identify(docs.select("doc_id", "text"), docs.where(~aside))
    return guessed.select("doc_id", aside.alias("held_out"), "lang_pred", "score", "accepted")
