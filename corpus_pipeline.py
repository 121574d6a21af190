"""From raw documents to tokens for training, in five stages.

Toxic documents go, then exact copies, then near copies; what is left is mixed
to the sources' target weights, and encoded.  Every stage works on all that
the one before it kept, which is written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connscope.llm import bpe, exact_dedup, mixing, queries, simhash, toxicity
from connscope.llm.common import read_table
from connscope.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that aren't predicted toxic, by a model of the labels that aren't held out."""
    return toxicity.without_toxic(docs, queries.toxicity_labels(spark, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group whose texts are equal but for white space."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group whose fingerprints are at most four bits apart."""
    return simhash.one_of_each(docs, shingle=4, bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it."""
    return mixing.mixed_documents(docs, weights=(1, 2, 3), max_repeat=3.0)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids, with digests that show that they decode to the text."""
    return bpe.round_trip(docs, queries.tokenizer(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs, root = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
