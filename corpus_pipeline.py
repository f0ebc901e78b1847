"""Prepare a corpus for training: drop toxic documents and near copies, mask personal data, mix sources, pack sequences.

Every stage is a function of (spark, docs, tables_dir) over all the documents
that the stage before it kept. Its result is written as Parquet and read again
by the next stage, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import read_table, staged
from eventlake.llm.mixing import mix, source_rates
from eventlake.llm.packing import VOCABULARY, pack_documents
from eventlake.llm.pii import mask_personal_data
from eventlake.llm.similarity_join import first_of_each_group
from eventlake.llm.toxicity import is_held_out, keep_clean


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the labelled examples don't mark as toxic."""
    return keep_clean(docs, read_table(spark, tables_dir, "labels").where(~is_held_out()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return first_of_each_group(docs)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents, with personal data replaced by its kind."""
    length = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return mask_personal_data(docs).withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    return mix(docs, source_rates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces and their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_private),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed corpus made of `documents`."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
