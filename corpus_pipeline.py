"""Preparing a table of documents for training a language model, from raw texts to token ids.

Each stage takes the documents that the one before kept. ``run`` writes what a stage returns as Parquet in
the shared checkpoint folder and gives the next stage what it reads from there, so lost executors cost no more
than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopsnap.llm.byte_pairs import encode_texts
from shopsnap.llm.frames import stored
from shopsnap.llm.mixing import sample_documents
from shopsnap.llm.near_duplicates import drop_near_duplicates
from shopsnap.llm.personal_data import mask_personal_data
from shopsnap.llm.quality import keep_good_documents


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word runs, similarity of 0.8 or more."""
    return drop_near_duplicates(docs, threshold=80)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return mask_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents sampled to the target shares of sources, languages and topics."""
    return sample_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The id of each document and the token ids of its text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
