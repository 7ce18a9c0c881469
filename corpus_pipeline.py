"""Turn a table of documents into token ids for training, in five stages.

Every stage takes ``(spark, docs, base_dir)`` and returns the documents that go on;
``base_dir`` holds the tables it needs besides. Between stages the documents are
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtap.llm.bpe import encode_texts, read_ranks
from rowtap.llm.common import read, stored
from rowtap.llm.line_dedup import remove_repeats
from rowtap.llm.mixing import mix_sources
from rowtap.llm.ngram_join import drop_similar
from rowtap.llm.quality import filter_quality


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that a quality rule rejects."""
    return filter_quality(docs, read(spark, base_dir, "labels"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds, and documents of which nothing is left."""
    return remove_repeats(docs).where(F.rlike("text", F.lit(r"[^ \t-\r]")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to meet its weight."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the token ids of every text, by the vocabulary in ``TOKENIZER_DIR``."""
    return encode_texts(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", remove_repeated_passages),
    ("near copies", keep_one_of_similar),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of ``base_dir`` after all stages."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
