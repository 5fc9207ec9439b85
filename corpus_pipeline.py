"""From raw documents to packed training sequences.

Each stage gets what the one before kept, as a written table, and decides over all of it:
drop low quality, keep one of each group of near-duplicates, mask secrets, mix the sources
to their weights, and pack what remains into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm import mixing, packing, quality, secret_scan, simhash
from adsight.llm.tokens import tokenizer_file
from adsight.session import materialize
from adsight.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn quality from the labelled documents and drop those that are likely bad."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    masked = secret_scan.mask_secrets(docs, secret_scan.fit_dictionary(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half as many words again as there are, sources weighing 3, 1 and 2 in turn; a
    document can be there twice."""
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs, (3, 1, 2)), share=1.5, max_passes=2)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill sequences of 2048 tokens with related documents."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; the result of the last one."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
