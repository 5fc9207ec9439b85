"""The operations of this package over the tables of a data folder.

Each job is ``job(spark, data_dir) -> DataFrame``, reads whole tables and returns a compact
account of what its operation did with every row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm import (
    decontamination,
    filter_audit,
    mixing,
    near_vectors,
    packing,
    quality,
    repeats,
    secret_scan,
    simhash,
    token_files,
    top_k,
    url_rules,
    vector_codes,
)
from adsight.llm.text import word_count
from adsight.llm.tokens import tokenizer_file
from adsight.session import scratch_path
from adsight.sources.tables import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes: half as many words again as
    there are, sources weighing 3, 1 and 2 in turn, nothing more than twice."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    weights = mixing.cycled_weights(docs, (3, 1, 2))
    mix = mixing.schedule_mix(docs, weights, size=F.col("size"), share=1.5, max_passes=2)
    return mix.groupBy("row", F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target").agg(
        F.sum("words_taken").alias("taken")).drop("row")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it is in."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", simhash.hex_fingerprint("fingerprint").alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings within cosine 0.9 of each other: links, group and which one to keep."""
    return near_vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_k.top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and account for each as read back from them."""
    docs = read_table(spark, data_dir, "documents")
    shards = token_files.write_token_files(docs, scratch_path(spark, "token-files"), tokenizer_file())
    return token_files.read_token_files(shards).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of a small set of host and path rules on the url of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, like next to like."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document. A fifth of the documents, told by a checksum of
    the id, is held out from learning, so the scores can be tested on it."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"))


def _span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: how many of each known form, and where all are."""
    docs = read_table(spark, data_dir, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.fit_dictionary(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_span_list(known).cast("binary"), 256).alias("base_sha256"),
                        _span_list(F.col("spans")).alias("spans"))


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share passages of 50 words or more with others, and which passages."""
    found = repeats.repeated_passages(read_table(spark, data_dir, "documents"))
    passage = F.struct("start", "end")
    return found.groupBy("doc_id").agg(
        F.count("*").alias("n_passages"), F.sum(F.col("end") - F.col("start")).alias("repeated_words"),
        F.sort_array(F.collect_list(passage)).alias("passages"), F.min("partner").alias("shared_with"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight code book entries, how far off they are, and how far off all
    embeddings with its label are together."""
    coded = vector_codes.encode_vectors(read_table(spark, data_dir, "embeddings"), ["vec_id", "label"])
    books = ",".join(str(x) for book in coded.books.values() for x in book.ravel().tolist())
    by_label = coded.rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.rows.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(books.encode()).hexdigest()).alias("codebooks_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which ones."""
    found = decontamination.benchmark_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hits = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five usual filters remove from each source, in every order."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
