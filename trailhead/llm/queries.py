"""The operators of this package over the tables of a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm import divergence, id_shards, licences, mixing, neighbours, packing, personal_data, quality, repeats, secret_scan
from trailhead.llm import similar_sets
from trailhead.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, distances from the language's reference and verdict of every document."""
    d = quality.judge_quality(read_table(spark, sf_dir, "documents"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return d.select("doc_id", *names, "class_distance", "word_distance")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document, disguised forms included, as spans of its text."""
    return personal_data.personal_data_report(read_table(spark, sf_dir, "documents"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return similar_sets.similar_groups(read_table(spark, sf_dir, "documents"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and random-looking strings of every document."""
    return secret_scan.secret_report(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, sf_dir, "embeddings"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stretches of 50 or more words that stand in more than one place."""
    return repeats.repeated_passages(read_table(spark, sf_dir, "documents"))


def licence_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold the text of a known licence or a licence notice."""
    known = spark.createDataFrame(licences.known_licences(), "name string, text string")
    return licences.match_licences(read_table(spark, sf_dir, "documents"), known)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents replicated so that small sources weigh more, in shuffled order."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 token ids, each with the checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place and checksum, read back by key from files of raw token ids."""
    docs = read_table(spark, sf_dir, "documents")
    return id_shards.read_shards(id_shards.write_shards(docs, tokenizer_file("byte_bpe_50k.json")))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distances between the sources of each language and the words that set each source apart."""
    return divergence.source_divergence(read_table(spark, sf_dir, "documents"))
