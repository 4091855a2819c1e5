"""Ready-made jobs over a folder of corpus tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvshift.llm.centroids import cluster_vectors
from kvshift.llm.decontamination import benchmark_overlap
from kvshift.llm.language import fit_languages, identify_languages
from kvshift.llm.license_scan import scan_licenses
from kvshift.llm.mixing import domain_memberships, fit_domains, fit_rates
from kvshift.llm.near_duplicates import near_duplicates
from kvshift.llm.quality_rules import apply_quality_rules
from kvshift.llm.secret_scan import scan_secrets
from kvshift.llm.text_scoring import score_texts
from kvshift.llm.token_counts import count_tokens
from kvshift.llm.token_shards import read_token_shards, write_token_shards
from kvshift.llm.whitening import whiten_vectors
from kvshift.session import cut_lineage, new_run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on four-word shingles at a similarity of 0.8."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=4).withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the words covered by ten-word benchmark windows and the items they come from."""
    found = benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out.

    A quarter of the documents is held out to measure accuracy: those whose id, hashed by CRC-32,
    leaves 2 when divided by four.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select(F.col("id").alias("doc_id"), F.crc32(F.col("id").cast("string")) % 4 == 2, "lang_pred", "score", "ambiguous").toDF("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def token_shard_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as compressed token-id files, read them back and give each one's place and checksum."""
    path = new_run_dir(spark, "token-shards")
    write_token_shards(table(spark, data_dir, "documents"), path, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return read_token_shards(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    counts = count_tokens(table(spark, data_dir, "documents"), f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under models learned from four fifths of them.

    Held out are the documents whose id, hashed by CRC-32, leaves 1 when divided by five.
    """
    docs = table(spark, data_dir, "documents")
    held_out = lambda column: F.crc32(F.col(column).cast("string")) % 5 == 1
    scores = score_texts(docs, docs.where(~held_out("doc_id")))
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    return apply_quality_rules(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def labelled_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of labelled documents with their domain: toxic, or else plain or poor by quality.

    Not to be saved before use: then the join moves only the texts that its reader wants, and none to count them.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "plain").when(F.col("quality") == 0, "poor")
    return documents.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to repeat each document so that nine tenths of all tokens are plain, one tenth poor and none toxic.

    Without a labelled text there are no domains to mix by: then every rate is one.
    """
    docs = table(spark, data_dir, "documents")
    labelled = labelled_domains(docs, table(spark, data_dir, "labels")).where("text IS NOT NULL AND domain IS NOT NULL")
    if labelled.isEmpty():
        words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
        return docs.select("doc_id", F.size(words).cast("long").alias("n_tokens"), F.lit(1.0).alias("rate"))
    model = fit_domains(labelled)
    members = cut_lineage(domain_memberships(docs, model))
    total = members.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    weights = {"plain": 0.9, "poor": 0.1}
    rated = fit_rates(members, [weights.get(domain, 0.0) * total for domain in model.domains])
    return rated.select(F.col("id").alias("doc_id"), "n_tokens", *(F.col("posteriors")[k].alias(f"p_{d}") for k, d in enumerate(model.domains)), "rate")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding, after five rounds from randomly drawn ones.

    The draw takes the smallest SHA-256 hashes of the ids, so it is the same in every run.
    """
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    return cluster_vectors(table(spark, data_dir, "embeddings"), drawn, k=40, rounds=5)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 main directions of all, scaled to unit variance."""
    return whiten_vectors(table(spark, data_dir, "embeddings"), components=16)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those known by their form, and the places of all."""
    found = scan_secrets(table(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    formed = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(joined(formed), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )
