"""Prepare a training corpus: from raw documents to token-id files in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the columns of
``documents``; the last one returns the place and checksum of each document in the token files.  ``run``
writes each result as Parquet and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvshift.llm.decontamination import benchmark_overlap
from kvshift.llm.jobs import labelled_domains, table
from kvshift.llm.language import UNKNOWN, fit_languages, identify_languages
from kvshift.llm.mixing import domain_memberships, fit_domains, fit_rates
from kvshift.llm.near_duplicates import near_duplicates
from kvshift.llm.token_shards import read_token_shards, write_token_shards
from kvshift.session import cut_lineage, new_run_dir


TOXIC = 0.3
"""Posterior from which a document counts as toxic.  With ten thousand labelled texts to learn from, 99 % of held-out
toxic ones reach it and under 0.1 % of the others; fewer texts tell them apart less well."""


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents but for those with one of the ids; documents with a null id stay."""
    return docs.join(ids.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter.

    Documents without a single language label teach no languages; then the letters alone decide.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return _without(docs, found.where(F.col("lang_pred") == UNKNOWN))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item."""
    return _without(docs, benchmark_overlap(docs, table(spark, data_dir, "benchmark")).where("n_hit > 0"))


def target_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix to no toxic tokens and all others in their present proportions.

    Documents that do not count as toxic keep a rate of one, so none of them is lost; toxic
    ones are kept only as often as their rate says.  Without labels there is nothing to mix by.
    """
    labelled = labelled_domains(docs, table(spark, data_dir, "labels")).where("text IS NOT NULL AND domain IS NOT NULL")
    if labelled.isEmpty():
        return docs
    model = fit_domains(labelled)
    if "toxic" not in model.domains:
        return docs
    toxic = model.domains.index("toxic")
    members = cut_lineage(domain_memberships(docs, model))
    present = members.agg(*(F.coalesce(F.sum(F.col("n_tokens") * F.col("posteriors")[k]), F.lit(0.0)) for k in range(len(model.domains)))).first()
    wanted = [0.0 if k == toxic else float(n) for k, n in enumerate(present)]
    rated = fit_rates(members, wanted, least=F.when(F.col("posteriors")[toxic] < TOXIC, 1.0).otherwise(0.0))
    chance = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    return _without(docs, rated.where((F.col("posteriors")[toxic] >= TOXIC) & (F.col("rate") <= chance)))


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents into compressed token-id files; give each one's place, length and checksum."""
    path = new_run_dir(spark, "corpus-tokens")
    write_token_shards(docs, path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return read_token_shards(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", no_benchmark_text),
    ("mixing", target_mixture),
    ("token_ids", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
