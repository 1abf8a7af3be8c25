"""Turns the documents table into a training corpus: text in a known language, without
near duplicates and benchmark items, mixed to the sources' weights and cut into shards.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on; its result
is written to the shared folder and read back as the next stage's input, so a lost executor
never costs more than one stage.

Documents may have any further columns.  Each stage carries them in one struct, so none of
them meets a column of an operator; NULLs, repeated rows and an empty table are fine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.llm import decontamination, language_mixture, mixing, sharding, simhash
from branchlens.session import job_dir
from branchlens.tables import read_table

SHARDS = 8
# What the stages read; all other columns travel as one.
READ = ("doc_id", "text", "lang", "source")


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no stage reads in the struct ``others``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*READ, (F.struct(*others) if others else F.lit(0)).alias("others"))


def unpacked(docs: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The given columns of packed ``docs`` as they were, then those that the stage ``added``;
    where a document has a column of that name, the added one is called ``corpus_`` and the name."""
    taken = {c.lower() for c in columns}
    return docs.select(*(F.col(c if c in READ else f"others.`{c}`").alias(c) for c in columns),
                       *(F.col(c).alias(f"corpus_{c}" if c in taken else c) for c in added))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents whose text is NULL or holds no letter, which are in no language;
    all go on if no document is labelled to learn from."""
    model = language_mixture.fit_language_model(docs)
    if not model.languages:
        return docs
    detected = language_mixture.detect_languages(packed(docs), model)
    return unpacked(detected.where(F.col("lang_pred") != language_mixture.UNKNOWN), docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints link within three bits."""
    return unpacked(simhash.keep_one_of_each_group(packed(docs), radius=3, words_in_shingle=3), docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, word for word or with other values."""
    return unpacked(decontamination.drop_leaks(packed(docs), read_table(spark, tables_dir, "benchmark")), docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights."""
    return unpacked(mixing.emit_mix(mixing.plan_mix(packed(docs))), docs.columns)


def in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Numbers every document within one of eight shards of nearly equal bytes."""
    return unpacked(sharding.shard_by_bytes(packed(docs), SHARDS), docs.columns, "size", "shard", "slot")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_text),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    folder = job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
