"""The corpus operators applied to the stored tables, one job each.

Every job is a function of (spark, tables_dir) and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.llm import collocations, decontamination, language_mixture, mixing, quality, repeated_passages, secret_scan, sharding, simhash, token_counts, token_files, vector_search
from branchlens.session import job_dir
from branchlens.tables import read_table

# Documents with more tokens than this don't fit a training context.
CONTEXT_TOKENS = 1024
# Documents that score this or more count as good.
GOOD_QUALITY = 0.3


def _tokenizer(folder: str | None) -> str:
    """The byte-level BPE tokenizer in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """The fold of a document among ``folds``; NULL without an id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document and its share, by a model that never saw the
    labels of the documents held out (one in three)."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_mixture.fit_language_model(docs.where(_fold(3) != 1))
    detected = language_mixture.detect_languages(docs.select("doc_id", "text"), model)
    return detected.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, by a model that never saw
    the labels held out (one in five)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(_fold(5) != 0)
    model = quality.fit_quality_model(docs, labels)
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), nearest=20)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, word for word or with other values."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over three-word shingles, and the smallest id
    of the documents that links of at most three differing bits lead to."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), radius=3, words_in_shingle=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents in eight shards of nearly equal bytes, with each text's checksum."""
    docs = read_table(spark, tables_dir, "documents")
    # The checksum stands for the text from here on: what moves between tasks is narrow.
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select("doc_id", F.crc32(text.cast("binary")).alias("text_crc32"), "text")
    placed = sharding.shard_by_bytes(narrow, shards=8, carry=["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    planned = mixing.plan_mix(read_table(spark, tables_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, a digest of their spans,
    and all spans, those of literals with sensitive names included."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def spans(where):
        return F.concat_ws(",", F.transform(where, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(spans(fixed), 256).alias("base_sha256"),
                        spans(F.col("secrets")).alias("spans"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training context."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), _tokenizer(tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to the shared folder and reads them back:
    where each document starts, its length and a checksum of its ids."""
    path = job_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, _tokenizer(tokenizer_dir))
    return token_files.read_documents(spark, path)


def phrases_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("lang", "text")
    return collocations.find_collocations(docs, job_dir(spark, "collocations"), min_count=30, longest=4, best=2000)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents have."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = repeated_passages.drop_repeated_passages(docs, job_dir(spark, "repeated-passages"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
