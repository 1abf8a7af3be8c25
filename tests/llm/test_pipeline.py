"""The corpus pipeline on documents with columns named like those of its operators."""

import corpus_pipeline as pipeline
from branchlens.session import job_dir

NAMES = ["size", "copies", "target", "source_size", "group", "print", "kept_id", "kept_print", "score", "lang_pred", "languages",
         "leaked_id", "shard", "slot", "row", "a.b"]


def documents(spark, n):
    # Texts made up for the test; the last ones are a copy, a benchmark item, and empty.
    words = ["rate", "bank", "la", "casa", "open", "today", "mesa", "verde"]
    texts = [" ".join(words[(i * j + i + j) % 8] + str(i % 7) * (j % 3) for j in range(1, 30)) for i in range(n)]
    rows = [(i, t, "en" if i % 2 else "es", "web" if i % 3 else None) for i, t in enumerate(texts)]
    rows += [(n, texts[0], "es", "web"), (n + 1, "How many red apples does Ana have after buying twelve more today", "en", "web"),
             (n + 2, None, None, None), (n + 3, "", "en", "web")]
    return spark.createDataFrame([(*row, *[f"{name} {row[0]}" for name in NAMES]) for row in rows],
                                 ", ".join(["doc_id long, text string, lang string, source string", *(f"`{n}` string" for n in NAMES)]))


def test_further_columns_keep_their_values(spark):
    folder = job_dir(spark, "test")
    spark.createDataFrame([(1, "How many red apples does Ana have after buying twelve more today")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = documents(spark, 40)
    docs.write.parquet(f"{folder}/documents.parquet")
    for name, stage in pipeline.STAGES:
        out = stage(spark, docs, folder)
        columns = out.columns[:len(docs.columns)]
        assert columns == docs.columns, name
        rows = out.collect()
        assert rows, name
        assert all(row[column] == f"{column} {row['doc_id']}" for row in rows for column in NAMES), name
    whole = pipeline.run(spark, folder)
    assert whole.columns == [*docs.columns, "corpus_size", "corpus_shard", "corpus_slot"]
    assert {r["doc_id"] for r in whole.collect()}.isdisjoint({40, 41, 42, 43})


def test_empty_and_narrow_tables(spark):
    folder = job_dir(spark, "test")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    documents(spark, 1).select(*pipeline.READ).limit(0).write.parquet(f"{folder}/documents.parquet")
    out = pipeline.run(spark, folder)
    assert out.columns == [*pipeline.READ, "size", "shard", "slot"] and out.count() == 0
