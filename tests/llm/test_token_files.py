"""Token files compared with the tokenizer's own ids."""

import os
import zlib

import numpy as np

from branchlens.llm.jobs import document_token_files
from branchlens.llm.token_files import read_tokens, write_token_files
from branchlens.session import job_dir

TEXTS = [(7, "The rates rose."), (3, None), (5, ""), (-1, "a  b\n c"), (7, "été, 🙂 été"), (None, "Nobody's"), (9, "<|endoftext|> x" * 400)]


def expected_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {(doc, text): [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for doc, text in TEXTS}


def test_job_equals_the_tokenizer(spark, tmp_path):
    spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, document_token_files(spark, str(tmp_path)).collect()), key=lambda row: row[1])
    crc = {(doc, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for (doc, _), ids in expected_ids().items()}
    assert {(doc, n, checksum) for doc, _, n, checksum in found} == crc
    assert [row[0] for row in found] == [None, -1, 3, 5, 7, 7, 9]
    assert [row[1] for row in found] == [0, *np.cumsum([row[2] for row in found])[:-1]]


def test_single_tokens(spark):
    docs = spark.createDataFrame([row for row in TEXTS if row[0] != 7], "doc_id long, text string").repartition(3)
    path = job_dir(spark, "test")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [i for (doc, _), ids in sorted(expected_ids().items(), key=lambda item: (item[0][0] is not None, item[0][0] or 0)) if doc != 7 for i in ids]
    asked = spark.createDataFrame([(n,) for n in [*range(-2, len(ids) + 3, 5), None]], "position long")
    assert dict(read_tokens(spark, path, asked).collect()) == {n: ids[n] for n in range(-2, len(ids), 5) if n >= 0}
