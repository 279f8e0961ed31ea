"""The corpus jobs on a folder of small tables: columns, folds, digests and rules."""

import hashlib
import zlib

import numpy as np
import pytest

from pedalflow.llm import jobs
from tests.llm.corpus import documents, frame


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    frame(spark).write.parquet(f"{path}/documents.parquet")
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).tolist(), 0) for i in range(200)] + [(200, None, 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def test_personal_data_lists_every_document_once(spark, folder):
    got = jobs.personal_data(spark, folder)
    assert got.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    rows = got.collect()
    assert len(rows) == len(documents())
    assert {r["base_sha256"] for r in rows} == {hashlib.sha256(b"").hexdigest()}  # these texts hold none


def test_whitened_vectors_have_four_components(spark, folder):
    got = jobs.whitened_vectors(spark, folder)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert got.count() == 4 * 200


def test_phrases_have_their_columns(spark, folder):
    got = jobs.collocations(spark, folder)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert [r["phrase"] for r in got.collect()] == ["ab ab ab ab"]  # the shorter ones lie within it


def test_folds_follow_the_id_as_text(spark, folder):
    got = jobs.token_files(spark, folder).collect()
    assert len(got) == len(documents()) and all(r["n_tokens"] >= 1 for r in got)
    held = spark.createDataFrame([(i,) for i in range(50)], "doc_id long").select("doc_id", jobs._fold("doc_id", 7).alias("f"))
    assert all(r["f"] == zlib.crc32(str(r["doc_id"]).encode()) % 7 for r in held.collect())
