"""Which texts language identification rejects."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cashtrail.llm import language_id


@pytest.mark.parametrize("left_out", ["de", "es", "fr"])
def test_texts_in_an_unlearned_language_are_rejected(spark, data_dir, left_out):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("length(text) >= 200 and lang is not null")
    docs = docs.withColumn("held_out", language_id.held_out("doc_id", 4, 2))
    model = language_id.fit(docs.where((F.col("lang") != left_out) & ~F.col("held_out")))
    found = language_id.identify(docs, model).toPandas()
    assert found[found.lang == left_out].rejected.mean() > 0.9
    assert found[found.held_out & (found.lang != left_out)].rejected.mean() < 0.01


def test_letter_noise_is_rejected(spark, data_dir):
    """The noise is random letters made up for this test."""
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz     "))
    noise = ["".join(x) for x in np.random.default_rng(3).choice(letters, (20, 1000))]
    model = language_id.fit(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
    found = language_id.identify(spark.createDataFrame([(t,) for t in noise], "text string"), model)
    assert found.where("not rejected").count() == 0


def test_vectors_of_many_texts_take_little_more_room_than_the_result():
    column = pa.array([f"text number {i}" for i in range(2000)])
    tracemalloc.start()
    found = language_id.vectors(column, np.ones(language_id.FEATURES, np.float32))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 3 * found.nbytes
    assert np.allclose(found[-3:], language_id.vectors(column[-3:], np.ones(language_id.FEATURES, np.float32)))
