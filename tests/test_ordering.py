"""Distributed numbering equals the plain window definitions, hot keys included."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cashtrail.operators.ordering import global_positions, occurrence_number, rank_by, split_group_number


def _rows(spark):
    # Made-up rows: a NULL-key group, a repeated key with ties, single keys.
    data = [(None, "b", 1), (None, "a", 2), (None, None, 3), ("k1", "z", 4), ("k1", "a", 5),
            ("k1", "a", 6), ("k2", "x", 7), ("k3", None, 8), ("k3", "c", 9)]
    return spark.createDataFrame(data, "k string, v string, id int")


def _expected(df):
    w = Window.partitionBy("k").orderBy(F.col("v").asc_nulls_last(), F.col("id"))
    return {r.id: r.n for r in df.withColumn("n", F.row_number().over(w)).collect()}


def test_occurrence_number_bounded_groups(spark):
    df = _rows(spark)
    got = {r.id: r.n for r in occurrence_number(df, ["k"], ["v", "id"], "n").collect()}
    assert got == _expected(df)


def test_occurrence_number_hot_groups_split(spark):
    df = _rows(spark)
    got = {r.id: r.n for r in split_group_number(df, ["k"], ["v", "id"], "n").collect()}
    assert got == _expected(df)


def test_occurrence_number_whole_row_key(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x"), (None, None), (None, None)],
                               "x string, y string")
    counts = {}
    for r in occurrence_number(df, ["x", "y"], [], "n").collect():
        x, y, n = r.x, r.y, r.n
        counts.setdefault((x, y), []).append(n)
    assert {k: sorted(v) for k, v in counts.items()} == {
        ("a", None): [1, 2], ("a", "x"): [1], (None, None): [1, 2]}


def test_global_positions_are_a_permutation_in_order(spark):
    df = spark.range(0, 5000).withColumn("g", F.col("id") % 7).repartition(13)
    pos = global_positions(df, ["g", "id"], "p").collect()
    ordered = sorted(pos, key=lambda r: (r.g, r.id))
    assert [r.p for r in ordered] == list(range(1, 5001))


def test_rank_by_matches_row_number(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(200)], "id int, score int")
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {r.id: r.rank for r in rank_by(df, order, "rank").collect()}
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_occurrence_number_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
    vals = st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.tuples(keys, vals), min_size=1, max_size=30))
    def check(rows):
        data = [(k, v, i) for i, (k, v) in enumerate(rows)]
        df = spark.createDataFrame(data, "k string, v string, id int")
        got = {r.id: r.n for r in occurrence_number(df, ["k"], ["v", "id"], "n").collect()}
        assert got == _expected(df)

    check()


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "k string, v int")
    assert rank_by(empty, [F.col("v").asc()], "r").collect() == []
    assert global_positions(empty, ["v"], "p").collect() == []
    assert occurrence_number(empty, ["k"], ["v"], "n").collect() == []
