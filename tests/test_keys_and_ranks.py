"""Dense keys and global ranks against brute force on small frames with ties and nulls."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from roomledger.operators.keys import global_rank, with_dense_key


def test_dense_key_is_one_to_n(spark, scratch):
    df = spark.range(0, 1000, numPartitions=7).withColumn("v", F.col("id") % 13)
    keyed = with_dense_key(df, "k", f"{scratch}/stage").collect()
    assert sorted(r.k for r in keyed) == list(range(1, 1001))


def test_ordered_dense_key_follows_the_order(spark, scratch):
    df = spark.createDataFrame([(i, None if i % 5 == 0 else i % 7) for i in range(200)], "id long, d int")
    keyed = with_dense_key(df.repartition(5), "k", f"{scratch}/stage",
                           order=[F.col("d").asc_nulls_last(), F.col("id").asc()]).toPandas()
    expected = sorted(((r.d is None, r.d or 0, r.id) for r in df.collect()))
    got = keyed.sort_values("k")
    assert list(got.id) == [e[2] for e in expected]


def test_global_rank_matches_window_rank(spark, scratch):
    rows = [(i, None if i % 11 == 0 else (i * 7) % 23) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(6)
    order = [F.col("v").desc_nulls_first()]
    for method, fn in [("rank", F.rank), ("dense_rank", F.dense_rank)]:
        got = {r.id: r.r for r in global_rank(df, ["v"], order, "r", f"{scratch}/{method}", method).collect()}
        want = {r.id: r.r for r in df.withColumn("r", fn().over(Window.orderBy(*order))).collect()}
        assert got == want
