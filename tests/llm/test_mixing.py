"""The mix reaches its targets, repeats whole documents and deals them evenly."""

import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm.mixing import mix_sources, shuffled_shards, split_among_shards, targets


def test_capped_targets_share_out_their_excess():
    assert targets([100, 100], [1, 1]) == [100, 100]
    assert targets([10, 1000, 0], [1, 1, 5]) == [30, 980, 0]
    assert targets([], []) == []
    assert sum(targets([5, 50, 500, 5000], [3, 2, 1, 1])) == pytest.approx(5555)


def test_tree_splits_every_source_exactly():
    blocks = [1000, 10, 0, 333]
    parts = split_among_shards(blocks, 7, seed=1)
    for s, n in enumerate(blocks):
        ends = [0] + [p[3] for p in sorted(p for p in parts if p[0] == s)]
        assert [p[2] for p in sorted(p for p in parts if p[0] == s)] == ends[:-1] and ends[-1] == n
    sizes = [sum(e - f for _, k, f, e in parts if k == shard) for shard in range(7)]
    assert max(sizes) - min(sizes) <= 1
    assert max(e - f for s, _, f, e in parts if s == 0) < 180  # near 1000 / 7, as after a full shuffle


def rows(spark):
    rng = random.Random(1)
    docs = [(i, rng.choice(["a", "a", "a", "b", "c", None]), "w " * rng.randrange(1, 60)) for i in range(6000)]
    docs += [(9000, "empty", None), (9001, "a", ""), (None, "a", "x y"), (9002, "a", "z"), (9002, "a", "z")]
    return spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, source string, text string, target int")


def test_words_taken_come_near_the_targets(spark):
    weights = lambda names: [1.0 + i % 3 for i in range(len(names))]
    mix = mix_sources(rows(spark), weights, shard_words=20_000)
    per_source = mix.groupBy("source").agg(
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("got"), F.first("target").alias("target"))
    for r in per_source.collect():
        assert abs(r["got"] - r["target"]) <= 60, r
    assert mix.select("doc_id").distinct().count() == rows(spark).select("doc_id").distinct().count()
    times = mix.where("taken and doc_id < 9000").groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert times <= 3
    shards = mix.where("taken").groupBy("shard").agg(F.sum("size").alias("n")).collect()
    assert len(shards) > 5 and all(r["shard"] is not None for r in shards)
    key = lambda df: sorted(map(str, df.select("doc_id", "source", "taken", "shard", "place").collect()))
    assert key(mix) == key(mix_sources(rows(spark).repartition(3), weights, shard_words=20_000))


def test_shards_stay_together_and_are_shuffled(spark):
    mix = shuffled_shards(mix_sources(rows(spark), shard_words=20_000))
    parts = mix.withColumn("part", F.spark_partition_id()).groupBy("shard").agg(F.count_distinct("part").alias("n"))
    assert {r["n"] for r in parts.collect()} == {1}
    ids = [r["doc_id"] for r in mix.where("shard = 1 and doc_id is not null").collect()]
    assert ids != sorted(ids)


def test_empty_table(spark):
    assert mix_sources(rows(spark).limit(0)).count() == 0
