"""Fleet-wide ranks on a fleet that needs several partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetcast.operators.blocks import global_row_number


def test_every_engine_gets_one_rank(spark):
    n = 200_000
    engines = spark.range(n).select(
        F.concat(F.lit("FD00"), F.col("id") % 4).alias("subset"),
        F.col("id").alias("unit"),
        (F.xxhash64("id") % 1000).cast("double").alias("risk"),
        *[F.rand(k).alias(f"value_{k}") for k in range(6)],
    )
    ranked = global_row_number(engines, [F.desc("risk"), F.col("subset"), F.col("unit")], "rank")
    got = ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.count_distinct("unit")).first()
    assert tuple(got) == (n, n, 1, n, n)
    first = ranked.orderBy("rank").select("risk").limit(1000).toPandas()["risk"]
    assert first.is_monotonic_decreasing
