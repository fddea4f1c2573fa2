"""Positions in a total order, over more rows than fit one partition."""

from __future__ import annotations

from pyspark.sql import functions as F

from stocklens.operators.ordering import with_positions


def test_every_row_gets_its_own_position(spark):
    count = 300_000
    codes = spark.range(count).select(
        F.sha2(F.col("id").cast("string"), 256).alias("code"), F.repeat(F.lit("x"), 200).alias("filler")
    )
    numbered = with_positions(codes, ["code"])
    found = numbered.agg(F.count("*"), F.count_distinct("pos"), F.min("pos"), F.max("pos"), F.count_distinct("code")).first()
    assert tuple(found) == (count, count, 1, count, count)
    # The order holds too: no code is followed by a smaller one.
    pairs = numbered.select("code", "pos").join(numbered.select(F.col("code").alias("next"), (F.col("pos") - 1).alias("pos")), "pos")
    assert pairs.where("next <= code").isEmpty()


def test_positions_of_an_empty_table(spark):
    assert with_positions(spark.createDataFrame([], "code string"), ["code"]).isEmpty()
