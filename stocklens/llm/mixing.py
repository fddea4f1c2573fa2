"""Mix sources to target weights by drawing how often each document is repeated.

A source that should make up ``w`` of a mix of ``n`` bytes and has ``s`` bytes is repeated ``w * n / s``
times on average. Each document's own count is drawn from the Poisson distribution with that mean, by
looking up a hash of the document in the cumulative distribution. No document waits for another one,
so a mix of any size is drawn in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.common import stored
from stocklens.operators.joins import broadcast_if_small


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """``source`` and ``size``, the bytes of text in each source; null is a source of its own."""
    length = F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0))
    return docs.groupBy(F.col(f"`{source}`").alias("source")).agg(F.sum(length).cast("double").alias("size"))


def mixed(
    docs: DataFrame,
    weights: DataFrame | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    max_repeats: float = 100.0,
) -> DataFrame:
    """``docs`` with each row repeated as often as drawn, in random order, with its own columns.

    ``weights`` (``source``, ``weight``) sets the shares of the mix; a source that it doesn't name has
    weight zero and leaves. Without it a source's weight is its size to the power ``exponent``. The mix has
    about ``epochs`` times the bytes of ``docs``. A source too small for its share is repeated ``max_repeats`` times
    on average and stays below the share, so that a few short texts can't flood the mix. Rows that repeat both id
    and text are drawn alike. Sources without any text can't fill a share: their rows stay once each, as do all rows if no
    text has bytes.
    """
    sizes = source_sizes(docs, source, text)
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given").fillna(0.0, ["weight"])
    everything = stored(sizes)
    sized = F.col("size") > 0
    total = everything.where(sized).agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if total["weight"]:
        rate = F.col("weight") / F.lit(total["weight"]) * F.lit(total["size"] * epochs) / F.col("size")
        rate = F.least(rate, F.lit(float(max_repeats)))
    else:
        rate = F.lit(None).cast("double")
    rates = everything.select("source", F.when(sized, rate).alias("rate"))
    chances = stored(_poisson_chances(rates)).select(F.col("source").alias("drawn_source"), "chances")

    key = F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
    rows = docs.select(F.struct(*(f"`{name}`" for name in docs.columns)).alias("doc"), F.col(f"`{source}`").alias("source"), key.alias("key"))
    drawn = rows.join(broadcast_if_small(chances), F.col("source").eqNullSafe(F.col("drawn_source")), "left")
    count = F.when(F.col("chances").isNull(), 1).otherwise(F.size(F.filter("chances", lambda chance: chance <= _uniform(F.col("key")))))
    repeated = drawn.select("doc", "key", F.posexplode(F.array_repeat(F.lit(0), count)).alias("copy", "_"))
    placed = repeated.select("doc", F.xxhash64("key", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions(F.xxhash64("place")).select("doc.*")


def _uniform(key: Column) -> Column:
    """A hash as a number from 0 up to, but without, 1."""
    return F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))


def _poisson_chances(rates: DataFrame) -> DataFrame:
    """For each ``source`` with a ``rate``: the chances of at most 0, 1, 2, ... events, in order.

    The list ends where the rest is far below what a 53-bit number can tell from zero.
    """
    longest = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 24).cast("int")
    events = rates.where("rate is not null").select("source", "rate", F.explode(F.sequence(F.lit(0), longest)).alias("events"))
    upto = Window.partitionBy("source").orderBy("events")
    step = F.when(F.col("events") == 0, 0.0).otherwise(F.ln("rate") - F.ln("events"))
    exact = events.withColumn("log_chance", F.sum(step).over(upto) - F.col("rate"))
    chance = F.when(F.col("rate") > 0, F.exp("log_chance")).otherwise((F.col("events") == 0).cast("double"))
    summed = exact.withColumn("chance", F.sum(chance).over(upto))
    return summed.groupBy("source").agg(F.sort_array(F.collect_list("chance")).alias("chances"))
