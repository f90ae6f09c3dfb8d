"""Joins on time that Spark has no operator for: the last event before a moment, and overlapping spans.

Neither compares all rows of a key with all others. The last event is found in one sorted pass over
days, and overlaps by looking spans up in time bins that fit their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestframe.functions import columns as C

#: Shortest bin of a span, as a power of two in microseconds: about a second.
LEAST_BIN = 20


def last_before(moments: DataFrame, events: DataFrame, by: str, at: str, event_at: str) -> DataFrame:
    """``moments`` with ``event``: the latest row of ``events`` with the same ``by`` and a time not
    after ``at``, as a struct; null if there is none. Rows of ``moments`` all stay, repeated ones too.

    Of events at the same time, the one with the largest other columns counts. Events of a key are cut
    into days; the last event of each day is all that passes on to later ones.
    """
    event = F.struct(F.col(event_at).alias("_at"), F.struct(*events.columns).alias("event"))
    both = moments.select(F.col(by).alias("_by"), F.col(at).alias("_at"), F.struct("*").alias("moment")) \
        .unionByName(events.select(F.col(by).alias("_by"), F.col(event_at).alias("_at"),
                                   event.alias("_event")), allowMissingColumns=True) \
        .withColumn("_day", F.to_date("_at"))
    upto = Window.partitionBy("_by", "_day").orderBy("_at") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_by").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("_by", "_day").agg(F.max("_event").alias("_last")).select(
        F.col("_by").alias("_key"), F.col("_day").alias("_date"),
        F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    found = both.withColumn("_found", F.max("_event").over(upto)).where("moment is not null").join(
        days, F.col("_by").eqNullSafe(F.col("_key")) & F.col("_day").eqNullSafe(F.col("_date")))
    return found.select("moment.*", F.coalesce("_found", "_before")["event"].alias("event"))


def overlapping_pairs(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Each pair of rows of ``spans`` that share an instant, ends included: ``first`` and ``second``
    (keys, the smaller one first), ``overlap_start`` and ``overlap_end``. Keys must be unique.

    Of two spans that overlap, the later one starts within the other. So each span waits in the one or
    two bins of its own length that it touches, and each start looks into the bins around it, one per
    length. What meets in a bin overlaps in a fair share of all cases, whatever the lengths.
    """
    low, high = C.epoch_micros(start), C.epoch_micros(end)
    level = F.greatest(F.lit(LEAST_BIN), F.ceil(F.log2((high - low + 1).cast("double")))).cast("int")
    own = spans.select(F.col(key).alias("key"), F.col(start).alias("start"), F.col(end).alias("end"),
                       low.alias("low"), high.alias("high"), level.alias("level"))

    def bin_of(micros: F.Column, level: F.Column) -> F.Column:
        return F.call_function("shiftright", micros, level)

    waiting = own.select("key", "start", "end", "level", F.explode(F.sequence(
        bin_of(F.col("low"), F.col("level")), bin_of(F.col("high"), F.col("level")))).alias("bin"))
    levels = own.agg(F.sort_array(F.collect_set("level"))).first()[0]
    if not levels:
        levels = [LEAST_BIN]
    looking = own.select(F.col("key").alias("_key"), F.col("start").alias("_start"),
                         F.col("end").alias("_end"), "low", F.explode(F.lit(levels)).alias("level")) \
        .withColumn("bin", bin_of(F.col("low"), F.col("level"))).drop("low")
    met = looking.join(waiting, ["level", "bin"]).where(
        (F.col("end") >= F.col("_start"))
        & ((F.col("start") < F.col("_start"))
           | (F.col("start") == F.col("_start")) & (F.col("key") < F.col("_key"))))
    return met.select(F.least("key", "_key").alias("first"), F.greatest("key", "_key").alias("second"),
                      F.col("_start").alias("overlap_start"), F.least("end", "_end").alias("overlap_end"))
