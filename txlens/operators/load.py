"""How many transactions are in process, or start, in each clock hour.

Times are handled as whole microseconds since 1970, which keeps them exact and
free of time zones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.measures import instant
from txlens.sources.tables import one_per_transaction

TS = "timestamp_inicio"
MINUTE = 60_000_000
HOUR = 60 * MINUTE
EPOCH = "1970-01-01 00:00:00"


def micros(ts: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", instant(EPOCH), F.col(ts) if isinstance(ts, str) else ts)


def from_micros(value: str | Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(value) if isinstance(value, str) else value, instant(EPOCH))


def _start_of(unit: int, at: str = "at") -> Column:
    """The last whole ``unit`` of time before ``at``, also for times before 1970."""
    return F.col(at) - F.pmod(F.col(at), F.lit(unit))


def concurrent_load(tx: DataFrame) -> DataFrame:
    """Per clock hour, the highest number of transactions in process at once
    (``pico``), when it was first reached, and the mean number.

    A transaction is in process from its start until just before its completion;
    those without a completion after the start are left out.  Each adds one at its
    start and takes one away at its completion.  Changes are summed per instant,
    minute and hour.  What is in process when an hour or a minute begins follows
    from the sums before it, so every minute is counted out on its own, and no
    task needs more than one minute of changes.
    """
    rows = one_per_transaction(tx, TS, "timestamp_completado", where=F.col("timestamp_completado") > F.col(TS))
    ends = F.explode(F.array(F.struct(micros(TS).alias("at"), F.lit(1).alias("step")),
                             F.struct(micros("timestamp_completado").alias("at"), F.lit(-1).alias("step"))))
    steps = rows.select(ends.alias("e")).groupBy("e.at").agg(F.sum("e.step").alias("step"))
    hour, minute = _start_of(HOUR).alias("hora"), _start_of(MINUTE).alias("minuto")

    # Hours with changes; the whole calendar fits one window.
    inside = (F.col("step") * (_start_of(HOUR) + HOUR - F.col("at"))).cast("decimal(38,0)")
    hours = steps.groupBy(hour).agg(F.sum("step").alias("step"), F.sum(inside).alias("inside"))
    order = Window.orderBy("hora")
    hours = hours.select("hora", "inside", (F.sum("step").over(order) - F.col("step")).alias("before"), F.sum("step").over(order).alias("after"), F.lead("hora").over(order).alias("next"))

    # What is in process at the start of each hour is a change of none.
    steps = steps.unionByName(hours.select(F.col("hora").alias("at"), F.lit(0).cast("long").alias("step"))).groupBy("at").agg(F.sum("step").alias("step"))
    minutes = steps.groupBy(hour, minute).agg(F.sum("step").alias("step"))
    minutes = minutes.select("hora", "minuto", (F.sum("step").over(Window.partitionBy("hora").orderBy("minuto")) - F.col("step")).alias("earlier"))
    level = F.sum("step").over(Window.partitionBy("hora", "minuto").orderBy("at"))
    peaks = (steps.select("at", "step", hour, minute).select("hora", "minuto", "at", level.alias("level"))
             .groupBy("hora", "minuto").agg(F.min(F.struct((-F.col("level")).alias("level"), "at")).alias("p"))
             .join(minutes, ["hora", "minuto"])
             .groupBy("hora").agg(F.min(F.struct((F.col("p.level") - F.col("earlier")).alias("level"), "p.at")).alias("p")))
    busy = hours.join(peaks, "hora").select("hora", (F.col("before") - F.col("p.level")).alias("pico"), F.col("p.at").alias("at"),
                                            (F.col("before") + F.col("inside") / F.lit(HOUR).cast("double")).alias("promedio")).where("pico > 0")
    # Between two such hours the number stays as it is.
    quiet = hours.where(f"after > 0 and next > hora + {HOUR}").select(
        F.explode(F.sequence(F.col("hora") + HOUR, F.col("next") - HOUR, F.lit(HOUR))).alias("hora"), F.col("after").alias("pico"))
    quiet = quiet.select("hora", "pico", F.col("hora").alias("at"), F.col("pico").cast("double").alias("promedio"))
    return busy.unionByName(quiet).select(from_micros("hora").alias("hora_inicio"), "pico", from_micros("at").alias("instante_pico"), "promedio").orderBy("hora_inicio")


#: Forecast candidates: days after which a past day counts half (None: all days
#: count alike), and whether weekdays differ.  The first is the plainest.
CANDIDATES = ((None, False), (None, True), (28, False), (28, True), (7, False))
#: A candidate must beat the plainest by this share of its error in the trial.
MARGIN = 0.02


def _fitted(series: DataFrame, until: Column, half_life: int | None, weekdays: bool) -> DataFrame:
    """``series`` (hora, load) with ``forecast``: the weighted mean load of its hour
    of day before ``until``, times that of its weekday over that of all days."""
    past = F.col("hora") < until
    age = (until - F.col("hora")) / F.lit(24.0 * HOUR)
    weight = F.when(past, F.pow(F.lit(0.5), age / half_life) if half_life else F.lit(1.0))

    def mean(*keys: str) -> Column:
        over = Window.partitionBy(*keys)
        return F.try_divide(F.sum(weight * F.col("load")).over(over), F.sum(weight).over(over))

    # 1970 began on a Thursday; any fixed numbering of weekdays will do.
    rows = series.withColumn("hour", F.pmod(F.col("hora"), F.lit(24 * HOUR))).withColumn("weekday", F.floor(F.col("hora") / (24 * HOUR)) % 7)
    level = F.coalesce(mean("hour"), mean(), F.lit(0.0))
    factor = F.coalesce(F.try_divide(mean("weekday"), mean()), F.lit(1.0)) if weekdays else F.lit(1.0)
    return rows.select(*series.columns, (level * factor).alias("forecast"))


def forecast_hourly_load(tx: DataFrame, as_of: str | dt.datetime = "2024-12-01 00:00:00", days: int = 30) -> DataFrame:
    """The number of transactions expected to start in each clock hour from
    ``as_of`` on, beside the actual one where the table reaches that far.

    A seasonal model over the hourly series, hours without transactions included:
    each hour of day has its level, and weekdays and recent days may count more.
    Which of CANDIDATES is used is decided by forecasting the last ``days`` before
    ``as_of`` from what came before them.  The transactions are read once, into
    one row per hour.
    """
    start = micros(instant(as_of))
    counts = one_per_transaction(tx, TS).select(micros(TS).alias("at")).groupBy(_start_of(HOUR).alias("hora")).agg(
        F.count(F.lit(1)).alias("load"), F.max("at").alias("last"))
    span = counts.agg(F.min(F.when(F.col("hora") < start, F.col("hora"))).alias("first"), F.max("last").alias("last")).select(
        F.col("last"), start.alias("start"), F.coalesce(F.col("first") - F.pmod(F.col("first"), F.lit(24 * HOUR)), start + F.pmod(-start, F.lit(HOUR))).alias("first"))
    end = F.col("start") + days * 24 * HOUR
    grid = span.select("last", "start", F.explode(F.sequence("first", end - 1, F.lit(HOUR))).alias("hora"))
    series = grid.join(counts.select("hora", "load"), "hora", "left").fillna(0, "load")

    # An hour that as_of cuts in two is neither learnt from nor forecast.
    known = F.col("start") - HOUR + 1
    trial = known - days * 24 * HOUR
    tried = series
    for i, candidate in enumerate(CANDIDATES):
        tried = _fitted(_fitted(tried, trial, *candidate).withColumnRenamed("forecast", f"trial_{i}"), known, *candidate).withColumnRenamed("forecast", f"forecast_{i}")
    tested = (F.col("hora") >= trial) & (F.col("hora") < known)
    errors = [F.sum(F.when(tested, F.pow(F.col(f"trial_{i}") - F.col("load"), 2))).over(Window.partitionBy()) * (1.0 if i == 0 else (1 - MARGIN) ** -2)
              for i in range(len(CANDIDATES))]
    best = F.array_min(F.array(*[F.struct(e.alias("error"), F.lit(i).alias("rank"), F.col(f"forecast_{i}").alias("forecast")) for i, e in enumerate(errors)]))
    return tried.select("hora", "load", "last", "start", best["forecast"].alias("pronostico")).where("hora >= start").select(
        from_micros("hora").alias("hora_inicio"), "pronostico", F.when(F.col("hora") <= F.col("last"), F.col("load")).alias("real")).orderBy("hora_inicio")
