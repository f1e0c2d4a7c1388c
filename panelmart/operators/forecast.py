"""Forecasts of a series for the months ahead, with the momentum to carry on picked by backtest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.operators.growth import month_index

HORIZON = 12
# Months over which past growth is measured, and the share of it that carries on.
SPANS = (3, 12)
CARRIED = (0.25, 0.5, 0.75, 1.0)
# Growth a month is held within this bound, so that a one-month spike does not run away.
STEEPEST = 0.02
# Growth is carried on for this many months at most after a series' last value.
LONGEST = 24


def value_forecast(staged: DataFrame, latest: date | None, key: str = "zip_code") -> DataFrame:
    """Twelve monthly forecasts per series from two origins: month ``latest``, and the one a year before as a test.

    A forecast is the last value up to the origin, carried on by a share of its recent growth.
    Which span of growth and which share, none included, is picked for each origin: the pick with
    the smallest error when forecasting from one and two years before it. So nothing after an
    origin bears on its forecasts. A series with one value only, or without growth to measure, stays
    at its last value. ``actual`` is the value observed in the month, or NULL.
    """
    def at(months_back: int) -> Column:
        return month_index(F.lit(latest).cast("date")) - months_back

    # One shuffle: per series, the last row up to each month that matters, and the latest three years.
    starts = (0, 12, 24, 36)
    cuts = sorted({start + span for start in starts for span in (0, *SPANS)})
    row = F.struct(month_index().alias("at"), "value")
    series = staged.groupBy(key).agg(
        F.collect_list(F.when(month_index() > at(starts[-1]), row)).alias("recent"),
        *(F.max(F.when(month_index() <= at(cut), row)).alias(f"until_{cut}") for cut in cuts),
    )

    def growth(start: int, span: int) -> Column:
        last, early = F.col(f"until_{start}"), F.col(f"until_{start + span}")
        rate = F.when(last["at"] > early["at"], F.log(last["value"] / early["value"]) / (last["at"] - early["at"]))
        return F.greatest(F.lit(-STEEPEST), F.least(F.lit(STEEPEST), F.coalesce(rate, F.lit(0.0)))).alias(f"growth_{span}")

    from_start = F.inline(F.array(*(
        F.struct(F.lit(start).alias("start"), F.col(f"until_{start}").alias("last"), *(growth(start, span) for span in SPANS)) for start in starts
    )))
    ahead = series.select(key, "recent", from_start).where("last is not null").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("horizon")
    )
    target = at(0) - F.col("start") + F.col("horizon")
    ahead = ahead.withColumns({
        "actual": F.array_max(F.transform(F.filter("recent", lambda r: r["at"] == target), lambda r: r["value"])),
        "steps": F.least(target - F.col("last.at"), F.lit(LONGEST)),
    }).drop("recent")

    picks = [(SPANS[0], 0.0), *((span, share) for span in SPANS for share in CARRIED)]
    moves = [F.col(f"growth_{span}") * share * F.col("steps") for span, share in picks]
    # Errors are summed as whole billionths, so the order of rows never changes a pick.
    off = [F.abs(F.log(F.col("actual") / F.col("last.value")) - move) for move in moves]
    errors = ahead.where("start > 0 and actual is not null").groupBy("start").agg(
        F.array(*(F.sum(F.round(F.least(o, F.lit(0.1)) * 1e9).cast("long")) for o in off)).alias("errors")
    )
    # One row per start, which serves the origins one and two years after it.
    origin = F.explode(F.array(F.col("start") - 12, F.col("start") - 24)).alias("origin")
    scored = errors.select(origin, "errors").where("origin in (0, 12)").groupBy("origin").agg(
        F.array(*(F.sum(F.col("errors")[i]) for i in range(len(picks)))).alias("errors")
    )
    best = scored.select(F.col("origin").alias("start"), (F.array_position("errors", F.array_min("errors")) - 1).cast("int").alias("pick"))
    move = F.coalesce(F.get(F.array(*moves), F.col("pick")), F.lit(0.0))
    month = lambda back, on: F.last_day(F.add_months(F.lit(latest).cast("date"), on - back))
    return ahead.where("start in (0, 12)").join(F.broadcast(best), "start", "left").select(
        key, month(F.col("start"), F.lit(0)).alias("origin"), month(F.col("start"), F.col("horizon")).alias("month"),
        F.col("horizon").cast("long").alias("horizon"), F.col("last.value").alias("last_value"),
        (F.col("last.value") * F.exp(move)).alias("forecast"), "actual",
    )
