"""Why flights are late, and how late to expect them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
#: An arrival is on time below this many minutes.
LATE_MINUTES = 15


def delay_causes(flights: DataFrame) -> DataFrame:
    """Delay minutes per carrier, month and cause, with each cause's share of them.

    ``flights`` holds each flight once.  Missing and NaN minutes count as not
    given; every carrier and month with a flight has all five causes.
    """
    given = {c: F.when(~F.isnan(c), F.col(c)) for c in CAUSES}
    sums = flights.groupBy("Reporting_Airline", "Year", "Month").agg(*(
        F.struct(
            F.lit(c).alias("cause"), F.coalesce(F.sum(given[c]), F.lit(0.0)).alias("minutes"),
            F.count_if(given[c] > 0).alias("flights"),
        ).alias(c)
        for c in CAUSES
    ))
    total = sum((F.col(f"{c}.minutes") for c in CAUSES), F.lit(0.0))
    rows = sums.withColumn("total", total).withColumn("of", F.explode(F.array(*CAUSES)))
    return rows.select(
        "Reporting_Airline", "Year", "Month", "of.cause", "of.minutes", "of.flights",
        F.try_divide("of.minutes", F.nullif("total", F.lit(0.0))).alias("share"),
    )


def route_punctuality(cleaned: DataFrame) -> DataFrame:
    """On-time share, median and 90th percentile of the arrival delay per route and carrier.

    Percentiles are delays that occurred: the smallest one that enough of the
    route's flights do not exceed.  Tasks send counts per delay, not flights.
    """
    percentile = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY ArrDelay)")
    return cleaned.groupBy("Origin", "Dest", "Reporting_Airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg((F.col("ArrDelay") < LATE_MINUTES).cast("double")).alias("on_time_share"),
        percentile(0.5).alias("median_delay"), percentile(0.9).alias("p90_delay"),
    )


def delay_change_drivers(cleaned: DataFrame, before: tuple[dt.date, dt.date] | None = None, after: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """What each carrier and origin adds to the change of the mean arrival delay between two periods.

    ``punctuality_effect`` is due to its own mean delay, ``mix_effect`` to its share of all flights;
    together they add up to the whole change.  Periods are (first day, last day), by default the first
    and the last calendar year with flights; one without flights is a ValueError.  Who flew in one
    period only counts as equally punctual in the other.
    """
    if before is None or after is None:
        first, last = cleaned.agg(F.year(F.min("FlightDate")), F.year(F.max("FlightDate"))).first()
        if first is None:
            raise ValueError("there are no flights to compare")
        before = before or (dt.date(first, 1, 1), dt.date(first, 12, 31))
        after = after or (dt.date(last, 1, 1), dt.date(last, 12, 31))
    within = {name: F.col("FlightDate").between(*map(F.lit, days)) for name, days in (("before", before), ("after", after))}
    groups = cleaned.where(within["before"] | within["after"]).groupBy("Reporting_Airline", "Origin").agg(
        *(F.count_if(days).alias(f"flights_{name}") for name, days in within.items()),
        *(F.avg(F.when(days, F.col("ArrDelay"))).alias(f"delay_{name}") for name, days in within.items()),
    )
    total = groups.agg(*(
        measure.alias(f"{kind}_{name}") for name in within for kind, measure in (
            ("flights", F.sum(f"flights_{name}")), ("minutes", F.sum(F.col(f"flights_{name}") * F.col(f"delay_{name}"))))
    )).first()
    for name, days in (("before", before), ("after", after)):
        if not total[f"flights_{name}"]:
            raise ValueError(f"no flights from {days[0]} to {days[1]}")
    usual = sum(total[f"minutes_{name}"] / total[f"flights_{name}"] for name in within) / 2
    share_before, share_after = (F.col(f"flights_{name}") / F.lit(total[f"flights_{name}"]) for name in within)
    mean_before, mean_after = F.coalesce("delay_before", "delay_after"), F.coalesce("delay_after", "delay_before")
    return groups.select(
        "*", ((mean_after - mean_before) * (share_before + share_after) / 2).alias("punctuality_effect"),
        ((share_after - share_before) * ((mean_before + mean_after) / 2 - F.lit(usual))).alias("mix_effect"),
    )
