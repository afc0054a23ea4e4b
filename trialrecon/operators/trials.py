"""What the trials show over time: when targets were reached, how long tractors run without a defect, one record per tractor.

All take observations as :func:`~trialrecon.operators.normalize.normalize_observations` gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialrecon.functions.text import first_number, strip_ws
from trialrecon.operators.metrics import first_notes

# Hours are added up as decimals, so the mean does not depend on the order of the rows.
EXACT_HOURS = "decimal(28,6)"


def mean_peak_curve(observations: DataFrame, targets: DataFrame) -> DataFrame:
    """Per programme, target and moment: the tractors counted by then, and the sum of their peak hours so far.

    ``targets`` holds distinct ``program, target_hours``; other programmes are left out.
    Columns ``program, target_hours, at, units, hours_sum``. A tractor counts from its first row
    with hours and a timestamp; a programme whose tractors have none keeps one row
    with a null ``at``. Rows without a programme or a tractor are left out.

    Each reading is turned into what it adds to the sum and to the count. These are
    totalled day by day first and then within each day, so the running totals of a
    programme with a large share of all rows are spread over many tasks. The targets
    join the days, of which a programme has few, and not its moments.
    """
    rows = observations.where(F.col("program").isNotNull() & F.col("unit_id").isNotNull())
    valid = F.col("hours").isNotNull() & F.col("reported_at").isNotNull()
    readings = rows.groupBy("program", "unit_id", F.when(valid, F.col("reported_at")).alias("at")).agg(
        F.max(F.when(valid, F.col("hours").try_cast(EXACT_HOURS))).alias("hours")
    )
    of_unit = Window.partitionBy("program", "unit_id").orderBy("at")
    before = F.max("hours").over(of_unit.rowsBetween(Window.unboundedPreceding, -1))
    rises = readings.select(
        "program",
        "at",
        F.to_date("at").alias("day"),
        F.greatest(F.col("hours") - F.coalesce(before, F.lit(0)), F.when(before.isNotNull(), F.lit(0))).alias("rise"),
        F.when(before.isNull() & F.col("hours").isNotNull(), 1).otherwise(0).alias("new_units"),
    )
    moments = rises.groupBy("program", "day", "at").agg(
        F.sum("new_units").alias("new_units"), F.coalesce(F.sum("rise"), F.lit(0)).alias("rise")
    )
    days = moments.groupBy("program", "day").agg(F.sum("new_units").alias("day_units"), F.sum("rise").alias("day_rise"))
    earlier = Window.partitionBy("program").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "program",
        "day",
        F.coalesce(F.sum("day_units").over(earlier), F.lit(0)).alias("units_before"),
        F.coalesce(F.sum("day_rise").over(earlier), F.lit(0)).alias("hours_before"),
    ).join(targets, "program")
    same_day = F.col("moment.program").eqNullSafe(F.col("carried.program")) & F.col("moment.day").eqNullSafe(F.col("carried.day"))
    upto = Window.partitionBy("moment.program", "moment.day", "target_hours").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        moments.alias("moment")
        .join(carried.alias("carried"), same_day)
        .select(
            "moment.program",
            "target_hours",
            "at",
            (F.col("units_before") + F.sum("new_units").over(upto)).alias("units"),
            (F.col("hours_before") + F.sum("rise").over(upto)).alias("hours_sum"),
        )
    )


def trial_completion(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """When each team's programme first reached its target hours, and with how many tractors.

    One row per team and programme with a target above 0 and an observed tractor: ``target_hours``
    from the first note, ``reached_at``, the first moment at which the mean of the tractors' peak
    hours is at least that, and ``units_then``. Both are null while the trial is open.
    """
    targets = first_notes(tasks).select("team", "program", first_number("note").alias("target_hours")).where("target_hours > 0")
    reached = F.try_divide(F.col("hours_sum").cast("double"), F.col("units").cast("double")) >= F.col("target_hours")
    # Teams share programmes and targets, so each pair is looked up once.
    first = (
        mean_peak_curve(observations, targets.select("program", "target_hours").distinct())
        .groupBy("program", "target_hours")
        .agg(F.min(F.when(reached, F.struct("at", "units"))).alias("first"))
    )
    return targets.join(first, ["program", "target_hours"]).select(
        "team", "program", "target_hours", F.col("first.at").alias("reached_at"), F.col("first.units").alias("units_then")
    )


def defect_free_share(observations: DataFrame) -> DataFrame:
    """Per trimmed programme and hours of a defect: the share of tractors that run longer without one.

    A tractor ends at its first defect, or else at its highest hours, up to which it had none. At
    each ``hours`` with a defect, ``at_risk`` counts the tractors that ended there or later, and the
    share is the product of ``1 - defects / at_risk`` so far (the Kaplan-Meier estimate). Tractors
    still running thus count for the hours they have. Repeated rows change nothing.

    The running figures are taken over one row per programme and distinct hours.
    """
    ends = (
        observations.select(strip_ws("program").alias("program"), "unit_id", "hours", "defect_hours")
        .where((F.col("program") != "") & F.col("unit_id").isNotNull())
        .groupBy("program", "unit_id")
        .agg(F.min("defect_hours").alias("defect"), F.max("hours").alias("run"))
    )
    counts = (
        ends.select("program", F.coalesce("defect", "run").alias("hours"), "defect")
        .where(F.col("hours").isNotNull())
        .groupBy("program", "hours")
        .agg(F.count(F.lit(1)).alias("ended"), F.count("defect").alias("defects"))
    )
    onward = Window.partitionBy("program").orderBy("hours").rowsBetween(0, Window.unboundedFollowing)
    sofar = Window.partitionBy("program").orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    risk = counts.withColumn("at_risk", F.sum("ended").over(onward))
    share = F.product(1 - F.col("defects") / F.col("at_risk")).over(sofar)
    return risk.withColumn("defect_free_share", share).where("defects > 0").select(
        "program", "hours", "at_risk", "defects", "defect_free_share"
    )


def tractor_number(unit_id: Column | str) -> Column:
    """A tractor's number without padding, a final ``.0`` and leading zeros."""
    return F.regexp_replace(F.regexp_replace(strip_ws(unit_id), r"\.0$", ""), "^0+", "")


def tractor_records(observations: DataFrame) -> DataFrame:
    """One record per tractor, the spellings of its number merged.

    ``spellings`` are its numbers as stored, ``models`` and ``programs`` its trimmed non-empty
    values, all sorted; the rest are its highest hours, first defect, latest entry and latest end
    of warranty. The lists hold distinct values and are combined before the shuffle.
    """

    def names(value: Column) -> Column:
        return F.sort_array(F.collect_set(value))

    return (
        observations.withColumn("number", tractor_number("unit_id"))
        .where("number != ''")
        .groupBy("number")
        .agg(
            names(F.col("unit_id")).alias("spellings"),
            names(F.nullif(strip_ws("model"), F.lit(""))).alias("models"),
            names(F.nullif(strip_ws("program"), F.lit(""))).alias("programs"),
            F.max("hours").alias("peak_hours"),
            F.min("defect_hours").alias("first_defect_hours"),
            F.max("reported_at").alias("last_logged_at"),
            F.max("warranty_end").alias("warranty_end"),
        )
    )
