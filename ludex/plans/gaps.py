"""Missing values in landed dumps: notice dumps that lack far more than usual, and fill holes from older records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions import json_values as J
from ludex.functions.columns import dump_day, has_known_owner_range
from ludex.plans import flatten, ingest
from ludex.plans.staging import FLAT_COLUMNS

FIELDS = FLAT_COLUMNS[1:]

FILLED_FIELDS = [field for field in FLAT_COLUMNS if field not in ("game_id", "name")]
"""Fields that older records may fill. A name is never filled: a game without one is not listed."""


def dump_drift_report(records: DataFrame, usual_days: int = 30, least_days: int = 7, margin: float = 0.01, deviations: float = 3.0) -> DataFrame:
    """One row per dump day and field with the share of the day's records that lack it, and whether that is alarming.

    ``usual_share`` is the mean share over the last ``usual_days`` dump days before, NULL with fewer than
    ``least_days``. ``alert`` is set if the day's share lies above it by more than ``margin`` and by more than
    ``deviations`` standard deviations. Broken files, bodies that are no JSON object and files without a day in their
    path are left out; records landed twice count once. Later days change no earlier row.

    Records are reduced to one flag per field before anything is shuffled, and to one row per day before they are
    put in order.
    """
    objects = ingest.countable_records(records).where(J.kind_of_valid("body") == "object")
    typed = objects.select("dump_file", "file_pos", dump_day("dump_file").alias("dump_day"), J.resolved_fields("body").alias("f"))
    typed = typed.where("dump_day is not null").select("dump_file", "file_pos", "dump_day", *flatten.typed_fields(F.col("f")))
    lacking = typed.select("dump_file", "file_pos", "dump_day", *(F.col(field).isNull().alias(field) for field in FIELDS))
    once = lacking.dropDuplicates(["dump_file", "file_pos"])
    days = once.groupBy("dump_day").agg(F.count("*").alias("records"), *(F.avg(F.col(field).cast("int")).alias(field) for field in FIELDS))
    shares = days.unpivot(["dump_day", "records"], FIELDS, "field_name", "missing_share")

    before = Window.partitionBy("field_name").orderBy("dump_day").rowsBetween(-usual_days, -1)
    enough = F.count("*").over(before) >= least_days
    compared = shares.withColumn("usual_share", F.when(enough, F.avg("missing_share").over(before))).withColumn(
        "deviation", F.stddev_pop("missing_share").over(before)
    )
    above = F.col("missing_share") - F.col("usual_share")
    alert = (above > margin) & (above > deviations * F.col("deviation"))
    return compared.select(
        "dump_day", "field_name", "records", "missing_share", "usual_share", F.when(F.col("usual_share").isNotNull(), alert).alias("alert")
    )


def fill_missing_from_history(records: DataFrame) -> DataFrame:
    """The flat layer of all landed records, with fields that a game's newest record lacks taken from older ones.

    Each field comes from the newest record that gives it, so a row may combine several records. The no-data owner
    range counts as missing, but stays if no record has another; an empty genre list is a value. ``filled_fields``
    names the fields that were filled.

    Every record is typed once. The newest value of each field is a maximum, so a game that holds many records is
    reduced to one row per task before the shuffle.
    """
    usable = ingest.countable_records(records)
    typed = usable.select("app_key", "dump_file", "file_pos", J.resolved_fields("body").alias("f"))
    typed = typed.select("app_key", "dump_file", "file_pos", *flatten.typed_fields(F.col("f")))

    def newest(field: str) -> Column:
        given = F.col(field).isNotNull()
        if field == "estimated_owners":
            given = has_known_owner_range(field)
        return F.max(F.when(given, F.struct("dump_file", "file_pos", field)))[field].alias(f"last_{field}")

    games = typed.groupBy(F.col("app_key").alias("game_id")).agg(
        F.max(F.struct("dump_file", "file_pos", *FIELDS)).alias("newest"), *(newest(field) for field in FILLED_FIELDS)
    )
    listed = games.select("game_id", "newest.*", *(f"last_{field}" for field in FILLED_FIELDS)).where(flatten.has_listed_name())
    filled = [F.when(~F.col(field).eqNullSafe(F.coalesce(f"last_{field}", field)), F.lit(field)) for field in FILLED_FIELDS]
    values = {field: F.coalesce(f"last_{field}", field).alias(field) for field in FILLED_FIELDS}
    return listed.select(*(values.get(column, F.col(column)) for column in FLAT_COLUMNS), F.array_compact(F.array(*filled)).alias("filled_fields"))
