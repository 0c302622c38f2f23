"""Jobs on the sites that send in visits: reading their exports and comparing their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.cleaners import extract_date
from cohortlab.functions.missing import double_columns, nan_to_null
from cohortlab.plans.inputs import DIAGNOSIS_NAMES, visits
from cohortlab.session import job_folder
from cohortlab.sources import site_exports, tables


def import_site_exports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Reads all export files and writes two tables below ``out``: ``visits`` with the sound records and
    ``broken`` with file name, record number and raw text of the others. Returns every record with its problem."""
    path = out or job_folder(spark, "site_exports")
    found = site_exports.read_exports(tables.read_table(spark, data_dir, "export_files"))
    found.write.mode("overwrite").parquet(f"{path}/records")
    found = spark.read.parquet(f"{path}/records")
    found.where("problem IS NULL").drop("problem", "raw_text").write.mode("overwrite").parquet(f"{path}/visits")
    found.where("problem IS NOT NULL").select("file_id", "file_name", "record", "problem", "raw_text").write.mode(
        "overwrite").parquet(f"{path}/broken")
    return found.drop("file_name", "raw_text")


def site_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and measure the share of missing values and the mean, each beside what the other sites suggest.

    ``expected`` is the site's mean if each of its values were the other sites' mean for the same
    diagnosis. All of it comes from one row of counts and sums for each site, measure and diagnosis.
    """
    rows = visits(spark, data_dir).where(F.col("DX").isin(*DIAGNOSIS_NAMES))
    doubles = set(double_columns(rows)) - {"IMAGEUID"}
    measures = [r["measure"] for r in tables.measure_catalog(spark, data_dir).collect() if r["measure"] in doubles]
    sums = rows.groupBy("SITE", "DX").agg(F.count("*").alias("visits"), *[x for c in measures for x in (
        F.count(nan_to_null(c)).alias(f"n_{c}"), F.sum(nan_to_null(c)).alias(f"s_{c}"))])
    cells = sums.select("SITE", "DX", "visits", F.inline(F.array(*[F.struct(
        F.lit(c).alias("measure"), F.col(f"n_{c}").alias("n"), F.coalesce(f"s_{c}", F.lit(0.0)).alias("s")) for c in measures])))

    same, every = Window.partitionBy("measure", "DX"), Window.partitionBy("measure")
    cells = cells.withColumns({"other_n": F.sum("n").over(same) - F.col("n"), "other_s": F.sum("s").over(same) - F.col("s"),
                               "all_visits": F.sum("visits").over(every), "all_n": F.sum("n").over(every)})
    needed = F.when(F.col("n") > 0, F.col("n") * F.try_divide("other_s", "other_n"))
    site = cells.groupBy("SITE", "measure").agg(
        F.sum("visits").alias("visits"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum(needed).alias("suggested"),
        F.bool_or((F.col("n") > 0) & (F.col("other_n") == 0)).alias("alone"), F.first("all_visits").alias("all_visits"),
        F.first("all_n").alias("all_n"))
    other_visits = F.col("all_visits") - F.col("visits")
    return site.select(
        "SITE", "measure", "visits", (1 - F.col("n") / F.col("visits")).alias("missing_rate"),
        (1 - F.try_divide(F.col("all_n") - F.col("n"), other_visits)).alias("missing_elsewhere"),
        F.try_divide("s", "n").alias("mean"),
        F.when(~F.col("alone"), F.try_divide("suggested", "n")).alias("expected"))


def progression_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves a year from each diagnosis to each other one, over steps from a subject's visit to the next by date."""
    rows = visits(spark, data_dir).where(F.col("DX").isin(*DIAGNOSIS_NAMES)).select(
        "RID", "DX", "row_id", extract_date("EXAMDATE").alias("day")).where("day IS NOT NULL")
    days = rows.groupBy("RID", "day").agg(F.max_by("DX", "row_id").alias("from_dx"))
    after = Window.partitionBy("RID").orderBy("day")
    steps = days.select("from_dx", F.lead("from_dx").over(after).alias("next_dx"),
                        F.datediff(F.lead("day").over(after), "day").alias("days")).where("days IS NOT NULL")
    counts = steps.groupBy("from_dx").agg(F.sum("days").alias("days"), *[
        F.count_if(F.col("next_dx") == dx).alias(dx) for dx in DIAGNOSIS_NAMES])
    pairs = spark.createDataFrame([(a, b) for a in DIAGNOSIS_NAMES for b in DIAGNOSIS_NAMES if a != b],
                                  "from_dx string, to_dx string")
    moves = F.coalesce(*[F.when(F.col("to_dx") == dx, F.col(dx)) for dx in DIAGNOSIS_NAMES], F.lit(0))
    years = F.coalesce("days", F.lit(0)) / F.lit(365.25)
    return pairs.join(counts, "from_dx", "left").select(
        "from_dx", "to_dx", moves.cast("bigint").alias("moves"), years.alias("years"),
        F.try_divide(moves, years).alias("rate"))
