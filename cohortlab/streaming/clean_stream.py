"""The row-local cleaning stage as a Structured Streaming job.

New export files dropped into a folder are cleaned with exactly the batch
expressions of :func:`cohortlab.operators.clean.clean_visits` (every cleaner
is a per-row native expression, so the stream needs no state) and appended to
a Parquet stage folder. A second, stateful query keeps running missing-cell
counts per study phase, the live view of the missing-data profile.

Both queries keep their progress in a checkpoint folder, so a restarted job
(or one that lost executors) resumes from the last committed batch without
writing rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlab.functions.missing import field_missing, present
from cohortlab.operators.clean import clean_visits


def read_exports(spark: SparkSession, folder: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming reader of Parquet export files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_cleaning(spark: SparkSession, source: str, code_book: DataFrame, sink: str,
                   checkpoint: str, schema: StructType, available_now: bool = True) -> StreamingQuery:
    """Cleans arriving export files into the Parquet stage folder ``sink``.

    With ``available_now`` the query processes every file present and stops
    (a scheduled incremental run); otherwise it keeps running."""
    cleaned = clean_visits(read_exports(spark, source, schema), code_book)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def missing_counts(stream: DataFrame, group: str = "COLPROT") -> DataFrame:
    """Running ``(grp, feature, missing, rows)`` over a stream of raw visits.

    The state is one row per phase and column, whatever the stream's length."""
    g = stream.schema[group]
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.sum(field_missing(f).cast("long")).alias(f.name) for f in stream.schema.fields if f.name != group]
    wide = stream.groupBy(present(group, g.dataType).alias("grp")).agg(*aggs)
    feats = [f.name for f in stream.schema.fields if f.name != group]
    return wide.select("grp", F.col("__rows").alias("rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").alias("missing")) for c in feats])).alias("m")
    ).select("grp", "m.feature", "m.missing", "rows")


def start_missing_counts(spark: SparkSession, source: str, schema: StructType, sink_table: str,
                         checkpoint: str, group: str = "COLPROT") -> StreamingQuery:
    """Keeps the running missing counts in a table replaced at every batch."""
    counts = missing_counts(read_exports(spark, source, schema), group)

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_table)

    return (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(replace).trigger(availableNow=True).start())
