"""Landing export files as they appear in a folder, each export file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsift.sources.landing import land_parent, split_valid
from formsift.streaming.common import CommittedRows, export_stream, run_until_caught_up

# Spark names the files of one write part-<number>-<identifier of the write>...
_WRITE_ID = r"part-[0-9]+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$"


class ExportIngestStream:
    """Accept new export files from ``folder``; land them under ``state_root``.

    The file source reads every file path once (its list lives in the checkpoint).  An export may
    come in any number of files, under any names, and more than once.  Deliveries are compared row
    by row: of each row id of an export, the copies of the delivery that holds most of them are
    landed, and of equal ones those that came first.  So no row is lost, and an export that is
    delivered again adds nothing.  Part files of one Spark write share an identifier in their names
    and are one delivery; any other file is a delivery of its own.  Hence the one limit: if another
    program splits an export so that copies of one row lie in different files, they count once.
    """

    def __init__(self, spark: SparkSession, folder: str, state_root: str):
        self.spark, self.folder, self.state_root = spark, folder, state_root.rstrip("/")
        self.rows = CommittedRows(spark, f"{self.state_root}/accepted")

    def run(self, max_files_per_trigger: int | None = None) -> None:
        stream = export_stream(self.spark, self.folder, "checklists", max_files_per_trigger)
        stream = stream.withColumn("source_path", F.col("_metadata.file_path"))
        query = (stream.writeStream.foreachBatch(self.rows.append)
                 .option("checkpointLocation", f"{self.state_root}/checkpoint")
                 .trigger(availableNow=True).start())
        run_until_caught_up(query)

    def accepted(self) -> DataFrame:
        """Raw rows of every export, each export counted once."""
        written = F.regexp_extract("source_path", _WRITE_ID, 1)
        rows = self.rows.committed().withColumn(
            "delivery", F.when(written != "", written).otherwise(F.col("source_path")))
        # One shuffle by row id serves both windows and the landing that follows.
        row = ["_index", "export_file"]
        rows = rows.repartition("_index").withColumns({
            "__copies": F.count(F.lit(1)).over(Window.partitionBy(*row, "delivery")),
            "__arrived": F.min("batch_id").over(Window.partitionBy(*row, "delivery"))})
        fullest = Window.partitionBy(*row).orderBy(F.col("__copies").desc(), "__arrived", "delivery")
        return (rows.withColumn("__counts", F.first("delivery").over(fullest))
                    .where(F.col("delivery") == F.col("__counts"))
                    .drop("batch_id", "source_path", "delivery", "__copies", "__arrived", "__counts"))

    def landed(self) -> DataFrame:
        return land_parent(self.accepted())

    def quarantined(self, facilities: DataFrame, unit_codes: DataFrame) -> DataFrame:
        _, bad = split_valid(self.accepted(), facilities, unit_codes)
        return bad
