"""The parent duplicate audit kept current while checklist rows stream in.

A streaming aggregation on the visit key holds, per key, the row count, the set of
(_index, _uuid) pairs and the min/max/count buffers of every compared column in the
state store.  In update mode each micro-batch emits the full audit row of every key it
touched, however late the row; the rows go to an append-only change log and the current
audit is the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formsift.operators.audit import duplicate_audit
from formsift.plans.checklist import PARENT_AUDIT, PARENT_KEY, add_names, keyed_parents
from formsift.streaming.common import (append_changes, export_stream, latest_per_key,
                                       run_until_caught_up)

AUDIT_COLUMNS = ("site", "facility_name", "unit", "unit_name", "visit_date", "submissions",
                 "uuid_count", "uuids", "index_count", "indexes", "col_discrep_count",
                 "col_discrep")


def audit_updates(stream: DataFrame, facilities: DataFrame,
                  unit_codes: DataFrame) -> DataFrame:
    """Streaming audit rows (without names) of the keys each micro-batch touches."""
    return duplicate_audit(keyed_parents(stream, facilities, unit_codes), PARENT_AUDIT)


def start_audit_stream(spark: SparkSession, folder: str, state_root: str,
                       facilities: DataFrame, unit_codes: DataFrame,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``state_root``) the audit stream over export files."""
    updates = audit_updates(export_stream(spark, folder, "checklists", max_files_per_trigger),
                            facilities, unit_codes)
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(append_changes(f"{state_root}/changes"))
              .option("checkpointLocation", f"{state_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_audit_stream(spark: SparkSession, folder: str, state_root: str,
                     facilities: DataFrame, unit_codes: DataFrame,
                     max_files_per_trigger: int | None = None) -> None:
    run_until_caught_up(start_audit_stream(spark, folder, state_root, facilities,
                                           unit_codes, max_files_per_trigger))


def current_audit(spark: SparkSession, state_root: str, facilities: DataFrame,
                  unit_codes: DataFrame) -> DataFrame:
    """The audit as of the last committed micro-batch."""
    log = spark.read.parquet(f"{state_root}/changes")
    return add_names(latest_per_key(log, PARENT_KEY), facilities, unit_codes).select(
        *AUDIT_COLUMNS)
