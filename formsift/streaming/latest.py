"""The cleaned parent table maintained while submissions stream in.

A submission may be exported again with other answers, even under another visit; its copy in the
export file with the smallest name counts, whenever that file arrives.  So a late file can take a
submission out of one visit and put it into another, and the first visit then needs its runner-up.
All current submissions are therefore kept, each marked as winning its visit or not, in hash
buckets of the visit key; a second bucketed table tells under which visit each of them lies.  A
micro-batch reads and rewrites only the buckets of the visits that its submissions join or leave.

Updates carry the number of their micro-batch, and the table of places is written last.  A batch
that is repeated after a stop finds its update made, or makes it again from the same state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from formsift.operators.resolve import with_winner
from formsift.operators.tables import written
from formsift.plans.checklist import PARENT_KEY
from formsift.plans.parent import parent_submissions
from formsift.sources.buckets import BucketStore, remove_folder
from formsift.sources.schemas import CHECKLISTS
from formsift.streaming.common import CommittedRows, export_stream, run_until_caught_up

_SHOWN = (*CHECKLISTS.names, *PARENT_KEY, "received")


class LatestSubmissionStream:
    """Run the stream over export files in ``folder`` with its state under ``state_root``."""

    def __init__(self, spark: SparkSession, folder: str, state_root: str,
                 facilities: DataFrame, unit_codes: DataFrame, buckets: int = 64):
        self.spark, self.folder, self.state_root = spark, folder, state_root.rstrip("/")
        self.facilities, self.unit_codes = facilities, unit_codes
        keyed = self._submissions(spark.createDataFrame([], CHECKLISTS)).schema
        place = StructType([keyed[c] for c in ("_index", "export_file", *PARENT_KEY)])
        self.visits = BucketStore(spark, f"{self.state_root}/visits",
                                  StructType([*keyed.fields]).add("wins", BooleanType()), PARENT_KEY, buckets)
        self.places = BucketStore(spark, f"{self.state_root}/places", place, ["_index"], buckets)
        self.losses = CommittedRows(spark, f"{self.state_root}/losses")

    def _submissions(self, checklists: DataFrame) -> DataFrame:
        return parent_submissions(checklists, self.facilities, self.unit_codes).select(*_SHOWN)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        scratch = f"{self.state_root}/batches/{batch_id}-{uuid.uuid4().hex[:8]}"
        try:
            self._update(batch, batch_id, scratch)
        finally:
            remove_folder(self.spark, scratch)

    def _update(self, batch: DataFrame, batch_id: int, scratch: str) -> None:
        arrived = written(self._submissions(batch), f"{scratch}/arrived")
        known = self.places.read(self.places.touched(arrived))
        earlier = known.select("_index", F.col("export_file").alias("__file"), F.lit(True).alias("__known"))
        counts = F.col("__known").isNull() | (F.col("export_file") < F.col("__file"))
        come = written(arrived.join(earlier, "_index", "left").where(counts).select(*_SHOWN), f"{scratch}/come")
        left = known.join(come, "_index", "left_semi")
        touched = self.visits.touched(come.select(*PARENT_KEY).unionByName(left.select(*PARENT_KEY)))
        if not touched:
            return
        if self.visits.last_number() < batch_id:
            rest = self.visits.read(touched).join(come, "_index", "left_anti")
            # New submissions count as winners so far, so that those that lose at once are reported.
            members = rest.unionByName(come.withColumn("wins", F.lit(True))).withColumnRenamed("wins", "won")
            ranked = with_winner(written(members, f"{scratch}/members"), PARENT_KEY, "_index", "received")
            ranked = written(ranked.withColumn("wins", F.col("_index") == F.col("winner_index")),
                             f"{scratch}/ranked")
            self.losses.append(ranked.where("won AND NOT wins").select("_index", "winner_index"), batch_id)
            self.visits.replace(ranked, touched, number=batch_id)
        if self.places.last_number() < batch_id:
            changed = self.places.touched(come)
            stay = self.places.read(changed).join(come, "_index", "left_anti")
            self.places.replace(stay.unionByName(come.select(*stay.columns)), changed, number=batch_id)

    def run(self, max_files_per_trigger: int | None = None) -> None:
        stream = export_stream(self.spark, self.folder, "checklists", max_files_per_trigger)
        query = (stream.writeStream.foreachBatch(self._on_batch)
                 .option("checkpointLocation", f"{self.state_root}/checkpoint")
                 .trigger(availableNow=True).start())
        run_until_caught_up(query)

    def winners(self) -> DataFrame:
        """The maintained cleaned table with the visit key and receipt time of each row."""
        return self.visits.read().where("wins").drop("wins")

    def cleaned(self) -> DataFrame:
        return self.winners().select(*CHECKLISTS.names)

    def superseded(self) -> DataFrame:
        """``_index`` values that lose their visit now (for the child cascade)."""
        return self.visits.read().where("NOT wins").select("_index")

    def newly_superseded(self) -> DataFrame:
        """``_index`` and ``winner_index`` of the submissions that lost their visit, by the
        micro-batch (``batch_id``) in which they did."""
        return self.losses.committed()

    def store(self, root: str) -> str:
        """Publish the maintained cleaned table and the superseded ids under ``root`` as a
        new bundle version (replacing the previous stored table for readers)."""
        from formsift.plans.pipeline import publish
        return publish(self.spark, {"checklists": self.cleaned(),
                                    "superseded": self.superseded()}, root)
