"""Rooms that the cleaning wipes out, to restore their observations.

Discarding a submission also discards its room rows, though the submission that replaces it may
never have looked at those rooms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.operators.tables import union_all_by_name
from formsift.plans.checklist import SUBMISSIONS_SQL
from formsift.plans.pipeline import CLEANING_LEDGER_SQL
from formsift.plans.rooms import NORMALIZED_ROOMS_SQL, RoomCleaning, room_cleaning

ROOM = ("kept_index", "unit", "room")


def room_row_fates(cleaning: RoomCleaning, mode: str = "as_coded") -> DataFrame:
    """Each room row that names a room, with the submission that stands for its parent
    (``kept_index``) and whether it went with its parent or as a repeated room row."""
    rows = union_all_by_name([df.select("table_name", "_index", "_parent_index", "unit", "room",
                                        "parent_dropped", "replaced_by")
                              for df in cleaning.placed.values()]).where(F.col("room").isNotNull())
    repeated = cleaning.deleted(mode).withColumn("__repeated", F.lit(True))
    kept = F.when(F.col("parent_dropped"), F.col("replaced_by")).otherwise(F.col("_parent_index"))
    return rows.join(repeated, ["table_name", "_index"], "left").select(
        "table_name", "_index", kept.alias("kept_index"), "unit", "room", "parent_dropped",
        F.coalesce("__repeated", F.lit(False)).alias("repeated"))


def lost_rooms(cleaning: RoomCleaning, mode: str = "as_coded") -> DataFrame:
    """Rooms of a submission none of whose rows is left in the final bundle."""
    rooms = room_row_fates(cleaning, mode).groupBy(*ROOM).agg(
        F.count(F.lit(1)).alias("observations"), F.max("repeated").alias("repeated"),
        F.min(F.col("parent_dropped") | F.col("repeated")).alias("lost"))
    visits = cleaning.status.select(F.col("_index").alias("kept_index"), "site", "visit_date")
    lost_at = F.when(F.col("repeated"), "room_duplicate").otherwise("parent_superseded")
    return rooms.where("lost").join(visits, "kept_index", "left").select(
        *ROOM, "site", "visit_date", "observations", lost_at.alias("lost_at"))


def write_lost_rows(cleaning: RoomCleaning, out_root: str, mode: str = "as_coded") -> dict[str, str]:
    """Write the deleted rows of the lost rooms, one table per room table with its own columns."""
    lost = room_row_fates(cleaning, mode).join(lost_rooms(cleaning, mode).select(*ROOM), [*ROOM], "left_semi")
    paths = {}
    for name, rows in cleaning.placed.items():
        paths[name] = f"{out_root}/{name}"
        ids = lost.where(F.col("table_name") == name).select("_index")
        rows.select(*cleaning.columns[name]).join(ids, "_index", "left_semi").write.mode(
            "errorifexists").parquet(paths[name])
    return paths


def lost_room_observations(spark: SparkSession, root: str) -> DataFrame:
    """Rooms that are missing from the cleaned tables though someone observed them."""
    return lost_rooms(room_cleaning(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOST_ROOM_OBSERVATIONS_SQL = f"""WITH ledger AS ({CLEANING_LEDGER_SQL}),
visits AS (WITH {SUBMISSIONS_SQL} SELECT _index AS kept_index, site, visit_date FROM subs),
r AS (WITH {NORMALIZED_ROOMS_SQL}
      SELECT coalesce(l.replaced_by, n._parent_index) AS kept_index, n.unit, n.room, l.fate
      FROM norm n JOIN ledger l USING (table_name, _index) WHERE n.room IS NOT NULL),
g AS (SELECT kept_index, unit, room, count(*) AS observations,
             bool_or(fate = 'room_duplicate') AS repeated
      FROM r GROUP BY ALL HAVING bool_and(fate <> 'kept'))
SELECT g.kept_index, g.unit, g.room, v.site, v.visit_date, g.observations,
       CASE WHEN repeated THEN 'room_duplicate' ELSE 'parent_superseded' END AS lost_at
FROM g LEFT JOIN visits v USING (kept_index)"""

REFERENCE_SQL = {"lost_room_observations": LOST_ROOM_OBSERVATIONS_SQL}
