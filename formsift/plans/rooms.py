"""Room observations (repeat-group child tables): normalisation, the room audit and the
deletion of repeated room rows."""

from __future__ import annotations

from copy import copy
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.operators.audit import (IdList, audit_counts, duplicate_audit,
                                      duplicate_summary)
from formsift.operators.ranking import global_rank
from formsift.operators.tables import (columns_between, distinct_copies, first_per_group,
                                       null_safe_join, union_all_by_name, written)
from formsift.plans.checklist import (HAND_HYGIENE_ANSWERS, KMC_ANSWERS, KMC_UNIT,
                                      ROOM_AUDIT, ROOM_COMPARE, ROOM_KEY, ROOM_TABLES,
                                      SUBMISSIONS_SQL, WINNERS_SQL, add_names, audit_sql,
                                      decode_site_unit, null_safe_on)
from formsift.plans.parent import clean_parents, submissions_with_winner
from formsift.session import new_work_dir
from formsift.sources.tables import Tables, table_path

STACKED_COLUMNS = ("table_name", "_index", "_parent_index", "_submission__uuid", "unit",
                   "site", "visit_date", "room", *ROOM_COMPARE)


# ---------------------------------------------------------------- DataFrame-level jobs

def _first_filled(room_cols, pick) -> Column:
    expr = None
    for spec in room_cols:
        cond = F.col(spec[0]).isNotNull()
        expr = F.when(cond, pick(spec)) if expr is None else expr.when(cond, pick(spec))
    return expr


def normalize_rooms(child: DataFrame, table_name: str) -> DataFrame:
    """Fold the per-variant room columns into ``room``, ``unit``, ``variant`` and
    ``rooms_filled``.  The first filled room column in table order decides."""
    room_cols = ROOM_TABLES[table_name]
    room = F.coalesce(*[F.col(c) for c, _, _ in room_cols])
    if table_name == "kmc_rooms":
        unit = F.lit(KMC_UNIT).cast("long")
    else:
        unit = _first_filled(room_cols, lambda s: F.lit(s[1]).cast("long"))
    variant = _first_filled(room_cols, lambda s: F.lit(s[2]))
    filled = sum((F.col(c).isNotNull().cast("long") for c, _, _ in room_cols), F.lit(0))
    return child.withColumns({"table_name": F.lit(table_name), "room": room, "unit": unit,
                              "variant": variant, "rooms_filled": filled.cast("long")})


def parent_lookup_frame(parents: DataFrame, facilities: DataFrame, unit_codes: DataFrame,
                        unique: bool = False) -> DataFrame:
    """One row per parent (``_index``, ``_uuid``) under the child key names, with its site,
    unit, form variant and visit date.  ``unique`` skips de-duplication for parents that
    are already one row per id (the cleaned table)."""
    keyed = decode_site_unit(parents, facilities, unit_codes, variant=True)
    keyed = keyed.withColumn("visit_date", F.to_date("Date_and_time_of_visit"))
    if not unique:
        keyed = first_per_group(keyed, ["_index", "_uuid"],
                                [F.col("export_file").asc_nulls_last()])
    return keyed.select(F.col("_index").alias("_parent_index"),
                        F.col("_uuid").alias("_submission__uuid"), "site", "unit",
                        "form_variant", "visit_date")


def _compared(rows: DataFrame) -> DataFrame:
    """Stacked room rows with every compared answer; those of another table are NULL."""
    missing = {a: F.lit(None).cast("long") for a in ROOM_COMPARE if a not in rows.columns}
    return rows.withColumns(missing).select(*STACKED_COLUMNS)


def _answers(table_name: str) -> tuple[str, ...]:
    return HAND_HYGIENE_ANSWERS if table_name == "hand_hygiene_rooms" else KMC_ANSWERS


def stack_rooms(lookup: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Stack the room tables and give each row its parent's site and visit date.

    A row takes them only from the parent with equal ``_parent_index`` and
    ``_submission__uuid`` whose unit and form variant agree with the row's room column;
    room-less rows and contradicting rows keep NULL site and date.  The join is on the
    two id columns only (the unit and variant check is a projection), so it reuses the
    partitioning of the parent de-duplication.
    """
    rows = union_all_by_name([
        normalize_rooms(distinct_copies(df), name).select(
            "table_name", "_index", "_parent_index", "_submission__uuid", "unit", "variant",
            "room", *_answers(name))
        for name, df in children.items()])
    p = lookup.select("_parent_index", "_submission__uuid",
                      F.col("site").alias("__p_site"), F.col("unit").alias("__p_unit"),
                      F.col("form_variant").alias("__p_variant"),
                      F.col("visit_date").alias("__p_date"))
    joined = rows.join(p, ["_parent_index", "_submission__uuid"], "left")
    matched = (F.col("__p_unit") == F.col("unit")) & (F.col("__p_variant") == F.col("variant"))
    return _compared(joined.withColumns({"site": F.when(matched, F.col("__p_site")),
                                         "visit_date": F.when(matched, F.col("__p_date"))}))


def parent_status(subs: DataFrame, facilities: DataFrame, kept: Column, dropped: Column,
                  replaced_by: Column) -> DataFrame:
    """What room rows need to know of each submission: its ids, visit key and form variant,
    whether it stays in the cleaned table (``kept``), whether its room rows go (``dropped``)
    and which submission replaces it."""
    sites = facilities.select(F.col("facility_code").alias("__site"), "form_variant")
    return subs.join(sites, subs["site"] == sites["__site"], "left").select(
        "_index", "_uuid", "site", "unit", "form_variant", "visit_date", kept.alias("kept"),
        dropped.alias("dropped"), replaced_by.alias("replaced_by"))


def latest_status(checklists: DataFrame, facilities: DataFrame,
                  unit_codes: DataFrame) -> DataFrame:
    """Parent status under the latest-submission rule."""
    subs = submissions_with_winner(checklists, facilities, unit_codes)
    lost = F.col("_index") != F.col("winner_index")
    return parent_status(subs, facilities, ~lost, lost, F.when(lost, F.col("winner_index")))


def place_rooms(child: DataFrame, table_name: str, status: DataFrame) -> DataFrame:
    """Distinct rows of a room table with their room key (as in ``stack_rooms``, from kept
    parents only), ``parent_dropped`` and ``replaced_by``.  One join with the parents serves
    the cascade and the lookup; a row without a known parent is never dropped."""
    rows = normalize_rooms(distinct_copies(child), table_name)
    p = status.select(*[F.col(c).alias(f"__p_{c}") for c in status.columns])
    joined = rows.join(p, F.col("_parent_index") == F.col("__p__index"), "left")
    matched = (F.col("__p_kept") & (F.col("__p__uuid") == F.col("_submission__uuid"))
               & (F.col("__p_unit") == F.col("unit"))
               & (F.col("__p_form_variant") == F.col("variant")))
    return joined.withColumns({
        "site": F.when(matched, F.col("__p_site")),
        "visit_date": F.when(matched, F.col("__p_visit_date")),
        "parent_dropped": F.coalesce("__p_dropped", F.lit(False)),
        "replaced_by": F.col("__p_replaced_by")}).drop(*p.columns)


def audit_rooms(stacked: DataFrame, facilities: DataFrame, unit_codes: DataFrame) -> DataFrame:
    """Per room key (NULLs as values): observations, submission ids, parent ids, and the
    answers on which repeated observations disagree (never reported without a room)."""
    audit = duplicate_audit(stacked, ROOM_AUDIT)
    return add_names(audit, facilities, unit_codes).select(
        "unit", "unit_name", "site", "facility_name", "visit_date", "room", "submissions",
        "uuid_count", "uuids", "index_count", "indexes", "col_discrep_count", "col_discrep")


class RoomCleaning:
    """The room stage of the cleaning: cascade, room audit and deletion of repeated rooms."""

    def __init__(self, checklists: DataFrame, facilities: DataFrame, unit_codes: DataFrame,
                 hand_hygiene_rooms: DataFrame, kmc_rooms: DataFrame,
                 parents: DataFrame | None = None, status: DataFrame | None = None):
        """``parents`` and ``status`` give the cleaned parents where another rule than the
        latest submission decides which of them stay."""
        self.facilities, self.unit_codes = facilities, unit_codes
        if status is None:
            parents = clean_parents(checklists, facilities, unit_codes)
            status = latest_status(checklists, facilities, unit_codes)
        self.parents, self.status, self.checklists = parents, status, checklists
        self.tables = {"hand_hygiene_rooms": hand_hygiene_rooms, "kmc_rooms": kmc_rooms}
        self.columns = {name: df.columns for name, df in self.tables.items()}
        self.placed = {name: place_rooms(df, name, status) for name, df in self.tables.items()}
        self._deleted: dict[str, DataFrame] = {}

    def written(self, work_dir: str, *modes: str, parents: bool = True) -> "RoomCleaning":
        """The same cleaning from written parents and room rows, for jobs that use them for
        several outputs; also what ``modes`` delete is written.  The parents' status comes first:
        it is narrow, and tells both which parents stay and where their room rows belong.  Jobs that
        put out the parents once need no copy of them (``parents``)."""
        out = copy(self)
        out.status = written(self.status, f"{work_dir}/status")
        kept = out.status.where("kept").select("_index")
        out.parents = distinct_copies(self.checklists.join(kept, "_index", "left_semi")).select(*self.parents.columns)
        if parents:
            out.parents = written(out.parents, f"{work_dir}/parents")
        out.placed = {name: written(place_rooms(df, name, out.status), f"{work_dir}/{name}")
                      for name, df in self.tables.items()}
        out._deleted = {mode: written(out.deleted(mode), f"{work_dir}/deleted_{mode}") for mode in modes}
        return out

    @property
    def survivors(self) -> dict[str, DataFrame]:
        """Room rows left by the cascade, with their room key."""
        return {name: df.where(~F.col("parent_dropped")) for name, df in self.placed.items()}

    @property
    def children(self) -> dict[str, DataFrame]:
        """The room tables after the cascade, with their own columns."""
        return {name: df.select(*self.columns[name]) for name, df in self.survivors.items()}

    @property
    def stacked(self) -> DataFrame:
        """Room rows left by the cascade in one table, with the compared answers."""
        shared = [c for c in STACKED_COLUMNS if c not in ROOM_COMPARE]
        return _compared(union_all_by_name([df.select(*shared, *_answers(name))
                                            for name, df in self.survivors.items()]))

    def audit(self) -> DataFrame:
        return audit_rooms(self.stacked, self.facilities, self.unit_codes)

    def group_members(self) -> DataFrame:
        """One row per room key and submission in it: its place by the lowest child row id, and
        its room rows.  Places come from a global order over all groups, less where the group
        starts in it, so even a group with a large share of the rows is spread over tasks."""
        members = self.stacked.groupBy(*ROOM_KEY, "_parent_index").agg(
            F.count(F.lit(1)).alias("observations"), F.min("_index").alias("__first"))
        ranked = global_rank(members, [*[F.col(k).asc_nulls_last() for k in ROOM_KEY],
                                       F.col("__first").asc(), F.col("_parent_index").asc()], "__rank")
        starts = ranked.groupBy(*ROOM_KEY).agg(F.min("__rank").alias("__start"))
        return null_safe_join(ranked, starts, ROOM_KEY).select(
            *ROOM_KEY, "_parent_index", (F.col("__rank") - F.col("__start") + 1).alias("position"),
            "observations")

    def survivors_with_rooms(self) -> DataFrame:
        """Cascade survivors of both tables as (table_name, _index, _parent_index, room)."""
        return union_all_by_name([df.select("table_name", "_index", "_parent_index", "room")
                                  for df in self.survivors.values()])

    def eligible_groups(self) -> DataFrame:
        """Room keys with two or more observations that all come from one parent."""
        groups = self.stacked.groupBy(*ROOM_KEY).agg(
            F.count(F.lit(1)).alias("__n"), F.min("_parent_index").alias("group_parent"),
            F.max("_parent_index").alias("__p_hi"), F.max("_index").alias("keep_index"))
        return groups.where((F.col("__n") >= 2) & (F.col("group_parent") == F.col("__p_hi")))

    def _named_by_groups(self, rows: DataFrame) -> DataFrame:
        groups = self.eligible_groups().select(
            *ROOM_KEY, "group_parent", F.col("room").alias("__g_room"))
        rows = rows.withColumnRenamed("room", "__r_room")
        cond = ((rows["_parent_index"] == groups["group_parent"])
                & rows["__r_room"].eqNullSafe(groups["__g_room"]))
        return rows.join(groups, cond, "inner").select(*ROOM_KEY, "table_name", "_index",
                                                       "_parent_index")

    def matches(self) -> DataFrame:
        """Child rows of both tables named by each eligible group: same parent id and the
        same room (NULL matching NULL); unit and site are not compared."""
        return self._named_by_groups(self.survivors_with_rooms())

    def extreme_matches(self, highest: bool) -> DataFrame:
        """Per eligible group and table the matched row with the highest or lowest row id.
        Rows of one parent and room match the same groups, so one of them is picked first."""
        pick = F.max("_index") if highest else F.min("_index")
        return self._named_by_groups(self.survivors_with_rooms().groupBy(
            "table_name", "_parent_index", "room").agg(pick.alias("_index")))

    def deleted_as_coded(self) -> DataFrame:
        """The lowest matched ``_index`` of each eligible group and table."""
        return self.extreme_matches(highest=False).select("table_name", "_index").distinct()

    def deleted_as_documented(self) -> DataFrame:
        """All rows of each eligible group with a room but its highest ``_index``."""
        groups = self.eligible_groups().where(F.col("room").isNotNull()).select(
            *ROOM_KEY, "keep_index")
        rows = self.stacked.where(F.col("room").isNotNull()).select(
            *ROOM_KEY, "table_name", "_index")
        joined = null_safe_join(rows, groups, ROOM_KEY, "inner")
        return joined.where(F.col("_index") != F.col("keep_index")).select(
            "table_name", "_index")

    def deleted(self, mode: str) -> DataFrame:
        """``(table_name, _index)`` of the repeated room rows that ``mode`` deletes."""
        if mode in self._deleted:
            return self._deleted[mode]
        if mode == "as_coded":
            return self.deleted_as_coded()
        if mode == "as_documented":
            return self.deleted_as_documented()
        raise ValueError(f"unknown mode {mode!r}")

    def final_rooms(self, mode: str = "as_coded") -> dict[str, DataFrame]:
        """Room rows left after deleting repeated ones, with their room key."""
        deleted = self.deleted(mode)
        return {name: df.join(deleted.where(F.col("table_name") == name).select("_index"),
                              "_index", "left_anti")
                for name, df in self.survivors.items()}

    def cleaned(self, mode: str = "as_coded") -> dict[str, DataFrame]:
        """The two room tables after deleting repeated room rows, with their own columns."""
        return {name: df.select(*self.columns[name])
                for name, df in self.final_rooms(mode).items()}


def child_rows(tables: dict[str, DataFrame], parent_col: str = "_parent_index") -> DataFrame:
    """(table_name, _index, _parent_index) of several child tables stacked."""
    return union_all_by_name([
        df.select(F.lit(name).alias("table_name"), "_index",
                  F.col("_parent_index").alias(parent_col))
        for name, df in tables.items()])


def room_cleaning(spark: SparkSession, root: str) -> RoomCleaning:
    t = Tables(spark, root)
    return RoomCleaning(t.checklists, t.facilities, t.unit_codes, t.hand_hygiene_rooms,
                        t.kmc_rooms)


# ---------------------------------------------------------------- (spark, root) queries

def normalize_room_rows(spark: SparkSession, root: str) -> DataFrame:
    """Unit, form variant and room number of every room observation."""
    t = Tables(spark, root)
    parts = [normalize_rooms(distinct_copies(getattr(t, name)), name).select(
                 "table_name", "_index", "_parent_index", "unit", "variant", "room",
                 "rooms_filled")
             for name in ("hand_hygiene_rooms", "kmc_rooms")]
    return union_all_by_name(parts)


def parent_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The narrow parent table room rows join to."""
    t = Tables(spark, root)
    return parent_lookup_frame(t.checklists, t.facilities, t.unit_codes)


def stack_room_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hand hygiene and KMC room rows stacked, with their parent's site and visit date."""
    t = Tables(spark, root)
    lookup = parent_lookup_frame(t.checklists, t.facilities, t.unit_codes)
    return stack_rooms(lookup, {"hand_hygiene_rooms": t.hand_hygiene_rooms,
                                "kmc_rooms": t.kmc_rooms})


def room_duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """The room summary on raw data, room-less rows left out, no answer comparison."""
    stacked = stack_room_rows(spark, root).where(F.col("room").isNotNull())
    summary = duplicate_summary(stacked, ROOM_AUDIT)
    return summary.select(*ROOM_KEY, "submissions", "uuid_count", "uuids", "index_count",
                          "indexes")


def cascade_child_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Room rows that survive the deletion of superseded parents."""
    return child_rows(room_cleaning(spark, root).children)


def room_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """The room audit after parent cleaning and the cascade."""
    return room_cleaning(spark, root).audit()


def room_group_members(spark: SparkSession, root: str) -> DataFrame:
    """Which submissions make up each group of the room audit, in the order of its id lists."""
    return room_cleaning(spark, root).group_members()


def match_child_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Room rows named by each eligible room group: the candidates for deletion."""
    return room_cleaning(spark, root).matches()


def latest_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per eligible group and table, the matched row with the highest row id."""
    return room_cleaning(spark, root).extreme_matches(highest=True)


def earliest_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per eligible group and table, the matched row with the lowest row id."""
    return room_cleaning(spark, root).extreme_matches(highest=False)


def room_duplicate_clean(spark: SparkSession, root: str) -> DataFrame:
    """Room rows surviving deletion of the lowest row id of each eligible group."""
    return child_rows(room_cleaning(spark, root).cleaned("as_coded"))


def room_duplicate_clean_documented(spark: SparkSession, root: str) -> DataFrame:
    """Room rows surviving when each eligible group keeps only its latest row."""
    return child_rows(room_cleaning(spark, root).cleaned("as_documented"))


def unresolved_room_groups(spark: SparkSession, root: str) -> DataFrame:
    """Repeated room groups spanning several parents, which room cleaning leaves alone."""
    parents = IdList("_parent_index", "index_count", "indexes")
    audit = audit_counts(room_cleaning(spark, root).stacked, replace(ROOM_AUDIT, compare=()),
                         parents)
    return audit.where((F.col("submissions") >= 2) & (F.col("index_count") >= 2)).select(
        *ROOM_KEY, "submissions", "index_count")


def ranked_room_audit(spark: SparkSession, root: str) -> DataFrame:
    """The room audit numbered in report order."""
    uuids = IdList("_submission__uuid", "uuid_count", "uuids")
    audit = audit_counts(room_cleaning(spark, root).stacked, ROOM_AUDIT, uuids)
    order = [F.col("col_discrep_count").desc_nulls_last(),
             F.col("uuid_count").desc_nulls_last(),
             *[F.col(k).asc_nulls_last() for k in ROOM_KEY]]
    return global_rank(audit, order, "report_rank").select(*ROOM_KEY, "report_rank")


def room_clean_mode_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per room table: rows after the cascade and rows each room-cleaning rule deletes,
    to review how far the two rules lead apart."""
    cleaning = room_cleaning(spark, root)
    rows = child_rows(cleaning.children)
    for mode in ("as_coded", "as_documented"):
        rows = rows.join(cleaning.deleted(mode).withColumn(mode, F.lit(True)),
                         ["table_name", "_index"], "left")
    return rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("cascaded_rows"),
        F.count("as_coded").alias("deleted_as_coded"),
        F.count("as_documented").alias("deleted_as_documented"),
        F.count_if(F.col("as_coded") & F.col("as_documented")).alias("deleted_by_both"))


def room_observations(cleaning: RoomCleaning, mode: str = "as_coded") -> DataFrame:
    """The finally cleaned room observations of both tables as one analysis table.

    The form's room columns and the submission metadata are left out as ranges in each
    table's own column order; every other column stays, so a question added to the form
    shows up by itself.
    """
    key = ("table_name", "_index", *ROOM_KEY)
    own = {}
    for name, columns in cleaning.columns.items():
        rooms = [c for c in columns if c.startswith("room_")]
        gone = {*columns_between(columns, rooms[0], rooms[-1]),
                *columns_between(columns, "_submission__submission_time", "_submission__tags")}
        own[name] = [c for c in columns if c not in gone and c not in key]
    shared = [c for c in next(iter(own.values())) if all(c in cols for cols in own.values())]
    answers = dict.fromkeys(c for cols in own.values() for c in cols if c not in shared)
    stacked = union_all_by_name([df.select(*key, *own[name])
                                 for name, df in cleaning.final_rooms(mode).items()])
    return stacked.select(*key, *answers, *shared)


def final_room_observations(spark: SparkSession, root: str) -> DataFrame:
    """Write the finally cleaned room observations as one analysis table and read it."""
    t = Tables(spark, root)
    # The columns are those of the files, so that new questions are kept.
    rooms = [spark.read.parquet(table_path(root, name)) for name in ROOM_TABLES]
    cleaning = RoomCleaning(t.checklists, t.facilities, t.unit_codes, *rooms)
    return written(room_observations(cleaning), new_work_dir(spark, "room-observations"))


def contradictory_room_rows(spark: SparkSession, root: str) -> DataFrame:
    """Room rows contradicting their parent's unit or form variant, or naming two rooms."""
    t = Tables(spark, root)
    lookup = parent_lookup_frame(t.checklists, t.facilities, t.unit_codes)
    rows = union_all_by_name([
        normalize_rooms(distinct_copies(getattr(t, name)), name).select(
            "table_name", "_index", "_parent_index", "_submission__uuid", "unit", "variant",
            "room", "rooms_filled")
        for name in ("hand_hygiene_rooms", "kmc_rooms")]).where(F.col("room").isNotNull())
    p = lookup.select("_parent_index", "_submission__uuid", F.lit(True).alias("__found"),
                      F.col("unit").alias("__p_unit"), F.col("form_variant").alias("__p_var"))
    joined = rows.join(p, ["_parent_index", "_submission__uuid"], "left")
    reason = (F.when(F.col("__found").isNull(), "no_parent")
               .when(~F.col("__p_unit").eqNullSafe(F.col("unit")), "unit")
               .when(~F.col("__p_var").eqNullSafe(F.col("variant")), "variant")
               .when(F.col("rooms_filled") == 2, "two_rooms"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
                  .select("table_name", "_index", "_parent_index", "reason"))


def same_room_twice_in_submission(spark: SparkSession, root: str) -> DataFrame:
    """Rooms recorded more than once inside one submission."""
    rows = normalize_room_rows(spark, root).where(F.col("room").isNotNull())
    grouped = rows.groupBy("table_name", "_parent_index", "unit", "room").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("_index")).alias("child_indexes"))
    return grouped.where(F.col("copies") >= 2)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _norm_sql(table: str, source: str) -> str:
    cols = ROOM_TABLES[table]
    room = f"coalesce({', '.join(c for c, _, _ in cols)})"
    if table == "kmc_rooms":
        unit = f"CAST({KMC_UNIT} AS BIGINT)"
    else:
        unit = "CASE " + " ".join(f"WHEN {c} IS NOT NULL THEN {u}" for c, u, _ in cols) + " END"
    variant = "CASE " + " ".join(f"WHEN {c} IS NOT NULL THEN '{v}'" for c, _, v in cols) + " END"
    filled = " + ".join(f"CAST({c} IS NOT NULL AS BIGINT)" for c, _, _ in cols)
    mine = HAND_HYGIENE_ANSWERS if table == "hand_hygiene_rooms" else KMC_ANSWERS
    answers = ", ".join(a if a in mine else f"CAST(NULL AS BIGINT) AS {a}" for a in ROOM_COMPARE)
    return (f"SELECT '{table}' AS table_name, _index, _parent_index, _submission__uuid, "
            f"{room} AS room, CAST({unit} AS BIGINT) AS unit, {variant} AS variant, "
            f"CAST({filled} AS BIGINT) AS rooms_filled, {answers} FROM {source}")


def _distinct_sql(table: str) -> str:
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY _index ORDER BY export_file) AS rn FROM {table}) WHERE rn = 1")


# Normalised distinct room rows of both tables (CTE ``norm``).
NORMALIZED_ROOMS_SQL = (
    f"hh AS ({_distinct_sql('hand_hygiene_rooms')}), km AS ({_distinct_sql('kmc_rooms')}), "
    f"norm AS ({_norm_sql('hand_hygiene_rooms', 'hh')} UNION ALL {_norm_sql('kmc_rooms', 'km')})")


def stack_sql(name: str, rows: str, parents: str) -> str:
    return f"""{name} AS (
  SELECT n.table_name, n._index, n._parent_index, n._submission__uuid, n.unit,
         CASE WHEN p.unit = n.unit AND p.form_variant = n.variant THEN p.site END AS site,
         CASE WHEN p.unit = n.unit AND p.form_variant = n.variant THEN p.visit_date END
           AS visit_date,
         n.room, {', '.join('n.' + a for a in ROOM_COMPARE)}
  FROM {rows} n LEFT JOIN (
    SELECT x._index AS _parent_index, x._uuid AS _submission__uuid, x.site, x.unit,
           fa.form_variant, x.visit_date
    FROM {parents} x LEFT JOIN facilities fa ON x.site = fa.facility_code) p
  ON n._parent_index = p._parent_index AND n._submission__uuid = p._submission__uuid)"""


# Room rows over cleaned parents and cascaded children (CTEs ``surv`` and ``stk``).
CLEANED_ROOMS_SQL = (WINNERS_SQL + ", " + NORMALIZED_ROOMS_SQL + """,
lost AS (SELECT _index FROM subs EXCEPT SELECT _index FROM winners),
surv AS (SELECT * FROM norm WHERE _parent_index NOT IN (SELECT _index FROM lost)), """
                     + stack_sql("stk", "surv", "winners"))

_ROOM_IDS = (("_submission__uuid", "uuid_count", "uuids"),
             ("_parent_index", "index_count", "indexes"))
_KEY = ", ".join(ROOM_KEY)

ROOM_DUPLICATE_AUDIT_SQL = (
    f"WITH a AS (WITH {CLEANED_ROOMS_SQL}, "
    + audit_sql("stk", ROOM_KEY, "_index", _ROOM_IDS, ROOM_COMPARE, when="fl.room IS NOT NULL",
                names="y")
    + ") SELECT unit, unit_name, site, facility_name, visit_date, room, submissions, "
      "uuid_count, uuids, index_count, indexes, col_discrep_count, col_discrep FROM a")

ROOM_GROUP_MEMBERS_SQL = f"""WITH {CLEANED_ROOMS_SQL},
m AS (SELECT {_KEY}, _parent_index, count(*) AS observations, min(_index) AS o FROM stk GROUP BY ALL)
SELECT {_KEY}, _parent_index, observations,
       row_number() OVER (PARTITION BY {_KEY} ORDER BY o, _parent_index) AS position FROM m"""

ROOM_DUPLICATE_SUMMARY_SQL = (
    f"WITH {SUBMISSIONS_SQL}, {NORMALIZED_ROOMS_SQL}, {stack_sql('stk0', 'norm', 'subs')}, "
    "stk AS (SELECT * FROM stk0 WHERE room IS NOT NULL), "
    + audit_sql("stk", ROOM_KEY, "_index", _ROOM_IDS, ()))

CASCADE_CHILD_DELETES_SQL = (
    f"WITH {CLEANED_ROOMS_SQL} SELECT table_name, _index, _parent_index FROM surv")

NORMALIZE_ROOM_ROWS_SQL = (
    f"WITH {NORMALIZED_ROOMS_SQL} SELECT table_name, _index, _parent_index, unit, variant, "
    "room, rooms_filled FROM norm")

PARENT_LOOKUP_SQL = f"""WITH {SUBMISSIONS_SQL}
SELECT s._index AS _parent_index, s._uuid AS _submission__uuid, s.site, s.unit,
       fa.form_variant, s.visit_date
FROM subs s LEFT JOIN facilities fa ON s.site = fa.facility_code"""

STACK_ROOM_ROWS_SQL = (
    f"WITH {SUBMISSIONS_SQL}, {NORMALIZED_ROOMS_SQL}, {stack_sql('stk', 'norm', 'subs')} "
    f"SELECT {', '.join(STACKED_COLUMNS)} FROM stk")

_ELIGIBLE_SQL = f"""elig AS (
  SELECT {_KEY}, min(_parent_index) AS p, max(_index) AS keep_index FROM stk GROUP BY ALL
  HAVING count(*) >= 2 AND count(DISTINCT _parent_index) = 1),
matches AS (
  SELECT e.unit, e.site, e.visit_date, e.room, s.table_name, s._index, s._parent_index
  FROM elig e JOIN surv s ON s._parent_index = e.p AND s.room IS NOT DISTINCT FROM e.room)"""

MATCH_CHILD_DUPLICATES_SQL = f"WITH {CLEANED_ROOMS_SQL}, {_ELIGIBLE_SQL} SELECT * FROM matches"

EARLIEST_CHILD_ROWS_SQL = (
    f"WITH {CLEANED_ROOMS_SQL}, {_ELIGIBLE_SQL} SELECT {_KEY}, table_name, min(_index) AS "
    "_index, min(_parent_index) AS _parent_index FROM matches GROUP BY ALL")

LATEST_CHILD_ROWS_SQL = EARLIEST_CHILD_ROWS_SQL.replace("min(_index)", "max(_index)")

# Room rows left by each deletion mode (CTEs ``coded`` and ``documented``).
ROOM_DELETION_SQL = f"""{_ELIGIBLE_SQL},
earliest AS (SELECT table_name, min(_index) AS _index FROM matches
             GROUP BY {_KEY}, table_name),
coded AS (SELECT s.* FROM surv s WHERE NOT EXISTS (
  SELECT 1 FROM earliest e WHERE e.table_name = s.table_name AND e._index = s._index)),
dropped AS (SELECT s.table_name, s._index FROM stk s JOIN elig e
  ON {null_safe_on('s', 'e', ROOM_KEY)} WHERE e.room IS NOT NULL AND s._index <> e.keep_index),
documented AS (SELECT s.* FROM surv s WHERE NOT EXISTS (
  SELECT 1 FROM dropped d WHERE d.table_name = s.table_name AND d._index = s._index))"""
ROOM_CLEAN_SQL = f"{CLEANED_ROOMS_SQL}, {ROOM_DELETION_SQL}"

ROOM_DUPLICATE_CLEAN_SQL = (
    f"WITH {ROOM_CLEAN_SQL} SELECT table_name, _index, _parent_index FROM coded")
ROOM_DUPLICATE_CLEAN_DOCUMENTED_SQL = (
    f"WITH {ROOM_CLEAN_SQL} SELECT table_name, _index, _parent_index FROM documented")

UNRESOLVED_ROOM_GROUPS_SQL = f"""WITH a AS ({ROOM_DUPLICATE_AUDIT_SQL})
SELECT {_KEY}, submissions, index_count FROM a WHERE submissions >= 2 AND index_count >= 2"""

RANKED_ROOM_AUDIT_SQL = f"""WITH a AS ({ROOM_DUPLICATE_AUDIT_SQL})
SELECT {_KEY}, row_number() OVER (
  ORDER BY col_discrep_count DESC NULLS LAST, uuid_count DESC NULLS LAST,
           unit ASC NULLS LAST, site ASC NULLS LAST, visit_date ASC NULLS LAST,
           room ASC NULLS LAST) AS report_rank FROM a"""

CONTRADICTORY_ROOM_ROWS_SQL = f"""WITH {SUBMISSIONS_SQL}, {NORMALIZED_ROOMS_SQL},
p AS (SELECT s._index AS _parent_index, s._uuid AS _submission__uuid, s.unit,
             fa.form_variant FROM subs s LEFT JOIN facilities fa ON s.site = fa.facility_code),
j AS (SELECT n.*, p._parent_index IS NOT NULL AS found, p.unit AS p_unit,
             p.form_variant AS p_variant
      FROM norm n LEFT JOIN p ON n._parent_index = p._parent_index
      AND n._submission__uuid = p._submission__uuid WHERE n.room IS NOT NULL)
SELECT table_name, _index, _parent_index, reason FROM (
  SELECT *, CASE WHEN NOT found THEN 'no_parent'
                 WHEN p_unit IS DISTINCT FROM unit THEN 'unit'
                 WHEN p_variant IS DISTINCT FROM variant THEN 'variant'
                 WHEN rooms_filled = 2 THEN 'two_rooms' END AS reason FROM j)
WHERE reason IS NOT NULL"""

SAME_ROOM_TWICE_IN_SUBMISSION_SQL = f"""WITH {NORMALIZED_ROOMS_SQL}
SELECT table_name, _parent_index, unit, room, count(*) AS copies,
       list(_index ORDER BY _index) AS child_indexes
FROM norm WHERE room IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

ROOM_CLEAN_MODE_DIFF_SQL = f"""WITH {ROOM_CLEAN_SQL}
SELECT s.table_name, count(*) AS cascaded_rows,
       count(*) FILTER (WHERE c._index IS NULL) AS deleted_as_coded,
       count(*) FILTER (WHERE d._index IS NULL) AS deleted_as_documented,
       count(*) FILTER (WHERE c._index IS NULL AND d._index IS NULL) AS deleted_by_both
FROM surv s LEFT JOIN coded c ON s.table_name = c.table_name AND s._index = c._index
LEFT JOIN documented d ON s.table_name = d.table_name AND s._index = d._index
GROUP BY s.table_name"""

FINAL_ROOM_OBSERVATIONS_SQL = f"""WITH {ROOM_CLEAN_SQL},
r AS (SELECT 'hand_hygiene_rooms' AS table_name, _index, NULL AS kmc_remark, _parent_table_name,
             _submission__id, export_file FROM hh
      UNION ALL SELECT 'kmc_rooms', _index, kmc_remark, _parent_table_name, _submission__id,
                       export_file FROM km)
SELECT s.table_name, s._index, s.unit, s.site, s.visit_date, s.room,
       {', '.join('s.' + a for a in ROOM_COMPARE)}, r.kmc_remark, r._parent_table_name,
       s._parent_index, r._submission__id, s._submission__uuid, r.export_file
FROM coded c JOIN stk s ON c.table_name = s.table_name AND c._index = s._index
JOIN r ON c.table_name = r.table_name AND c._index = r._index"""

REFERENCE_SQL = {
    "final_room_observations": FINAL_ROOM_OBSERVATIONS_SQL,
    "room_clean_mode_diff": ROOM_CLEAN_MODE_DIFF_SQL,
    "room_duplicate_audit": ROOM_DUPLICATE_AUDIT_SQL,
    "room_group_members": ROOM_GROUP_MEMBERS_SQL,
    "room_duplicate_summary": ROOM_DUPLICATE_SUMMARY_SQL,
    "cascade_child_deletes": CASCADE_CHILD_DELETES_SQL,
    "normalize_room_rows": NORMALIZE_ROOM_ROWS_SQL,
    "parent_lookup": PARENT_LOOKUP_SQL,
    "stack_room_rows": STACK_ROOM_ROWS_SQL,
    "match_child_duplicates": MATCH_CHILD_DUPLICATES_SQL,
    "earliest_child_rows": EARLIEST_CHILD_ROWS_SQL,
    "latest_child_rows": LATEST_CHILD_ROWS_SQL,
    "room_duplicate_clean": ROOM_DUPLICATE_CLEAN_SQL,
    "room_duplicate_clean_documented": ROOM_DUPLICATE_CLEAN_DOCUMENTED_SQL,
    "unresolved_room_groups": UNRESOLVED_ROOM_GROUPS_SQL,
    "ranked_room_audit": RANKED_ROOM_AUDIT_SQL,
    "contradictory_room_rows": CONTRADICTORY_ROOM_ROWS_SQL,
    "same_room_twice_in_submission": SAME_ROOM_TWICE_IN_SUBMISSION_SQL,
}
