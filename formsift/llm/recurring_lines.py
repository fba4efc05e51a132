"""Recurring lines: a fixed-depth template tree over the lines of a corpus.

A line is a sequence of tokens in which every token with a digit is a variable field.  The
tree sorts lines by their number of tokens and then by their leading tokens.  Below that a
line has several templates: the line itself, and the line with one quarter of its remaining
tokens left open, so that names and titles in one place are variable fields as well.

A template is dropped, from every document that holds it, where it recurs in at least
``MIN_DOCS`` documents that differ from each other.  Copies of one document are no recurrence.
They are told apart by what else a document says.  Each line leaves a few marks, hashes of short
passages that survive edits elsewhere in the line, and the number of documents with the same marks
tells how common the line is.  A document is as rare as its rarest lines: one with a line of its
own is rare however many notices surround it, while each line of a text copied ``n`` times is found
about ``n`` times.  For a template only documents much rarer than itself count, each as one part of
its copies, so a text that was merely copied, with or without edits, keeps its lines.

Defined results: null and empty texts stay as they are; blank lines and lines of one or two
tokens are never templates; a
document that consists of recurring lines only ends up empty; repeated rows are treated alike
and count once; further columns pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.texts import read_table, stored

LEADING_TOKENS = 3      # depth of the tree below the number of tokens
MIN_DOCS = 3            # differing documents that make a template recurring
OWN_SHARE = 0.05        # share of a document's tokens that makes its rarest lines tell
STRAY_SHARE = 0.1       # share of a text's copies that edits may make look like texts of their own
OPEN_FROM_TOKENS = 8    # shorter lines have no template with an open quarter,
SHORT_MIN_DOCS = 10     # and must recur more often, since they do so by chance
LEAST_TOKENS = 3        # still shorter lines are never templates
MARKS = 4               # passages by which a line is found again

_FIELD = r"\S*[0-9]\S*"
# A passage of three words or so.  Where it ends depends on its letters, not on its place in the line.
_PASSAGE = r"\S.{14,}?[a-mA-M.,;](?=\s|$)|\S.*$"


def line_templates(lines: Column) -> Column:
    """For each line of an array the keys of its templates, the line itself first."""
    # Most lines hold no digit, which is quicker to see than to replace fields.
    masked = F.transform(lines, lambda x: F.when(
        x.rlike("[0-9]"), F.regexp_replace(F.trim(x), _FIELD, "<*>")).otherwise(F.trim(x)))
    tokens = F.transform(masked, lambda x: F.split(x, r"\s+"))
    rest = LEADING_TOKENS + 1

    def parts(t: Column) -> Column:
        quarter = F.ceil((F.size(t) - LEADING_TOKENS) / 4).cast("int")
        return F.struct(
            F.xxhash64(t).alias("all"), F.size(t).alias("n"),
            F.when(F.size(t) >= OPEN_FROM_TOKENS, F.array(
                F.xxhash64(F.slice(t, 1, LEADING_TOKENS)),
                *[F.xxhash64(F.slice(t, rest + i * quarter, quarter)) for i in range(4)])).alias("q"))

    def keys(p: Column) -> Column:
        opened = [F.xxhash64(p["n"], F.lit(i), p["q"][0], *[p["q"][j + 1] for j in range(4) if j != i])
                  for i in range(4)]
        # The lowest bit marks the short lines.
        short = F.array(p["all"].bitwiseOR(F.lit(1)))
        long = F.transform(F.array(p["all"], *opened), lambda k: k.bitwiseAND(F.lit(-2)))
        return (F.when(p["n"] < LEAST_TOKENS, F.array().cast("array<bigint>"))
                 .when(p["q"].isNull(), short).otherwise(long))
    return F.transform(F.transform(tokens, parts), keys)


def line_marks(lines: Column) -> Column:
    """``(size, marks)`` for each differing line of an array that isn't blank."""
    own = F.filter(F.array_distinct(F.transform(lines, F.trim)), lambda x: x != "")
    return F.transform(own, lambda x: F.struct(
        F.length(x).alias("size"),
        F.slice(F.sort_array(F.array_distinct(F.transform(
            F.regexp_extract_all(x, F.lit(_PASSAGE), F.lit(0)), lambda p: F.xxhash64(p)))), 1, MARKS).alias("marks")))


def document_copies(marked: DataFrame) -> DataFrame:
    """``(doc_key, copies)`` from ``marked(doc_key, lines)``: how many documents hold the rarest
    lines of each document, itself included."""
    lines = marked.select("doc_key", F.posexplode("lines").alias("line", "x"))
    marks = lines.select("doc_key", "line", "x.size", F.explode("x.marks").alias("mark"))
    repeated = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    # The second most frequent mark: one passage may be a common phrase.
    found = F.sort_array(F.collect_list(F.coalesce("docs", F.lit(1))), asc=False)
    rarity = (marks.join(repeated, "mark", "left").groupBy("doc_key", "line", "size")
                   .agg(F.coalesce(F.get(found, F.lit(1)), F.get(found, F.lit(0))).alias("docs")))
    listed = rarity.groupBy("doc_key").agg(
        F.sort_array(F.collect_list(F.struct("docs", "size"))).alias("x"),
        (F.sum("size") * OWN_SHARE).alias("least"))
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(1).cast("bigint").alias("docs"))
    return listed.select("doc_key", F.aggregate("x", start, lambda a, x: F.struct(
        (a["seen"] + x["size"]).alias("seen"),
        F.when(a["seen"] < F.col("least"), x["docs"]).otherwise(a["docs"]).alias("docs")))["docs"].alias("copies"))


def recurring_templates(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(doc_key, drop)``: the keys of the recurring templates that each document holds."""
    lines = F.split("text", "\n")
    keyed = stored(docs.where("length(text) > 0").select(
        _doc_key(), F.array_distinct(F.flatten(line_templates(lines))).alias("keys"),
        line_marks(lines).alias("lines"), F.monotonically_increasing_id().alias("row")), "line-templates")
    # Repeated rows count once.  They are few, so only their keys take part in a shuffle.
    repeated = stored(keyed.groupBy("doc_key").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
                           .where("rows > 1").drop("rows"), "repeated-rows")
    keyed = keyed.join(repeated, "doc_key", "left").where("first IS NULL OR row = first")
    enough = F.when(F.col("key").bitwiseAND(F.lit(1)) == 1, max(min_docs, SHORT_MIN_DOCS)).otherwise(min_docs)
    common = stored(keyed.select(F.explode("keys").alias("key")).groupBy("key")
                         .agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= enough), "common-templates")
    held = (keyed.select("doc_key", "keys").join(document_copies(keyed.select("doc_key", "lines")), "doc_key")
                 .select("doc_key", "copies", F.explode("keys").alias("key")).join(common, "key"))
    held = stored(held, "held-templates")
    # Differing documents of each template: every one counts as one part of its copies.
    rarer = F.col("copies") * 2 <= F.col("docs")
    differing = held.groupBy("key").agg(
        F.sum(F.when(rarer, 1 / F.col("copies")).otherwise(0.0)).alias("n"),
        F.max(F.when(~rarer, F.col("copies")).otherwise(0)).alias("copied"))
    recurring = stored(differing.where(F.col("n") + 1e-6 >= F.greatest(enough, STRAY_SHARE * F.col("copied")))
                                .select("key"), "recurring-templates")
    return held.join(recurring, "key", "left_semi").groupBy("doc_key").agg(F.collect_set("key").alias("drop"))


def _doc_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("doc_key")


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without its recurring lines, and their number in ``lines_dropped``."""
    docs = docs.drop("lines_dropped")
    drops = stored(recurring_templates(docs, min_docs), "lines-to-drop")
    named = drops.select(F.col("doc_key").alias("__key"), F.col("drop").alias("__drop"))
    lines = F.split("text", "\n")
    kept = F.transform(F.filter(
        F.arrays_zip(lines.alias("line"), line_templates(lines).alias("keys")),
        lambda x: ~F.arrays_overlap(x["keys"], F.col("__drop"))), lambda x: x["line"])
    joined = docs.join(named, F.xxhash64("doc_id", "text") == F.col("__key"), "left")
    joined = joined.withColumn("__kept", F.when(F.col("__drop").isNotNull(), kept))
    return joined.select(
        *[F.when(F.col("__kept").isNotNull(), F.array_join("__kept", "\n")).otherwise(F.col("text"))
          .alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col("__kept").isNotNull(), F.size(lines) - F.size("__kept")).otherwise(0)
        .cast("long").alias("lines_dropped"))


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the lines that recur across the corpus (licences, notices)."""
    return drop_recurring_lines(read_table(spark, root, "documents").select("doc_id", "text"))
