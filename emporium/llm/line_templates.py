"""Removing boilerplate lines by a log-template tree.

Lines are parsed to a fixed depth: by their number of tokens, then by their
leading tokens, in which every token with a digit counts as a variable field.
At a leaf of this tree the rest of the lines is compared in two halves. One of
them may vary if the other agrees, so lines such as "Page 3 of the yearly report
of the board for Ann" have one template for all pages and readers, while lines
that merely begin alike have none in common. A line that leads with more fields
than words, like a row of figures, is its own template. Templates that recur in
otherwise different documents are boilerplate, and their lines are dropped
everywhere.

Copies of a document share all their templates and must not be mistaken for
boilerplate. So what counts is not documents but independent places. Lines that
recur in documents of different shape (line lengths in tokens) form blocks, and
a block's places differ in the line before or after the whole block. Blank lines
are skipped. A text that differs from recurring lines only in single short lines
may be an edited copy and is no evidence. Small bitmaps count the places, in
aggregations with partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.expressions import let
from emporium.operators.joins import spread_lookup
from emporium.session import shared_dir

LEADING_TOKENS = 8


# A whole token that holds a digit.
FIELD = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def _templates(line: Column, tokens: Column) -> Column:
    """Hashes of the templates that a line may have: either half of its rest may vary.

    ``tokens`` has its fields masked. NULL for a blank line.
    """
    lead, half = F.slice(tokens, 1, LEADING_TOKENS), F.ceil((F.size(tokens) - LEADING_TOKENS) / 2).cast("int")
    fields = F.size(F.filter(lead, lambda t: t == "<*>"))
    def known(part: Column, number: int) -> Column:
        return F.xxhash64(F.size(tokens), F.lit(number), F.array_join(part, " "))

    begins = known(F.slice(tokens, 1, LEADING_TOKENS + F.greatest(half, F.lit(0))), 0)
    ends = known(F.concat(lead, F.slice(tokens, LEADING_TOKENS + 1 + half, F.size(tokens))), 1)
    return F.when(line == "", None).when(fields * 2 >= F.size(lead), F.array(F.xxhash64(line))) \
        .when(F.size(tokens) > LEADING_TOKENS, F.array(begins, ends)).otherwise(F.array(begins))


def _described(line: Column, at: Column) -> Column:
    """(at, words, templates) of a line."""
    def described(bare: Column, tokens: Column) -> Column:
        # A lone bracket or figure says nothing about where a line comes from: no words.
        words = F.when((F.size(tokens) > 2) | F.regexp_like(bare, F.lit(r"\p{L}")), F.size(tokens)).otherwise(0)
        return F.struct(at.alias("at"), words.alias("words"), _templates(bare, tokens).alias("templates"))

    return let(F.btrim(line, F.lit(" \t\r\f\v")), lambda bare: let(
        F.split(F.regexp_replace(bare, FIELD, "<*>"), r"\s+"), lambda tokens: described(bare, tokens)))


def _parsed(docs: DataFrame) -> DataFrame:
    """(doc_key, shape, lines) of each document; lines are (at, words, templates), without blank ones."""
    parsed = docs.select(
        F.xxhash64("doc_id", "text").alias("doc_key"),
        F.transform(F.split("text", "\n"), _described).alias("lines"))
    return parsed.select("doc_key", F.xxhash64(F.transform("lines", lambda x: x["words"])).alias("shape"),
                         F.filter("lines", lambda x: x["templates"].isNotNull()).alias("lines"))


def _lines(parsed: DataFrame) -> DataFrame:
    """One row per line: its place among the document's lines, its neighbours, and the document's size."""
    near = lambda step: F.get(F.get("lines", F.col("place") + step)["templates"], F.lit(0))
    total = F.aggregate("lines", F.lit(0), lambda n, x: n + x["words"])
    return parsed.select("doc_key", "shape", "lines", F.size("lines").alias("doc_lines"), total.alias("doc_words"),
                         F.posexplode("lines").alias("place", "line")) \
        .select("doc_key", "shape", "doc_lines", "doc_words", "place", "line.*",
                near(-1).alias("previous"), near(1).alias("following"))


def _several(name: str) -> Column:
    """Number of different values, exact but for rare hash collisions up to about ten."""
    def bitmap(seed: int) -> Column:
        bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64({name}, {seed}), 64) as int))")
        return F.bit_count(F.bit_or(bit))
    return F.greatest(bitmap(1), bitmap(2))


def _recurring(parsed: DataFrame, min_places: int) -> DataFrame:
    """The lines whose template occurs in ``min_places`` documents of different shape, once per document and place."""
    templates = parsed.select("shape", F.explode(F.flatten("lines.templates")).alias("template")) \
        .groupBy("template").agg(_several("shape").alias("shapes")) \
        .where(F.col("shapes") >= min_places).select("template", F.lit(True).alias("recurs"))
    lines = _lines(parsed).select("*", F.posexplode("templates").alias("choice", "template")).drop("templates")
    first = Window.partitionBy("doc_key", "place").orderBy("choice")
    return spread_lookup(lines, templates, ["template"], F.col("doc_key")).where("recurs").drop("recurs") \
        .repartition("doc_key").withColumn("number", F.row_number().over(first)).where("number = 1") \
        .drop("number", "choice")


def _in_blocks(recurring: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``, the lines around each line's block, and ``own``.

    ``own`` tells whether the document has text of its own: two lines in a row
    that do not recur, or at least half of its words.
    """
    doc = Window.partitionBy("doc_key")
    ordered = doc.orderBy("place")
    block = Window.partitionBy("doc_key", "block")
    gap = F.greatest(F.col("place") - F.coalesce(F.lag("place").over(ordered), F.lit(-1)),
                     F.coalesce(F.lead("place").over(ordered), F.col("doc_lines")) - F.col("place")) - 1
    return recurring.withColumn("gap", gap) \
        .withColumn("block", F.col("place") - F.row_number().over(ordered)) \
        .withColumn("own", (F.max("gap").over(doc) >= 2)
                    | (F.sum("words").over(doc) * 2 <= F.col("doc_words"))) \
        .withColumn("before", F.min_by("previous", "place").over(block)) \
        .withColumn("after", F.max_by("following", "place").over(block))


def boilerplate_templates(recurring: DataFrame, min_places: int = 3, short_words: int = 5,
                          short_places: int = 20) -> DataFrame:
    """Templates of ``recurring`` lines whose blocks stand in at least ``min_places`` independent places.

    Lines of fewer than ``short_words`` words also recur by chance and need
    ``short_places`` places. Lines without words never count by themselves.
    """
    places = F.least(_several("shape"), F.greatest(_several("before"), _several("after")))
    return _in_blocks(recurring).where("own").groupBy("template").agg(
        F.max("words").alias("words"), places.alias("places")) \
        .where((F.col("words") > 0) & (F.col("places") >= F.when(
            F.col("words") >= short_words, min_places).otherwise(short_places))) \
        .select("template", F.lit(True).alias("boilerplate"))


def _dropped(recurring: DataFrame, templates: DataFrame, short_words: int) -> DataFrame:
    """Lines of boilerplate templates, and the short recurring lines that stand next to them."""
    marked = spread_lookup(recurring.select("doc_key", "at", "place", "words", "template"), templates,
                           ["template"], F.col("doc_key")) \
        .where(F.col("boilerplate") | (F.col("words") < short_words))
    # Lines without a gap between them share the difference of place and row number.
    stretch = F.col("place") - F.row_number().over(Window.partitionBy("doc_key").orderBy("place"))
    return marked.withColumn("stretch", stretch) \
        .withColumn("sure", F.max("boilerplate").over(Window.partitionBy("doc_key", "stretch"))) \
        .where("sure")


def without_boilerplate(docs: DataFrame, min_places: int = 3, short_words: int = 5,
                        short_places: int = 20, count: str | None = "dropped_lines") -> DataFrame:
    """The documents without boilerplate lines, and in column ``count``, if any, how many went.

    Every row stays, with its columns but for one named ``count``; ``n_chars`` follows the new text. Texts
    without boilerplate are unchanged, blank lines included. A text of nothing
    but boilerplate becomes empty, a NULL text stays NULL. Repeated rows are
    treated alike. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    # Parsing is the larger part of the work, so it is done once. No text is stored.
    recurring = _recurring(_parsed(docs).checkpoint(), min_places).checkpoint()
    templates = boilerplate_templates(recurring, min_places, short_words, short_places)
    marked = _dropped(recurring, templates, short_words)
    drops = marked.groupBy("doc_key").agg(F.collect_set("at").alias("_drop"))
    # The document's own columns stay apart, whatever their names are.
    found = docs.select(F.struct("*").alias("_doc"), F.xxhash64("doc_id", "text").alias("_key")) \
        .join(drops.select(F.col("doc_key").alias("_key"), "_drop"), "_key", "left")
    kept = F.filter(F.split("_doc.text", "\n"), lambda _, i: ~F.array_contains("_drop", i))
    changed = found.select("_doc", "_drop", F.when(F.col("_drop").isNull(), F.col("_doc.text"))
                           .otherwise(F.array_join(kept, "\n")).alias("_text"))
    new = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    columns = [new.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns if c != count]
    if count is not None:
        columns.append(F.coalesce(F.size("_drop"), F.lit(0)).alias(count))
    return changed.select(*columns)
