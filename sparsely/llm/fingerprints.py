"""Document fingerprints that are sensitive to edits and to order: Order MinHash.

A text's items are its runs of three words, each numbered by occurrence, so that a
repeated run counts as often as it is there. Of very long words, as in scripts without spaces,
each character counts as a word. A hash deals the items to 64 cells; in
each cell the two items of least hash are kept in the order in which the text has
them, and the pair is hashed. The 64 hashes are the fingerprint. Two texts agree in a
cell if they share its least items in the same order, which becomes rarer with every
edit and every move.

All steps are built-in functions on arrays, within a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparsely.llm.tables import small, staged

#: Bits of an item's place in the text, of its hash, and of its cell, in one long.
PLACE, HASH, CELL = 26, 31, 6
#: More than any array holds.
ALL = 2**30
#: Words of more characters are taken apart.
LONG = 32


def _marked(rows: DataFrame, text: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the marks of ``text``, one long for each cell that has items."""
    c = lambda name: F.col(f"_{name}")
    place = F.lit((1 << PLACE) - 1)
    long = lambda w: F.length(w) > LONG
    parts = F.flatten(F.transform(c("t"), lambda w: F.when(long(w), F.split(w, "")).otherwise(F.array(w))))
    steps = rows.withColumn("_t", F.split(F.coalesce(text, F.lit("")), r"\s+"))
    steps = steps.withColumn("_t", F.when(F.exists("_t", long), parts).otherwise(c("t")))
    steps = steps.withColumn("_w", F.transform("_t", lambda w: F.xxhash64(w))).drop("_t")
    follow = lambda a: F.zip_with(a, F.slice(a, 2, ALL), lambda x, y: F.xxhash64(x, y))
    steps = steps.withColumn("_w", follow(c("w"))).withColumn("_w", follow(c("w")))
    # Runs in order of hash and place; equal ones are neighbours, and are numbered from 0.
    packed = F.transform(c("w"), lambda h, i: F.shiftrightunsigned(h, PLACE + 1).bitwiseAND(F.lit((1 << 37) - 1)) * (1 << PLACE) + i.cast("long").bitwiseAND(place))
    steps = steps.withColumn("_s", F.sort_array(packed)).drop("_w")
    before = F.concat(F.array(F.lit(-1).cast("long")), c("s"))
    new = F.zip_with(c("s"), F.slice(before, F.lit(1), F.size(c("s"))), lambda x, y: F.shiftright(x, PLACE) != F.shiftright(y, PLACE))
    starts = F.filter(F.transform(new, lambda f, i: F.when(f, i).otherwise(-1)), lambda i: i >= 0)
    steps = steps.withColumn("_a", starts)
    numbers = F.zip_with(c("a"), F.concat(F.slice(c("a"), 2, ALL), F.array(F.size(c("s")))), lambda a, b: F.sequence(F.lit(0), b - a - 1))
    steps = steps.withColumn("_n", F.flatten(numbers)).drop("_a")
    item = lambda s, n: F.shiftrightunsigned(F.xxhash64(F.shiftright(s, PLACE), n), PLACE + 1) * (1 << PLACE) + s.bitwiseAND(place)
    steps = steps.withColumn("_s", F.sort_array(F.zip_with(c("s"), c("n"), item))).drop("_n")
    # The first two of each cell, in the order of the text.
    cell = lambda x: F.shiftright(x, PLACE + HASH)
    least = F.zip_with(c("s"), F.concat(F.array(F.lit(-1).cast("long")), F.slice(c("s"), F.lit(1), F.size(c("s")) - 1)), lambda x, y: F.when(cell(x) != F.when(y < 0, -1).otherwise(cell(y)), x))
    steps = steps.withColumn("_f", F.when(F.size(c("s")) > 0, least).otherwise(F.array().cast("array<long>")))
    both = F.zip_with(c("f"), F.slice(c("s"), 2, ALL), lambda x, y: F.when(x.isNotNull(), F.struct(x.alias("x"), F.when(cell(x) == cell(y), y).alias("y"))))
    steps = steps.withColumn("_f", F.filter(both, lambda p: p.isNotNull() & p.x.isNotNull()))
    name = lambda x: F.shiftright(x, PLACE)
    at = lambda x: x.bitwiseAND(place)
    pair = lambda p: F.when(at(p.x) <= at(p.y), F.xxhash64(name(p.x), name(p.y))).otherwise(F.xxhash64(name(p.y), name(p.x), F.lit(1)))
    mark = lambda p: cell(p.x) * (1 << 32) + F.when(p.y.isNull(), F.xxhash64(name(p.x))).otherwise(pair(p)).bitwiseAND(F.lit(0xFFFFFFFF))
    return steps.withColumn(out, F.transform(c("f"), mark)).drop("_s", "_f")


def _written(marks: F.Column) -> F.Column:
    """Marks as text: cell and hash in hexadecimal, cells in order."""
    return F.concat_ws("", F.transform(marks, lambda m: F.lower(F.lpad(F.hex(m), 10, "0"))))


def likeness(a: F.Column, b: F.Column) -> F.Column:
    """Estimated share of text that two texts have in common, 0 to 1, from their marks.

    A cell agrees with the square of the items' Jaccard similarity j; the share is
    2j / (1 + j). Two texts without words are alike.
    """
    cells = F.size(F.array_distinct(F.transform(F.concat(a, b), lambda m: F.shiftright(m, 32))))
    j = F.sqrt(F.size(F.array_intersect(a, b)) / cells)
    return F.when(cells == 0, 1.0).otherwise(2 * j / (1 + j))


def with_fingerprint(rows: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``rows`` with a fingerprint of the whole text, a string; equal texts have equal ones.

    A null text counts as empty. A text of one or two words has a single item.
    """
    return _marked(rows, text, "_marks").withColumn(out, _written(F.col("_marks"))).drop("_marks")


def followed(docs: DataFrame, columns: list[str], rows_each: int = 2000) -> DataFrame:
    """``docs`` with ``next``: ``columns`` of the row after it by doc_id, as a struct.

    After the last row comes the first. The ids are cut into cells of equal width, and
    neighbouring cells are joined to runs of about ``rows_each`` rows. Each run is put in
    order by itself; a copy of the first row of the next run stands at its end. Rows that
    repeat a doc_id follow each other in the order of their texts; a null doc_id comes first.
    """
    docs = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))))
    cells, bits = _cells(docs, rows_each)
    cell = F.shiftright("_id", bits)
    before = F.sum("rows").over(Window.orderBy("_cell")) - F.col("rows")
    cells = cells.withColumn("_run", F.floor(before / rows_each))
    runs = cells.groupBy("_run").agg(F.min("first").alias("_first"), F.collect_list("_cell").alias("_cells"))
    previous = F.lag("_run").over(Window.orderBy("_run"))
    runs = runs.withColumn("_before", F.coalesce(previous, F.max("_run").over(Window.partitionBy(F.lit(0)))))
    runs = staged(runs.select(F.explode("_cells").alias("_cell"), "_run", "_before", "_first"), "runs")
    rows = docs.withColumn("_cell", cell).join(small(runs), "_cell")
    own, copy = F.struct(F.col("_run"), F.lit(0).alias("_copy")), F.struct(F.col("_before").alias("_run"), F.lit(1).alias("_copy"))
    rows = rows.withColumn("_in", F.explode(F.when(F.col("_id") == F.col("_first"), F.array(own, copy)).otherwise(F.array(own))))
    order = Window.partitionBy("_in._run").orderBy("_in._copy", "_id", "text")
    rows = rows.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("_in._copy = 0")
    return rows.drop("_id", "_cell", "_run", "_before", "_first", "_in")


def _cells(docs: DataFrame, rows_each: int) -> tuple[DataFrame, int]:
    """``_cell, rows, first`` for cells of ``2 ** bits`` ids, and these bits.

    Only cells that hold ids count, so a single id far from the others changes nothing.
    Cells are widened until there are few for the number of rows.
    """
    bits = rows_each.bit_length() - 1
    cells = docs.groupBy(F.shiftright("_id", bits).alias("_cell")).agg(F.count("*").alias("rows"), F.min("_id").alias("first"))
    cells = staged(cells, "cells")
    filled, rows = cells.agg(F.count("*"), F.sum("rows")).first()
    while filled > max(16_000, 4 * (rows or 0) // rows_each):
        bits += 4
        cells = cells.groupBy(F.shiftright("_cell", 4).alias("_cell")).agg(F.sum("rows").alias("rows"), F.min("first").alias("first"))
        cells = staged(cells, "cells")
        filled = cells.count()
    return cells, bits


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit of a quarter of each text of ``docs(doc_id, text)``.

    The edited text is the text with its last quarter of characters replaced by as many
    (or all) from the start of the next document, by doc_id; after the last comes the first.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the
    likeness of the fingerprint to that of the edited text (near_edited) and to that of the
    next document (near_next). A null text counts as empty; an empty table stays empty.
    """
    docs = _marked(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "marks")
    rows = followed(docs, ["text", "marks"]).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    kept = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter)
    rows = rows.withColumn("edited", F.concat(kept, F.substring("next.text", F.lit(1), quarter)))
    rows = _marked(rows.select("doc_id", "n_chars", "marks", F.col("next.marks").alias("next_marks"), "edited"), "edited", "edited_marks")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        _written(F.col("marks")).alias("fingerprint"),
        _written(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
