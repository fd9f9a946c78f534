"""Conversations rebuilt from the passages that messages quote.

Lines that start with ``>`` are quotes, with one mark for each level. A passage is a run
of lines of one level without a blank line; its hash ignores case, spacing and
punctuation. A quoted passage is linked to the latest earlier message that has it as
its own text, and a message answers the one from which it quotes most at the lowest
level. Following these links gives each message its conversation and its depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparsely.llm.tables import small, staged

MARKS = r"^[ \t]*((?:>[ \t]?)+)"
#: Slices of time within which passages are matched; a passage that very many messages share is spread over them.
SLICES = 1000


def passages(messages: DataFrame) -> DataFrame:
    """``message_id, sent_at, level, hash, length`` for each passage of ``messages``."""
    lines = messages.select("message_id", "sent_at", F.posexplode(F.split("text", "\r?\n")).alias("at", "line"))
    marks = F.regexp_extract("line", MARKS, 1)
    body = F.trim(F.regexp_replace(F.lower(F.regexp_replace("line", MARKS, "")), r"[^\p{L}\p{N}]+", " "))
    lines = lines.select("message_id", "sent_at", "at", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), body.alias("body"))
    lines = lines.withColumn("level", F.when(F.col("body") == "", -1).otherwise(F.col("level")))
    within = F.row_number().over(Window.partitionBy("message_id", "sent_at", "level").orderBy("at"))
    # Neighbouring lines of a level have the same difference of place and number.
    runs = lines.where("level >= 0").withColumn("run", F.col("at") - within)
    runs = runs.groupBy("message_id", "sent_at", "level", "run").agg(F.array_sort(F.collect_list(F.struct("at", "body"))).alias("lines"))
    text = F.array_join("lines.body", " ")
    return runs.select("message_id", "sent_at", "level", F.xxhash64(text).alias("hash"), F.length(text).alias("length"))


def _originals(found: DataFrame) -> DataFrame:
    """Each quoted passage with ``original``: the latest earlier message whose own text has it."""
    low, high = found.agg(F.min("sent_at"), F.max("sent_at")).first()
    width = ((high or 0) - (low or 0)) // SLICES + 1
    rows = found.withColumn("slice", F.floor((F.col("sent_at") - F.lit(low or 0)) / width))
    own = F.when(F.col("level") == 0, F.struct("sent_at", "message_id"))
    latest = rows.groupBy("hash", "slice").agg(F.max(own).alias("own"), F.max("level").alias("quoted"))
    earlier = F.max("own").over(Window.partitionBy("hash").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    latest = latest.select("hash", "slice", earlier.alias("earlier"))
    before = Window.partitionBy("hash", "slice").orderBy("sent_at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("original", F.max(own).over(before)).join(latest, ["hash", "slice"])
    return rows.where("level > 0").withColumn("original", F.coalesce("original", "earlier")["message_id"]).where("original is not null")


def conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, depth, sent_at, message_id, reply_to, body`` for each row of ``messages``.

    ``messages`` has message_id and sent_at (whole numbers; a reply is sent later than what
    it quotes) and text. ``conversation_id`` is the message that began it all, with depth 0;
    depth and time give the order of reading. ``body`` is the text without quotes. Messages
    that quote nothing known begin a conversation. Rows without id or time stand alone, with
    nulls there. Rows that repeat a message_id share its links.
    """
    messages = messages.select("message_id", "sent_at", "text")
    found = staged(passages(messages.where("message_id is not null and sent_at is not null")), "passages")
    quoted = staged(_originals(found), "quotes").where("original <> message_id")
    weight = quoted.groupBy("message_id", "level", "original").agg(F.sum("length").alias("length"))
    chosen = weight.groupBy("message_id").agg(F.max_by("original", F.struct(-F.col("level"), "length", "original")).alias("reply_to"))
    links = staged(chosen, "links")

    # Each pass doubles the distance over which a message knows its ancestor.
    ahead = links.select("message_id", F.col("reply_to").alias("root"), F.lit(1).alias("depth"))
    while True:
        up = ahead.select(F.col("message_id").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"))
        step = ahead.join(up, "root", "left")
        step = staged(step.select("message_id", F.coalesce("further", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("more").isNotNull().alias("moved")), "ancestors")
        ahead = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    known = staged(ahead.join(links, "message_id"), "threads")
    body = F.array_join(F.filter(F.split("text", "\r?\n"), lambda line: ~line.rlike(MARKS)), "\n")
    rows = messages.join(small(known), "message_id", "left")
    return rows.select(F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "sent_at", "message_id", "reply_to", F.trim(body).alias("body"))
