"""Conversations rebuilt from the quotations in their messages.

Lines that start with ``>`` quote an earlier message, one level for each mark. Hashes
of normalised quoted lines are matched with the lines that earlier messages wrote
themselves; the message that most of the nearest level comes from is the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm.tables import stored

MARKS = r"^\s*>[>\s]*"


def parse(text: Column) -> Column:
    """Lines of a message as (level, body): level 0 is its own text."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.regexp_count(F.regexp_extract(line, MARKS, 0), F.lit(">")).alias("level"), F.regexp_replace(line, MARKS, "").alias("body")))


def line_hash(body: Column) -> Column:
    """Hash of a line that ignores case, spacing and punctuation; null if nothing is left."""
    plain = F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]+", "")
    return F.when(plain != "", F.xxhash64(plain))


def link_replies(messages: DataFrame, conversation_col: str = "conv_id", order_col: str = "turn", text_col: str = "text") -> DataFrame:
    """Parent of every message that quotes an earlier one: (conversation, turn, parent), distinct.

    A quoted line belongs to the latest earlier message that wrote it. Messages
    without a conversation or turn are not linked.
    """
    lines = (messages.select(F.col(conversation_col).alias("conversation"), F.col(order_col).cast("long").alias("turn"),
                             F.explode(parse(F.col(text_col))).alias("line")).where("conversation is not null and turn is not null")
             .select("conversation", "turn", F.col("line.level").alias("level"), line_hash(F.col("line.body")).alias("hash"))
             .where("hash is not null").distinct())
    earlier = Window.partitionBy("conversation", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    quoted = lines.withColumn("writer", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)).where("level > 0 and writer is not null")
    votes = quoted.groupBy("conversation", "turn", "level", "writer").count()
    best = F.min(F.struct("level", -F.col("count"), -F.col("writer"), "writer"))
    return votes.groupBy("conversation", "turn").agg(best["writer"].alias("parent"))


def reply_threads(messages: DataFrame, conversation_col: str = "conv_id", order_col: str = "turn", text_col: str = "text") -> DataFrame:
    """Messages without their quotations, placed in reply order.

    Keeps all columns in a struct ``message`` and adds ``thread`` (turn of the thread's
    first message), ``depth`` (replies above), ``parent`` and ``own_text``. Sorting by
    conversation, thread, depth and turn puts every message after the one it answers.
    A message that quotes nothing known starts a thread. Each round doubles the
    distance looked up and leaves out messages whose thread is known, so long threads
    take few and small rounds.
    """
    links = stored(link_replies(messages, conversation_col, order_col, text_col), "reply-links")
    above = stored(links.select("conversation", "turn", F.col("parent").alias("top"), F.lit(1).alias("depth"), F.lit(True).alias("open")), "threads")
    while not above.where("open").isEmpty():
        up = above.select(F.col("conversation").alias("c"), F.col("turn").alias("t"), F.col("top").alias("next"), F.col("depth").alias("more"))
        moved = above.where("open").join(up, (F.col("conversation") == F.col("c")) & (F.col("top") == F.col("t")), "left").select(
            "conversation", "turn", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("open"))
        above = stored(moved.union(above.where("not open")), "threads")
    placed = above.join(links, ["conversation", "turn"]).select(F.col("conversation").alias("c"), F.col("turn").alias("t"), "top", "depth", "parent")
    own = F.array_join(F.transform(F.filter(parse(F.col(text_col)), lambda x: x["level"] == 0), lambda x: x["body"]), "\n")
    rows = messages.select(F.struct(*[F.col(f"`{c}`") for c in messages.columns]).alias("message"), F.col(conversation_col).alias("conversation"),
                           F.col(order_col).cast("long").alias("turn"), F.trim(own).alias("own_text"))
    return rows.join(placed, (F.col("conversation") == F.col("c")) & (F.col("turn") == F.col("t")), "left").select(
        "message", F.coalesce("top", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), "parent", "own_text")
