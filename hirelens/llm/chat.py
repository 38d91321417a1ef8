"""Training dialogues from every speaker's point of view.

A conversation of several people holds a lesson for each of them. For every speaker it is
rendered once with that speaker as the assistant and the others as users known by name, and
only the assistant's own words are marked as what a model learns to say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.shared import stored

START, END = "<|im_start|>", "<|im_end|>"
#: The role that sets the scene. It stays as it is and takes no perspective of its own.
NARRATOR = "system"
#: Long conversations up to which their ids go to every worker.
FEW = 100_000


def plain(text: Column) -> Column:
    """Text in which no turn can forge a marker."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def whole(rows: DataFrame) -> DataFrame:
    """Conversations in one part each, from rows of ``conv_id, message``."""
    messages = F.sort_array(F.collect_set("message"))
    return (rows.groupBy("conv_id").agg(messages.alias("messages"))
            .select("conv_id", F.lit(0).cast("long").alias("part"), "messages",
                    F.array_distinct(F.transform("messages", lambda m: m["who"])).alias("names"),
                    F.slice("messages", 1, 0).alias("scene")))


def in_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Like :func:`whole`, in parts of so many messages.

    Each part has the ``names`` of the whole conversation, and as its ``scene`` what the
    narrator has said in earlier parts, every text once.
    """
    # Sorted over many tasks, so that one very long conversation is not numbered by one alone.
    placed = stored(rows.distinct().repartitionByRange("conv_id", "message")
                    .sortWithinPartitions("conv_id", "message")
                    .select("conv_id", "message", F.spark_partition_id().alias("block"),
                            F.monotonically_increasing_id().alias("place")))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("conv_id", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select(F.col("conv_id").alias("conv"), F.col("block").alias("of"),
                      (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    numbered = (placed.join(blocks, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("block") == F.col("of")))
                .select("conv_id", "message",
                        F.floor((F.col("place") + F.col("shift")) / turns_per_part).alias("part")))
    told = (numbered.where(F.col("message.who.name") == NARRATOR).groupBy("conv_id", "message.text")
            .agg(F.min(F.struct("message", "part")).alias("told"))
            .groupBy(F.col("conv_id").alias("conv")).agg(F.sort_array(F.collect_list("told")).alias("told")))
    names = numbered.groupBy(F.col("conv_id").alias("of")).agg(F.collect_set("message.who").alias("names"))
    scene = F.transform(F.filter("told", lambda t: t["part"] < F.col("part")), lambda t: t["message"])
    return (numbered.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("message")).alias("messages"))
            .join(names, F.col("conv_id").eqNullSafe(F.col("of")))
            .join(told, F.col("conv_id").eqNullSafe(F.col("conv")), "left")
            .select("conv_id", "part", "messages", "names",
                    F.coalesce(scene, F.slice("messages", 1, 0)).alias("scene")))


def rotate(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
           speaker: str = "role", text: str = "text", turns_per_part: int = 256) -> DataFrame:
    """One training example per conversation and speaker.

    Returns ``conv_id, part, speaker, n_turns, text`` and ``spans``: the places in ``text``,
    as ``start`` and ``end`` in characters, that count for training. They hold the speaker's
    own messages with their end markers.

    Conversations of more than ``turns_per_part`` turns come in parts, so that a row stays
    small. Every speaker gets every part, also those that they are silent in. Later parts begin
    with what the narrator has said before; ``n_turns`` leaves that out. Turns go by number,
    then speaker, then text. In names, what isn't a letter, mark, digit or one of ``_.-`` is
    shown as ``_``; speakers whose names then look alike still have a view each. Equal rows count once. A NULL turn comes first; a NULL speaker is
    called ``unknown``; a NULL text is empty. Rows without a conversation are one of their
    own. A conversation that only the narrator speaks in has no speaker to learn from and no
    rows, like an empty table.
    """
    name = F.coalesce(F.regexp_replace(F.col(speaker), r"[^\p{L}\p{M}\p{N}_.-]+", "_"), F.lit("unknown"))
    who = F.struct(name.alias("name"), F.col(speaker).alias("original"))
    message = F.struct(F.col(turn).alias("turn"), who.alias("who"), plain(F.col(text)).alias("text"))
    rows = turns.select(F.col(conversation).alias("conv_id"), message.alias("message"))
    long = stored(turns.groupBy(F.col(conversation).alias("long_id")).count()
                  .where(F.col("count") > turns_per_part).select("long_id"))
    many = long.count()
    if many:
        among = F.col("conv_id").eqNullSafe(F.col("long_id"))
        long = F.broadcast(long) if many <= FEW else long
        parts = whole(rows.join(long, among, "left_anti")).unionByName(
            in_parts(rows.join(long, among, "left_semi"), turns_per_part))
    else:
        parts = whole(rows)
    views = parts.withColumn("viewer", F.explode(F.filter("names", lambda n: n["name"] != NARRATOR)))

    def rendered(m: Column) -> Column:
        mine = m["who"].eqNullSafe(F.col("viewer"))
        role = (F.when(mine, "assistant").when(m["who"]["name"] == NARRATOR, NARRATOR)
                .otherwise(F.concat(F.lit("user name="), m["who"]["name"])))
        return F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                        F.concat(m["text"], F.lit(END)).alias("body"), mine.alias("mine"))

    def add_span(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(m["mine"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"),
                       F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    views = views.withColumn("lines", F.transform(F.concat("scene", "messages"), rendered))
    return views.select(
        "conv_id", "part", F.col("viewer.name").alias("speaker"), F.size("messages").alias("n_turns"),
        F.array_join(F.transform("lines", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "")
        .alias("text"),
        F.aggregate("lines", nothing, add_span, lambda s: s["spans"]).alias("spans"))
