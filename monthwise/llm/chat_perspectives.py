"""Dialogues rendered once for every participant, with that speaker as the assistant.

Where a turn begins in a rendering follows from running sums over the dialogue: the turns before it as others say
them, and what the speaker's own earlier turns differ by when the assistant says them. So the cost grows in
proportion to the turns, however long a dialogue is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def chat_perspectives(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """``conv_id, participant, part, n_turns, text, learned`` from ``turns(conv_id, turn, role, text)``.

    Every role but ``system`` is a participant. In its own rendering it is the assistant, and all others
    are users with their role as name. ``learned`` lists the character spans ``start, length`` of what the assistant
    says, up to and with its end mark: the places a model is trained on. Other text is masked.

    A dialogue is one row for each participant, with ``part`` 0. For dialogues too long for one row, set
    ``part_turns``: part *i* then holds the turns numbered from ``i * part_turns`` on, and joined in order the parts are
    the whole dialogue; those without a number are in a part with a null number.
    Turns without a number come last. A null role is a user without a name, a null
    text is empty, ties are ordered by role and text, and repeated rows are repeated turns. A
    dialogue without participants, or an empty table, gives no rows.
    """
    part = F.floor(F.col("turn") / part_turns).cast("long") if part_turns else F.lit(0).cast("long")
    said = turns.select("conv_id", part.alias("part"), "turn", "role", F.concat(F.coalesce("text", F.lit("")), F.lit(END)).alias("body"))
    speakers = said.where("role != 'system'").select(F.col("conv_id").alias("conv"), F.col("role").alias("participant")).distinct()
    dialogue = Window.partitionBy("conv_id", "part")
    placed = said.withColumn("place", F.row_number().over(dialogue.orderBy(F.col("turn").asc_nulls_last(), "role", "body")))
    as_other, as_self = F.length(_head(F.col("role"), F.lit(False))), F.length(_head(F.col("role"), F.lit(True)))
    earlier = dialogue.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("conv_id", "part", "role").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(as_other + F.length("body")).over(earlier), F.lit(0)) + F.coalesce(F.sum(as_self - as_other).over(own), F.lit(0))
    placed = placed.withColumn("start", before + as_self)
    whole = placed.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("place", "role", "body", "start"))).alias("turns"))
    each = whole.join(speakers, F.col("conv_id").eqNullSafe(F.col("conv")))
    mine = lambda t: t["role"].eqNullSafe(F.col("participant"))
    return each.select(
        "conv_id", "participant", "part", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(_head(t["role"], mine(t)), t["body"])), "").alias("text"),
        F.transform(F.filter("turns", mine), lambda t: F.struct(t["start"].alias("start"), F.length(t["body"]).alias("length"))).alias("learned"),
    )


def _head(role: Column, own: Column) -> Column:
    """How a turn opens: the participant is the assistant, others are users with names."""
    kind = F.when(own, "assistant").when(role == "system", "system").otherwise(
        F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), role), F.lit("")))
    )
    return F.concat(F.lit(START), kind, F.lit("\n"))
