"""Chat training texts seen from every participant of a dialogue.

For each speaker the whole dialogue is rendered once, with that speaker as the assistant and all
others as named users. The mask gives the parts of the text to learn from: the speaker's own turns.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"


def escaped(text):
    """Text that can't be taken for a mark: ``<|`` becomes ``<\\|`` and, so that it can be undone, ``<\\`` becomes ``<\\\\``."""
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))


def rotate(turns: DataFrame, most_letters: int | None = None) -> DataFrame:
    """``(conv_id, speaker, part, text, mask)`` from ``(conv_id, turn, role, text)``.

    A turn reads ``<|assistant|>``, ``<|user|>name`` or ``<|system|>``, a line break, its text, then
    ``<|end|>`` and a line break. ``mask`` lists ``start`` and ``end`` (letters, end excluded) of the
    speaker's texts with their end marks. Turns are ordered by number, then role and text, nulls
    first. Rows repeated exactly count once. Instructions of the role ``system`` keep that role
    and are no participant, nor are turns without a role, which read as a user without a name.
    Null texts are empty. Marks that occur in texts and names are escaped. A dialogue with no participant gives no row.

    A dialogue is one text, part 0. Where ``most_letters`` is given, a longer one, with 64 letters added for
    each turn, is cut into parts of about that size; each later part starts with the system turns of the parts
    before it.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")).distinct()
    dialogue = Window.partitionBy("conv_id")
    in_order = dialogue.orderBy("turn", "role", "text")
    size = F.coalesce(F.length("text"), F.lit(0)) + 64
    before = F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - size
    own_part = F.floor(before / most_letters) if most_letters else F.lit(0).cast("long")
    placed = turns.select("*", F.row_number().over(in_order).alias("place"), own_part.alias("own_part"))
    placed = placed.withColumn("last_part", F.max("own_part").over(dialogue))
    in_parts = F.when(F.col("role") == SYSTEM, F.sequence("own_part", "last_part")).otherwise(F.array("own_part"))
    parts = (
        placed.select("conv_id", "place", "role", "text", F.explode(in_parts).alias("part"))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    )
    speakers = turns.where(F.col("role").isNotNull() & (F.col("role") != SYSTEM)).select("conv_id", F.col("role").alias("speaker")).distinct()

    def head(turn):
        return (
            F.when(turn["role"] == F.col("speaker"), F.lit("<|assistant|>\n"))
            .when(turn["role"] == SYSTEM, F.lit("<|system|>\n"))
            .otherwise(F.concat(F.lit("<|user|>"), escaped(F.coalesce(turn["role"], F.lit(""))), F.lit("\n")))
        )

    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            head(t).alias("head"),
            F.concat(escaped(F.coalesce(t["text"], F.lit(""))), F.lit("<|end|>\n")).alias("body"),
            F.coalesce(t["role"] == F.col("speaker"), F.lit(False)).alias("own"),
        ),
    )
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def extend(done, piece):
        start = done["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return (
        parts.join(speakers, "conv_id").select("conv_id", "speaker", "part", pieces.alias("pieces"))
        .select(
            "conv_id", "speaker", "part",
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
            F.aggregate("pieces", nothing, extend, lambda done: done["spans"]).alias("mask"),
        )
    )
