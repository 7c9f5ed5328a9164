"""Render multi-party dialogues once from the view of every participant.

In each view that speaker is the assistant, all others are users with their names, and
the mask covers what the assistant says.  System turns stay system turns in every view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
PART = 256  # turn numbers in one part of a long dialogue


def rotate_perspectives(conversations: DataFrame, part_turns: int = PART) -> DataFrame:
    """One row per conversation, participant and part, from ``conv_id``, ``turn``, ``role`` and ``text``.

    ``text`` holds the turns in order, each as ``<|assistant|>``, ``<|user:NAME|>`` or
    ``<|system|>``, a line break, the words and ``<|end|>``.  ``mask`` lists the code-point
    ranges (``start``, ``length``) of the assistant's words and end marks.  A part holds
    ``part_turns`` turn numbers, so a conversation of any length is spread over many rows;
    most have one part.

    A null role speaks as ``unknown``; a null text is empty; turns without number come first.
    Rows without conversation id are left out, as are conversations in which only the system
    speaks.  Turns with equal numbers stand in order of role and text.  Repeated rows are
    repeated turns.  Other columns are not read.
    """
    turns = conversations.filter("conv_id is not null").select(
        "conv_id",
        F.coalesce("turn", F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / part_turns))
    speakers = turns.filter(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("speaker")).distinct()
    parts = turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )

    def head(turn):
        other = F.when(turn["role"] == SYSTEM, f"<|{SYSTEM}|>\n").otherwise(
            F.concat(F.lit("<|user:"), turn["role"], F.lit("|>\n"))
        )
        return F.when(turn["role"] == F.col("speaker"), "<|assistant|>\n").otherwise(other)

    end = "<|end|>\n"
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            head(t).alias("head"),
            F.concat(t["text"], F.lit(end)).alias("body"),
            (t["role"] == F.col("speaker")).alias("own"),
        ),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))
    spans = F.aggregate(
        "pieces",
        empty,
        lambda s, p: F.struct(
            (s["at"] + F.length(p["head"]) + F.length(p["body"])).alias("at"),
            F.when(
                p["own"],
                F.concat(
                    s["mask"],
                    F.array(
                        F.struct(
                            (s["at"] + F.length(p["head"])).alias("start"),
                            (F.length(p["body"]) - 1).alias("length"),  # without the line break
                        )
                    ),
                ),
            )
            .otherwise(s["mask"])
            .alias("mask"),
        ),
    )
    return (
        parts.join(speakers, "conv_id")
        .withColumn("pieces", pieces)
        .select(
            "conv_id",
            "speaker",
            "part",
            F.size("turns").alias("n_turns"),
            F.concat_ws("", F.transform("pieces", lambda p: F.concat(p["head"], p["body"]))).alias("text"),
            spans["mask"].alias("mask"),
        )
    )
