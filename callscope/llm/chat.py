"""Dialogues rendered once from every participant's point of view, with loss masks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turn numbers that one rendered row covers.
PART = 512


def perspectives(turns: DataFrame) -> DataFrame:
    """One row per dialogue, participant and part: that participant speaks as the assistant, all others as named users.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and
    ``text``. A turn is written ``<|assistant|>``, ``<|user NAME|>`` or
    ``<|system|>``, a new line, its text and ``<|end|>`` with a new line.
    ``trained`` lists the [start, end) characters of ``text`` to learn from:
    the assistant's words and end marks, nothing else.

    The system is no participant; a dialogue of system turns alone gives one
    row without a ``speaker`` and without a mask. Turns are ordered by number,
    then speaker and text; repeated rows count once. A turn without a number
    cannot be placed and forms parts after the numbered ones, a turn without a
    dialogue is a dialogue of its own, a null speaker is called ``unknown`` and
    a null text is empty. Marks inside a text are broken up, so that no text
    can forge a turn. Dialogues beyond ``PART`` turn numbers come in several
    rows, ``part`` giving their order, so that no task holds a whole long one.
    """
    stray = F.xxhash64("turn", "role", "text")
    t = turns.select(
        "conv_id",
        F.when(F.col("conv_id").isNull(), stray).otherwise(0).alias("stray"),
        F.coalesce(F.floor(F.col("turn") / PART), (1 << 40) + F.pmod(stray, F.lit(4096))).cast("long").alias("part"),
        "turn",
        F.coalesce(F.col("role"), F.lit("unknown")).alias("role"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    ).distinct()
    speakers = t.groupBy("conv_id", "stray").agg(
        F.collect_set(F.when(F.col("role") != "system", F.col("role"))).alias("speakers")
    )
    parts = t.groupBy("conv_id", "stray", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    same = (parts.conv_id.eqNullSafe(speakers.conv_id)) & (parts.stray == speakers.stray)
    views = parts.join(speakers, same).select(
        parts.conv_id, parts.part, "turns", F.explode_outer("speakers").alias("speaker")
    )

    def head(x):
        name = F.replace(F.replace(x["role"], F.lit("|>"), F.lit("| >")), F.lit("\n"), F.lit(" "))
        user = F.concat(F.lit("<|user "), name, F.lit("|>\n"))
        return F.when(x["role"] == "system", "<|system|>\n").when(x["role"] == F.col("speaker"), "<|assistant|>\n").otherwise(user)

    pieces = F.transform("turns", lambda x: F.struct(
        head(x).alias("head"), F.concat(x["text"], F.lit("<|end|>\n")).alias("body"), (x["role"] == F.col("speaker")).alias("own")
    ))
    views = views.withColumn("pieces", pieces)
    size = lambda p: F.length(p["head"]) + F.length(p["body"])
    before = lambda i: F.aggregate(F.slice("pieces", 1, i), F.lit(0), lambda n, p: n + size(p))
    spans = F.transform("pieces", lambda p, i: F.when(p["own"], F.struct(
        (before(i) + F.length(p["head"])).alias("start"), (before(i) + size(p) - 1).alias("end")
    )))
    return views.select(
        "conv_id",
        "speaker",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.filter(spans, lambda s: s.isNotNull()).alias("trained"),
    )
