"""Dialogues as training text, once from the point of view of each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _harmless(text: Column) -> Column:
    """The text with a space in each mark that would open or close a turn, so that nobody can forge one."""
    return F.regexp_replace(text, r"<\|(?=im_(start|end)\|>)", "< |")


def _header(turn: Column, participant: Column) -> Column:
    """Opening line of a turn as ``participant`` sees it."""
    return (
        F.when(turn["speaker"] == "system", F.lit(f"{OPEN}system\n"))
        .when(turn["speaker"] == participant, F.lit(f"{OPEN}assistant\n"))
        .otherwise(F.concat(F.lit(f"{OPEN}user name="), turn["speaker"], F.lit("\n")))
    )


def _rendered(turns: Column, participant: Column) -> Column:
    """Struct (text, spans): the joined turns, and where this participant's own words stand."""
    start = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        begin = done["length"] + F.char_length(_header(turn, participant))
        end = begin + F.char_length(turn["text"]) + len(CLOSE)
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        mine = (turn["speaker"] == participant) & (turn["speaker"] != "system")
        return F.struct(end.alias("length"), F.when(mine, F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform(turns, lambda t: F.concat(_header(t, participant), t["text"], F.lit(CLOSE))), "")
    return F.struct(text.alias("text"), F.aggregate(turns, start, add)["spans"].alias("spans"))


def rotate_perspectives(conversations: DataFrame, speaker: str = "role", part_turns: int | None = None) -> DataFrame:
    """Render every dialogue once per participant, who speaks as the assistant.

    The others become named users and system turns stay as they are. Returns conv_id, participant,
    part, start, n_turns, text and loss_spans: the [start, end) character ranges of ``text`` to train
    on, which cover the participant's words and the closing mark. Marks of turns inside a text or name
    get a space, and line breaks in a name become spaces.

    A dialogue is one row, part 0, and has to fit in memory. With ``part_turns`` it is cut: a part holds
    the turns numbered from ``part * part_turns`` on, and ``start`` says where its text begins in that of
    the whole dialogue, which the parts give when joined in order. A part in which the participant says
    nothing has no spans.

    Exact repeats of a turn count once; different rows under one turn number follow each other in
    the order of speaker and text. A null turn number counts as 0, a null text as empty and a null
    speaker as "unknown". Rows with a null conv_id form one dialogue. A dialogue with only system
    turns has no participant and gives no row.
    """
    turns = conversations.select(
        "conv_id", F.coalesce("turn", F.lit(0)).alias("turn"),
        F.regexp_replace(_harmless(F.coalesce(speaker, F.lit("unknown"))), r"[\r\n]+", " ").alias("speaker"),
        _harmless(F.coalesce("text", F.lit(""))).alias("text"),
    )
    part = F.lit(0) if part_turns is None else F.floor(F.col("turn") / part_turns)
    parts = (
        turns.groupBy("conv_id", part.cast("long").alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("listed"))
        .select("conv_id", "part", F.filter("listed", lambda t, i: (i == 0) | (t != F.get("listed", i - 1))).alias("turns"))
    )
    people = turns.where("speaker <> 'system'").select(F.col("conv_id").alias("_conv_id"), F.col("speaker").alias("participant")).distinct()
    rendered = (
        parts.join(people, F.col("conv_id").eqNullSafe(F.col("_conv_id")))
        .withColumn("seen", _rendered(F.col("turns"), F.col("participant")))
        .select("conv_id", "participant", "part", F.size("turns").alias("n_turns"), "seen.text", F.col("seen.spans").alias("loss_spans"))
    )
    start = F.lit(0).cast("long")
    if part_turns is not None:
        before = Window.partitionBy("conv_id", "participant").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        start = F.coalesce(F.sum(F.char_length("text")).over(before), start)
    return rendered.select("conv_id", "participant", "part", start.alias("start"), "n_turns", "text", "loss_spans")
