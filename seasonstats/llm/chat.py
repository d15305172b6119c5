"""Training turns from multi-party dialogues, in native Spark expressions.

A dialogue teaches more than one voice. It is rendered once per participant:
that speaker becomes the assistant, whose turns are trained on, and the others
become users who are told apart by name. System turns give context to every
rendering and are no participant's.

The result has one row per rendering and turn. Nothing collects a whole
dialogue, so one of any length is spread like all others;
``join_turns`` puts renderings together where dialogues are known to be short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.llm.documents import read_table

SYSTEM = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text that cannot be taken for the markers around turns."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _name(speaker: Column) -> Column:
    """A speaker's name as it is written in a turn's head: one word.

    Where that takes changing the name, a digest of it keeps names apart that
    would look the same.
    """
    word = F.regexp_replace(speaker, r"[^\p{L}\p{M}\p{N}_.-]+", "_")
    return F.when(word == speaker, word).otherwise(F.concat(word, F.lit("-"), F.substring(F.sha2(speaker, 256), 1, 8)))


def rotate_speakers(turns: DataFrame) -> DataFrame:
    """Render ``conv_id, turn, role, text`` once for each participant of a conversation.

    Returns ``conv_id, speaker, turn, segment, trained, trained_from``: the
    segments of a (conv_id, speaker), in order of ``turn``, make up the rendering,
    and those with ``trained`` are the speaker's own. Of these, the characters from
    ``trained_from`` on are what the assistant learns to write: its words and the
    mark that ends them, but not the turn's head. It is null for all other
    segments. ``speaker`` is the role as given.
    Null texts give empty turns, null and empty roles one participant named
    ``unknown``, and null ``conv_id`` values one
    conversation. Repeated rows give repeated turns. A conversation of system
    turns alone has no participant and no rendering.
    """
    role = F.when(F.length("role") > 0, F.col("role")).otherwise(F.lit("unknown"))
    named = turns.select("conv_id", "turn", "text", role.alias("_role"))
    speakers = named.where(F.col("_role") != SYSTEM).select(
        F.col("conv_id").alias("_conv"), F.col("_role").alias("speaker")).distinct()
    trained = F.col("_role") == F.col("speaker")
    head = F.when(F.col("_role") == SYSTEM, F.lit(SYSTEM)).when(trained, F.lit("assistant")) \
        .otherwise(F.concat(F.lit("user name="), _name(F.col("_role"))))
    segment = F.concat(F.lit(OPEN), head, F.lit("\n"), _plain(F.col("text")), F.lit(CLOSE + "\n"))
    own_words = F.when(trained, F.lit(len(f"{OPEN}assistant\n")))
    return named.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "speaker", "turn", segment.alias("segment"), trained.alias("trained"),
        own_words.alias("trained_from"))


def join_turns(rendered: DataFrame) -> DataFrame:
    """One row per rendering: ``conv_id, speaker, text, trained`` with the spans to train on.

    Spans are (start, end) in characters. A rendering must fit in memory.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "segment", "trained", "trained_from")))
    whole = rendered.groupBy("conv_id", "speaker").agg(turns.alias("_turns"))
    # Starts with an empty span, which the final filter drops.
    first = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(False).alias("own")))
    spans = F.aggregate("_turns", first, lambda done, t: F.concat(done, F.array(F.struct(
        (F.element_at(done, -1)["end"] + F.coalesce(t["trained_from"], F.lit(0))).alias("start"),
        (F.element_at(done, -1)["end"] + F.length(t["segment"])).alias("end"), t["trained"].alias("own")))))
    own = F.transform(F.filter(spans, lambda s: s["own"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return whole.select("conv_id", "speaker", F.array_join("_turns.segment", "").alias("text"), own.alias("trained"))


def run_speaker_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered from every participant's side."""
    return rotate_speakers(read_table(spark, data_dir, "conversations"))
