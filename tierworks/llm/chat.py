"""Convert conversations to training examples: one per assistant turn, with all earlier turns as context."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierworks.operators.skew import task_count

ASSISTANT = "assistant"

# Chat template: start and end markers for each role. Any other role is written by name after ``_ROLE``.
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_END_OF_ROLE = "[/ROLE]"
CONTROL_STRINGS = (
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
    _ROLE,
    _SAYS,
    _END_OF_ROLE,
)

# Escaping replaces the first character of a control string, or of one of these entities, with that character's entity.
_ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}

_EXAMPLES_PER_ROW = 16


def expand_examples(
    turns: DataFrame, keep_unanswered: bool = False, train_end_marker: bool = True
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``n_turns`` (in the example), ``complete`` (no turn follows), ``text``, and the loss span
    ``loss_start`` to ``loss_end`` (zero-based code point offsets, end exclusive). The span covers only the last reply,
    including its end marker if ``train_end_marker`` is set. With ``keep_unanswered``, a conversation that does not end
    in an assistant turn gets an extra example with an empty loss span, so that no turn is dropped.

    Every row counts as a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by role and text.
    A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped.

    The last example contains the whole conversation, which must therefore fit in one row. Output size is quadratic in
    conversation length, so the examples of a long conversation are generated across multiple tasks.
    """
    valid_turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    rendered_turns = valid_turns.withColumn(
        "rendered", _render_turn(F.col("role"), F.col("text"))
    ).withColumns(
        {
            "n_turns": F.row_number().over(turn_window).cast("long"),
            "end": F.sum(F.length("rendered")).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "complete": F.lead("role").over(turn_window).isNull(),
        }
    )

    is_reply, end, (start_marker, end_marker) = (
        F.col("role") == ASSISTANT,
        F.col("end"),
        _ROLE_MARKERS[ASSISTANT],
    )
    target = F.struct(
        *("n_turns", "complete", "end"),
        F.when(is_reply, end - F.length("rendered") + len(start_marker))
        .otherwise(end)
        .alias("loss_start"),
        F.when(is_reply, end - (0 if train_end_marker else len(end_marker)))
        .otherwise(end)
        .alias("loss_end"),
    )
    conversations = rendered_turns.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "rendered"))).rendered, ""
        ).alias("transcript"),
        F.sort_array(
            F.collect_list(
                F.when(is_reply | F.col("complete") & keep_unanswered, target)
            )
        ).alias("targets"),
    )

    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.size("targets"), F.lit(_EXAMPLES_PER_ROW))
    )
    chunks = conversations.where("size(targets) > 0").withColumn("first", chunk_starts)
    chunks = chunks.withColumn(
        "targets", F.slice("targets", "first", _EXAMPLES_PER_ROW)
    )
    repartitioned_df = chunks.repartition(
        task_count(turns.sparkSession), "conv_id", "first"
    )
    return repartitioned_df.select(
        "conv_id", "transcript", F.inline("targets")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "complete",
        "substring(transcript, 1, int(end)) AS text",
        "loss_start",
        "loss_end",
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a rendered transcript into an array of (``role``, ``text``) structs, reversing the chat template."""
    end_markers = [
        *(end_marker for _, end_marker in _ROLE_MARKERS.values()),
        _END_OF_ROLE,
    ]
    segments = F.filter(
        F.split(transcript, "|".join(map(re.escape, end_markers))),
        lambda segment: segment != "",
    )

    def parse_turn(segment: Column) -> Column:
        role = F.substr(F.substring_index(segment, _SAYS, 1), F.lit(len(_ROLE) + 1))
        text = F.substring_index(segment, _SAYS, -1)
        for name, (start_marker, _) in _ROLE_MARKERS.items():
            role = F.when(segment.startswith(start_marker), name).otherwise(role)
            text = F.when(
                segment.startswith(start_marker),
                F.substr(segment, F.lit(len(start_marker) + 1)),
            ).otherwise(text)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(segments, parse_turn)


def escape(text: Column) -> Column:
    """Escape control strings and existing escape entities, leaving all other text unchanged."""
    for character, entity in _ESCAPE_ENTITIES.items():
        reserved = [
            string
            for string in (*_ESCAPE_ENTITIES.values(), *CONTROL_STRINGS)
            if string.startswith(character)
        ]
        suffix_pattern = "|".join(re.escape(string[1:]) for string in reserved)
        text = F.regexp_replace(
            text, f"{re.escape(character)}(?={suffix_pattern})", entity
        )
    return text


def unescape(text: Column) -> Column:
    """Restore text encoded by ``escape``."""
    for character, entity in reversed(_ESCAPE_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _render_turn(role: Column, text: Column) -> Column:
    prefix = F.concat(F.lit(_ROLE), escape(role), F.lit(_SAYS))
    suffix = F.lit(_END_OF_ROLE)
    for name, (start_marker, end_marker) in _ROLE_MARKERS.items():
        prefix = F.when(role == name, start_marker).otherwise(prefix)
        suffix = F.when(role == name, end_marker).otherwise(suffix)
    return F.concat(prefix, escape(text), suffix)
