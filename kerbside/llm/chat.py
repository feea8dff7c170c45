"""Chat formatting with any template, and the places of each turn in the result.

The template is a black box from a list of turns to a text. Rendering the
conversation one turn longer each time and comparing neighbouring results
shows where each turn lies. If a result does not begin with the one before
it, the template has rewritten history, and the places would be wrong.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that mark turns. Inside texts a backslash after the first character breaks them.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_BREAKABLE = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL))
BROKEN = "|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL)

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# A character that no template treats specially, put in a text's place to find it.
_PROBE = "\ue000"


def escape(text: str) -> str:
    """Break control strings; ones that are broken already get one backslash more."""
    return _BREAKABLE.sub(lambda m: m[0] + "\\", text)


def unescaped(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, BROKEN, "")


def instruction_template(turns: list[Turn]) -> str:
    """Instructions between ``[INST]`` marks, answers up to ``</s>``; roles other than system and assistant instruct."""
    forms = {"system": "<<SYS>>\n{}\n<</SYS>>\n\n", "assistant": " {}</s>"}
    return "".join(forms.get(role, "<s>[INST] {} [/INST]").replace("{}", escape(text)) for role, text in turns)


def render(turns: list[Turn], template: Template) -> tuple[str, list[dict], bool]:
    """The formatted conversation, each turn's place and its text's place in it, and whether history was rewritten."""
    before, places, rewritten = template([]), [], False
    for k, (role, text) in enumerate(turns):
        now = template(turns[:k + 1])
        rewritten |= not now.startswith(before)
        probe = template([*turns[:k], (role, _PROBE)])
        at = probe.find(_PROBE, len(before))
        places.append({"role": role, "start": len(before), "end": len(now), "text_start": at,
                       "text_end": at + len(now) - len(probe) + len(_PROBE)})
        before = now
    return before, [] if rewritten else places, rewritten


def format_conversations(conversations: DataFrame, template: Template = instruction_template) -> DataFrame:
    """``(conv_id, text, turns, rewritten)`` per conversation of ``conversations(conv_id, turn, role, text)``.

    Rows are taken by ``turn``, ties by role and text; a null text or role is
    empty. ``turns`` gives each role with the start and end of its turn and
    of its text in characters; it is empty if the template rewrites history.
    A conversation is one training example and is formatted in one piece.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = "struct<role:string,start:long,end:long,text_start:long,text_end:long>"
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.list_(pa.struct([("role", pa.string()), *((c, pa.int64()) for c in ("start", "end", "text_start", "text_end"))]))
        for batch in batches:
            done = [render([(t["role"], t["text"]) for t in turns], template) for turns in batch.column("rows").to_pylist()]
            texts, places, rewritten = zip(*done) if done else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(places, types), pa.array(rewritten, pa.bool_())],
                ["conv_id", "text", "turns", "rewritten"])

    return (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
            .mapInArrow(formatted, f"conv_id {kind}, text string, turns array<{place}>, rewritten boolean"))
