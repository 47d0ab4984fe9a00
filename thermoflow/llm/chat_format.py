"""Formatting of conversations, with each turn's span found by rendering alone.

A template is a function from turns to text; nothing else is known of it.
Rendering one turn more and comparing with the output before shows where the
turn went.  A template whose output no longer begins with the earlier one
rewrites history, and its conversations are marked.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tasks import record_batch, run_tasks

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]
#: A private-use character, put in place of a text to see what stands around it.
PROBE = ""
#: Turns of a conversation that are rendered from its start each time; longer ones are rendered from the turn before.
FROM_START = 64
SPANS = "array<struct<role:string,start:int,end:int,text_start:int,text_end:int>>"


def escape(text: str) -> str:
    """Put a backslash before what control strings are made of."""
    return re.sub(r"[\\#<:\n]", lambda m: "\\n" if m[0] == "\n" else "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: ``### role: text </turn>`` on a line for each turn."""
    return "".join(f"### {escape(role)}: {escape(text)} </turn>\n" for role, text in turns)


def read_turns(text: str) -> list[Turn]:
    """The turns of what ``marked_turns`` made."""
    return [(unescape(role), unescape(said)) for role, said in re.findall(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*) </turn>\n", text)]


def growth(template: Template, turns: list[Turn], start: int) -> list[str] | None:
    """What each turn from ``start`` on adds to the output of those before it; None if one changes that output."""
    added, before = [], template(turns[:start])
    for k in range(start, len(turns)):
        after = template(turns[:k + 1])
        if not after.startswith(before):
            return None
        added.append(after[len(before):])
        before = after
    return added


def after_one(template: Template, before: list[Turn], turn: Turn) -> str | None:
    """What ``turn`` adds after ``before``; None if the template refuses turns that lack their beginning."""
    try:
        return template([*before, turn])[len(template(before)):]
    except Exception:
        return None


def frame(template: Template, turns: list[Turn], k: int, at: int, part: str) -> tuple[int, int]:
    """How many characters stand before and after the text of turn ``k`` in its ``part`` of the output, which starts ``at``.

    In long conversations the turn is first tried after only the one before
    it; that holds if its real text then gives the same part.
    """
    role = turns[k][0]
    around = None
    if k >= FROM_START and after_one(template, turns[k - 1:k], turns[k]) == part:
        around = after_one(template, turns[k - 1:k], (role, PROBE))
    if around is None:
        around = template([*turns[:k], (role, PROBE)])[at:]
    head = around.index(PROBE)
    return head, len(around) - head - 1


def render(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[str, int, int, int, int]], bool]:
    """The whole output, the span of each turn and of its text there, and whether the template rewrites history.

    In long conversations each block of turns is rendered after the turn
    before it, and the parts are taken only if together they are the whole
    output; else every turn is rendered from the start.
    """
    whole = template(turns)
    opening = template([])
    parts: list[str] | None = None
    if len(turns) > FROM_START:
        parts = growth(template, turns[:FROM_START], 0)
        for k in range(FROM_START, len(turns), FROM_START):
            try:
                more = growth(template, turns[k - 1:k + FROM_START], 1)
            except Exception:  # a template may refuse turns that lack their beginning
                more = None
            parts = parts + more if parts is not None and more is not None else None
    if parts is None or opening + "".join(parts) != whole:
        parts = growth(template, turns, 0)
    if parts is None:
        return whole, [], True
    spans, at = [], len(opening)
    for k, part in enumerate(parts):
        role = turns[k][0]
        head, tail = frame(template, turns, k, at, part)
        spans.append((role, at, at + len(part), at + head, at + len(part) - tail))
        at += len(part)
    return whole, spans, False


def format_chats(turns: DataFrame, template: Template = marked_turns, conversation: str = "conv_id", order: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``formatted``, the ``spans`` of turns and of their texts in code points, ``rewrites_history``.

    Turns come in their order, of equal ones by role and text; repeated rows
    are turns of their own.  A null role or text is empty, rows without a
    conversation id form one conversation.  An empty table gives no rows;
    other columns are ignored.
    """
    kind = turns.schema[conversation].dataType.simpleString()
    schema = f"`{conversation}` {kind}, formatted string, spans {SPANS}, rewrites_history boolean"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held: list[Turn] = []
        key, any_seen, size = None, False, 0

        def out(type_: pa.DataType) -> pa.RecordBatch:
            keys, texts, spans, rewrites = zip(*rows, strict=True)
            names = ("role", "start", "end", "text_start", "text_end")
            found = pa.array([[dict(zip(names, s, strict=True)) for s in each] for each in spans],
                             pa.list_(pa.struct([(n, pa.string() if n == "role" else pa.int32()) for n in names])))
            rows.clear()
            return record_batch([pa.array(keys, type_), pa.array(texts, pa.string()), found, pa.array(rewrites)],
                                [conversation, "formatted", "spans", "rewrites_history"])

        type_ = None
        for batch in batches:
            type_ = batch.column(0).type
            for k, who, said in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if any_seen and k != key:
                    rows.append((key, *render(template, held)))
                    size += len(rows[-1][1])
                    held = []
                key, any_seen = k, True
                held.append((who, said))
                if size > 8 << 20:
                    yield out(type_)
                    size = 0
        if any_seen:
            rows.append((key, *render(template, held)))
            yield out(type_)

    ordered = (turns.select(F.col(conversation).alias("key"), F.col(order).alias("place"),
                            F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
               .repartition("key").sortWithinPartitions("key", "place", "role", "text").select("key", "role", "text"))
    return run_tasks(ordered, work, schema)


def read_back(chats: DataFrame, conversation: str = "conv_id", loss_role: str = "assistant") -> DataFrame:
    """What the library's own template wrote, read from the output: ``turns``, and ``loss_text``, all text under the loss mask."""
    kind = chats.schema[conversation].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns, loss = [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns.append([{"role": r, "text": t} for r, t in read_turns(text)])
                loss.append("".join(unescape(text[s["text_start"]:s["text_end"]]) for s in spans if s["role"] == loss_role))
            yield record_batch([batch.column(0), pa.array(turns, pair), pa.array(loss, pa.string()), batch.column(1)],
                               [conversation, "turns", "loss_text", "formatted"])

    return run_tasks(chats.select(F.col(conversation).alias("key"), "formatted", "spans"), work,
                     f"`{conversation}` {kind}, turns array<struct<role:string,text:string>>, loss_text string, formatted string")
