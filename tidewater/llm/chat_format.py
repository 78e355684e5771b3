"""Conversations as formatted training text, with the place of every turn found by rendering.

A template is any function from a list of messages (``{"role", "text"}``) to a string.  Nothing
is assumed about its inside: each conversation is rendered turn by turn, and what a longer
rendering adds to the one before is the new turn's span.  Two probe renderings, equal but for the
turn's text, give the place of the text inside its span.  If a later rendering changes text
that was already there, the template rewrites history; the turns it touched are marked.

Every turn is rendered with its whole history, so a task holds a conversation as a whole and the work
grows with the square of its length.  A turn-local template renders each turn alike whatever
stands around it.  With such a one, long conversations are rendered in segments of a bounded number of
turns; each segment after the first leaves out what the template renders for no turn at all.

Rows are taken in the order of turn, role and text, nulls first.  Null roles and texts are empty;
repeated rows are turns of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import prepare

#: Two private-use characters that stand for a text.
PROBES = ("\ue000", "\ue001")
START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
#: ``<`` or ``[`` that opens a control string, with the backslashes that escaping put after it.
_CONTROL = r"([<\[])({})(?=\||/?s>|/?INST\])"
_PLAIN, _ESCAPED = re.compile(_CONTROL.format(r"\\*")), re.compile(_CONTROL.format(r"\\+"))

SCHEMA = (
    "conv_id bigint, segment bigint, part bigint, text string, rewrites bigint, "
    "turns array<struct<start: bigint, text_start: bigint, text_end: bigint, end: bigint, loss: boolean, kept: boolean>>"
)
Template = Callable[[list[dict]], str]


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more into each that has some already."""
    return _PLAIN.sub(lambda m: f"{m[1]}\\{m[2]}", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(lambda m: m[1] + m[2][1:], text)


def marked_turns(messages: list[dict]) -> str:
    """The default template: each turn between marks, its role and text escaped."""
    return "".join(f"{START}{escape(m['role'])}{MIDDLE}{escape(m['text'])}{END}" for m in messages)


def _shared(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def locate(messages: list[dict], template: Template) -> tuple[str, list[dict], int]:
    """The rendering of all messages, each turn's place in it, and how many turns rewrote history."""
    before, turns, rewrites = template([]), [], 0
    for k, message in enumerate(messages):
        now = template(messages[: k + 1])
        start = _shared(before, now)
        a, b = (template([*messages[:k], {**message, "text": probe}]) for probe in PROBES)
        head = _shared(a, b)
        tail = _shared(a[::-1], b[::-1])
        touched = [t for t in turns if t["text_end"] > start]
        rewrites += bool(touched)
        for turn in touched:
            turn["kept"] = False
        for turn in turns:
            turn["end"] = min(turn["end"], start)
        turns.append({
            "start": start, "text_start": head, "text_end": len(now) - tail, "end": len(now),
            "loss": message["role"] == "assistant",
            "kept": start <= head <= len(now) - tail and now[:head] == a[:head] and now.endswith(a[len(a) - tail :]),
        })
        before = now
    return before, turns, rewrites


def _render(rows: list[dict], key: tuple, part: int, template: Template) -> dict:
    text, turns, rewrites = locate(rows, template)
    cut = 0 if part == 0 and not key[1] else len(template([]))
    moved = [{k: v - cut if isinstance(v, int) and not isinstance(v, bool) else v for k, v in t.items()} for t in turns]
    return {"conv_id": key[0], "segment": key[1], "part": part, "text": text[cut:], "rewrites": rewrites, "turns": moved}


def format_conversations(
    df: DataFrame, template: Template = marked_turns, segment_turns: int = 64, turn_local: bool | None = None
) -> DataFrame:
    """One row for each conversation, or for each of its segments: its text and the place of each turn.

    ``turn_local`` declares that the template is turn-local, which allows segments; if it is left out, only
    the default template counts as such.

    ``df`` has conv_id, turn, role and text.  ``turns`` gives code point positions in the
    segment's text: of the turn, and of its text; ``loss`` marks assistant turns, ``kept`` is
    false where a later rendering changed the turn.
    """
    prepare(df.sparkSession)
    empty = F.lit("")
    local = template is marked_turns if turn_local is None else turn_local
    segment = F.floor(F.col("turn") / segment_turns) if local else F.lit(0).cast("bigint")
    rows = df.select(
        F.col("conv_id").cast("bigint"), segment.alias("segment"), "turn",
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
    )
    schema = _arrow(df, SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, part = None, [], 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                at = (row["conv_id"], row["segment"])
                if held and (at != key or local and len(held) == segment_turns):
                    out.append(_render(held, key, part, template))
                    held, part = [], part + 1
                if at != key:
                    key, part = at, 0
                held.append({"role": row["role"], "text": row["text"]})
            yield pa.RecordBatch.from_pylist(out, schema)
        if held:
            yield pa.RecordBatch.from_pylist([_render(held, key, part, template)], schema)

    dealt = rows.repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", "turn", "role", "text")
    return dealt.mapInArrow(run, SCHEMA)


def _arrow(df: DataFrame, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites bigint"
)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the default template's output says, one row for each conversation.

    Roles and texts are read from the formatted text at the marked places and unescaped.  The
    segments of a conversation stream through one task in their order.
    """
    schema = _arrow(formatted, DIGESTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None

        def done(s: dict) -> dict:
            return {**s, "turns_sha256": s["turns_sha256"].hexdigest(), "loss_sha256": s["loss_sha256"].hexdigest()}

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if state is None or state["conv_id"] != row["conv_id"]:
                    if state:
                        out.append(done(state))
                    state = {
                        "conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                        "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "rewrites": 0,
                    }
                text = row["text"]
                state["formatted_chars"] += len(text)
                state["rewrites"] += row["rewrites"]
                for turn in row["turns"]:
                    role = unescape(text[turn["start"] + len(START) : turn["text_start"] - len(MIDDLE)])
                    said = unescape(text[turn["text_start"] : turn["text_end"]])
                    state["n_turns"] += 1
                    state["turns_sha256"].update(f"{role}\n{said}\n".encode())
                    if turn["loss"]:
                        state["loss_chars"] += len(said)
                        state["loss_sha256"].update(said.encode())
            yield pa.RecordBatch.from_pylist(out, schema)
        if state:
            yield pa.RecordBatch.from_pylist([done(state)], schema)

    dealt = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "part")
    return dealt.mapInArrow(run, DIGESTS)
