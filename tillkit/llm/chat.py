"""Chat formatting: one training example for each assistant turn.

An example holds all turns up to an assistant's reply, and only that reply is trainable.
Turns a conversation has after its last reply come in one more example with nothing to
train on, so that the output holds every turn. Control strings inside texts are escaped
by a backslash after their first character, and an example reads back to exactly the turns
it was made from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
#: What chat templates use as control strings: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>)"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(re.escape(OPEN) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(CLOSE), re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def read_example(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted example."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for conv, turns in zip(batch["conv_id"].to_pylist(), batch["turns"]):
            rows, formatted = [], ""
            turns = turns.as_py()
            for k, turn in enumerate(turns):
                start = len(formatted) + len(OPEN) + len(escape(turn["role"])) + len(MIDDLE)
                text = escape(turn["text"])
                formatted += f"{OPEN}{escape(turn['role'])}{MIDDLE}{text}{CLOSE}"
                if turn["role"] == "assistant":
                    rows.append((conv, k, formatted, start, start + len(text)))
                elif k == len(turns) - 1:
                    rows.append((conv, k, formatted, None, None))
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["conv_id", "last_turn", "formatted", "loss_start", "loss_end"])


def expand_replies(conversations: DataFrame) -> DataFrame:
    """Examples (conv_id, last_turn, formatted, loss_start, loss_end) of ``conversations``.

    Input rows are turns (conv_id, turn, role, text). Rows of a conversation are ordered by
    turn, nulls first, then role and text, and all are kept, repeated ones too; null roles
    and texts are empty. ``last_turn`` counts from 0; the loss span counts code points.
    """
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    return (conversations.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", *filled))).alias("turns"))
            .mapInArrow(_examples, "conv_id long, last_turn int, formatted string, loss_start long, loss_end long"))
