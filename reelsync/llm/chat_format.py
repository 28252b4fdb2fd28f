"""Chat formatting with a renderer that is treated as a black box.

A renderer turns a list of turns into one text. Rendering every prefix of a
conversation and comparing each output with the one before shows where a turn
lies, without knowing the template: what the output gained is the turn. A
second rendering, with a probe in place of the turn's text, shows where in it
the text lies. If an output does not begin with the one before, the template
rewrites its history; such conversations are marked, and carry no spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.batches import bound_batches

Turn = tuple[str, str]

#: Private-use characters, which no template writes itself. One that a conversation does not hold probes it.
PROBES = [chr(code) for code in range(0xE000, 0xF900)]

SPAN = "struct<role: string, start: int, stop: int, text_start: int, text_stop: int>"


class MarkedTurns:
    """The default template: ``<|role|>``, a line break, the text, ``<|end|>``.

    Markers begin with ``<|``. A backslash breaks that string wherever it stands
    in a role or a text, and the control strings of other common templates too,
    so no text can pass for a turn there either. Backslashes double, so texts
    come back unchanged.
    """

    #: The first character of a control string.
    CONTROL = re.compile(r"<(?=\||/?s>|</?SYS>>|(?:start|end)_of_turn>)|\[(?=/?INST\])")

    TURN = re.compile(r"<\|((?:\\.|[^|\\])*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)

    @classmethod
    def escape(cls, text: str) -> str:
        return cls.CONTROL.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @classmethod
    def escape_role(cls, role: str) -> str:
        return cls.CONTROL.sub(r"\g<0>\\", role.replace("\\", "\\\\").replace("|", "\\|"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def __call__(self, turns: list[Turn]) -> str:
        return "".join([f"<|{self.escape_role(role)}|>\n{self.escape(text)}<|end|>\n" for role, text in turns])

    @classmethod
    def read(cls, formatted: str) -> list[Turn]:
        """The turns that a formatted conversation holds."""
        return [(cls.unescape(role), cls.unescape(text)) for role, text in cls.TURN.findall(formatted)]


def locate_turns(render: Callable[[list[Turn]], str], turns: list[Turn]) -> tuple[str, list[tuple] | None]:
    """The rendered conversation, and for each turn its role, its span and its text's span.

    The spans are None if the template rewrites what it wrote for earlier
    turns, or does not write a turn's text in one piece.
    """
    before, spans = render([]), []
    said = "".join(part for turn in turns for part in turn)
    probe = next((probe for probe in PROBES if probe not in said), PROBES[0])
    for count, (role, _) in enumerate(turns, 1):
        after = render(turns[:count])
        probed = render([*turns[:count - 1], (role, probe)])
        if not after.startswith(before) or not probed.startswith(before) or probed.count(probe, len(before)) != 1:
            return render(turns), None
        at = probed.index(probe, len(before))
        behind = len(probed) - at - 1
        if len(after) < at + behind or after[:at] != probed[:at] or after[len(after) - behind:] != probed[at + 1:]:
            return render(turns), None
        spans.append((role, len(before), len(after), at, len(after) - behind))
        before = after
    return before, spans


def format_conversations(df: DataFrame, render: Callable[[list[Turn]], str] | None = None) -> DataFrame:
    """Format conversations whose turns are rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``formatted``, ``turns`` (the span of every turn and of its
    text, in code points) and ``rewrites_history``. Turns are ordered by number,
    role and text; null numbers come first, and null roles and texts are empty.
    Repeated rows are turns of their own. Rows without a ``conv_id`` form one
    conversation. Other columns are ignored. A conversation is one text, so its
    turns meet in one row.
    """
    bound_batches(df.sparkSession)
    render = render or MarkedTurns()

    @F.arrow_udf(f"formatted string, turns array<{SPAN}>, rewrites_history boolean")
    def formatted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for turns in column.to_pylist():
                text, spans = locate_turns(render, [(turn["role"], turn["text"]) for turn in turns])
                names = ("role", "start", "stop", "text_start", "text_stop")
                rows.append({"formatted": text, "turns": [dict(zip(names, span)) for span in spans or []],
                             "rewrites_history": spans is None})
            span = pa.struct([("role", pa.string()), *((n, pa.int32()) for n in ("start", "stop", "text_start", "text_stop"))])
            yield pa.array(rows, pa.struct([("formatted", pa.string()), ("turns", pa.list_(span)),
                                            ("rewrites_history", pa.bool_())]))

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = df.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", formatted("turns").alias("made")).select("conv_id", "made.*")
