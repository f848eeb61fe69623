"""Chat formatting with any template, and the place of every turn in its output.

A template is a function from turns to text; nothing else is known of it.  The
conversation is rendered turn by turn, and what one more turn adds to the output
is that turn's fragment.  A template that changes earlier output instead is
noticed, since the longer output then doesn't begin with the shorter one.

So every turn takes a rendering of all turns before it, unless the template has
a true attribute ``appends``.  That declares that it never changes earlier
output, and that a turn's part depends on no more than the turn before.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from .common import limit_batches

Turn = tuple[str, str]  # role and text
Template = Callable[[list[Turn]], str]
WINDOW, KEPT = 16, 2
BATCH = 256


def escape(text: str) -> str:
    """Put a backslash into what could be read as a control string: ``<|`` becomes ``<\\|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between markers, its role in the first line."""
    return "".join(f"<|im_start|>{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n{escape(text)}<|im_end|>\n"
                   for role, text in turns)


marked_turns.appends = True
MARKED_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def read_marked_turn(fragment: str) -> Turn:
    """Role and text of one turn of ``marked_turns``."""
    role, text = MARKED_TURN.fullmatch(fragment).groups()
    return unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)


class Fragment(NamedTuple):
    """What a turn adds to the output; its text lies from ``begin`` to ``end``.

    ``replaced`` is how many characters at the end of the output so far the turn
    takes away; 0 unless the template rewrites history.
    """

    text: str
    begin: int
    end: int
    replaced: int


def common_prefix(a: str, b: str) -> int:
    return len(os.path.commonprefix((a, b)))


def fragments(template: Template, turns: Iterable[Turn]) -> Iterator[Fragment]:
    """The fragment of each turn, in order.

    With a template that only ``appends``, the last turns alone are rendered again,
    so that a long conversation takes no longer per turn than a short one.
    """
    history: list[Turn] = []
    before, appends = "", getattr(template, "appends", False)
    for role, text in turns:
        after = template([*history, (role, text)])
        same = len(before) if after.startswith(before) else common_prefix(before, after)
        # Where the text is: two texts of one letter differ there and nowhere else.
        one, two = template([*history, (role, "a")]), template([*history, (role, "b")])
        head = common_prefix(one, two)
        tail = max(0, len(one) - head - 1)
        found = one != two and after[:head] == one[:head] and after[len(after) - tail:] == one[len(one) - tail:]
        begin, end = (max(0, head - same), len(after) - tail - same) if found else (0, 0)
        yield Fragment(after[same:], begin, end, len(before) - same)
        history.append((role, text))
        before = after
        if appends and len(history) >= WINDOW:
            history = history[-KEPT:]
            before = template(history)


def formatted(turns: DataFrame, template: Template = marked_turns, learn_from: str = "assistant") -> DataFrame:
    """A row per turn: conv_id, number (from 0), role, fragment, begin, end, learn, replaced.

    A conversation's fragments one after another are its formatted text; rows of
    a conversation stay together and in order.  ``begin`` and ``end`` enclose the
    turn's text in the fragment; the loss mask is that span where ``learn`` is
    true.  Turns are ordered by turn (null first), then role and text; null roles
    and texts are empty; rows without conv_id are one conversation.
    """
    limit_batches(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
        out: list[tuple] = []
        for conv, own in groupby(rows, key=itemgetter(0)):
            roles: list[str] = []

            def pairs(own=own, roles=roles) -> Iterator[Turn]:
                for _, role, text in own:
                    roles[:] = [role or ""]
                    yield role or "", text or ""

            for number, part in enumerate(fragments(template, pairs())):
                out.append((conv, number, roles[0], part.text, part.begin, part.end, roles[0] == learn_from, part.replaced))
                if len(out) == BATCH:
                    yield record(out)
                    out = []
        if out:
            yield record(out)

    names = ["conv_id", "number", "role", "fragment", "begin", "end", "learn", "replaced"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]

    def record(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(run, "conv_id bigint, number bigint, role string, fragment string, begin bigint, "
                                   "end bigint, learn boolean, replaced bigint")


def read_back(turns: DataFrame) -> DataFrame:
    """What the output of ``formatted`` with the default template says, by conversation.

    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (of all text under the loss mask) and formatted_chars.
    The text of a conversation streams through; it is never held as a whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("conv_id", "fragment", "begin", "end", "learn")
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
        out = []
        for conv, own in groupby(rows, key=itemgetter(0)):
            said, learnt = hashlib.sha256(), hashlib.sha256()
            n = chars = loss = 0
            for _, fragment, begin, end, learn in own:
                said.update("{}\n{}\n".format(*read_marked_turn(fragment)).encode())
                n, chars = n + 1, chars + len(fragment)
                if learn:
                    text = unescape(fragment[begin:end])
                    learnt.update(text.encode())
                    loss += len(text)
            out.append({"conv_id": conv, "n_turns": n, "turns_sha256": said.hexdigest(), "loss_chars": loss,
                        "loss_sha256": learnt.hexdigest(), "formatted_chars": chars})
            if len(out) == BATCH:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return turns.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                 "loss_sha256 string, formatted_chars bigint")
