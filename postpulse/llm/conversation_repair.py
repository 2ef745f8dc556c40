"""The cheapest repair of conversations whose turns are lost, repeated, cut off or given the wrong role.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's turn, or no
turn at all.  Every turn is kept, given the role that fits, or deleted, and missing turns are inserted without
text.  Blank turns and turns said before must go.  Costs are those of :data:`COSTS`; a truncated turn that stays
costs more.  Of all cheapest repairs, the one whose edits come first in ASCII order is taken.

The search is iterative-deepening A*: a depth-first search tries the edits in ASCII order within a bound on
the cost.  If it fails, the bound rises to the least cost that it found to be possible.  A table remembers, for each
state that failed, what the rest costs at least, so that no later search enters it with less.

Each turn reaches its conversation's task twice in one shuffle: first without its text, to find the repair, then with
its text, to apply it.  A task therefore holds one letter and one digest for each turn of a conversation, never
its texts, and a conversation of any length can be repaired.

* Turns are taken by number, nulls first, and ties by role, the first characters of the text, and its digest.
* A null role or text counts as one space, so such a text is blank and such a role fits nowhere.
* Rows without a conversation id form one conversation.
* Repeated rows are turns said before.
* Other columns are left out; an empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: What an edit costs: D deletes a turn, I inserts one, K keeps it, R gives it the other role.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}

#: What a truncated turn that is not deleted costs in addition.
TRUNCATED_COST = 3

WHITE_SPACE = " \t\n\x0b\x0c\r"

# A conversation so far: nothing, or ends with a turn of this role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: The turn that an insertion or a change of role adds to a conversation.
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: What keeping a turn of a role leads to.
_KEPT = {
    "s": {NOTHING: SYSTEM},
    "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
_COMPLETE = (NOTHING, ASSISTANT)


def _edits(turns: str, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits possible before turn ``i``, in ASCII order, with their cost and what they lead to.

    A turn is the first letter of its role, in capitals if it is truncated, or ``-`` if it must go.
    """
    turn = turns[i : i + 1]
    stays = turn and turn != "-"
    more = TRUNCATED_COST if stays and turn.isupper() else 0
    if turn:
        yield "D", COSTS["D"], i + 1, state
    yield "I", COSTS["I"], i, _NEXT[state]
    kept = _KEPT.get(turn.lower(), {}).get(state)
    if kept is not None:
        yield "K", COSTS["K"] + more, i + 1, kept
    if stays:
        yield "R", COSTS["R"] + more, i + 1, _NEXT[state]


def _search(turns: str, left: int, least: dict[tuple[int, int], int], forced: list[int]) -> str | None:
    """The first complete path of edits that costs at most ``left``; failed states are noted in ``least``."""
    # i, state, budget, edits not tried yet, least cost seen to fail, edit that led here and its cost
    stack = [[0, NOTHING, left, _edits(turns, 0, NOTHING), None, "", 0]]
    while stack:
        frame = stack[-1]
        i, state, left, edits = frame[:4]
        if i == len(turns) and state in _COMPLETE:
            return "".join(f[5] for f in stack)
        for edit, cost, j, then in edits:
            needed = cost + least.get((j, then), forced[j])
            if needed <= left:
                stack.append([j, then, left - cost, _edits(turns, j, then), None, edit, cost])
                break
            if frame[4] is None or needed < frame[4]:
                frame[4] = needed
        else:
            stack.pop()
            least[i, state] = max(frame[4], least.get((i, state), 0))
            needed = frame[6] + least[i, state]
            if stack and (stack[-1][4] is None or needed < stack[-1][4]):
                stack[-1][4] = needed
    return None


def cheapest_repair(turns: str) -> tuple[int, str]:
    """The least cost of a repair, and its edits; see :func:`_edits` for ``turns``."""
    forced = [0]
    for turn in reversed(turns):
        own = COSTS["D"] if turn == "-" else min(COSTS["D"], TRUNCATED_COST) if turn.isupper() else 0
        forced.append(forced[-1] + own)
    forced.reverse()
    least: dict[tuple[int, int], int] = {}
    while True:
        bound = least.get((0, NOTHING), forced[0])
        found = _search(turns, bound, least, forced)
        if found is not None:
            return bound, found


# Short conversations repeat a few patterns.
_repair_of_pattern = lru_cache(1 << 16)(cheapest_repair)


class _Conversation:
    """What is known of one conversation: first its turns' patterns, then the repair as it is applied."""

    def __init__(self, key):
        self.key = key
        self.turns: list[str] = []
        self.said: set[tuple[str, bytes]] = set()
        self.found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = None
        self.numbers = 0
        self.initial: str | None = None
        self.edits: str | None = None

    def see(self, turn: int | None, role: str, ending: str, digest: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        initial = role[:1] or " "
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.found["illegal"] += 1
        self.initial = initial
        again = (role, digest) in self.said
        self.said.add((role, digest))
        fault = "blank" if not ending else "duplicate" if again else "truncated" if ending not in ".!?" else None
        if fault:
            self.found[fault] += 1
        known = initial if initial in _KEPT else "x"
        self.turns.append("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)

    def settle(self) -> None:
        """Find the repair; after this the turns come again, with their texts."""
        turns = "".join(self.turns)
        self.cost, self.edits = (_repair_of_pattern if len(turns) <= 32 else cheapest_repair)(turns)
        self.gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        self.said, self.turns = set(), []
        self.at, self.state = 0, NOTHING

    def inserted(self) -> Iterator[tuple]:
        while self.edits[self.at : self.at + 1] == "I":
            self.at += 1
            self.state = _NEXT[self.state]
            yield "I", None, _ROLES[self.state], ""

    def apply(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """The turns that the repaired conversation has up to this one: edit, number, role and text."""
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "D":
            return
        self.state = _NEXT[self.state] if edit == "R" else _KEPT[role[:1]][self.state]
        yield edit, turn, _ROLES[self.state] if edit == "R" else role, text


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, list[tuple], bool]]:
    """Each conversation with pieces of its repaired turns, and whether the piece is the last."""
    now: _Conversation | None = None
    for batch in batches:
        for key, with_text, turn, role, _, digest, ending, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or key != now.key:
                if now:
                    yield now, list(now.inserted()), True
                now = _Conversation(key)
            if not with_text:
                now.see(turn, role, ending, digest)
                continue
            if now.edits is None:
                now.settle()
            yield now, list(now.apply(turn, role, text)), False
    if now:
        yield now, list(now.inserted()), True


def _by_conversation(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn twice: without and then with its text, in the order of the conversations."""
    said = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    rows = conversations.select(F.col(f"`{conv_id}`").alias("key"), F.col(f"`{turn}`").cast("bigint").alias("turn"), *said)
    digest = F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("ending")
    rows = rows.select("key", "turn", "role", F.left("text", F.lit(40)).alias("head"), digest, ending, "text")
    copies = F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text")
    rows = rows.select("key", copies, "turn", "role", "head", "digest", "ending", "text")
    rows = rows.withColumn("text", F.when(F.col("with_text"), F.col("text")))
    order = ["key", "with_text", F.asc_nulls_first("turn"), "role", "head", "digest"]
    return rows.repartition("key").sortWithinPartitions(*order)


def repair_conversations(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations, by ``position`` from 0, with the ``edit`` that each results from.

    Inserted turns have no number.  Conversations whose turns all go have no row.
    """
    rows = _by_conversation(conversations, conv_id, turn, role, text)
    rest = _parse_datatype_string("position bigint, edit string, turn bigint, role string, text string")
    schema = StructType([StructField(conv_id, rows.schema["key"].dataType), *rest.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, position, size = [], 0, 0
        for conversation, turns, last in _repaired(batches):
            for one in turns:
                out.append((conversation.key, position, *one))
                position, size = position + 1, size + len(one[3])
            position = 0 if last else position
            if size > 4 << 20 or len(out) > 10_000:
                yield _batch(out, schema)
                out, size = [], 0
        yield _batch(out, schema)

    return rows.mapInArrow(run, schema)


def audit_conversations(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """A row per conversation: the faults found, the cost and the edits of its repair.

    ``gaps`` counts the numbers missing between the first and the last turn, ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault, and ``illegal`` the neighbours whose roles do not follow each other.
    ``repaired_sha256`` is a checksum of the repaired turns, written as lines of role, colon and text.
    """
    rows = _by_conversation(conversations, conv_id, turn, role, text)
    rest = _parse_datatype_string(
        "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint,"
        " audit string, repaired_sha256 string"
    )
    schema = StructType([StructField(conv_id, rows.schema["key"].dataType), *rest.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, checksum, line = [], hashlib.sha256(), ""
        for one, turns, last in _repaired(batches):
            for _, _, role, text in turns:
                checksum.update(f"{line}{role}:{text}".encode())
                line = "\n"
            if last:
                out.append((one.key, one.gaps, *one.found.values(), one.cost, one.edits, checksum.hexdigest()))
                checksum, line = hashlib.sha256(), ""
            if len(out) > 10_000:
                yield _batch(out, schema)
                out = []
        yield _batch(out, schema)

    return rows.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    arrays = [pa.array(column, to_arrow_type(f.dataType)) for column, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema.names)
