"""Repair of chat transcripts: the cheapest edits that leave complete question and answer pairs.

A repaired conversation is empty or has an optional system turn followed by user and assistant turns
in turns. Every turn is kept, given another role or deleted, and turns may be inserted; the edits, one
letter each (``D I K R``), form the audit of a conversation. A dynamic program over the role that comes
next keeps the cheapest audit for each state. Audits share their prefixes as linked nodes, which know
their ancestors at distances 1, 2, 4, ... and the hash of all their letters. Of two audits with equal
cost the one first in ASCII order stays: their longest common prefix is found by hash over those
ancestors, and checked on the nodes themselves.

The turns of a conversation arrive sorted and are read as a stream. As soon as all states agree on a
prefix of the audit, its turns leave memory.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
# What stands at the end of the turns so far: nothing, a system, a user or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
# Costing more than an insertion and a deletion above the cheapest state, a state can't win any more.
_HOPELESS = COSTS[INSERT] + COSTS[DELETE]
_SETTLE_EVERY = 512
_MODULUS = (1 << 61) - 1
_LONGEST = (1 << 63) - 1
_SPACES = " \t\n\v\f\r"


class Audit:
    """The last letter of a sequence of edits, linked to the sequence before it."""

    __slots__ = ("edit", "depth", "hash", "ancestors")

    def __init__(self, before: Audit | None = None, edit: str = "", modulus: int = _MODULUS):
        self.edit, self.depth, self.hash, self.ancestors = edit, 0, 0, []
        if before is not None:
            self.depth = before.depth + 1
            self.hash = (before.hash * 1_000_003 + ord(edit)) % modulus
            step, far = 0, before
            while far is not None:
                self.ancestors.append(far)
                far = far.ancestors[step] if step < len(far.ancestors) else None
                step += 1

    def prefix(self, length: int) -> Audit:
        """The node of the first ``length`` letters."""
        node = self
        while node.depth > length:
            node = node.ancestors[(node.depth - length).bit_length() - 1]
        return node

    def text(self) -> str:
        letters, node = [], self
        while node.depth:
            letters.append(node.edit)
            node = node.ancestors[0]
        return "".join(reversed(letters))


def comes_first(a: Audit, b: Audit) -> bool:
    """Whether the letters of ``a`` stand before those of ``b`` in ASCII order."""
    shorter = min(a.depth, b.depth)
    x, y = a.prefix(shorter), b.prefix(shorter)
    if x is y:
        return a.depth < b.depth
    if x.hash != y.hash:
        for step in reversed(range(len(x.ancestors))):
            if step < len(x.ancestors) and x.ancestors[step].hash != y.ancestors[step].hash:
                x, y = x.ancestors[step], y.ancestors[step]
        if x.ancestors[0] is y.ancestors[0]:
            return x.edit < y.edit
    return a.text() < b.text()  # different prefixes with the same hash


def _next_role(state: str) -> str:
    return ASSISTANT if state == USER else USER


def _after_keeping(state: str, initial: str) -> str | None:
    if initial == SYSTEM:
        return SYSTEM if state == EMPTY else None
    return initial if initial == _next_role(state) else None


class Repair:
    """The cheapest audit of a growing conversation, and its repaired turns as soon as they are certain."""

    def __init__(self, emit: Callable[[str, str, str], None]):
        self.emit, self.waiting, self.state = emit, deque(), EMPTY
        self.settled = []
        self.heads = self._with_insertions({EMPTY: (0, Audit())})

    @staticmethod
    def _offer(heads: dict, state: str, cost: int, before: Audit, edit: str) -> bool:
        old = heads.get(state)
        if old is not None and old[0] < cost:
            return False
        audit = Audit(before, edit)
        if old is not None and old[0] == cost and not comes_first(audit, old[1]):
            return False
        heads[state] = (cost, audit)
        return True

    def _with_insertions(self, heads: dict) -> dict:
        changed = True
        while changed:
            changed = False
            for state, (cost, audit) in list(heads.items()):
                changed |= self._offer(heads, _next_role(state), cost + COSTS[INSERT], audit, INSERT)
        limit = min(cost for cost, _ in heads.values()) + _HOPELESS
        return {state: head for state, head in heads.items() if head[0] <= limit}

    def add(self, role: str, text: str, fault: str | None) -> None:
        heads: dict = {}
        for state, (cost, audit) in self.heads.items():
            self._offer(heads, state, cost + COSTS[DELETE], audit, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            extra = TRUNCATED_COST if fault == "truncated" else 0
            kept = _after_keeping(state, role[:1])
            if kept is not None:
                self._offer(heads, kept, cost + extra, audit, KEEP)
            self._offer(heads, _next_role(state), cost + extra + COSTS[REROLE], audit, REROLE)
        self.heads = self._with_insertions(heads)
        self.waiting.append((role, text))
        if len(self.waiting) % _SETTLE_EVERY == 0:
            self._settle()

    def _settle(self) -> None:
        """Apply the edits on which all states agree and start new nodes after them."""
        texts = {state: audit.text() for state, (_, audit) in self.heads.items()}
        least, greatest = min(texts.values()), max(texts.values())
        agreed = next((i for i, (a, b) in enumerate(zip(least, greatest)) if a != b), min(len(least), len(greatest)))
        self._apply(least[:agreed])
        root, nodes = Audit(), {}
        for state, letters in texts.items():
            node = root
            for edit in letters[agreed:]:
                if (node, edit) not in nodes:
                    nodes[node, edit] = Audit(node, edit)
                node = nodes[node, edit]
            self.heads[state] = (self.heads[state][0], node)

    def _apply(self, edits: str) -> None:
        self.settled.append(edits)
        for edit in edits:
            role, text = self.waiting.popleft() if edit != INSERT else ("", "")
            if edit == DELETE:
                continue
            self.state = role[:1] if edit == KEEP else _next_role(self.state)
            self.emit(role if edit == KEEP else ROLES[self.state], text, edit)

    def finish(self) -> tuple[int, str]:
        """(cost, audit) of the whole conversation, after its last turns were emitted."""
        best = None
        for state in (EMPTY, ASSISTANT):
            head = self.heads.get(state)
            if head and (best is None or head[0] < best[0] or head[0] == best[0] and comes_first(head[1], best[1])):
                best = head
        self._apply(best[1].text())
        return best[0], "".join(self.settled)


def _fault(text: str, repeated: bool) -> str | None:
    end = text.rstrip(_SPACES)[-1:]
    return "blank" if not end else "duplicate" if repeated else None if end in ".!?" else "truncated"


def _audited(conv_id, rows: Iterable[tuple]) -> dict:
    """One row of the report from the sorted turns of a conversation."""
    digest, counts = hashlib.sha256(), Counter()

    def hash_turn(role: str, text: str, edit: str) -> None:
        digest.update(f"{chr(10) if counts['repaired'] else ''}{role}:{text}".encode())
        counts["repaired"] += 1

    repair, first, last, before = Repair(hash_turn), None, None, None
    for _, turn, role, text, is_turn, repeated in rows:
        if not is_turn:
            continue
        if turn is not None:
            counts["turns"] += turn != last
            first, last = turn if first is None else first, turn
        fault = _fault(text, repeated)
        counts[fault] += 1
        counts["illegal"] += before is not None and before[:1] + role[:1] not in LEGAL_PAIRS
        before = role
        repair.add(role, text, fault)
    cost, audit = repair.finish()
    gaps = 0 if first is None else min(last - first + 1 - counts["turns"], _LONGEST)
    return {"conv_id": conv_id, "gaps": gaps, **{c: counts[c] for c in ("blank", "duplicate", "truncated", "illegal")},
            "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}


def _repaired(conv_id, rows: Iterable[tuple]) -> Iterator[dict]:
    """The turns that a conversation has after its repair."""
    ready, position = deque(), 0
    repair = Repair(lambda *turn: ready.append(turn))
    for _, _, role, text, is_turn, repeated in rows:
        if is_turn:
            repair.add(role, text, _fault(text, repeated))
        while ready:
            position += 1
            yield dict(zip(("conv_id", "position", "role", "text", "edit"), (conv_id, position, *ready.popleft())))
    repair.finish()
    for position, turn in enumerate(ready, start=position + 1):
        yield dict(zip(("conv_id", "position", "role", "text", "edit"), (conv_id, position, *turn)))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for start in range(0, batch.num_rows, 256)
            for row in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)))
    return groupby(rows, key=itemgetter(0))


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 256)):
        yield pa.RecordBatch.from_pylist(part, schema)


def _sorted_turns(turns: DataFrame, conversation_ids: DataFrame | None) -> DataFrame:
    """Turns in order, each conversation in one partition, with a mark on those seen before."""
    plain = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("is_turn"))
    if conversation_ids is not None:
        plain = plain.unionByName(conversation_ids.select("conv_id", F.lit(False).alias("is_turn")).distinct(),
                                  allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "role", "text", "is_turn").orderBy(F.asc_nulls_first("turn"))
    return (plain.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))


def audit_conversations(turns: DataFrame, conversation_ids: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest way to repair it.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are taken in the order
    of ``turn``, nulls first, then role and text. The first fault of a turn counts: ``blank`` (white space
    only), ``duplicate`` (an earlier turn has the same role and text) or ``truncated`` (no ``.!?`` at the
    end). ``gaps`` are missing turn numbers, ``illegal`` pairs of neighbours whose roles don't follow each
    other. Blank and duplicate turns are always deleted. ``audit`` has one letter for each edit and
    ``cost`` their sum; ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    A null role or text counts as empty; a null ``conv_id`` is a conversation of its own. Conversations
    that ``conversation_ids`` names and ``turns`` lacks have zeros and an empty audit. One task reads a
    conversation from start to end, but holds only the turns whose repair is still open.
    """
    rows = _sorted_turns(turns, conversation_ids)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return _mapped(rows, lambda conversations: (_audited(i, r) for i, r in conversations),
                   ", ".join(f"{c} bigint" for c in counts) + ", audit string, repaired_sha256 string")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text, edit`` of every turn after the repair of :func:`audit_conversations`.

    ``edit`` is ``K`` for a kept turn, ``R`` for one with a new role and ``I`` for an inserted one, whose
    text is empty. Conversations without a turn left are absent.
    """
    return _mapped(_sorted_turns(turns, None), lambda conversations: (turn for i, r in conversations for turn in _repaired(i, r)),
                   "position bigint, role string, text string, edit string")


def _mapped(rows: DataFrame, walk: Callable[[Iterator[tuple]], Iterator[dict]], columns: str) -> DataFrame:
    schema = StructType([StructField("conv_id", rows.schema["conv_id"].dataType), *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _in_batches(walk(_by_conversation(batches)), arrow), schema)
