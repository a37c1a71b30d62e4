"""Cheapest repair of conversations, so that the user and the assistant take turns.

A repaired conversation is empty, or has a system turn or none, then pairs of a user's
and an assistant's turn. Every turn is kept, given another role or deleted, and empty
turns may be inserted. A Viterbi search goes through the turns once. It keeps the best
way to each state, as a path in a tree of edits that counts its references. As soon as
all paths share their first edits, these are final: they leave the tree and the task's
memory, however long the conversation is. Of equally cheap ways, the one whose unfinished
edits come first in the alphabet stays. These have as many turns behind them, so that
neither is the beginning of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: What edits cost; a truncated turn that isn't deleted costs TRUNCATED more.
RENAME, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3

#: What was written so far: nothing, a system turn, or last a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_KEEP = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

#: By how much the rest can cost more from one state (row) than from another (column).
#: A way that is behind by more than that can't win any more.
_BEHIND = ((0, 0, 3, 0), (6, 0, 3, 6), (7, 3, 0, 3), (4, 0, 3, 0))

_SPACE = " \t\n\x0b\x0c\r"
_FLUSH_ROWS = 10_000


class Edit:
    """A node of the tree: an edit after ``before``. ``uses`` counts the edits after it
    and the states whose best way ends here."""

    __slots__ = ("before", "name", "role", "row", "cost", "uses")

    def __init__(self, before: Edit | None, name: str, role: str | None, row: tuple | None, cost: int):
        self.before, self.name, self.role, self.row, self.cost, self.uses = before, name, role, row, cost, 1
        if before is not None:
            before.uses += 1

    def release(self) -> None:
        """Ends one use, and those that the edits before had only for this one."""
        node = self
        node.uses -= 1
        while not node.uses and node.before is not None:
            node = node.before
            node.uses -= 1

    def way(self) -> list[Edit]:
        """All unfinished edits up to this one."""
        found, node = [], self
        while node.before is not None:
            found.append(node)
            node = node.before
        return found[::-1]

    def names(self) -> list[str]:
        return [e.name for e in self.way()]


class Repair:
    """The search over one conversation, turn by turn. ``turn`` returns the edits that
    became final, ``end`` the rest."""

    def __init__(self):
        self.root = Edit(None, "", None, None, 0)
        self.best: dict[int, tuple[int, Edit]] = {NOTHING: (0, self.root)}
        self._insert()

    def _offer(self, state: int, cost: int, edit: Edit) -> None:
        if state in self.best:
            known, other = self.best[state]
            if (cost, edit.names() if cost == known else []) > (known, other.names() if cost == known else []):
                edit.release()
                return
            other.release()
        self.best[state] = cost, edit

    def _insert(self) -> None:
        """Also tries inserted turns, after the cheapest state first."""
        done: set[int] = set()
        while left := self.best.keys() - done:
            state = min(left, key=lambda s: self.best[s][0])
            done.add(state)
            cost, edit = self.best[state]
            after, role = _next(state)
            if after not in done:
                self._offer(after, cost + INSERT, Edit(edit, "I", role, None, INSERT))

    def turn(self, row: tuple, role: str, fault: str | None) -> list[Edit]:
        before, self.best = self.best, {}
        more = TRUNCATED if fault == "truncated" else 0
        for state, (cost, edit) in before.items():
            self._offer(state, cost + DELETE, Edit(edit, "D", role, row, DELETE))
            if fault in ("blank", "duplicate"):
                continue
            kept = _KEEP.get(role[:1], {}).get(state)
            if kept is not None:
                self._offer(kept, cost + more, Edit(edit, "K", role, row, more))
            after, renamed = _next(state)
            self._offer(after, cost + RENAME + more, Edit(edit, "R", renamed, row, RENAME + more))
        self._insert()
        lost = [s for s, (cost, _) in self.best.items() if any(cost > c + _BEHIND[o][s] for o, (c, _) in self.best.items())]
        for edit in [e for _, e in before.values()] + [self.best.pop(s)[1] for s in lost]:
            edit.release()
        return self._final()

    def _final(self) -> list[Edit]:
        """Takes the edits that all ways share out of the tree."""
        ends = {id(edit) for _, edit in self.best.values()}
        if self.root.uses != 1 or id(self.root) in ends:
            return []
        shared = []
        for edit in next(iter(self.best.values()))[1].way():
            shared.append(edit)
            if edit.uses != 1 or id(edit) in ends:
                break
        self.root = shared[-1]
        self.root.before = None
        return shared

    def end(self) -> list[Edit]:
        """The rest of the cheapest way that ends with an answer or writes nothing."""
        ends = [(cost, edit.names(), edit.way()) for state, (cost, edit) in self.best.items() if state in (NOTHING, ASSISTANT)]
        return min(ends, key=lambda e: e[:2])[2]


def _next(state: int) -> tuple[int, str]:
    """The state and role that a renamed or inserted turn leads to."""
    return (ASSISTANT, "assistant") if state == USER else (USER, "user")


_NO_ROW = (None, None, None, False)


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repairs the conversations of a task, whose rows come sorted."""
    names = ["key", "step", "edit", "role", "cost", "turn", "text", "fault", "misplaced"]
    out: list[tuple] = []
    key, step, search, last = None, 0, None, None

    def write(edits: list[Edit]) -> None:
        nonlocal step
        for edit in edits:
            turn, text, fault, misplaced = edit.row or _NO_ROW
            out.append((key, step, edit.name, edit.role, edit.cost, turn, text or "", fault, misplaced))
            step += 1

    for batch in batches:
        for k, turn, role, text, fault in zip(*(batch[c] for c in ("key", "turn", "role", "text", "fault"))):
            if search is None or k != key:
                if search is not None:
                    write(search.end())
                key, step, search, last = k, 0, Repair(), None
            misplaced = last is not None and last + role[:1] not in ("su", "ua", "au")
            last = role[:1]
            write(search.turn((turn, text, fault, misplaced), role, fault))
            if len(out) >= _FLUSH_ROWS:
                yield pd.DataFrame(out, columns=names)
                out.clear()
    if search is not None:
        write(search.end())
    yield pd.DataFrame(out, columns=names)


def repair(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(key, step, edit, role, cost, turn, text, fault, misplaced), an edit a row.

    ``step`` numbers a conversation's edits from 0. ``edit`` is K (kept), R (given the
    role in ``role``), D (deleted) or I (inserted, without a ``turn``); all but the deleted
    rows, in order, are the repaired conversation. ``fault`` is the first that holds of
    blank, duplicate (same role and text as an earlier turn) and truncated (no full
    stop, question or exclamation mark at its end). Blank turns and duplicates are always
    deleted. ``misplaced`` marks roles that can't follow the role of the turn before.

    Turns are ordered by ``turn``, NULL first, and equal ones by role and text. A NULL
    role or text counts as the empty string. Rows without a key are left out.
    """
    given = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    # The numbering sorts on disk if it must, and shares this shuffle.
    same = Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))
    end = F.rtrim("text", F.lit(_SPACE))
    fault = (F.when(end == "", "blank").when(F.col("nth") > 1, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    marked = given.repartition("key").withColumn("nth", F.row_number().over(same)).withColumn("fault", fault).drop("nth")
    types = dict(marked.dtypes)
    # As text, turn numbers beside NULLs stay exact in pandas.
    in_order = marked.sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text").withColumn("turn", F.col("turn").cast("string"))
    edits = in_order.mapInPandas(_repair, f"key {types['key']}, step long, edit string, role string, cost long, turn string, text string, fault string, misplaced boolean")
    return edits.withColumn("turn", F.col("turn").cast("long")).withColumnRenamed("key", key)


def reports(rows: DataFrame, conversations: DataFrame, key: str = "conv_id", **columns: str) -> DataFrame:
    """One row per key of ``conversations``: gaps in the turn numbers, turns by fault,
    misplaced roles, and the repair's cost, its edits as a string (``audit``) and the
    SHA-256 of the repaired ``role:text`` lines. Without rows, all of it is empty.
    """
    edits = repair(rows, key=key, **columns)
    count = lambda condition: F.count_if(condition).alias
    line = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text"))
    found = edits.groupBy(key).agg(
        (F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))).alias("gaps"),
        *[count(F.col("fault") == f)(f) for f in ("blank", "duplicate", "truncated")], count(F.col("misplaced"))("illegal"), F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list(F.struct("step", "edit", line.alias("line")))).alias("edits"))
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    text = F.coalesce(F.array_join("edits.line", "\n"), F.lit(""))
    return conversations.select(key).where(F.col(key).isNotNull()).distinct().join(found, key, "left").select(
        key, *zero, F.coalesce(F.array_join("edits.edit", ""), F.lit("")).alias("audit"), F.sha2(text, 256).alias("repaired_sha256"))
