"""Conversation repair against a search through all edits. All turns here are made up."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from tidewater.llm import conversations

SPACE = " \t\n\x0b\x0c\r"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        end = text.rstrip(SPACE)
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, edits, repaired rows), trying every edit everywhere, two inserts at most at a place."""
    wrong = faults(rows)

    @lru_cache(None)
    def rest(i, state, inserted):
        ways = []
        if i == len(rows) and state in "-a":
            ways.append((0, "", ()))

        def way(cost, name, row, at, after, more=0):
            if after is not None:
                found = rest(at, after, more)
                if found is not None:
                    ways.append((cost + found[0], name + found[1], ((row,) if row else ()) + found[2]))

        turn = {"u": "a"}.get(state, "u")
        full = {"u": "user", "a": "assistant"}
        if inserted < 2:
            way(3, "I", (full[turn], ""), i, turn, inserted + 1)
        if i < len(rows):
            role, text = rows[i]
            way(4, "D", None, i + 1, state)
            if wrong[i] in (None, "truncated"):
                more = 3 * (wrong[i] is not None)
                way(3 + more, "R", (full[turn], text), i + 1, turn)
                if role[:1] == turn or role[:1] == "s" and state == "-":
                    way(more, "K", (role, text), i + 1, role[:1])
        return min(ways) if ways else None

    return rest(0, "-", 0)


def test_repairs_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(3)
    for _ in range(4000):
        rows = [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(["", "One.", "Two!", "Three", "Four? ", str(rng.random()) + "."]))
                for _ in range(rng.randint(0, 9))]
        search, edits = conversations.Repair(), []
        for (role, text), fault in zip(rows, faults(rows)):
            edits += search.turn((None, text, fault, False), role, fault)
        edits += search.end()
        cost, names, repaired = cheapest(tuple(rows))
        assert (sum(e.cost for e in edits), "".join(e.name for e in edits)) == (cost, names), rows
        assert tuple((e.role, e.row[1] if e.row else "") for e in edits if e.name != "D") == repaired


def test_memory_stays_small_in_a_long_conversation():
    rng, search, most, edits = random.Random(5), conversations.Repair(), 0, 0
    for i in range(20_000):
        edits += len(search.turn((i, "", None, False), rng.choice(["user", "assistant", "system"]), rng.choice([None, None, "truncated", "blank"])))
        most = max(most, *(len(e.way()) for _, e in search.best.values()))
    assert most < 100 and edits > 19_000


def test_reports(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 5, "user", "Hi."), (1, None, "system", "Be kind."),
            (2, 0, "assistant", "Well"), (2, 0, "assistant", "Well"), (3, 1, None, None), (4, 3, "user", "x" * 100_000 + "?"), (None, 1, "user", "Lost.")]
    given = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5)], "conv_id long")
    found = {r.conv_id: r for r in conversations.reports(given, ids).collect()}
    assert len(found) == 5
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for k in range(1, 6):
        mine = [(role or "", text or "") for _, _, role, text in sorted((r for r in rows if r[0] == k), key=order)]
        turns = [r[1] for r in rows if r[0] == k and r[1] is not None]
        cost, names, repaired = cheapest(tuple(mine))
        wrong, heads = faults(mine), [r[:1] for r, _ in mine]
        assert found[k].gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        assert [found[k][f] for f in ("blank", "duplicate", "truncated")] == [wrong.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[k].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(heads, heads[1:]))
        assert (found[k].cost, found[k].audit) == (cost, names)
        assert found[k].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    assert conversations.reports(given.limit(0), ids.limit(0)).count() == 0
