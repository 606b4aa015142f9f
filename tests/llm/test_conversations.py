import hashlib
import heapq
import random
import re

from blotter.llm.conversations import audited_and_repaired, conversation_audits, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Counts, cost, audit and repaired lines of one conversation by a search over all lists of edits."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = {r[0] for r in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(ways)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))

        def go(edit, price, step, role=None, text=None):
            longer = roles + (role or "")[:1]
            if re.fullmatch("s?(ua)*u?", longer):
                said = out if role is None else (*out, f"{role}:{text}")
                heapq.heappush(ways, (cost + price, audit + edit, at + step, longer, said))

        for role in ("user", "assistant"):
            go("I", 2, 0, role, "")
        if at < len(rows):
            go("D", 3, 1)
            if faults[at] in ("", "truncated"):
                extra = int(faults[at] == "truncated")
                if initials[at] in ("s", "u", "a"):
                    go("K", extra, 1, rows[at][1], rows[at][2])
                for role in ("user", "assistant"):
                    go("R", 2 + extra, 1, role, rows[at][2])
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def made_up_turns():
    """Invented chat turns with every fault, in random order."""
    draw = random.Random(11)
    rows = [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hello."), (7, None, None, None), (8, 3, "tool", "x."), (9, 0, "system", "Be brief.")]
    for conversation in range(10, 150):
        for turn in range(draw.randint(1, 12)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows.append((conversation, draw.choice([turn, turn, None]), role, draw.choice(["Yes.", "No!\n", "Why?", "and so", " \t", "", None, "é."])))
    rows += [(5, turn, ("user", "assistant")[turn % 3 % 2], f"Line {turn}.") for turn in range(3000)]
    draw.shuffle(rows)
    return rows


def test_repairs_equal_a_search_over_all_edits(spark):
    rows = made_up_turns()
    table = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", audit int").repartition(5)
    got = {r["conv_id"]: tuple(r)[1:] for r in audited_and_repaired(table).collect()}
    groups = {}
    for conversation, *row in rows:
        groups.setdefault(conversation, []).append(row)
    assert got == {c: cheapest(g) for c, g in groups.items()}


def test_repaired_turns_come_in_order(spark):
    # Made-up chat turns: a repeated question, then two more turns of the user.
    rows = [(1, 0, "user", "Why?"), (1, 0, "user", "Why?"), (1, 1, "user", "Because."), (1, 2, "user", "Oh."), (2, 0, "user", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    audits = conversation_audits(turns)
    assert {r["conv_id"]: r["audit"] for r in audits.collect()} == {1: "KDIKR", 2: "D"}
    got = [tuple(r) for r in repaired_conversations(turns, audits).collect()]
    assert got == [(1, 0, "user", "Why?"), (1, 1, "assistant", ""), (1, 2, "user", "Because."), (1, 3, "assistant", "Oh.")]


def test_an_empty_table_gives_no_conversations(spark):
    assert audited_and_repaired(spark.createDataFrame([], SCHEMA)).collect() == []
