"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A sound conversation is empty, or has turns of user and assistant by turns,
ending with the assistant, after one system turn at most. Edits make it so:
a turn is kept, given the other role or deleted, and empty turns are
inserted. A dynamic programme over turns and the role last seen finds what
each way to the end costs at least.

Among the cheapest lists of edits, the audit is the one whose initials come
first. The nodes on cheapest ways are ranked by the first letter of their
audits, then by two letters, by four and so on: two ranks, of a node and of
where its pointer leads, make the rank for twice the length, and pointers
double alike. A last look at the ranks picks each node's edit, and the doubled
pointers reach all nodes on the way from the start.

Conversations are dealt out and sorted by Spark and pass through a task as a
stream. A task holds a few numbers per turn of one conversation, never its
texts, so one conversation may hold a large part of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import SPACE_CLASS
from blotter.operators.components import materialized

ROLES = ("user", "assistant")
#: Cost of each edit, by initial in ASCII order: delete, insert, keep, change the role. A turn that stays cut off costs CUT_OFF more.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
CUT_OFF = 1
#: What came last: nothing, system, user, assistant. NEXT: after an inserted turn or a changed role; KEPT: after a kept one, by its initial (-1: not possible).
NEXT = np.array([2, 2, 3, 2])
KEPT = np.array([[-1, -1, -1, -1], [1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1]])
INITIALS = " sua"
_NEVER = 1 << 40
AUDITS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables that end between conversations."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        first, final = ids[0].as_py(), ids[-1].as_py()
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        if first != final:
            numbers = ids.fill_null(-(1 << 63)).to_numpy()
            cut = int(np.flatnonzero(numbers[1:] != numbers[:-1])[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
        last = final
    if held:
        yield pa.Table.from_batches(held)


def cheapest_ways(starts: np.ndarray, initial: np.ndarray, delete: np.ndarray, cut_off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least cost from each node to the end, and where its edits lead on cheapest ways (-1: nowhere), by edit.

    Conversation c has the turns from starts[c] to starts[c + 1]. Node 4 * i + s
    stands before a turn, or at the end, of a conversation with s seen last.
    """
    sizes = np.diff(starts)
    base = starts[:-1] + np.arange(len(sizes))
    cost = np.zeros((len(initial) + len(sizes), 4), dtype=np.int64)
    turn = np.full(len(cost), -1)
    turn[np.arange(len(initial)) + np.repeat(np.arange(len(sizes)), sizes)] = np.arange(len(initial))

    def edits(nodes: np.ndarray) -> np.ndarray:
        """Cost by node, state and edit D, K or R if the turn there gets it."""
        rows, after = turn[nodes], cost[nodes + 1]
        extra = (CUT_OFF * cut_off[rows])[:, None]
        kept = KEPT[initial[rows]]
        keep = np.where(kept < 0, _NEVER, np.take_along_axis(after, np.maximum(kept, 0), axis=1) + extra + COSTS["K"])
        change = after[:, NEXT] + extra + COSTS["R"]
        gone = delete[rows][:, None]
        return np.stack([after + COSTS["D"], np.where(gone, _NEVER, keep), np.where(gone, _NEVER, change)], axis=2)

    by_size = np.argsort(sizes, kind="stable")
    ordered = sizes[by_size]
    for left in range(int(sizes.max(initial=0)) + 1):
        some = by_size[np.searchsorted(ordered, left) :]
        nodes = base[some] + sizes[some] - left
        here = edits(nodes).min(axis=2) if left else np.tile([0, _NEVER, _NEVER, 0], (len(nodes), 1))
        for _ in range(2):  # two insertions lead from any state to the end of a pair
            here = np.minimum(here, here[:, NEXT] + COSTS["I"])
        cost[nodes] = here

    at = np.arange(len(cost))[:, None] * 4
    leads = np.full((len(cost), 4, 4), -1)
    leads[:, :, 1] = np.where(cost == cost[:, NEXT] + COSTS["I"], at + NEXT, -1)
    nodes = np.flatnonzero(turn >= 0)
    best = edits(nodes) == cost[nodes][:, :, None]
    after = at[nodes] + 4
    for edit, k, state in ((0, 0, np.arange(4)), (2, 1, KEPT[initial[turn[nodes]]]), (3, 2, NEXT)):
        leads[nodes, :, edit] = np.where(best[:, :, k], after + state, -1)
    return cost, leads.reshape(-1, 4)


def least_paths(starts: np.ndarray, leads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes on the paths from the starts whose edits come first in order, with their edits and the steps left.

    leads: the node that each edit leads to, -1 for none. A node without edits is an end.
    """
    ends = (leads < 0).all(axis=1)
    here = np.arange(len(leads))
    first = np.argmax(leads >= 0, axis=1)
    pointer = np.where(ends, here, leads[here, first])
    rank, steps, pointers = np.where(ends, 0, first + 1), (~ends).astype(np.int64), [pointer]
    while not ends[pointer].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        steps = steps + steps[pointer]
        pointer = pointer[pointer]
        pointers.append(pointer)
    later = np.where(leads < 0, _NEVER, np.arange(4) * (rank.max() + 1) + rank[leads])
    chosen = later.argmin(axis=1)
    on = np.zeros(len(leads), dtype=bool)
    on[starts] = True
    for pointer in reversed(pointers):
        on[pointer[on]] = True
    path = np.flatnonzero(on & ~ends)
    return path, chosen[path], steps[path]


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = np.frombuffer("".join(COSTS).encode(), dtype=np.uint8)
    for table in _whole_conversations(batches):
        ids = table.column("conv_id").combine_chunks()
        numbers = ids.fill_null(-(1 << 63)).to_numpy()
        initial, blank, cut_off, seal1, seal2 = (table.column(c).to_numpy() for c in ("initial", "blank", "cut_off", "seal1", "seal2"))
        starts = np.concatenate(([0], np.flatnonzero(numbers[1:] != numbers[:-1]) + 1, [len(numbers)]))
        owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))

        order = np.lexsort((seal2, seal1, owner))
        same = (np.diff(owner[order]) == 0) & (np.diff(seal1[order]) == 0) & (np.diff(seal2[order]) == 0)
        repeated = np.zeros(len(owner), dtype=bool)
        repeated[order[1:][same]] = True
        duplicate = repeated & ~blank
        truncated = cut_off & ~blank & ~duplicate
        pairs = np.char.add(np.array(list(INITIALS))[initial[:-1]], np.array(list(INITIALS))[initial[1:]])
        illegal = np.append(~np.isin(pairs, ["su", "ua", "au"]) & (owner[1:] == owner[:-1]), False)

        turns, known = table.column("turn").fill_null(0).to_numpy(), ~table.column("turn").is_null().to_numpy()
        new = known & np.concatenate(([True], (turns[1:] != turns[:-1]) | ~known[:-1] | (owner[1:] != owner[:-1])))
        many = len(starts) - 1
        distinct = np.bincount(owner[new], minlength=many)
        firsts = np.zeros(many, dtype=np.int64)
        firsts[owner[known][::-1]] = turns[known][::-1]
        gaps = np.where(distinct > 0, turns[starts[1:] - 1] - firsts + 1 - distinct, 0)

        cost, leads = cheapest_ways(starts, initial, blank | duplicate, truncated)
        nodes = starts[:-1] + np.arange(many)
        path, edits, left = least_paths(4 * nodes, leads)
        whose = np.searchsorted(nodes, path // 4, side="right") - 1
        in_order = np.lexsort((-left, whose))
        text = letters[edits[in_order]].tobytes().decode()
        bounds = np.concatenate(([0], np.cumsum(np.bincount(whose, minlength=many)))).tolist()
        counts = [np.bincount(owner, weights=x, minlength=many).astype(np.int64) for x in (blank, duplicate, truncated, illegal)]
        columns = [ids.take(pa.array(starts[:-1])), *map(pa.array, (gaps, *counts, cost[nodes, 0]))]
        columns.append(pa.array([text[a:b] for a, b in zip(bounds, bounds[1:], strict=False)], type=pa.string()))
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in AUDITS.split(", ")])


def _typed(turns: DataFrame) -> DataFrame:
    types = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
    typed = turns.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])
    return typed.fillna("", ["role", "text"])


def conversation_audits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of a table (conv_id, turn, role, text), and its cheapest repair.

    Turns go by number, those without one first; equal numbers by role and
    text. gaps counts missing numbers. blank, duplicate and truncated count
    turns by their first fault: nothing but white space, role and text seen earlier, no ending mark. illegal counts neighbours whose roles
    don't follow each other; roles go by their first letter, and any but s, u
    and a are out of place. audit has the initials of the edits: D, I, K or R.

    A null role or text counts as empty. Turns without conv_id form one conversation. An empty table gives no rows;
    other columns take no part.
    """
    text, role = F.col("text"), F.col("role")
    sorted_turns = _typed(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    seals = [F.xxhash64(F.lit(k), role, text).alias(f"seal{k}") for k in (1, 2)]
    flags = sorted_turns.select(
        "conv_id",
        "turn",
        F.greatest(F.instr(F.lit(INITIALS), F.substring(role, 1, 1)) - 1, F.lit(0)).alias("initial"),
        (~text.rlike(f"[^{SPACE_CLASS}]")).alias("blank"),
        (~text.rlike(rf"[.!?][{SPACE_CLASS}]*+\z")).alias("cut_off"),
        *seals,
    )
    return flags.mapInArrow(_audited, AUDITS)


MESSAGES = "conv_id long, at long, role string, text string"


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits, at, last, conversation = iter(()), 0, "", None
    out: list[tuple] = []

    def say(role: str | None, text: str | None) -> None:
        nonlocal at, last
        role = role or ROLES[last == "u"]
        out.append((conversation, at, role, text))
        at, last = at + 1, role[:1]

    for batch in batches:
        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if audit is not None:
                for _ in edits:  # turns inserted at the end
                    say(None, "")
                edits, at, last, conversation = iter(audit), 0, "", conv_id
                continue
            for edit in edits:
                if edit == "I":
                    say(None, "")
                    continue
                if edit != "D":
                    say(role if edit == "K" else None, text)
                break
        yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "at", "role", "text"), m, strict=True)) for m in out], schema=_MESSAGES)
        out.clear()
    for _ in edits:
        say(None, "")
    yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "at", "role", "text"), m, strict=True)) for m in out], schema=_MESSAGES)


_MESSAGES = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def repaired_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id, at, role, text: the turns after the edits of conversation_audits(turns), counted from 0.

    Inserted turns have an empty text. The turns of a conversation come
    together and in order, in one partition. A conversation without turns
    left gives no rows.
    """
    plans = audits.select("conv_id", "audit", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))])
    rows = plans.unionByName(_typed(turns).withColumn("audit", F.lit(None).cast("string")))
    dealt = rows.repartition("conv_id").sortWithinPartitions(F.col("conv_id"), F.col("audit").isNull(), "turn", "role", "text")
    return dealt.select("conv_id", "audit", "role", "text").mapInArrow(_repaired, MESSAGES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, digest = None, None
    for batch in batches:
        done = []
        for conv_id, at, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at == 0:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if at else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id, sha256 of each repaired conversation, read as role:text lines.

    repaired comes straight from repaired_conversations, whose order it needs.
    """
    return repaired.mapInArrow(_digests, "conv_id long, sha256 string")


def audited_and_repaired(turns: DataFrame) -> DataFrame:
    """The audit of each conversation with the digest of its repaired text (`repaired_sha256`; null if nothing is left)."""
    turns = materialized(turns)
    audits = materialized(conversation_audits(turns))
    digests = conversation_digests(repaired_conversations(turns, audits)).withColumnsRenamed({"conv_id": "id", "sha256": "repaired_sha256"})
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
