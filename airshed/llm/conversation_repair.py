"""Repair of conversations whose turns were lost, repeated, cut short or mislabelled.

A conversation is sound when it holds an optional system turn followed by pairs of
user and assistant turns.  Four edits lead there, each with its price:

* ``K`` keep a turn (0)
* ``R`` give a turn the role that is due, user or assistant (2)
* ``D`` delete a turn (3); blank and repeated turns have to go
* ``I`` insert the user or assistant turn that is due, with empty text (2)

A turn that breaks off and stays costs 1 more.  The states of a repair (turns read so
far, last role written) form a lattice.  Dijkstra's algorithm searches it from both
ends; the two heaps finish every crossing of the lowest price, and of all the cheapest
repairs the one with the least audit (its edits as letters) wins.  Which role is due
follows from what was written before, so an audit describes exactly one repair.
"""

from __future__ import annotations

import hashlib
import heapq
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
#: Initials of neighbouring roles that may follow each other.
LEGAL = {"su", "ua", "au"}
#: Bytes of a conversation's texts held in memory; the rest of a longer one waits in a file of the task.
HELD_BYTES = 16 << 20

RESULT = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    audit string, repaired_sha256 string"""

#: States: nothing written, last wrote system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = ("user", "user", "assistant", "user")
AFTER = (USER, USER, ASSISTANT, USER)


def _edits(code: str | None, state: int) -> list[tuple[str, int, int, int]]:
    """Edits open in ``state`` before a turn, by letter: (letter, turns read, next state, cost).

    ``code`` is the turn's role initial, a capital if it breaks off, ``x`` if it must go, None after the last turn.
    """
    insert = ("I", 0, AFTER[state], 2)
    if code is None:
        return [insert]
    edits = [("D", 1, state, 3), insert]
    if code != "x":
        cut = int(code.isupper())
        if code.lower() == "s" and state == START:
            edits.append(("K", 1, SYSTEM, cut))
        elif code.lower() == DUE[state][0]:
            edits.append(("K", 1, AFTER[state], cut))
        edits.append(("R", 1, AFTER[state], 2 + cut))
    return edits


class _Side:
    """One of the two searches.  ``sign`` is 1 from the start and -1 from the end."""

    def __init__(self, sources: list[int], edges: list[list[tuple[int, int]]], sign: int) -> None:
        self.edges, self.sign = edges, sign
        self.reached = dict.fromkeys(sources, 0)
        self.heap = [(0, sign * node) for node in sources]
        self.done: dict[int, int] = {}

    def nearest(self) -> float:
        while self.heap and self.sign * self.heap[0][1] in self.done:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def advance(self, other: _Side, best: float) -> float:
        """Finish the nearest node; returns the lowest price of a crossing seen so far."""
        cost, key = heapq.heappop(self.heap)
        node = self.sign * key
        self.done[node] = cost
        best = min(best, cost + other.reached.get(node, float("inf")))
        for to, step in self.edges[node]:
            if cost + step < self.reached.get(to, float("inf")):
                self.reached[to] = cost + step
                heapq.heappush(self.heap, (cost + step, self.sign * to))
        return best


def cheapest_repair(codes: str) -> tuple[int, str]:
    """Price and audit of the best repair of a conversation, given a code per turn (see ``_edits``)."""
    n = len(codes)
    ahead = [[(letter, 4 * (i + read) + to, cost) for letter, read, to, cost in _edits(codes[i] if i < n else None, state)] for i in range(n + 1) for state in range(4)]
    back: list[list[tuple[int, int]]] = [[] for _ in ahead]
    for node, edits in enumerate(ahead):
        for _, to, cost in edits:
            back[to].append((node, cost))
    ends = [4 * n + START, 4 * n + ASSISTANT]
    forward = _Side([START], [[edit[1:] for edit in edits] for edits in ahead], 1)
    reverse = _Side(ends, back, -1)
    best = float("inf")
    while (f := forward.nearest()) + (r := reverse.nearest()) <= best and min(f, r) < float("inf"):
        best = forward.advance(reverse, best) if f <= r else reverse.advance(forward, best)

    # Every node of a cheapest path was finished by one side at least; mark those of the forward side, last first.
    rest = reverse.done | dict.fromkeys(ends, 0)
    for node, cost in reversed(forward.done.items()):
        if node not in rest and any(rest.get(to, float("inf")) + cost + step == best for _, to, step in ahead[node]):
            rest[node] = best - cost
    node, spent, audit = START, 0, []
    while spent < best or node // 4 < n:
        letter, node, step = next(e for e in ahead[node] if spent + e[2] + rest.get(e[1], float("inf")) == best)
        spent += step
        audit.append(letter)
    return int(best), "".join(audit)


class _Conversation:
    """The turns of one conversation, read in order."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.codes: list[str] = []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.seen: set[bytes] = set()
        self.low = self.high = self.last_turn = self.initial = None
        self.turns = self.illegal = 0
        self.held = tempfile.SpooledTemporaryFile(HELD_BYTES)
        self.sizes: list[tuple[int, int]] = []

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.low, self.high, self.last_turn = turn if self.low is None else self.low, turn, turn
            self.turns += 1
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in LEGAL
        self.initial = role[:1]
        texts = role.encode("utf-8", "surrogatepass"), text.encode("utf-8", "surrogatepass")
        content, key = text.strip(SPACE), hashlib.blake2b(b"%d:" % len(texts[0]) + texts[0] + texts[1], digest_size=16).digest()
        code = role[:1] if role[:1] in ("s", "u", "a") else "-"
        fault = "blank" if not content else "duplicate" if key in self.seen else None if content[-1] in ".!?" else "truncated"
        self.seen.add(key)
        if fault:
            self.faults[fault] += 1
            code = "x" if fault != "truncated" else "T" if code == "-" else code.upper()
        self.codes.append(code)
        self.held.writelines(texts)
        self.sizes.append((len(texts[0]), len(texts[1])))

    def result(self, repair: Callable[[str], tuple[int, str]]) -> tuple:
        """Row of the result; ``repair`` prices short conversations, many of which share their codes."""
        codes = "".join(self.codes)
        cost, audit = (repair if len(codes) <= 64 else cheapest_repair)(codes)
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        with self.held:
            return self.conv_id, gaps, *self.faults.values(), self.illegal, cost, audit, self._digest(audit)

    def _digest(self, audit: str) -> str:
        """SHA-256 of the repaired conversation, its turns written as ``role:text`` and joined by line feeds."""
        self.held.seek(0)
        digest, state, between, turns = hashlib.sha256(), START, b"", iter(self.sizes)
        for letter in audit:
            role, text = (b"", b"") if letter == "I" else map(self.held.read, next(turns))
            if letter == "D":
                continue
            if letter != "K":
                role = DUE[state].encode()
            state = SYSTEM if role[:1] == b"s" else AFTER[state]
            digest.update(between + role + b":" + text)
            between = b"\n"
        return digest.hexdigest()


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    done: list[tuple] = []
    now = None
    repair = lru_cache(1 << 14)(cheapest_repair)

    def finished() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * len(names)
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        for conv_id, lost, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    done.append(now.result(repair))
                now = _Conversation(conv_id)
            if not lost:
                now.add(turn, role, text)
        yield finished()
    if now is not None:
        done.append(now.result(repair))
        yield finished()


def repair_conversations(conversations: DataFrame, lost: Column | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns per ``conv_id``: ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` turns (each turn counts under the first that applies), ``illegal`` pairs of
    neighbouring roles, ``cost`` and ``audit`` of the repair, and ``repaired_sha256``.  Rows for which ``lost``
    holds are known to be gone: they count for nothing, but their conversation still gets a row.

    Turns are read by number, nulls first, equal numbers by role and text, so the order of the rows does not
    matter.  A null role or text counts as one space: such a text is blank and such a role never fits.  Repeated
    rows are duplicates.  Rows with a null ``conv_id`` form one conversation; an empty table gives no rows; other
    columns are not read.

    Each conversation is read by one task, as its digest covers its turns in order.  The task streams: it holds a
    few bytes per turn, and texts beyond ``HELD_BYTES`` wait in a temporary file of its own.
    """
    lost = F.lit(False) if lost is None else F.coalesce(lost, F.lit(False))
    space = F.lit(" ")
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), lost.alias("lost"), F.col("turn").cast("long").alias("turn"),
        F.when(~lost, F.coalesce("role", space)).alias("role"), F.when(~lost, F.coalesce("text", space)).alias("text"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repairs, RESULT)
