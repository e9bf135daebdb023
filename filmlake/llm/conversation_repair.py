"""Repair of damaged conversations by their cheapest edits.

A sound conversation has an optional system turn and then user and assistant
turns in pairs. Turns are kept, given another role (3), deleted (4, a must for
blank and duplicate ones) or inserted without text (3); a truncated turn that
stays costs 3 more.

Each turn is a symbol of its role and fault. For every symbol a min-plus
transfer matrix says what the cheapest edits cost that take a conversation from
one state to another, and which edits they are. Conversations repeat the same
symbol sequences over and over, so a grammar is made by replacing frequent pairs
of symbols (Re-Pair), the matrix of each rule is computed once from those of
its two parts, and all conversations of a task share the rules. Edit lists are
ropes, so a rule holds two references and not a copy of its parts' edits.

Turns stream through a task in order: only a letter or two for each turn of a
conversation is held, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.session import checkpoint_dir

RETAG_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATED_COST = 3

WHITE = " \t\n\x0b\x0c\r"

# States of a conversation: nothing yet, then after its last turn's role.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
LEGAL_PAIRS = frozenset(["su", "ua", "au"])
ROLE_NAMES = {"u": "user", "a": "assistant"}

FAULTS = ("none", "blank", "duplicate", "truncated")

Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def rope_parts(rope: Rope) -> Iterator[str]:
    """The strings of a rope, in order."""
    stack = [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, tuple):
            stack += (top[1], top[0])
        else:
            yield top


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether rope ``a`` sorts before ``b``; parts that both share are skipped unread."""
    left, right = [a] if a else [], [b] if b else []
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            left += (x[1], x[0]) if isinstance(x, tuple) else (x,)
            right += (y[1], y[0]) if isinstance(y, tuple) else (y,)
            continue
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            return x < y
        if x[n:]:
            left.append(x[n:])
        if y[n:]:
            right.append(y[n:])
    return bool(right)


def _better(new: tuple[int, Rope], old: tuple[int, Rope] | None) -> bool:
    return old is None or new[0] < old[0] or (new[0] == old[0] and comes_first(new[1], old[1]))


def times(a: Matrix, b: Matrix) -> Matrix:
    """The min-plus product: edits of ``a``, then edits of ``b``.

    Of equally cheap edits the first in ASCII order wins. Taking the first of
    each part gives the first overall: among equally cheap edits of the same
    turns none is the beginning of another, as what follows would be
    insertions alone, which cost.
    """
    product: Matrix = [[None] * 4 for _ in range(4)]
    for row, out in zip(a, product):
        for middle, one in enumerate(row):
            if one is None:
                continue
            for end, two in enumerate(b[middle]):
                if two is None:
                    continue
                cost = one[0] + two[0]
                old = out[end]
                if old is None or cost <= old[0]:
                    new = (cost, (one[1], two[1]) if one[1] and two[1] else one[1] or two[1])
                    if _better(new, old):
                        out[end] = new
    return product


def _insertions() -> Matrix:
    matrix: Matrix = [[None] * 4 for _ in range(4)]
    for begin in range(4):
        state, cost, edits = begin, 0, ""
        while matrix[begin][state] is None:
            matrix[begin][state] = (cost, edits)
            state = STEPS.get((state, "u"), STEPS.get((state, "a")))
            cost, edits = cost + INSERT_COST, edits + "I"
    return matrix


INSERTIONS = _insertions()


def turn_matrix(role: str, fault: str) -> Matrix:
    """Edits of one turn, with any turns inserted before it."""
    matrix: Matrix = [[None] * 4 for _ in range(4)]
    for begin in range(4):
        edits = [(begin, DELETE_COST, "D")]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            edits += [(STEPS.get((begin, role)), extra, "K")]
            edits += [(STEPS.get((begin, other)), extra + RETAG_COST, "R") for other in ROLE_NAMES]
        for end, cost, edit in edits:
            if end is not None and _better((cost, edit), matrix[begin][end]):
                matrix[begin][end] = (cost, edit)
    return times(INSERTIONS, matrix)


class Grammar:
    """Rules that each stand for two symbols, with the transfer matrix of every symbol."""

    MOST_RULES = 200_000
    """Beyond so many rules a grammar begins anew, which costs time but changes no result."""

    def __init__(self):
        self.names = {(role, fault): i for i, (role, fault) in enumerate((r, f) for r in "sua?" for f in FAULTS)}
        self.clear()

    def clear(self) -> None:
        self.matrices = [turn_matrix(*name) for name in self.names]
        self.rules: dict[tuple[int, int], int] = {}

    def rule(self, left: int, right: int) -> int:
        """The symbol for two symbols in a row; its matrix is computed when the pair is first seen."""
        if (left, right) not in self.rules:
            self.rules[left, right] = len(self.matrices)
            self.matrices.append(times(self.matrices[left], self.matrices[right]))
        return self.rules[left, right]

    def compress(self, symbols: np.ndarray) -> np.ndarray:
        """Replace the most frequent pair again and again; -1 parts conversations and stays.

        Pairs rarer than one in a thousand symbols are left to be joined later.
        """
        symbols = symbols.astype(np.int64)
        while len(symbols) > 1:
            left, right = symbols[:-1], symbols[1:]
            pairs = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
            values, counts = np.unique(pairs[pairs >= 0], return_counts=True)
            if not len(values) or counts.max() < max(4, len(symbols) // 1000):
                break
            pair = int(values[counts.argmax()])
            places = np.flatnonzero(pairs == pair)
            if pair >> 32 == pair & 0xFFFFFFFF:  # aaa holds the pair twice, but only one can be replaced
                fresh = np.ones(len(places), dtype=bool)
                fresh[1:] = np.diff(places) > 1
                order = np.arange(len(places))
                places = places[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]
            symbols[places] = self.rule(pair >> 32, pair & 0xFFFFFFFF)
            symbols = np.delete(symbols, places + 1)
        return symbols

    def cheapest(self, sequences: list[np.ndarray]) -> list[tuple[int, str]]:
        """Cost and edits of each symbol sequence, in the initials of keep, retag (R), delete and insert."""
        if len(self.rules) > self.MOST_RULES:
            self.clear()
        parted = np.concatenate([part for sequence in sequences for part in (sequence, [-1])])
        symbols = self.compress(parted)
        results, begin = [], 0
        for end in np.flatnonzero(symbols < 0).tolist():
            row = symbols[begin:end].tolist()
            while len(row) > 1:  # joined in halves, so ropes stay shallow
                row = [self.rule(*row[i : i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)]
            edits = times(self.matrices[row[0]], INSERTIONS)[START] if row else INSERTIONS[START]
            best = None
            for state in COMPLETE:
                if edits[state] is not None and _better(edits[state], best):
                    best = edits[state]
            results.append((best[0], "".join(rope_parts(best[1]))))
            begin = end + 1
        return results


# Turns in order.


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with what orders them: their number (nulls first), then role and text."""
    text = F.coalesce("text", F.lit(""))
    return conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        F.substring(text, 1, 32).alias("opening"),
        F.md5(text).alias("digest"),
    )


ORDER = ["turn", "role", "opening", "digest"]


def _faults(turns: DataFrame) -> DataFrame:
    """Turns without their texts, with the first fault of each; all turns of a conversation are in one partition."""
    trimmed = F.rtrim("text", F.lit(WHITE))
    complete = F.right(trimmed, F.lit(1)).isin(".", "!", "?")
    slim = turns.select("conv_id", *ORDER, (trimmed == "").alias("blank"), complete.alias("complete")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), 1).when(seen, 2).when(~F.col("complete"), 3).otherwise(0)
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    return slim.withColumns({"fault": fault, "initial": role}).sortWithinPartitions("conv_id", *ORDER)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Consecutive rows of one conversation, with its id."""
    if batch.num_rows:
        ends = pc.run_end_encode(batch.column("conv_id"))
        begin = 0
        for conv_id, end in zip(ends.values.to_pylist(), ends.run_ends.to_pylist(), strict=True):
            yield conv_id, batch.slice(begin, end - begin)
            begin = end


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

_BLOCK = 1 << 16


class _Sequence:
    """What is kept of one conversation while its turns stream by."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.symbols: list[np.ndarray] = []
        self.first = self.last = None
        self.numbers = 0

    def add(self, rows: pa.RecordBatch, codes: np.ndarray) -> None:
        self.symbols.append(codes)
        numbers = rows.column("turn").drop_null().to_numpy()
        if len(numbers):
            self.numbers += int(np.count_nonzero(np.diff(numbers))) + (self.last is None or numbers[0] != self.last)
            self.first = numbers[0] if self.first is None else self.first
            self.last = numbers[-1]


def _report(sequences: list[_Sequence], grammar: Grammar) -> Iterator[tuple]:
    symbols = [np.concatenate(s.symbols) for s in sequences]
    legal = np.zeros((4, 4), dtype=bool)
    for pair in LEGAL_PAIRS:
        legal["sua?".index(pair[0]), "sua?".index(pair[1])] = True
    for sequence, codes, (cost, audit) in zip(sequences, symbols, grammar.cheapest(symbols), strict=True):
        gaps = 0 if sequence.first is None else int(sequence.last) - int(sequence.first) + 1 - sequence.numbers
        roles, faults = codes // len(FAULTS), np.bincount(codes % len(FAULTS), minlength=len(FAULTS)).tolist()
        illegal = int(np.count_nonzero(~legal[roles[:-1], roles[1:]]))
        yield (sequence.conv_id, gaps, *faults[1:], illegal, cost, audit)


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it and its cheapest edits.

    ``conversations`` has the columns conv_id, turn, role and text, a row a
    turn; others are ignored. Rows follow their turn number, nulls first, then
    role and text; rows without a conversation's id form one conversation. A
    null role or text counts as an empty one. Columns: gaps, numbers missing
    between the first and the last turn; blank, duplicate and truncated turns,
    each counted under its first fault; illegal, neighbours whose roles may not
    follow each other; cost; and audit, the edits' initials in order: (K)eep,
    (R)ole changed, (D)elete, (I)nsert.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(field.split()[0] for field in REPORT.split(", "))]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, waiting, held = Grammar(), [], 0

        def flush(sequences: list[_Sequence]) -> pa.RecordBatch:
            columns = zip(*_report(sequences, grammar), strict=True)
            types = [ids, *[pa.int64()] * 6, pa.string()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        ids = None
        for batch in batches:
            ids = batch.schema.field("conv_id").type
            for conv_id, rows in _runs(batch):
                if not waiting or waiting[-1].conv_id != conv_id:
                    if held > _BLOCK:
                        yield flush(waiting)
                        waiting, held = [], 0
                    waiting.append(_Sequence(conv_id))
                roles = pc.index_in(rows.column("initial"), pa.array(list("sua?"))).to_numpy()
                waiting[-1].add(rows, roles.astype(np.int8) * len(FAULTS) + rows.column("fault").to_numpy().astype(np.int8))
                held += rows.num_rows
        if waiting:
            yield flush(waiting)

    turns = _faults(_turns(conversations)).select("conv_id", "turn", "initial", "fault")
    return turns.mapInArrow(plan, f"conv_id {id_type}, {REPORT}")


def _edited(rows: Iterator[tuple[str, str]], audit: Iterator[str], state: int, place: int) -> Iterator[tuple[int, int, str, str]]:
    """(state, place, role, text) after each turn that the edits leave; stops when an edit needs a row that is not there yet."""
    for edit in audit:
        if edit == "I":
            role, text = "", ""
        else:
            role, text = next(rows)
        if edit == "D":
            continue
        if edit == "K":
            state = STEPS[state, role[:1]]
        else:
            letter = "a" if state == USER else "u"
            role, state = ROLE_NAMES[letter], STEPS[state, letter]
        place += 1
        yield state, place, role, text


def repair(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, turn, role, text), numbered from 0.

    ``plans`` comes from :func:`plan_repairs` over the same rows. Each
    conversation's edits are sorted ahead of its turns, so a task reads both in
    one pass. The turns of a conversation leave it together and in order. A
    conversation whose turns are all deleted has no rows.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    turns = _turns(conversations)
    edits = plans.select("conv_id", F.col("audit"))
    rows = turns.withColumn("audit", F.lit(None).cast("string")).unionByName(edits, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place = "", 0, START, -1
        for batch in batches:
            out: list[tuple] = []
            for conv_id, run in _runs(batch):
                roles, texts = run.column("role").to_pylist(), run.column("text").to_pylist()
                given = run.column("audit")[0].as_py()
                if given is not None:
                    audit, at, state, place = given, 0, START, -1
                    roles, texts = roles[1:], texts[1:]
                end = _reach(audit, at, len(roles))
                for state, place, role, text in _edited(zip(roles, texts), iter(audit[at:end]), state, place):
                    out.append((conv_id, place, role, text))
                at = end
            if out:
                columns = zip(*out, strict=True)
                types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "turn", "role", "text"])

    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(apply, f"conv_id {id_type}, turn long, role string, text string")


def _reach(audit: str, at: int, rows: int) -> int:
    """Where the edits of the next ``rows`` turns end; insertions after the last of them belong to it."""
    while at < len(audit) and (rows or audit[at] == "I"):
        rows -= audit[at] != "I"
        at += 1
    return at


def digest_turns(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a hash of each conversation's ``role:text`` lines.

    Takes the rows as :func:`repair` leaves them, so texts are hashed as they
    stream by and not shuffled again.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def hashes(batch: pa.RecordBatch, done: list[tuple]) -> pa.RecordBatch:
        ids = pa.array([conv_id for conv_id, _ in done], batch.schema.field("conv_id").type)
        return pa.record_batch([ids, pa.array([made.hexdigest() for _, made in done], pa.string())], names=["conv_id", "repaired_sha256"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, run in _runs(batch):
                turns, roles, texts = (run.column(c).to_pylist() for c in ("turn", "role", "text"))
                if turns[0] == 0:
                    done += [current] if current else []
                    current = (conv_id, hashlib.sha256())
                for place, role, text in zip(turns, roles, texts, strict=True):
                    current[1].update(f"\n{role}:{text}"[not place :].encode())
            yield hashes(batch, done)
        if current:
            yield hashes(batch, [current])

    return repaired.mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """:func:`plan_repairs` with a hash of each repaired conversation; an empty one has that of an empty text."""
    checkpoint_dir(conversations.sparkSession)
    plans = plan_repairs(conversations).checkpoint()
    hashes = digest_turns(repair(conversations, plans))
    empty = F.lit(hashlib.sha256().hexdigest())
    same = plans["conv_id"].eqNullSafe(hashes["conv_id"])
    return plans.join(hashes, same, "left").select(*[plans[c] for c in plans.columns], F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))

