"""Repair the structure of conversations with the cheapest edits.

After a repair, a conversation is empty, or an optional system message and then
turns of user and assistant. Each message is kept, given another role or
deleted, and empty ones can be inserted. The best edits are a shortest path
whose state is the role last written, found from the end backwards.

A conversation can be of any length, so its messages are sorted across
partitions and cut into pieces that are searched at the same time. A piece
starts from guessed costs at its end. It is searched again when the piece
behind it turns out to give others. Only differences between costs matter to
the choice of edits, so this ends as soon as they agree up to a constant, which
takes a few messages as a rule. Pieces travel as one letter for each message.

If no message of a very long conversation is from a user or an assistant, costs
at its end can matter everywhere, and the search takes a pass for every piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.llm.texts import slices
from lineagewave.operators.graph import ranked
from lineagewave.session import cut, cut_observed, map_arrow

RETAG = INSERT = TRUNCATED = 3
DELETE = 4
PIECE_ROWS = 50_000
WHITE = " \t\n\v\f\r"

# What was last written: nothing, a system, a user or an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
#: Where a message with this initial may stand, and what is last written then.
ALLOWED = {"s": ((START,), SYSTEM), "u": ((START, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
#: Cost of completing a conversation at its end.
AT_END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]


def _edits(step: str, after: Costs, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with one message: edit, cost to the end, and new state."""
    late = TRUNCATED if step.isupper() else 0
    states, written = ALLOWED.get(step.lower(), ((), START))
    keep = [("K", late + after[written], written)] if state in states else []
    return [("D", DELETE + after[state], state), *keep, ("R", RETAG + late + after[FOLLOWS[state]], FOLLOWS[state])]


@lru_cache(maxsize=None)
def _before(step: str, after: Costs) -> Costs:
    """Costs to the end from before a message, for each state."""
    direct = [min(cost for _, cost, _ in _edits(step, after, state)) for state in range(4)]
    return tuple(min(direct[q], INSERT + direct[FOLLOWS[q]], 2 * INSERT + direct[FOLLOWS[FOLLOWS[q]]]) for q in range(4))


@lru_cache(maxsize=None)
def differences(step: str, after: Costs) -> Costs:
    """As ``_before``, less the smallest of the costs."""
    costs = _before(step, after)
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=None)
def least_edits(step: str, after: Costs, state: int) -> tuple[str, int, int]:
    """The first in alphabetical order of the cheapest edits up to a message; their cost and the new state."""
    costs = _before(step, after)
    ways = {edit: (cost, new) for edit, cost, new in _edits(step, after, state)}
    for edit in "DIKR":
        if edit == "I" and costs[state] == INSERT + costs[FOLLOWS[state]]:
            edits, cost, new = least_edits(step, after, FOLLOWS[state])
            return "I" + edits, INSERT + cost, new
        if edit in ways and ways[edit][0] == costs[state]:
            cost, new = ways[edit]
            return edit, cost - after[new], new
    raise AssertionError("one of the edits has the least cost")


def search(steps: str, after: Costs, known: tuple[Costs, Costs] | None = None) -> Costs:
    """Cost differences before a piece, given those behind it.

    ``known`` holds both of an earlier search; the new one ends where it meets that.
    """
    other = known[0] if known else None
    for step in reversed(steps):
        if after == other:
            return known[1]
        after = differences(step, after)
        other = other and differences(step, other)
    return after


def _messages(conversations: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    conv, turn, role, text = (conversations[c] for c in columns)
    blank = F.lit("")
    rows = conversations.select(conv.alias("conv"), turn.alias("turn"), F.coalesce(role, blank).alias("role"), F.coalesce(text, blank).alias("text"))
    return rows.withColumn("digest", F.unhex(F.md5("text")))


def _faults(messages: DataFrame) -> DataFrame:
    """Different messages of each turn, how often each occurs and the first fault of the first: ``b``, ``d``, ``t`` or ``.``."""
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", "b").when(last.isin(".", "!", "?"), ".").otherwise("t")
    found = cut(messages.groupBy("conv", "turn", "role", "digest", fault.alias("fault")).agg(F.count(F.lit(1)).alias("n")))
    # Few messages recur in other turns; the cut lets Spark split a hot one in the join.
    again = found.groupBy("conv", "role", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("turns"))
    again = cut(again.where("turns > 1")).select(*[F.col(c).alias(f"_{c}") for c in ("conv", "role", "digest", "first")])
    same = F.expr("conv <=> _conv and role = _role and digest = _digest")
    repeated = F.expr("fault <> 'b' and _first is not null and not (turn <=> _first.turn)")
    return found.join(again, same, "left").withColumn("fault", F.when(repeated, "d").otherwise(F.col("fault"))).select(found.columns)


def _pieces(faults: DataFrame, piece_rows: int) -> DataFrame:
    """Sorted runs of messages of one conversation, as the initials of their roles and their faults."""
    order = ["conv", "turn", "role", "digest"]
    kinds = {c: faults.schema[c].dataType.simpleString() for c in ("conv", "turn")}
    schema = f"conv {kinds['conv']}, place bigint, initials string, faults string, steps string, first {kinds['turn']}, last {kinds['turn']}, turns bigint"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, piece = TaskContext.get().partitionId() << 33, None

        def finished() -> pa.RecordBatch:
            initials, found = "".join(piece["initials"]), "".join(piece["faults"])
            steps = "".join(i.upper() if f == "t" else i for i, f in zip(initials, found) if f in ".t")
            row = piece | {"initials": initials, "faults": found, "steps": steps}
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in arrow], schema=arrow)

        for part in slices(batches):
            types = {f.name: f.type for f in part.schema}
            arrow = pa.schema(
                [("conv", types["conv"]), ("place", pa.int64()), *[(c, pa.string()) for c in ("initials", "faults", "steps")]]
                + [("first", types["turn"]), ("last", types["turn"]), ("turns", pa.int64())]
            )
            for conv, turn, role, fault, n in zip(*(part.column(c).to_pylist() for c in ("conv", "turn", "role", "fault", "n"))):
                if piece and (piece["conv"] != conv or len(piece["initials"]) >= piece_rows):
                    yield finished()
                    piece = None
                if piece is None:
                    place += 1
                    piece = {"conv": conv, "place": place, "initials": [], "faults": [], "first": turn, "last": None, "turns": 0}
                piece["initials"].append((role[:1] if role[:1] in ALLOWED else "o") * n)
                piece["faults"].append(fault + ("b" if fault == "b" else "d") * (n - 1))
                if turn is not None and turn != piece["last"]:
                    piece["first"] = turn if piece["first"] is None else piece["first"]
                    piece["last"] = turn
                    piece["turns"] += 1
        if piece:
            yield finished()

    return cut(map_arrow(faults.repartitionByRange(*order).sortWithinPartitions(*order), run, schema))


def _costs_behind(pieces: DataFrame) -> DataFrame:
    """``(place, after)``: the cost differences behind every piece that leaves a choice."""
    kind = pieces.schema["conv"].dataType.simpleString()
    schema = f"no bigint, conv {kind}, place bigint, steps string, after array<int>, before array<int>, changed boolean"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            after, before, changed = [], [], []
            for steps, old_after, old_before, behind in zip(*(part.column(c).to_pylist() for c in ("steps", "after", "before", "behind"))):
                known = (tuple(old_after), tuple(old_before)) if old_after else None
                after.append(tuple(behind or AT_END))
                before.append(search(steps, after[-1], known))
                changed.append(not known or before[-1] != known[1])
            ints = pa.list_(pa.int32())
            columns = [*part.select(["no", "conv", "place", "steps"]).columns, pa.array(after, ints), pa.array(before, ints), pa.array(changed)]
            yield pa.RecordBatch.from_arrays(columns, ["no", "conv", "place", "steps", "after", "before", "changed"])

    unknown = F.lit(None).cast("array<int>")
    state = ranked(pieces.where("steps <> ''").select("conv", "place", "steps"), ["place"], "no").withColumns({"after": unknown, "before": unknown})
    behind, changed = state.withColumn("behind", unknown), 1
    while changed:
        step = map_arrow(behind.select("no", "conv", "place", "steps", "after", "before", "behind"), run, schema)
        state, seen = cut_observed(step, "repair", changed=F.count_if("changed"))
        changed = int(seen["changed"])
        following = state.select((F.col("no") - 1).alias("no"), F.col("conv").alias("_conv"), F.col("before").alias("behind"))
        behind = state.join(following, "no", "left").withColumn("behind", F.expr("if(conv <=> _conv, behind, null)"))
    return state.select("place", "after")


def find_repairs(
    conversations: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """The faults of every conversation and the cheapest edits that repair it.

    Messages are taken by turn, those without one first; messages of one turn
    by role and then by a hash of the text. The first fault of a message counts:
    ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no
    mark at the end). ``gaps`` counts missing turns, ``illegal`` pairs of roles
    that can't follow each other. ``audit`` has a letter for each edit, in order:
    Keep (free), Retag to user or assistant (3), Delete (4; always for blank and
    duplicate messages) and Insert (3). A truncated message that stays costs 3.
    Of equally cheap edits, the first in alphabetical order is taken.

    Null texts are blank, and a null role is none of the three. Rows without a
    conversation form one of their own. An empty table gives none.
    """
    pieces = _pieces(_faults(_messages(conversations, (conv_col, turn_col, role_col, text_col))), piece_rows)
    rows = pieces.join(_costs_behind(pieces), "place", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = pieces.schema["conv"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, conv_type = None, None

        def finished() -> pa.RecordBatch:
            missing = AT_END[total["state"]]
            total["audit"].append("I" * (missing // INSERT))
            total["cost"] += missing
            if total["last"] is not None:
                total["gaps"] = int(total["last"] - total["first"]) + 1 - total["turns"]
            row = [pa.array([total["conv"]], conv_type), *[pa.array([total[c]], pa.int64()) for c in counts], pa.array(["".join(total["audit"])])]
            return pa.RecordBatch.from_arrays(row, ["conv", *counts, "audit"])

        for part in slices(batches):
            conv_type = part.column("conv").type
            for piece in part.to_pylist():
                if total and total["conv"] != piece["conv"]:
                    yield finished()
                    total = None
                if total is None:
                    total = dict.fromkeys(counts, 0) | {"conv": piece["conv"], "audit": [], "state": START, "first": None, "last": None, "turns": 0, "initial": ""}
                found, initials = piece["faults"], total["initial"] + piece["initials"]
                for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t")):
                    total[name] += found.count(letter)
                total["illegal"] += sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                total["initial"] = initials[-1:]
                if piece["last"] is not None:
                    total["turns"] += piece["turns"] - (piece["first"] == total["last"])
                    total["first"] = piece["first"] if total["first"] is None else total["first"]
                    total["last"] = piece["last"]
                edits, cost, total["state"] = trace(piece["steps"], tuple(piece["after"] or AT_END), total["state"])
                total["audit"].append("".join("D" if f in "bd" else next(edits) for f in found))
                total["cost"] += cost + DELETE * (found.count("b") + found.count("d"))
        if total:
            yield finished()

    schema = f"conv {kind}, {', '.join(f'{c} bigint' for c in counts)}, audit string"
    return map_arrow(rows.repartition("conv").sortWithinPartitions("conv", "place"), run, schema).withColumnRenamed("conv", conv_col)


def trace(steps: str, after: Costs, state: int) -> tuple[Iterator[str], int, int]:
    """The least edits of a piece that begins in ``state``; their cost and the state behind it."""
    behind = []
    for step in reversed(steps):
        behind.append(after)
        after = differences(step, after)
    edits, total = [], 0
    for step, costs in zip(steps, reversed(behind)):
        found, cost, state = least_edits(step, costs, state)
        edits.append(found)
        total += cost
    return iter(edits), total, state


def apply_repairs(
    conversations: DataFrame,
    repairs: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """All messages with the edit each gets: ``(<conv_col>, edit, <role_col>, <text_col>)``.

    Deleted messages are rows with the edit ``D``; the others are the repaired
    conversation. Rows of a conversation are in one partition and in order, and
    pass through in small batches, however many there are.
    """
    audits = repairs.select(
        F.col(conv_col).alias("conv"), F.lit(None).cast(conversations.schema[turn_col].dataType).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text")
    )
    audits = audits.withColumns({"digest": F.lit(None).cast("binary"), "message": F.lit(False)})
    messages = _messages(conversations, (conv_col, turn_col, role_col, text_col)).withColumn("message", F.lit(True))
    rows = audits.unionByName(messages).repartition("conv").sortWithinPartitions("conv", "message", "turn", "role", "digest")
    names = ["conv", "edit", "role", "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state = None, "", 0, START
        for part in slices(batches):
            out = []
            for new_conv, message, role, text in zip(*(part.column(c).to_pylist() for c in ("conv", "message", "role", "text"))):
                if message:
                    edit = audit[at]
                    if edit == "K":
                        state = ALLOWED[role[0]][1]
                    elif edit == "R":
                        state = FOLLOWS[state]
                        role = ROLES[state]
                    out.append((conv, edit, role, text))
                    at += 1
                else:
                    conv, audit, at, state = new_conv, text, 0, START
                while audit[at : at + 1] == "I":
                    state = FOLLOWS[state]
                    out.append((conv, "I", ROLES[state], ""))
                    at += 1
            types = [part.column("conv").type, pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, types)], names)

    kind = messages.schema["conv"].dataType.simpleString()
    edited = map_arrow(rows.select("conv", "message", "role", "text"), run, f"conv {kind}, edit string, role string, text string")
    return edited.withColumnsRenamed({"conv": conv_col, "role": role_col, "text": text_col})
