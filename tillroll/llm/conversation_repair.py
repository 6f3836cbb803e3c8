"""The cheapest repair of the turn structure of chat conversations.

A sound conversation has an optional system turn, then user and assistant
turns by turns, or no turns at all. Rows are kept, given another role or
deleted, and empty turns are added, so that a conversation becomes sound at
least cost.

Each row is a symbol: its role and its fault. What a run of rows costs between
any two states of the role pattern is a small table, and the table of two runs
in a row is the min-plus product of theirs. Pairs of symbols that recur in many
conversations become rules (Re-Pair), whose tables are worked out once. A table
names its edits by ropes, so a rule's edits are never copied, only referred to.
Long conversations are cut into pieces that are worked out apart.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillroll.llm.rows import numbered
from tillroll.scratch import ScratchTables

#: Rows of one conversation that one table covers, at most.
PIECE_ROWS = 1024
WHITE_SPACE = " \t\n\x0b\f\r"

# States of the role pattern: no turn yet, after the system, a user, the assistant.
STATES = range(4)
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SOUND = (0, 3)

# Symbols: the role's initial (o: any other) for rows without fault, for truncated rows, and for rows to delete.
LETTERS = ("suao", "SUAO", "1234")
FAULTY = 2
SYMBOLS = {symbol: (initial, fault) for fault, letters in enumerate(LETTERS) for initial, symbol in zip(LETTERS[0], letters, strict=True)}

# Edits, in the order in which they are preferred when costs are equal, and their initials.
EDITS, INITIALS = "012345", "DIIKRR"
DELETE, ADD_USER, ADD_ASSISTANT, KEEP, MAKE_USER, MAKE_ASSISTANT = EDITS
ADD, MAKE = {"u": ADD_USER, "a": ADD_ASSISTANT}, {"u": MAKE_USER, "a": MAKE_ASSISTANT}
DELETE_COST, MAKE_COST, ADD_COST, TRUNCATED_COST = 3, 2, 2, 1
#: A row has fewer edits: itself, and turns added before and after it.
MOST_EDITS = 8

#: A text, or two ropes one after the other.
Rope = str | tuple
#: For each state before the rows: the states after them, with the cost and the edits that lead there.
Table = list[dict[int, tuple[int, Rope]]]


def spelled(rope: Rope) -> str:
    """The text of a rope."""
    parts, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, tuple):
            waiting += part[::-1]
        else:
            parts.append(part)
    return "".join(parts)


def comes_before(one: Rope, other: Rope) -> bool:
    """Whether ``one`` spells the smaller text; parts that both share at the same place are skipped unread."""
    left, right = [one], [other]
    while left and right:
        a, b = left.pop(), right.pop()
        if a is b:
            continue
        if isinstance(a, tuple) or isinstance(b, tuple):
            left += a[::-1] if isinstance(a, tuple) else [a]
            right += b[::-1] if isinstance(b, tuple) else [b]
            continue
        shared = min(len(a), len(b))
        if a[:shared] != b[:shared]:
            return a < b
        left += [a[shared:]] * (len(a) > shared)
        right += [b[shared:]] * (len(b) > shared)
    return bool(right)


def cheapest(options: Iterable[tuple[int, int, Rope]]) -> dict[int, tuple[int, Rope]]:
    """The best way to each state, of (state, cost, edits)."""
    best: dict[int, tuple[int, Rope]] = {}
    for state, cost, edits in options:
        known = best.get(state)
        if known is None or cost < known[0] or cost == known[0] and comes_before(edits, known[1]):
            best[state] = cost, edits
    return best


def then(first: Table, second: Table) -> Table:
    """The min-plus product: both runs of rows, one after the other."""
    return [
        cheapest(
            (state, cost + more, (edits, rest))
            for middle, (cost, edits) in ways.items()
            for state, (more, rest) in second[middle].items()
        )
        for ways in first
    ]


def _additions() -> Table:
    """The fewest added turns between any two states."""
    table: Table = [{state: (0, "")} for state in STATES]
    for ways in table:
        waiting = list(ways)
        for state in waiting:
            for role, after in FOLLOWING[state].items():
                if role in ADD and after not in ways:
                    ways[after] = ways[state][0] + ADD_COST, ways[state][1] + ADD[role]
                    waiting.append(after)
    return table


ADDITIONS = _additions()


def symbol_table(symbol: str) -> Table:
    """One row, and the turns added before it."""
    initial, fault = SYMBOLS[symbol]
    edits: Table = []
    for state in STATES:
        ways = [(state, DELETE_COST, DELETE)]
        if fault != FAULTY:
            for role, after in FOLLOWING[state].items():
                if role == initial:
                    ways.append((after, TRUNCATED_COST * fault, KEEP))
                elif role in MAKE:
                    ways.append((after, TRUNCATED_COST * fault + MAKE_COST, MAKE[role]))
        edits.append(cheapest(ways))
    return then(ADDITIONS, edits)


def tables_of(sequences: Iterable[str]) -> dict[str, Table]:
    """The table of each sequence of symbols; pairs that recur become rules and are worked out once.

    Every pass replaces the pairs that occur more than once, and of two that
    overlap the more frequent one.
    """
    tables: dict = {}
    rules: dict[tuple, tuple] = {}
    short = {sequence: list(sequence) for sequence in dict.fromkeys(sequences)}
    for symbol in set().union(*short):
        tables[symbol] = symbol_table(symbol)
    while True:
        counts = Counter(pair for symbols in short.values() for pair in pairwise(symbols))
        if not counts or max(counts.values()) < 2:
            break
        for sequence, symbols in short.items():
            replaced, at = [], 0
            while at < len(symbols):
                pair = tuple(symbols[at : at + 2])
                if counts[pair] > 1 and counts[pair] >= counts[tuple(symbols[at + 1 : at + 3])]:
                    if pair not in rules:
                        rules[pair] = (len(rules),)
                        tables[rules[pair]] = then(tables[pair[0]], tables[pair[1]])
                    replaced.append(rules[pair])
                    at += 2
                else:
                    replaced.append(symbols[at])
                    at += 1
            short[sequence] = replaced
    return {sequence: reduce(then, (tables[symbol] for symbol in symbols)) for sequence, symbols in short.items()}


def _work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add its table to each piece, as costs and edits from state to state."""
    for batch in batches:
        sequences = batch["symbols"].to_pylist()
        tables = {
            sequence: [table[before].get(after, (None, "")) for before in STATES for after in STATES]
            for sequence, table in tables_of(sequences).items()
        }
        flat = {sequence: ([c for c, _ in ways], [spelled(e) for _, e in ways]) for sequence, ways in tables.items()}
        costs = pa.array([flat[sequence][0] for sequence in sequences], pa.list_(pa.int64()))
        edits = pa.array([flat[sequence][1] for sequence in sequences], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([*batch.columns, costs, edits], [*batch.schema.names, "costs", "edits"])


def _choose(schema: pa.Schema):
    """For each piece, the edits of its conversation's cheapest repair; pieces come sorted.

    The cost and the neighbours whose roles can't follow each other are those
    of the whole conversation, and stand with its first piece.
    """

    def repaired(conversation, starts: list[int], ways: dict, illegal: int) -> list[tuple]:
        cost, (edits, added) = cheapest(
            (0, cost + more, (edits, rest))
            for state, (cost, edits) in ways.items()
            for end, (more, rest) in ADDITIONS[state].items()
            if end in SOUND
        )[0]
        found = []
        for start in reversed(starts):
            edits, own = edits
            found.append((conversation, start, own + added, 0, 0))
            added = ""
        found[-1] = (*found[-1][:3], cost, illegal)
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        conversation, starts, ways, last, illegal = None, [], {}, "", 0
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("conversation", "start", "symbols", "costs", "edits"))
            for name, start, symbols, costs, edits in zip(*columns, strict=True):
                if name != conversation or not starts:
                    if starts:
                        done += repaired(conversation, starts, ways, illegal)
                    conversation, starts, ways, last, illegal = name, [], {0: (0, "")}, "", 0
                cells = iter(zip(costs, edits, strict=True))
                table = [{after: cell for after in STATES if (cell := next(cells))[0] is not None} for _ in STATES]
                ways = then([ways], table)[0]
                starts.append(start)
                initials = [SYMBOLS[symbol][0] for symbol in last + symbols]
                illegal += sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
                last = symbols[-1]
            yield _batch(done, schema)
            done.clear()
        if starts:
            yield _batch(repaired(conversation, starts, ways, illegal), schema)

    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def repair_conversations(rows: DataFrame, scratch: ScratchTables) -> tuple[DataFrame, DataFrame]:
    """The audit of each conversation, and its turns after the repair.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken in order, null ones first, and rows of one turn in
    the order of the table. A row is blank without a text other than white
    space, a duplicate when its conversation has its role and text earlier, and
    truncated when its text doesn't end in ``.``, ``!`` or ``?``; its first fault
    counts. Blank rows and duplicates are always deleted. Roles count by their
    initial; a null or unknown one must be changed. Null ids are a
    conversation of their own. A table without rows gives none.

    Audit: ``conv_id``, ``gaps`` (turn numbers left out; null if they exceed a
    long), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose
    roles can't follow each other), ``cost`` and ``audit``, the initials of the
    cheapest edits (Keep, Rerole, Delete, Insert); of several cheapest ones the
    first by the alphabet. Turns: ``conv_id``, ``position`` (in order, with
    gaps), ``turn``, ``role``, ``text`` and ``edit``; added turns have no number and
    an empty text.
    """
    stored = numbered(rows.select("conv_id", "turn", "role", "text"), scratch)
    text, role = F.coalesce("row.text", F.lit("")), F.col("row.role")
    ending = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    marks = stored.select(
        "row_id", F.col("row.conv_id").alias("conversation"), F.col("row.turn").alias("turn"),
        F.coalesce(F.substring(role, 1, 1), F.lit("")).alias("initial"), ending.alias("ending"),
        F.sha2(F.to_json(F.struct("row.role", "row.text"), {"ignoreNullFields": "false"}), 256).alias("content"),
    )
    # The smallest of equal rows, taken with an aggregate: one text may fill a large part of a conversation.
    first = marks.groupBy("conversation", "content").agg(F.min(F.struct("turn", "row_id"))["row_id"].alias("row_id"))
    fault = (
        F.when(F.col("ending") == "", "blank").when(F.col("seen").isNull(), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    faulty = scratch.store(
        marks.join(first.select("row_id", F.lit(True).alias("seen")), "row_id", "left")
        .select("row_id", "conversation", "turn", "initial", fault.alias("fault"))
    )
    pieces = scratch.store(_pieces(faulty))
    conversation_type = faulty.schema["conversation"]
    table_type = StructType([
        *pieces.select("conversation", "start", "symbols").schema,
        StructField("costs", ArrayType(LongType())), StructField("edits", ArrayType(StringType())),
    ])
    choice_type = StructType([conversation_type, *(StructField(name, kind) for name, kind in (
        ("start", LongType()), ("edits", StringType()), ("cost", LongType()), ("illegal", LongType())))])
    chosen = scratch.store(
        pieces.select("conversation", "start", "symbols").mapInArrow(_work_out, table_type)
        .repartition("conversation").sortWithinPartitions("conversation", "start")
        .mapInArrow(_choose(to_arrow_schema(choice_type)), choice_type)
    )
    return _audits(faulty, chosen), _repaired(stored, pieces, chosen)


def _pieces(faulty: DataFrame) -> DataFrame:
    """Rows in order, in pieces of at most ``PIECE_ROWS``: ``conversation``, ``start``, ``symbols`` and ``row_ids``.

    Rows are sorted over the whole cluster, so one long conversation spreads over many tasks.
    """
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = (
        F.when(F.col("fault").isin("blank", "duplicate"), F.translate(role, LETTERS[0], LETTERS[FAULTY]))
        .when(F.col("fault") == "truncated", F.translate(role, LETTERS[0], LETTERS[1])).otherwise(role)
    )
    order = ["conversation", "turn", "row_id"]
    placed = faulty.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conversation", "row_id", symbol.alias("symbol"), F.monotonically_increasing_id().alias("place")
    )
    members = F.array_sort(F.collect_list(F.struct("place", "symbol", "row_id")))
    return (
        placed.groupBy("conversation", F.floor(F.col("place") / PIECE_ROWS).alias("piece")).agg(members.alias("rows"))
        .select("conversation", F.col("rows")[0]["place"].alias("start"),
                F.array_join("rows.symbol", "").alias("symbols"), F.col("rows.row_id").alias("row_ids"))
    )


def _audits(faulty: DataFrame, chosen: DataFrame) -> DataFrame:
    span = F.try_add(F.try_subtract(F.max("turn"), F.min("turn")), F.lit(1))
    counts = faulty.groupBy("conversation").agg(
        F.when(F.count("turn") == 0, 0).otherwise(F.try_subtract(span, F.count_distinct("turn"))).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
    )
    edits = F.array_join(F.array_sort(F.collect_list(F.struct("start", "edits")))["edits"], "")
    costs = chosen.groupBy(F.col("conversation").alias("conv_id")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.translate(edits, EDITS, INITIALS).alias("audit"),
    )
    return counts.join(costs, F.col("conversation").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )


def _repaired(stored: DataFrame, pieces: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row for each turn that the edits keep, change or add."""
    own = F.regexp_extract_all("edits", F.lit(f"[{ADD_USER}{ADD_ASSISTANT}]*[{DELETE}{KEEP}-{MAKE_ASSISTANT}]"), F.lit(0))
    after = F.regexp_extract("edits", f"[{ADD_USER}{ADD_ASSISTANT}]*$", 0)
    rows = (
        pieces.join(chosen.select("start", "edits"), "start")
        .select("start", F.size("row_ids").alias("rows"), after.alias("after"), F.posexplode(F.arrays_zip("row_ids", own.alias("own"))))
        .select(
            (F.col("start") + F.col("pos")).alias("place"), F.col("col.row_ids").alias("row_id"),
            F.concat("col.own", F.when(F.col("pos") == F.col("rows") - 1, F.col("after")).otherwise("")).alias("edits"),
        )
    )
    edited = rows.join(stored, "row_id").select("row", "place", F.posexplode(F.split("edits", ""))).where(F.col("col") != DELETE)
    edit, added = F.col("col"), F.col("col").isin(ADD_USER, ADD_ASSISTANT)
    return edited.select(
        "row.conv_id", (F.col("place") * MOST_EDITS + F.col("pos")).alias("position"),
        F.when(~added, F.col("row.turn")).alias("turn"),
        F.when(edit.isin(ADD_USER, MAKE_USER), "user").when(edit.isin(ADD_ASSISTANT, MAKE_ASSISTANT), "assistant")
        .otherwise(F.col("row.role")).alias("role"),
        F.when(added, "").otherwise(F.col("row.text")).alias("text"),
        F.when(added, "insert").when(edit == KEEP, "keep").otherwise("rerole").alias("edit"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the ``sha256`` of each conversation's ``role:text`` lines, in order of ``position``.

    One digest depends on all its lines in order, so one task reads a
    conversation; it holds one batch of rows at a time. Null roles and texts
    count as empty.
    """
    lines = turns.select("conv_id", "position", F.concat_ws(":", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("line"))
    result = StructType([turns.schema["conv_id"], StructField("sha256", StringType())])
    schema = to_arrow_schema(result)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None
        for batch in batches:
            done = []
            for name, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if state is None or name != conversation:
                    if state:
                        done.append((conversation, state.hexdigest()))
                    conversation, state = name, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
            yield _batch(done, schema)
        if state:
            yield _batch([(conversation, state.hexdigest())], schema)

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(digest, result)
