"""Conversation structure repair: the cheapest edits that make turns alternate.

A conversation is sound when an optional system turn comes first and then users and
assistants alternate, the assistant last. Turns without text and exact repeats of an
earlier turn must go. Deleting a turn costs 3, giving it another role or inserting an empty one
2, and every turn that stays though its text breaks off costs 1.

The edits are found by depth-first branch and bound. A bound for every suffix of the
conversation, an incumbent and, for each turn and last role, the least cost seen so far cut
off prefixes that cannot win. Edits are tried in the order of their letters, so of equally cheap
ones the first in ASCII order is found first, and stays.

Turns go by number, null first, then by role and text. A null role or text counts as one space, a null
conversation id is a conversation of its own, and repeated rows are repeated turns. An
empty table gives an empty result. One task reads a conversation as a stream: it holds one
turn's text and, for the turns of the conversation, a letter and a hash each.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.session import ship_package, stage_table

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
UNFINISHED = 1
# What stands last: nothing, a system turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
LAST = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
WHITE = " \t\n\v\f\r"
NEVER = 1 << 60
OUTPUT_ROWS = 4096


def follower(last: int) -> int:
    """The role that a turn gets after ``last`` when it is inserted or changed."""
    return ASSISTANT if last == USER else USER


def fits(initial: str, last: int) -> bool:
    """Whether a turn may keep its role after ``last``."""
    return LAST.get(initial) == follower(last) or (initial == "s" and last == START)


def suffix_bounds(turns: str) -> list[int]:
    """For each suffix the least cost of repairing it, whatever stands before it.

    The true cost of a suffix is at most two insertions higher, so few prefixes are ever
    reopened and the search takes time in proportion to the turns.
    """
    cost = [0, 2 * COST[INSERT], COST[INSERT], 0]
    bounds = [0]
    for turn in reversed(turns):
        after, initial = cost, turn.lower()
        cost = [COST[DELETE] + c for c in after]
        if initial != "-":
            stays = UNFINISHED * (turn != initial)
            for last in range(4):
                cost[last] = min(cost[last], stays + COST[REROLE] + after[follower(last)])
                if fits(initial, last):
                    cost[last] = min(cost[last], stays + after[LAST[initial]])
        cost[USER] = min(cost[USER], COST[INSERT] + cost[ASSISTANT])
        for last in (START, SYSTEM, ASSISTANT):
            cost[last] = min(cost[last], COST[INSERT] + cost[USER])
        bounds.append(min(cost))
    return bounds[::-1]


@lru_cache(1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the first in ASCII order of equally cheap ones.

    A turn is the initial of its role, as a capital if its text breaks off, any other sign
    for another role, or ``-`` if it must go.
    """
    bounds = suffix_bounds(turns)
    # One insertion leads from the start to wherever the bound began.
    incumbent, audit = bounds[0] + COST[INSERT] + 1, ""
    least = [[NEVER] * 4 for _ in bounds]
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        at, last, cost, depth, letter = stack.pop()
        if cost + bounds[at] >= incumbent or cost >= least[at][last]:
            continue
        least[at][last] = cost
        path[depth:] = letter
        depth += len(letter)
        if at == len(turns) and last in (START, ASSISTANT):
            incumbent, audit = cost, "".join(path)
            continue
        then = follower(last)
        # The stack returns the last move first, so these stand in reverse order.
        if at < len(turns) and turns[at] != "-":
            initial = turns[at].lower()
            stays = cost + UNFINISHED * (turns[at] != initial)
            stack.append((at + 1, then, stays + COST[REROLE], depth, REROLE))
            if fits(initial, last):
                stack.append((at + 1, LAST[initial], stays + COST[KEEP], depth, KEEP))
        stack.append((at, then, cost + COST[INSERT], depth, INSERT))
        if at < len(turns):
            stack.append((at + 1, last, cost + COST[DELETE], depth, DELETE))
    return incumbent, audit


FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"


def _examined(turns: Iterable[tuple]) -> tuple:
    """The columns of ``FOUND`` for the turns of one conversation: (number, initial, blank, finished, digest)."""
    numbers, repeats, seen, codes, initials = 0, 0, set(), [], []
    first = before = None
    blank = truncated = 0
    for number, initial, is_blank, finished, digest in turns:
        if number is not None and (before is None or number != before):
            first, before, numbers = number if first is None else first, number, numbers + 1
        repeated = digest in seen
        seen.add(digest)
        initials.append(initial)
        blank += is_blank
        repeats += repeated and not is_blank
        if is_blank or repeated:
            codes.append("-")
        else:
            truncated += not finished
            known = initial if initial in LAST else "?" if finished else "X"
            codes.append(known if finished else known.upper())
    gaps = before - first + 1 - numbers if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    return gaps, blank, repeats, truncated, illegal, *cheapest_edits("".join(codes))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(id, its rows without the id) for every run of rows with one id in the first column."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for key, run in itertools.groupby(rows, key=lambda row: row[0]):
        yield key, (row[1:] for row in run)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, OUTPUT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(" "))


class Conversations:
    """Turns of conversations, to be examined and repaired."""

    def __init__(self, turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"):
        ship_package(turns.sparkSession)
        self.conv_col = conv_col
        self.turns = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                                  _text(F.col(role_col)).alias("role"), _text(F.col(text_col)).alias("text"))
        self._found: DataFrame | None = None

    # Turns in order: of equal numbers and roles the text decides by its beginning, then by its hash.
    _order = ("turn", "role", "head", "digest")

    def _keyed(self) -> DataFrame:
        digest = F.md5(F.concat_ws("\n", "role", "text").cast("binary"))
        return self.turns.withColumn("head", F.left("text", F.lit(32))).withColumn("digest", digest)

    def found(self) -> DataFrame:
        """One row per conversation: id, gaps in the numbers, turns by their first fault, pairs of turns
        whose roles may not follow each other, and cost and letters of the cheapest edits."""
        if self._found is None:
            rest = F.btrim(F.col("text"), F.lit(WHITE))
            facts = self._keyed().select(
                "conv", "turn", "role", "head", "digest", F.left("role", F.lit(1)).alias("initial"),
                (rest == "").alias("blank"), F.right(rest, F.lit(1)).isin(".", "!", "?").alias("finished"))
            ordered = facts.repartition("conv").sortWithinPartitions("conv", *self._order)
            schema = T.StructType([ordered.schema["conv"], *T.StructType.fromDDL(FOUND)])

            def examined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                rows = ((conv, *_examined(turns)) for conv, turns in _conversations(batches))
                return _batches(rows, _arrow(schema))

            self._found = stage_table(
                ordered.select("conv", "turn", "initial", "blank", "finished", "digest").mapInArrow(examined, schema), "conversation-edits")
        return self._found.withColumnRenamed("conv", self.conv_col)

    def _repaired(self) -> DataFrame:
        self.found()
        edits = self._found.select("conv", "edits")
        turns = self._keyed().withColumn("edits", F.lit(None).cast("string"))
        # The edits of a conversation sort before its turns, which then stream past them.
        both = edits.unionByName(turns, allowMissingColumns=True)
        ordered = both.repartition("conv").sortWithinPartitions("conv", F.col("edits").isNull(), *self._order)
        schema = T.StructType([ordered.schema["conv"], *T.StructType.fromDDL("position long, role string, text string, edit string")])

        def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = ((conv, i, *turn) for conv, run in _conversations(batches) for i, turn in enumerate(_edited(run)))
            return _batches(rows, _arrow(schema))

        return ordered.select("conv", "edits", "role", "text").mapInArrow(repaired, schema)

    def repaired(self) -> DataFrame:
        """The turns of the repaired conversations: id, position from 0, role, text and the edit that each went through.

        Other columns are not carried over, as inserted turns have none.
        """
        return self._repaired().withColumnRenamed("conv", self.conv_col)

    def digests(self) -> DataFrame:
        """``repaired_sha256`` of every repaired conversation with turns, written as ``role:text`` lines."""
        turns = self._repaired()
        schema = T.StructType([turns.schema["conv"], T.StructField("repaired_sha256", T.StringType())])

        def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _batches(((conv, _digest(run)) for conv, run in _conversations(batches)), _arrow(schema))

        # No shuffle lies between, so the turns of a conversation still come one after another.
        return turns.select("conv", "role", "text").mapInArrow(digested, schema).withColumnRenamed("conv", self.conv_col)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """(role, text, edit) of the turns that a conversation has after its edits, which its first row holds."""
    edits = iter(next(rows)[0])
    last = START
    for edit in edits:
        _, role, text = ("", "", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        last = LAST[role[0]] if edit == KEEP else follower(last)
        yield role if edit == KEEP else NAMES[last], text, edit


def _digest(turns: Iterator[tuple[str, str]]) -> str:
    sha = hashlib.sha256()
    for i, (role, text) in enumerate(turns):
        sha.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
    return sha.hexdigest()
