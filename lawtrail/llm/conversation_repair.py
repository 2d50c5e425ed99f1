"""Cheapest edits that give every conversation an orderly sequence of roles."""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lawtrail.llm.batches import arrow_schema, in_small_batches, to_batch
from lawtrail.llm.edit_paths import Path, comes_first, parting

# States: the initial of the last role kept, '' before any. An orderly conversation is empty, or an optional system
# turn followed by pairs of a user's and an assistant's turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Cost of leaving a truncated turn in place.
TRUNCATED = 5
#: Open turns at which edits common to all ways are written out and forgotten.
SETTLE = 64


class Repair:
    """Edits for one conversation, whose turns are added in order.

    For each state the cheapest way there is held, as its cost and the path of its edits; of equally cheap ways the one
    whose letters sort first. Ways that differ share their beginnings.
    """

    def __init__(self):
        self.ways = {"": (0, Path())}
        self.waiting: deque = deque()  # role and text of turns whose edit is still open
        self.state, self.audit, self.settle_at = "", [], SETTLE
        self.digest, self.lines = hashlib.sha256(), 0
        self._insert()

    def _offer(self, ways: dict, state: str, cost: int, before: Path, letter: str) -> bool:
        """Take a way to ``state`` if it is better than the one held."""
        held = ways.get(state)
        if held is not None and held[0] < cost:
            return False
        path = Path(before, letter)
        if held is not None and held[0] == cost and not comes_first(path, held[1]):
            return False
        ways[state] = (cost, path)
        return True

    def _insert(self) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, path) in list(self.ways.items()):
                changed |= self._offer(self.ways, _next(state), cost + COSTS[INSERT], path, INSERT)
        # What may follow a way without pairs may also follow one that ends a pair, if a system turn kept later is
        # deleted instead. A way that is dearer than that can't win.
        paired = self.ways["a"][0]
        for state, spare in (("", COSTS[DELETE]), ("s", 0)):
            if state in self.ways and self.ways[state][0] > paired + spare:
                del self.ways[state]

    def add(self, role: str, text: str, delete: bool, truncated: bool) -> None:
        ways: dict = {}
        left = TRUNCATED if truncated else 0
        for state, (cost, path) in self.ways.items():
            self._offer(ways, state, cost + COSTS[DELETE], path, DELETE)
            if not delete:
                if role[:1] and role[:1] in FOLLOWS[state]:
                    self._offer(ways, role[:1], cost + COSTS[KEEP] + left, path, KEEP)
                self._offer(ways, _next(state), cost + COSTS[REROLE] + left, path, REROLE)
        self.ways = ways
        self._insert()
        self.waiting.append((role, text))
        if len(self.waiting) >= self.settle_at:
            self._settle()
            self.settle_at = max(SETTLE, 2 * len(self.waiting))

    def _settle(self) -> None:
        """Write out the edits that all ways share, so that memory holds only what is still open."""
        paths = [path for _, path in self.ways.values()]
        common = min(parting(paths[0], path) for path in paths)
        self._write(paths[0].shortened(common).letters())
        known = {"": Path()}
        for state, (cost, path) in self.ways.items():
            letters = path.letters(common)
            for n in range(1, len(letters) + 1):
                if letters[:n] not in known:
                    known[letters[:n]] = Path(known[letters[: n - 1]], letters[n - 1])
            self.ways[state] = (cost, known[letters])

    def _write(self, letters: str) -> None:
        self.audit.append(letters)
        for letter in letters:
            role, text = ("", "") if letter == INSERT else self.waiting.popleft()
            if letter == DELETE:
                continue
            if letter != KEEP:
                role = ROLES[_next(self.state)]
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.state, self.lines = role[0], self.lines + 1

    def finish(self) -> tuple[int, str, str]:
        """Cost, letters of the edits, and SHA-256 of the repaired turns."""
        best = None
        for cost, path in (self.ways[s] for s in FINAL if s in self.ways):
            if best is None or cost < best[0] or cost == best[0] and comes_first(path, best[1]):
                best = cost, path
        self._write(best[1].letters())
        return best[0], "".join(self.audit), self.digest.hexdigest()


def _next(state: str) -> str:
    """Initial of the user's or assistant's turn that may follow."""
    return "a" if state == "u" else "u"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation's turns, and the faults found in them.

    ``turns`` has conv_id, turn, role and text; rows are taken by turn (nulls first), then role and text. A row's first
    fault counts: blank (no visible character), duplicate (role and text of an earlier row), truncated (the last visible
    character is not one of ``.!?``). Blank and duplicate rows have to be deleted (D, cost 2); others may be kept (K, 0)
    or given the role user or assistant (R, 1), and cost 5 more if truncated; an empty turn of either role may be
    inserted anywhere (I, 5). The repaired roles are a system turn, if any, then pairs of user and assistant, or nothing.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbouring roles that may
    not follow each other), cost, audit (letters of the cheapest edits in order, of equal ones the first in ASCII order)
    and repaired_sha256 (of ``role:text`` lines). A null conv_id is a conversation; null roles and texts count as one
    space; a table without rows has no conversations.

    A conversation passes through one task row by row, as its digest requires; the task holds the turns whose edit is
    still open, not the conversation. Earlier rows with equal text are found beforehand, dealt by their content.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("_content", F.md5(F.concat("role", F.lit("\0"), "text").cast("binary")))
    place = F.row_number().over(Window.partitionBy("conv_id", "_content").orderBy("turn"))
    last = F.substring(F.regexp_replace("text", r"[ \t-\r]+\z", ""), -1, 1)
    rows = rows.select("conv_id", "turn", "role", "text", (place > 1).alias("again"), last.alias("last"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "again")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    out_type = (f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string, repaired_sha256 string")
    schema = arrow_schema(out_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    done += [current.result()] if current else []
                    current = _Conversation(conv_id)
                current.add(*turn)
            if done:
                yield to_batch(zip(*done), schema)
        if current:
            yield to_batch(zip(current.result()), schema)

    return in_small_batches(ordered).mapInArrow(run, out_type)


class _Conversation:
    """Counts and repair of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.repair = conv_id, Repair()
        self.first = self.latest = self.before = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, again: bool, last: str) -> None:
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest, self.turns = turn, self.turns + 1
        blank, again = not last, bool(last) and again
        truncated = not blank and not again and last not in ".!?"
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + again, self.truncated + truncated
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        self.repair.add(role, text, blank or again, truncated)

    def result(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.finish()
