"""Repair of conversations to alternating turns, with the cheapest edits.

A repaired conversation is empty, or an optional system message followed by
pairs of a user and an assistant message. Finding the cheapest edits is a
Viterbi search over four states: nothing yet, or the role of the message
before. It runs from the end of a conversation to its beginning.

Messages are sorted over all conversations and lie in chunks, the partitions
of a stored table; a long conversation covers many of them. The chunks are
searched side by side. One whose conversation goes on behind it starts from a
guess, costs of zero. Its outcome is right if the guess and the true costs
differ only by a constant, or lead to costs that do, which a few messages
usually bring about. Chunks for which that isn't so run again from the costs
of the next one; those that never agree are run from each state at once. Then
the edits are traced forward, from the state that the chunk before ends in.

The search needs no texts, only short rows that stand for them. The texts are
shuffled once, to put the repaired conversations together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.batches import group_cuts, whole_groups
from plantline.llm.storage import stored

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_AT_END = (0, 2 * INSERT, INSERT, 0)
_FAR = 1 << 40
_FIXES = 3
Costs = tuple[int, int, int, int]


def search(initials: list[str], removed: list[bool], cut: list[bool], end: Costs) -> list[Costs]:
    """Cost of the rest of a conversation before each message, for each state, and `end` behind the last.

    removed: blank and repeated messages, which have to go; cut: truncated ones.
    """
    costs = [end]
    for initial, gone, short in zip(reversed(initials), reversed(removed), reversed(cut)):
        after = costs[-1]
        if gone:
            costs.append(tuple(DELETE + c for c in after))
            continue
        extra, now = CUT_OFF * short, []
        for state, role in enumerate(_NEXT):
            stay = extra + after[role] + (0 if initial == _NAMES[role][0] else REROLE)
            if state == _NONE and initial == "s":
                stay = min(stay, extra + after[_SYSTEM])
            now.append(min(stay, DELETE + after[state]))
        user, assistant = min(now[_USER], INSERT + now[_ASSISTANT]), min(now[_ASSISTANT], INSERT + now[_USER])
        costs.append((min(now[_NONE], INSERT + user), min(now[_SYSTEM], INSERT + user), user, assistant))
    return costs[::-1]


def trace(initials: list[str], removed: list[bool], cut: list[bool], costs: list[Costs], state: int, last: bool) -> tuple[list[tuple[int, str, str, int]], int]:
    """The cheapest edits, the first by letter where several cost the same, and the state behind them.

    One row for each message: how many are inserted before it, its edit (D, K
    or R), its new role if that changes, and how many follow at the end.
    """
    edits = []
    for i, initial in enumerate(initials):
        inserted = 0
        while True:
            left, after, extra, role = costs[i][state], costs[i + 1], CUT_OFF * cut[i], _NEXT[state]
            if removed[i] or left == DELETE + after[state]:
                edits.append((inserted, "D", "", 0))
                break
            if left == INSERT + costs[i][role]:
                inserted, state = inserted + 1, role
                continue
            kept = _SYSTEM if state == _NONE and initial == "s" else role if initial == _NAMES[role][0] else None
            if kept is not None and left == extra + after[kept]:
                edits.append((inserted, "K", "", 0))
                state = kept
            else:
                edits.append((inserted, "R", _NAMES[role], 0))
                state = role
            break
    if last and edits:
        missing = _AT_END[state] // INSERT
        edits[-1] = (*edits[-1][:3], missing)
    return edits, state


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, int, int, list]]:
    """The conversations of a chunk: rows that hold one, its first row and its end there, and what search() needs."""
    for rows in whole_groups(batches, "conv_id"):
        if len(rows):
            columns = [rows[c].tolist() for c in ("initial", "removed", "cut")]
            cuts = group_cuts(rows["conv_id"].to_numpy())
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield rows, a, b, [c[a:b] for c in columns]


def _level(costs: Costs) -> Costs:
    low = min(costs)
    return tuple(min(c - low, _FAR) for c in costs)


class _Chunks:
    """What the chunks have to know of each other: a few numbers for each."""

    def __init__(self, messages: DataFrame) -> None:
        self.messages = messages
        ends = messages.groupBy("chunk").agg(F.min_by("conv_id", "at").alias("first"), F.max_by("conv_id", "at").alias("last"))
        self.ids = sorted((r.chunk, r.first, r.last) for r in ends.collect())
        pairs = list(zip(self.ids, self.ids[1:]))
        self.next = {a[0]: b[0] for a, b in pairs if a[2] == b[1]}
        """The chunk in which the last conversation of a chunk goes on."""
        within = set(self.next.values())
        self.whole = {c for c, first, last in self.ids if first == last and c in within and c in self.next}
        """Chunks that hold nothing but the middle of one conversation."""

    def _run(self, chunks: set[int], ends: dict[int, list[Costs]]) -> dict[int, list[Costs]]:
        """Costs before the first message of chunks, from each of the costs behind them."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows, _, _, what in _conversations(batches):
                chunk = int(rows["chunk"].iat[0])
                found = [search(*what, end)[0] for end in (ends[chunk] if chunk in whole else [_AT_END])]
                yield pd.DataFrame({"chunk": [chunk], "costs": [[c for costs in found for c in costs]]})
                return

        whole = self.whole
        some = self.messages.where(F.col("chunk").isin(*chunks))
        rows = some.mapInPandas(run, "chunk int, costs array<long>").collect()
        return {r.chunk: [tuple(r.costs[i:i + 4]) for i in range(0, len(r.costs), 4)] for r in rows}

    def costs_behind(self) -> dict[int, Costs]:
        """For each chunk whose last conversation goes on: costs behind it, less a constant."""
        behind: dict[int, Costs] = {c: (0, 0, 0, 0) for c in self.next}
        before: dict[int, Costs] = {}
        again = set(self.next.values())
        for _ in range(_FIXES):
            if not again:
                return behind
            before |= {c: _level(costs[0]) for c, costs in self._run(again, {c: [behind[c]] for c in again if c in behind}).items()}
            new = {c: before[n] for c, n in self.next.items()}
            again = {c for c in self.whole if new[c] != behind[c]}
            behind = new
        if again:
            units = [tuple(0 if i == j else _FAR for j in range(4)) for i in range(4)]
            from_each = self._run(self.whole, {c: units for c in self.whole})
            for c in sorted(self.next, reverse=True):
                behind[c] = before[self.next[c]]
                if c in self.whole:
                    before[c] = _level(tuple(min(b + f[i] for b, f in zip(behind[c], from_each[c])) for i in range(4)))
        return behind

    def states_before(self, behind: dict[int, Costs]) -> dict[int, int]:
        """For each chunk that begins within a conversation: the state that the chunk before ends in."""
        whole = self.whole

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = None
            for held in _conversations(batches):
                pass
            if held is not None:
                rows, _, _, what = held
                chunk = int(rows["chunk"].iat[0])
                costs = search(*what, behind[chunk])
                yield pd.DataFrame({"chunk": [chunk], "states": [[trace(*what, costs, s, False)[1] for s in (range(4) if chunk in whole else [_NONE])]]})

        some = self.messages.where(F.col("chunk").isin(*self.next))
        ends = {r.chunk: r.states for r in some.mapInPandas(run, "chunk int, states array<int>").collect()} if self.next else {}
        states: dict[int, int] = {}
        for c in sorted(self.next):
            states[self.next[c]] = ends[c][states[c]] if c in whole else ends[c][0]
        return states


def _faults(messages: DataFrame) -> DataFrame:
    """One short row for all equal messages of a turn, with the first fault that fits; `copies` follow as duplicates."""
    text = F.col("text")
    same = ["conv_id", "role", "digest"]
    rows = messages.select(*same, "turn", (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                           (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    turns = rows.groupBy(*same, "turn", "blank", "cut").agg(F.count(F.lit(1)).alias("copies"))
    place = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))
    first = turns.groupBy(*same).agg(F.min(place).alias("first"))
    marked = turns.join(first, same).withColumn("seen", place > F.col("first"))
    return marked.select("conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), (F.col("blank") | F.col("seen")).alias("removed"), "cut",
                         F.expr("case when blank then 'blank' when seen then 'duplicate' when cut then 'truncated' else '' end").alias("fault"))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Every message and edit of conversations: conv_id, turn, old_role, fault, edit, role and text.

    messages has conv_id, turn, role and text. The edits are K (keep), R
    (change the role), D (delete) and I (insert a message without text); all
    but the deleted messages make the repaired conversation. fault is blank,
    duplicate (role and text came earlier), truncated (no end of a sentence)
    or empty. All rows of a conversation are in one partition, in order.

    Messages go by turn, null turns first; those of one turn by role, and
    then in an order that depends on their texts alone. A null role or text
    counts as empty. Messages without conversation are left out.
    """
    whole = messages.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = whole.withColumn("digest", F.xxhash64("text"))
    kind = whole.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
    dealt = _faults(whole).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(dealt.withColumns({"chunk": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))
    chunks = _Chunks(rows)
    behind = chunks.costs_behind()
    before = chunks.states_before(behind)

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Only when no other follows is a conversation known as the last of its chunk, which may go on.
        held, first, done = None, True, []
        for each in chain(_conversations(batches), [None]):
            if held:
                here, _, _, what = held
                chunk = int(here["chunk"].iat[0])
                goes_on = each is None and chunk in behind
                costs = search(*what, behind[chunk] if goes_on else _AT_END)
                done += trace(*what, costs, before.get(chunk, _NONE) if first else _NONE, not goes_on)[0]
                first = False
                if each is None or each[0] is not here:
                    found = pd.DataFrame(done, columns=["inserted", "edit", "new_role", "missing"])
                    yield here[["conv_id", "turn", "role", "digest", "fault"]].reset_index(drop=True).join(found)
                    done = []
            held = each

    plans = rows.mapInPandas(plan, f"conv_id {kind}, turn long, role string, digest long, fault string, inserted int, edit string, new_role string, missing int")
    texts = whole.select("*", *(F.lit(None).cast(t).alias(c) for c, t in (("fault", "string"), ("inserted", "int"), ("edit", "string"), ("new_role", "string"), ("missing", "int"))))
    both = plans.withColumn("text", F.lit(None).cast("string")).unionByName(texts)
    # The plan of a message comes before its copies, whose texts are not null.
    sorted_rows = both.repartition("conv_id").sortWithinPartitions(*order, F.col("text").isNotNull())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv = todo = fault = None
        state, missing = _NONE, 0

        def insert(times: int) -> Iterator[tuple]:
            nonlocal state
            for _ in range(times):
                state = _NEXT[state]
                yield conv, None, None, "", "I", _NAMES[state], ""

        for batch in batches:
            out = []
            turns = [None if known else int(t) for t, known in zip(batch["turn"], batch["turn"].isna())]
            for turn, row in zip(turns, batch.itertuples(index=False)):
                if row.conv_id != conv:
                    out += insert(missing)
                    conv, state, missing = row.conv_id, _NONE, 0
                if row.text is None:
                    todo, fault, missing = row, row.fault, int(row.missing)
                    continue
                if todo is None:  # a copy
                    out.append((conv, turn, row.role, "blank" if fault == "blank" else "duplicate", "D", row.role, row.text))
                    continue
                out += insert(int(todo.inserted))
                role = todo.new_role or row.role
                if todo.edit != "D":
                    state = _SYSTEM if role not in _NAMES.values() and role[:1] == "s" else _USER if role[:1] == "u" else _ASSISTANT
                out.append((conv, turn, row.role, fault, todo.edit, role, row.text))
                todo = None
            yield _edit_rows(out)
        yield _edit_rows(list(insert(missing)))

    return sorted_rows.mapInPandas(write, f"conv_id {kind}, turn long, old_role string, fault string, edit string, role string, text string")


def _edit_rows(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "turn", "old_role", "fault", "edit", "role", "text"])
    return frame.astype({"turn": "Int64"})


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of repair_conversations(): its faults, the cost and letters of its edits, and a digest of what is left.

    gaps counts the turns missing between the first and the last; illegal the
    neighbours that no repaired conversation has. repaired_sha256 is taken
    over `role:text` of the repaired messages, with newlines between them. Texts
    go through the digest one by one, so no conversation has to fit in memory.
    """
    import hashlib

    kind = edits.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, counts = None, {}

        def closed() -> list[tuple]:
            if conv is None:
                return []
            gaps = last - low + 1 - turns if turns else 0
            return [(conv, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, "".join(audit), digest.hexdigest())]

        for batch in batches:
            out = []
            known = batch["turn"].notna().tolist()
            for row, has_turn in zip(batch.itertuples(index=False), known):
                if row.conv_id != conv:
                    out += closed()
                    conv, counts = row.conv_id, {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
                    low = last = turns = illegal = cost = 0
                    audit, digest, empty, before = [], hashlib.sha256(), True, None
                audit.append(row.edit)
                cost += price[row.edit] + (CUT_OFF if row.fault == "truncated" and row.edit != "D" else 0)
                if row.edit != "D":
                    digest.update(("" if empty else "\n").encode() + f"{row.role}:{row.text}".encode())
                    empty = False
                if row.edit != "I":
                    counts[row.fault] += 1
                    if before is not None and before + row.old_role[:1] not in ("su", "ua", "au"):
                        illegal += 1
                    before = row.old_role[:1]
                    if has_turn and (not turns or row.turn != last):
                        low = low if turns else int(row.turn)
                        last, turns = int(row.turn), turns + 1
            yield pd.DataFrame(out, columns=names)
        yield pd.DataFrame(closed(), columns=names)

    return edits.mapInPandas(summarise, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
