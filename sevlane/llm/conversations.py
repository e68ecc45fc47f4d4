"""Repair the structure of conversations at the least cost.

A conversation should be an optional system message and then pairs of a user's
and an assistant's message. A message can be kept, given another role or
deleted, and empty messages can be inserted. The edits form a graph: a node is
a place between messages together with what has to come next, an arc is one
edit. The work is done in two passes.

1. Narrow rows, without texts, give each conversation's codes in order. The
   cost of finishing from every node is computed from the last message back;
   arcs on cheapest ways remain. Among them the least audit (the edits'
   initials, in order) is found by prefix doubling: nodes are ranked by the next
   1, 2, 4, 8, ... letters, a rank of twice the length coming from the ranks at
   a node and at the node that many edits on. The ranks choose where to start,
   with or without a system message, and the doubled pointers unfold the path.
2. Messages stream past their conversation's audit in order, so no task holds
   a conversation's texts.

A conversation's codes are handled in one task, some hundred bytes for each
message, because its audit is one string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sevlane.session import ship_package

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 30
#: What has to come next: a system message; a user's after it; an assistant's; a user's or the end.
SYSTEM, FIRST_USER, ASSISTANT, USER = range(4)
#: Where a message with the role that is due leads.
AFTER = np.array([FIRST_USER, ASSISTANT, USER, ASSISTANT])
#: Cost of ending by inserted messages alone.
ENDING = np.array([NEVER, 2 * INSERT, INSERT, 0])
#: Letters of an audit in ASCII order; 0 ends it.
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
WHITE_SPACE = " \t\n\v\f\r"
#: Messages handled together.
BLOCK = 50_000

ROLES = {"s": 1, "u": 2, "a": 3}
#: Codes of roles (other, system, user, assistant) that may be kept where each kind is due.
DUE = np.array([1, 2, 3, 2])
FAULTS = ["blank", "duplicate", "truncated"]


def least_audits(role: np.ndarray, fault: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Least cost and least audit of each conversation.

    ``role`` and ``fault`` hold the codes of all messages (1 system, 2 user,
    3 assistant; 1 blank, 2 duplicate, 3 truncated), ``sizes`` the number of
    messages of each conversation.
    """
    ends = np.cumsum(sizes) + np.arange(len(sizes))
    begins = ends - sizes
    cost = np.empty((ends[-1] + 1, 4), np.int64)
    letter = np.zeros((len(cost), 4), np.int8)
    head = np.arange(cost.size, dtype=np.int32).reshape(-1, 4)

    cost[ends] = ENDING
    letter[ends] = [0, 2, 2, 0]
    head[ends] = 4 * ends[:, None] + np.array([SYSTEM, ASSISTANT, USER, USER])
    longest = np.argsort(-sizes, kind="stable")
    for back in range(1, int(sizes.max(initial=0)) + 1):
        own = longest[: np.searchsorted(-sizes[longest], -back, side="right")]
        node = ends[own] - back
        message = node - own
        after = cost[node + 1]
        usable = np.where(fault[message] == 3, TRUNCATED, np.where(fault[message] > 0, NEVER, 0))[:, None]
        delete = DELETE + after
        keep = np.where(role[message][:, None] == DUE, usable + after[:, AFTER], NEVER)
        relabel = RELABEL + usable + after[:, AFTER]
        relabel[:, SYSTEM] = NEVER
        best = np.minimum(np.minimum(delete, keep), relabel)
        insert = np.full_like(best, NEVER)
        insert[:, ASSISTANT] = INSERT + best[:, USER]
        insert[:, USER] = INSERT + best[:, ASSISTANT]
        insert[:, FIRST_USER] = INSERT + np.minimum(best[:, ASSISTANT], insert[:, ASSISTANT])
        best = np.minimum(np.minimum(best, insert), NEVER)
        cost[node] = best
        options = np.stack([delete, insert, keep, relabel])
        chosen = np.argmax(options == best, 0)  # the first letter in ASCII order
        letter[node] = chosen + 1
        heads = 4 * (node[:, None] + (chosen != 1)) + np.where(chosen == 0, np.arange(4), AFTER)
        head[node] = heads

    letter[cost >= NEVER] = len(LETTERS)
    head[cost >= NEVER] = np.flatnonzero(cost.ravel() >= NEVER)
    rank, jump, pointers = letter.ravel().astype(np.int64), head.ravel(), []
    with_system, without = 4 * begins + SYSTEM, 4 * begins + USER
    while True:
        pointers.append(jump)
        if not np.any(letter.ravel()[jump[np.r_[with_system, without]]] % len(LETTERS)):
            break
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]

    costs = cost.ravel()
    system_first = (costs[with_system] < costs[without]) | ((costs[with_system] == costs[without]) & (rank[with_system] < rank[without]))
    path = np.where(system_first, with_system, without)[:, None]
    total = costs[path[:, 0]]
    audits = [b""] * len(sizes)
    going = np.arange(len(sizes))
    for pointer in pointers:  # each doubles the known part of the path
        path = np.concatenate([path, pointer[path]], 1)
        done = letter.ravel()[path[:, -1]] == 0
        for i in np.flatnonzero(done):
            audits[going[i]] = LETTERS[letter.ravel()[path[i]]].tobytes().rstrip(b"\0")
        path, going = path[~done], going[~done]
    return total, [a.decode() for a in audits]


def message_columns(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Messages under fixed names; a null role or text counts as one space."""
    rows = df.select(
        df[conversation].alias("conversation"),
        df[turn].alias("turn"),
        F.coalesce(df[role], F.lit(" ")).alias("role"),
        F.coalesce(df[text], F.lit(" ")).alias("text"),
    )
    return rows.withColumn("digest", F.unhex(F.md5("text")))


def fault_code() -> Column:
    """A message's first fault; needs ``copy``, its number among equal messages of the conversation."""
    body = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    ended = F.right(body, F.lit(1)).isin(".", "!", "?")
    return F.when(body == "", 1).when(F.col("copy") > 1, 2).when(~ended, 3).otherwise(0)


def audit_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Count each conversation's faults and find its cheapest repair.

    Messages count in order of ``turn``, nulls first, then of role and a
    digest of the text. A message's first fault counts: ``blank`` (only white
    space), ``duplicate`` (role and text of an earlier message), ``truncated``
    (its last character that is not white space is none of ``.!?``).

    One row per conversation: the conversation's key; ``gaps``, turn numbers
    missing between the first and last; the three faults' counts; ``illegal``,
    neighbours other than system-user, user-assistant and assistant-user;
    ``cost`` (change a role 1, delete 2, insert 5, leave a truncated message 5;
    blank and duplicate ones have to go); ``audit``, the first letters of Keep,
    Rerole, Delete and Insert in order, the first in ASCII order among equally
    cheap ones. Roles are told by their first letter. Null conversations form
    one. Repeated rows are duplicates. An empty table gives no rows.
    """
    ship_package(df.sparkSession)
    rows = message_columns(df, conversation, turn, role, text)
    equal = Window.partitionBy("conversation", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    initial = F.coalesce(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.substring("role", 1, 1)], F.lit(0))
    codes = rows.withColumn("copy", F.row_number().over(equal)).select(
        "conversation", F.col("turn").cast("long").alias("turn"), "role", "digest", "copy", initial.cast("byte").alias("initial"), fault_code().cast("byte").alias("fault")
    )
    ordered = codes.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "digest", "copy")
    names = ["conversation", "gaps", *FAULTS, "illegal", "cost", "audit"]

    def report(table: pa.Table) -> pa.RecordBatch:
        """Audit whole conversations."""
        keys = table.column("conversation").combine_chunks()
        begins = starts(keys)
        sizes = np.diff(np.r_[begins, len(keys)])
        of = np.repeat(np.arange(len(sizes)), sizes)
        initial, fault = table.column("initial").to_numpy(), table.column("fault").to_numpy()
        numbered = table.column("turn").is_valid().to_numpy()
        turns = table.column("turn").fill_null(0).to_numpy()
        inner = np.r_[False, of[1:] == of[:-1]]
        before = np.r_[0, initial[:-1]]
        legal = ((before == 1) & (initial == 2)) | ((before == 2) & (initial == 3)) | ((before == 3) & (initial == 2))
        new_turn = numbered & (~inner | (turns != np.r_[0, turns[:-1]]) | ~np.r_[False, numbered[:-1]])
        last = begins + sizes - 1
        first = np.minimum(begins + np.bincount(of, ~numbered, len(sizes)).astype(np.int64), last)
        gaps = np.where(numbered[last], turns[last] - turns[first] + 1 - np.bincount(of, new_turn, len(sizes)).astype(np.int64), 0)
        count = lambda mask: pa.array(np.bincount(of, mask, len(sizes)).astype(np.int64))
        cost, audits = least_audits(initial, fault, sizes)
        columns = [keys.take(pa.array(begins)), pa.array(gaps), *[count(fault == i) for i in (1, 2, 3)], count(inner & ~legal), pa.array(cost), pa.array(audits, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(len(b) for b in held) >= BLOCK:
                table = pa.Table.from_batches(held)
                last = int(starts(table.column("conversation").combine_chunks())[-1])
                if last:
                    yield report(table.slice(0, last))
                    held = table.slice(last).to_batches()
        if sum(len(b) for b in held):
            yield report(pa.Table.from_batches(held))

    kind = df.schema[conversation].dataType.simpleString()
    schema = f"conversation {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return ordered.select("conversation", "turn", "initial", "fault").mapInArrow(run, schema).withColumnRenamed("conversation", conversation)


def starts(keys: pa.Array) -> np.ndarray:
    """Places where a new key begins in a sorted column; nulls are equal."""
    runs = pc.run_end_encode(keys)
    return np.r_[0, runs.run_ends.to_numpy()[:-1]].astype(np.int64) if len(keys) else np.zeros(0, np.int64)


def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str, str, str] | tuple[object]]:
    """Follow each conversation's audit: its key alone first, then (key, edit, role, text) of every message left."""
    audit, at, key, due = "", 0, None, "user"

    def inserted() -> Iterator[tuple[object, str, str, str]]:
        nonlocal at, due
        while audit[at : at + 1] == "I":
            yield key, "I", due, ""
            at, due = at + 1, "assistant" if due == "user" else "user"

    for batch in batches:
        for owner, is_message, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if not is_message:
                yield from inserted()
                audit, at, key, due = text, 0, owner, "user"
                yield (key,)
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit != "D":
                role = due if edit == "R" else role
                yield key, edit, role, text
                due = "assistant" if role[:1] == "u" else "user"
    yield from inserted()


def with_audits(df: DataFrame, audits: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's audit, followed by its messages in order, in one partition."""
    rows = message_columns(df, conversation, turn, role, text).withColumn("is_message", F.lit(True))
    heads = audits.select(audits[conversation].alias("conversation"), audits["audit"].alias("text"), F.lit(False).alias("is_message"))
    both = rows.unionByName(heads, allowMissingColumns=True).repartition("conversation")
    return both.sortWithinPartitions("conversation", "is_message", "turn", "role", "digest").select("conversation", "is_message", "role", "text")


def repair_conversations(
    df: DataFrame, audits: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Messages of the repaired conversations, by the ``audits`` of ``audit_conversations``.

    One row per message left or inserted: the conversation's key, ``position``
    from 0, ``edit`` (K, R or I), ``role`` and ``text``. A conversation of
    which nothing is left has no rows.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, position = [], 0
        for key, *message in replay(batches):
            position = position + 1 if message else -1
            if message:
                rows.append((key, position, *message))
            if len(rows) >= 1_000:
                yield batch_of(rows, names, types)
                rows = []
        yield batch_of(rows, names, types)

    names, types = ["key", "position", "edit", "role", "text"], [arrow_type(df, conversation), pa.int64(), pa.string(), pa.string(), pa.string()]
    kind = df.schema[conversation].dataType.simpleString()
    ordered = with_audits(df, audits, conversation, turn, role, text)
    return ordered.mapInArrow(run, f"key {kind}, position long, edit string, role string, text string").withColumnRenamed("key", conversation)


def repaired_digests(
    df: DataFrame, audits: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``repaired_sha256`` of each conversation in ``audits``: its repaired ``role:text`` lines, joined by newlines."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, now, digest, empty = [], None, None, True
        for key, *message in replay(batches):
            if message:
                digest.update(f"{'' if empty else chr(10)}{message[1]}:{message[2]}".encode())
                empty = False
                continue
            if digest:
                rows.append((now, digest.hexdigest()))
            if len(rows) >= 10_000:
                yield batch_of(rows, names, types)
                rows = []
            now, digest, empty = key, hashlib.sha256(), True
        if digest:
            rows.append((now, digest.hexdigest()))
        yield batch_of(rows, names, types)

    names, types = ["key", "repaired_sha256"], [arrow_type(df, conversation), pa.string()]
    kind = df.schema[conversation].dataType.simpleString()
    ordered = with_audits(df, audits, conversation, turn, role, text)
    return ordered.mapInArrow(run, f"key {kind}, repaired_sha256 string").withColumnRenamed("key", conversation)


def arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return to_arrow_type(df.schema[column].dataType)


def batch_of(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
