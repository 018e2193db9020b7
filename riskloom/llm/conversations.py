"""Repair of conversations: find faulty rows, edit as little as possible, and keep an audit of the edits.

The rows of a conversation are sorted by Spark and read as a stream. A first pass keeps one byte for each
row and finds the cheapest edits; a second one applies them to the rows as they pass, so
that no task ever holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import edit_lattice
from riskloom.llm.runtime import prepare, stored

SPACES = " \t\n\v\f\r"
#: A row's first fault, by number.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
FILL = {"u": "user", "a": "assistant"}

#: Ascending, so that nulls come first.
_ORDER = ["turn", "role", "text"]
_COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _known(turns: DataFrame) -> DataFrame:
    columns = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long"), *columns)


def faults(turns: DataFrame) -> DataFrame:
    """The rows with the number of their first ``fault``; those of a conversation meet in one partition, in order."""
    rest = F.rtrim("text", F.lit(SPACES))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(rest == "", BLANK).when(F.col("again"), DUPLICATE).when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    graded = _known(turns).repartition("conv_id").withColumn("again", again).withColumn("fault", F.coalesce(fault, F.lit(SOUND)))
    return graded.drop("again").sortWithinPartitions("conv_id", *_ORDER)


def _audited(rows: pa.Table) -> pa.RecordBatch:
    """Faults and cheapest edits of whole conversations."""
    conv, fault = rows["conv_id"].to_numpy(), rows["fault"].to_numpy()
    turn, known = rows["turn"].fill_null(0).to_numpy(), rows["turn"].is_valid().to_numpy()
    role = np.select([rows["role"].to_numpy() == c for c in "sua"], [edit_lattice.SYSTEM, edit_lattice.USER, edit_lattice.ASSISTANT], edit_lattice.OTHER)
    at = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    inside = np.append(False, conv[1:] == conv[:-1])
    pair = np.append(0, role[:-1] * 4 + role[1:])
    legal = np.isin(pair, [4 * a + b for a, b in ((edit_lattice.SYSTEM, edit_lattice.USER), (edit_lattice.USER, edit_lattice.ASSISTANT), (edit_lattice.ASSISTANT, edit_lattice.USER))])
    new = known & ~(inside & np.append(False, known[:-1] & (turn[1:] == turn[:-1])))
    top, low = (np.iinfo(np.int64).min, np.iinfo(np.int64).max)
    distinct = np.add.reduceat(new.astype(np.int64), at)
    span = np.maximum.reduceat(np.where(known, turn, top), at) - np.minimum.reduceat(np.where(known, turn, low), at)
    codes = (role + 4 * np.select([fault == SOUND, fault == TRUNCATED], [edit_lattice.SOUND, edit_lattice.CUT], edit_lattice.UNFIT)).astype(np.uint8).tobytes()
    edits = [edit_lattice.cheapest_edits(codes[a:b]) for a, b in zip(at.tolist(), [*at[1:].tolist(), len(conv)], strict=True)]
    counts = [np.add.reduceat((fault == k).astype(np.int64), at) for k in (BLANK, DUPLICATE, TRUNCATED)]
    columns = [conv[at], np.where(distinct > 0, span + 1 - distinct, 0), *counts, np.add.reduceat((inside & ~legal).astype(np.int64), at), [c for c, _ in edits], [e for _, e in edits]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns`` (conv_id, turn, role, text): its faults and the cheapest edits.

    Rows are taken by turn, nulls first, then by role and text. A row is blank (only white space), or a
    duplicate (role and text seen earlier), or truncated (doesn't end a sentence). ``gaps`` counts missing
    turns, ``illegal`` neighbours whose roles don't follow each other. ``audit`` lists the edits:
    K(eep), R(erole), D(elete) and I(nsert) as ``edit_lattice`` weighs them.

    Null roles and texts are read as one space. Rows without a conv_id are left out, as are other columns; an
    empty table gives no rows.
    """
    prepare(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            conv = batch["conv_id"].to_numpy()
            # All but the last conversation of the batch are complete.
            last = int(np.searchsorted(conv, conv[-1]))
            if last or (len(held) > 1 and held[-2]["conv_id"][-1].as_py() != conv[-1]):
                whole = pa.Table.from_batches([*held[:-1], batch.slice(0, last)])
                held = [batch.slice(last)]
                yield _audited(whole)
        if held:
            yield _audited(pa.Table.from_batches(held))

    rows = faults(turns).select("conv_id", "turn", F.left("role", F.lit(1)).alias("role"), "fault")
    return rows.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_COUNTS}")


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The rows that remain after the edits of ``audits``: conv_id, position (from 0), edit, role, text.

    Each conversation's rows follow one another, in order. Inserted rows have an empty text.
    """
    prepare(turns.sparkSession)
    none = F.lit(None)
    first = audits.select("conv_id", F.lit(0).alias("part"), none.cast("long").alias("turn"), none.cast("string").alias("role"), F.col("audit").alias("text"))
    rows = first.union(_known(turns).select("conv_id", F.lit(1), "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, at, position, before = None, "", 0, 0, ""
        for batch in batches:
            out: list[tuple] = []

            def add(edit: str, role: str, text: str) -> None:
                nonlocal at, position, before
                at += 1
                if edit != "D":
                    if edit in "IR":
                        role = FILL["a" if before == "u" else "u"]
                    out.append((conv, position, edit, role, text))
                    position, before = position + 1, role[:1]

            def insert() -> None:
                while at < len(edits) and edits[at] == "I":
                    add("I", "", "")

            for c, part, role, text in zip(*(batch[k].to_pylist() for k in ("conv_id", "part", "role", "text")), strict=True):
                if part:
                    add(edits[at], role, text)
                else:
                    conv, edits, at, position, before = c, text, 0, 0, ""
                # What is inserted comes before the next row, and so right after this one.
                insert()
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(list(zip(*out, strict=True)) or [()] * 5, kinds, strict=True)], names)

    names, kinds = ["conv_id", "position", "edit", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", *_ORDER).select("conv_id", "part", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, position long, edit string, role string, text string")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """conv_id and ``repaired_sha256``: of each conversation's lines ``role:text``, parted by newlines.

    Takes the rows as ``repair_conversations`` returns them, and reads them as a stream.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, hashlib.sha256()
        for batch in batches:
            out = []
            for c, position, role, text in zip(*(batch[k].to_pylist() for k in ("conv_id", "position", "role", "text")), strict=True):
                if position == 0:
                    if conv is not None:
                        out.append((conv, digest.hexdigest()))
                    conv, digest = c, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in out], pa.int64()), pa.array([d for _, d in out], pa.string())], ["conv_id", "repaired_sha256"])
        if conv is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return rows.select("conv_id", "position", "role", "text").mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Audit and digest of every conversation of ``expected`` (conv_id), also of those that ``turns`` has no rows of."""
    audits = stored(audit_conversations(turns), "audits")
    digests = conversation_digests(repair_conversations(turns, audits))
    every = expected.where("conv_id is not null").select("conv_id").distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = every.join(audits, "conv_id", "left").join(digests, "conv_id", "left").fillna(0, counts).fillna("", ["audit"])
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
