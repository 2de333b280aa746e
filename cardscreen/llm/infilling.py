"""Texts rearranged for learning to fill in the middle, and put back together.

A text is cut in two places that follow from its id. Its middle part goes to the end, behind
marks that say which part is which, so that a model trained to continue texts learns to fill a gap.

Texts are cut into short pieces first, each keyed by the document and its place in the output. One
shuffle brings a document's pieces together, and a sort within each partition puts them in order. So
an output is read off piece by piece, and a task never holds more than one piece of a very long text.
Restoring works the same way on the output's pieces: the marks tell each piece's place in
the original, and a second sort, without a shuffle, brings them back in that order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardscreen.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
# The parts of each form in the order of the output: its mark, and its place in the original.
LAYOUTS = {PLAIN: [("", 0)], PSM: [(PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)], SPM: [(SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)]}
PIECE = 1 << 16  # characters
PART = 1 << 32  # pieces that a part may have
SEED = "1"


class Plan(NamedTuple):
    """How a text is rearranged: its form, and where prefix and middle end."""

    form: str
    first_cut: int
    second_cut: int


def choose_plan(key: str, text: str, seed: str = SEED, plain_share: int = 10, spm_share: int = 20) -> Plan:
    """The plan that follows from ``key`` and the text's length; shares are in per cent.

    A text that is empty or holds one of the marks stays as it is.
    """
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain_share:
        return Plan(PLAIN, 0, len(text))
    cuts = sorted(draw % (len(text) + 1) for draw in draws[:2])
    return Plan(SPM if draws[3] % 100 < spm_share else PSM, *cuts)


def _pieces(text: str, plan: Plan) -> Iterator[str]:
    """The output in pieces. A mark stands at the start of its part's first piece."""
    ends = [plan.first_cut, plan.second_cut, len(text)] if plan.form != PLAIN else [len(text)]
    for mark, part in LAYOUTS[plan.form]:
        start = ends[part - 1] if part else 0
        for at in range(start, max(ends[part], start + 1), PIECE):
            yield (mark if at == start else "") + text[at : min(at + PIECE, ends[part])]


PLAN = "form string, first_cut long, second_cut long, n long"


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows whose last value is a text, in batches of about 64 pieces' size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[-1])
        if size > 64 * PIECE:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def cut_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rearranged texts as pieces, in no order.

    Columns: ``id``, ``copy`` (a hash of the text, which keeps texts with one id apart), the plan
    (``form``, ``first_cut``, ``second_cut``, and ``n``, the text's characters), ``place`` (of the piece in
    the output) and ``piece``. A null text counts as empty and has one empty piece; a null id is
    drawn for as ''. Repeated rows have their pieces each. Other columns are not read, and an
    empty table gives no pieces.
    """
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    narrow = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.col(text_col).cast("string").alias("text"))
    ddl = f"id {narrow.schema['id'].dataType.simpleString()}, copy binary, {PLAN}, place long, piece string"
    schema = _arrow(ddl)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_id, key, text in zip(*(column.to_pylist() for column in batch.columns)):
                text = text or ""
                plan = choose_plan(key, text)
                copy = hashlib.blake2b(text.encode(), digest_size=16).digest()
                for place, piece in enumerate(_pieces(text, plan)):
                    yield row_id, copy, *plan, len(text), place, piece

    return narrow.mapInArrow(lambda batches: _batches(rows(batches), schema), ddl)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """The sorted rows of each text, one text after the other."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return (text for _, text in groupby(rows, key=itemgetter(0, 1)))


def _read_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Hash each output as its pieces pass, and say where in the original each piece belongs, as the
    marks in the output tell it. A last row has the hash and the number of equal rows.

    Equal rows have their pieces side by side; one of each goes on.
    """
    part_of = dict(LAYOUTS[PSM])
    for text in _texts(batches):
        digest, copies, last, origin = hashlib.sha256(), 0, -1, -1
        for row_id, copy, *plan, place, piece in text:
            copies += place == 0
            if place == last:
                continue
            last = place
            digest.update(piece.encode())
            part = None if plan[0] == PLAIN else part_of.get(piece[: len(PREFIX)])
            origin = origin + 1 if part is None else part * PART
            yield row_id, copy, None, None, None, None, None, None, origin, piece if part is None else piece[len(PREFIX) :]
        yield row_id, copy, *plan, copies, digest.hexdigest(), len(part_of) * PART, ""


def _read_originals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Hash each original as its pieces pass; one row per row that there was."""
    for text in _texts(batches):
        digest = hashlib.sha256()
        for row_id, _, *plan, copies, output_hash, _, piece in text:
            digest.update(piece.encode())
        for _ in range(copies):
            yield row_id, *plan, output_hash, digest.hexdigest()


def digest_texts(pieces: DataFrame) -> DataFrame:
    """Per text of :func:`cut_texts`: ``id``, its plan, and the hex SHA-256 of the output and of the
    text restored from it."""
    kind = pieces.schema["id"].dataType.simpleString()
    placed = f"id {kind}, copy binary, {PLAN}, copies long, output_sha256 string, origin long, piece string"
    result = f"id {kind}, {PLAN}, output_sha256 string, restored_sha256 string"
    as_placed, as_result = _arrow(placed), _arrow(result)
    outputs = pieces.repartition("id", "copy").sortWithinPartitions("id", "copy", "place")
    originals = outputs.mapInArrow(lambda batches: _batches(_read_outputs(batches), as_placed), placed)
    originals = originals.sortWithinPartitions("id", "copy", "origin")
    return originals.mapInArrow(lambda batches: _batches(_read_originals(batches), as_result), result)


def output_texts(pieces: DataFrame) -> DataFrame:
    """The rearranged texts of :func:`cut_texts` as ``id, form, output``, one row per row that there was."""
    whole = F.array_join(F.transform(F.array_sort(F.collect_set(F.struct("place", "piece"))), lambda x: x["piece"]), "")
    texts = pieces.groupBy("id", "copy", "form").agg(whole.alias("output"), F.count_if(F.col("place") == 0).alias("copies"))
    return texts.select("id", "form", F.explode(F.array_repeat("output", F.col("copies").cast("int"))).alias("output"))


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for infilling, with digests of its output and of the text
    restored from that."""
    digests = digest_texts(cut_texts(read_table(spark, data_dir, "documents")))
    rearranged = F.col("form") != PLAIN
    return digests.select(
        F.col("id").alias("doc_id"),
        "n",
        "form",
        F.when(rearranged, F.col("first_cut")).alias("prefix_chars"),
        F.when(rearranged, F.col("second_cut") - F.col("first_cut")).alias("middle_chars"),
        "output_sha256",
        "restored_sha256",
    )
