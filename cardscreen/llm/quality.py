"""Quality rules for documents, run as a cascade that stops at the first rule that rejects.

What a rule costs and how often it rejects differ by orders of magnitude, and both depend on the
corpus. So each rule is first timed on a random sample of the documents, and the rules then run in
descending order of rejections per second. The order changes the time taken, never the verdict: a
document is kept if no rule rejects it.

The measures that the report always holds (words, symbols, repeated lines, repeated word windows)
are taken once per document, and rules read them for free. Nothing is shuffled but a few totals of
the sample.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.sources.tables import read_table

SAMPLE_ROWS = 2_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"


class Measures:
    """Counts of one text. Words are runs of characters other than ASCII white space."""

    def __init__(self, text: str):
        self.text = text
        self.words = text.encode("utf-8", "replace").split()
        self.n_words = len(self.words)
        self.word_chars = len(text) - sum(map(text.count, SPACES))
        self.n_symbols = sum(map(text.count, SYMBOLS))
        self.lines = [line for line in text.split("\n") if line.strip(SPACES)]
        self.n_dup_lines = len(self.lines) - len(set(self.lines))
        self.n_repeat_words = self._repeat_words()

    def _repeat_words(self) -> int:
        """Words that lie in a window of three words found at least twice in the text."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times, covered, reached = Counter(windows), 0, 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered += i + 3 - max(i, reached)
                reached = i + 3
        return covered

    @property
    def base_failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words


@dataclass(frozen=True)
class Rule:
    """``rejects`` sees the measures of a text that has at least one word."""

    name: str
    rejects: Callable[[Measures], bool]


SPACE_BYTES = SPACES.encode()
# Bytes that are neither white space nor part of an ASCII or an accented letter.
NOT_IN_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and b not in SPACE_BYTES)


def _words_with_letters(m: Measures) -> int:
    return len(b" ".join(m.words).translate(None, NOT_IN_LETTERS).split())


def _repeated_line_chars(m: Measures) -> int:
    return sum(map(len, m.lines)) - sum(map(len, set(m.lines)))


RULES = (
    Rule("symbols", lambda m: m.n_symbols > 0.1 * m.n_words),
    Rule("repeated_lines", lambda m: _repeated_line_chars(m) > 0.3 * m.word_chars),
    Rule("word_length", lambda m: not 3 * m.n_words <= m.word_chars <= 12 * m.n_words),
    Rule("upper_case", lambda m: sum(map(bytes.isupper, m.words)) > 0.4 * m.n_words),
    Rule("shouting", lambda m: m.text.count("!!") + m.text.count("??") > 0.1 * m.n_words),
    Rule("words_without_letters", lambda m: _words_with_letters(m) < 0.8 * m.n_words),
    Rule("ellipsis_lines", lambda m: sum(x.rstrip(SPACES).endswith(("...", "…")) for x in m.lines) > 0.3 * len(m.lines)),
)


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def time_rules(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text") -> DataFrame:
    """``rule, tested, rejected, seconds``: every rule by itself on every document that passes
    the fixed checks."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = [m for m in map(Measures, batch.column(0).to_pylist()) if not m.base_failed]
            rows = []
            for rule in rules:
                began = time.thread_time()
                rejected = sum(map(rule.rejects, measured))
                rows.append((rule.name, len(measured), rejected, time.thread_time() - began))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["rule", "tested", "rejected", "seconds"])

    timed = _texts(docs, text_col).mapInArrow(measure, "rule string, tested long, rejected long, seconds double")
    return timed.groupBy("rule").agg(*[F.sum(c).alias(c) for c in ("tested", "rejected", "seconds")])


def order_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS, text_col: str = "text"
) -> list[Rule]:
    """The rules by rejections per second on a random sample of about ``sample_rows`` documents,
    most first. Rules that reject nothing there come last, the cheapest first."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    found = {r["rule"]: r for r in time_rules(docs.sample(share, seed=1), rules, text_col).collect()}

    def gain(rule: Rule) -> tuple[float, float]:
        if rule.name not in found:
            return 0.0, 0.0
        seconds = max(found[rule.name]["seconds"], 1e-9)
        return -found[rule.name]["rejected"] / seconds, seconds

    return sorted(rules, key=gain)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_columns: bool = False,
) -> DataFrame:
    """``id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept`` for
    every row of ``docs``; with ``keep_columns`` the kept rows themselves, unchanged.

    A null or empty text has no words and is rejected. Repeated rows get the same verdict, other
    columns are not looked at, and an empty table gives an empty result.
    """
    ordered = order_rules(docs, rules, sample_rows, text_col)

    def kept(m: Measures) -> bool:
        return not m.base_failed and not any(rule.rejects(m) for rule in ordered)

    if keep_columns:
        at = docs.columns.index(text_col)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([kept(Measures(t or "")) for t in batch.column(at).to_pylist()], pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                m = Measures(text)
                rows.append((*[getattr(m, c) for c in counts], m.base_failed, kept(m)))
            values = zip(*rows) if rows else [[]] * 7
            types = [pa.int64()] * 5 + [pa.bool_()] * 2
            arrays = [pa.array(v, t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["id", *counts, "base_failed", "kept"])

    narrow = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"{c} long" for c in counts) + ", base_failed boolean, kept boolean"
    return narrow.mapInArrow(report, schema).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and the quality verdict of each document."""
    return assess_quality(read_table(spark, data_dir, "documents"))
