"""Secrets in documents, found with a trigram inverted index.

A regular expression with a fixed part can match only texts that hold that part's trigrams. From
each rule's expression a Boolean query over trigrams is derived; the index lists, for the trigrams
that any query names, the documents that hold them; the lists are intersected by document; and only
the documents that satisfy a rule's query are searched with its expression. Rules without a
necessary trigram, such as long runs of hexadecimal digits, search every document.

All work on documents is done with built-in expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.llm.columns import own_names
from cardscreen.sources.tables import read_table

# How Python's expression parser names the parts of a pattern.
from re import _constants as part
from re import _parser as pattern_parser

MAX_TEXTS = 64  # alternative texts followed before a fixed part counts as ended


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds spans from left to right without overlap, in ASCII; a span counts if its
    ``group`` has ``least`` characters or more. Patterns are limited to what Java's and Python's
    syntax share."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# A key from its heading to its closing line; without one, to the end of the base64 text, which may be
# quoted or have its line breaks written out. Repeats are possessive, so that long keys need no stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\r\n]*+)*+"
    r"""(?:(?:[\s>#"',]|\\[nr])*+(?:[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?![\x20\t]*[^\s\\"'])))*+)"""
)

# Published formats of keys and tokens that carry a fixed prefix.
PREFIXED_RULES = (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_api", r"AIza[0-9A-Za-z_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("payment", r"[rs]k_live_[A-Za-z0-9]{20,}"),
)
RULES = BASE_RULES + PREFIXED_RULES

# A query holds if, in each of its alternatives lists, all trigrams of one set occur.
Query = list[set[frozenset[str]]]


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _require(texts: set[str]) -> Query:
    """One of ``texts`` occurs. Nothing follows if one of them is shorter than a trigram."""
    sets = {trigrams(t) for t in texts}
    if frozenset() in sets:
        return []
    return [{s for s in sets if not any(other < s for other in sets)}]


def _read(items: Sequence[tuple]) -> tuple[set[str] | None, Query]:
    """Texts that a parsed pattern stands for, if they are few, and what any match must hold."""
    fixed, query, ended = {""}, [], False
    for kind, value in items:
        texts, needs = None, []
        if kind is part.LITERAL:
            texts = {chr(value).lower()}
        elif kind is part.IN and all(k is part.LITERAL for k, _ in value):
            texts = {chr(v).lower() for _, v in value}
        elif kind is part.SUBPATTERN:
            texts, needs = _read(value[-1])
        elif kind is part.BRANCH:
            read = [_read(branch) for branch in value[1]]
            if all(t is not None for t, _ in read):
                texts = set().union(*(t for t, _ in read))
        elif kind in (part.MAX_REPEAT, part.MIN_REPEAT):
            least, most, inner = value
            inner_texts, inner_needs = _read(inner)
            if inner_texts is not None and most == 1:
                texts = inner_texts | ({""} if least == 0 else set())
            elif least:
                needs = inner_needs if inner_texts is None else _require(inner_texts)
        if texts is not None and len(fixed) * len(texts) <= MAX_TEXTS:
            fixed = {a + b for a, b in product(fixed, texts)}
        else:
            query += _require(fixed) + needs + (_require(texts) if texts else [])
            fixed, ended = {""}, True
    return (None, query + _require(fixed)) if ended else (fixed, [])


def trigram_query(pattern: str) -> Query:
    """What the lower-cased text around any match of ``pattern`` must hold; empty if nothing."""
    texts, query = _read(pattern_parser.parse(pattern))
    return query if texts is None else _require(texts)


def trigram_index(docs: DataFrame, wanted: Sequence[str], id_col: str, text_col: str) -> DataFrame:
    """Postings ``trigram`` (its number in ``wanted``) and ``id``, one for each document that holds
    the trigram in any letter case."""
    lowered = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col).cast("string")).alias("text"))
    held = F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(i)) for i, t in enumerate(wanted)])
    return lowered.select("id", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(docs: DataFrame, queries: dict[int, Query], id_col: str, text_col: str) -> DataFrame:
    """``_id`` and ``_rules``, the numbers of the rules whose queries the document satisfies."""
    wanted = sorted({t for query in queries.values() for sets in query for s in sets for t in s})
    number = {t: i for i, t in enumerate(wanted)}

    def holds(query: Query) -> Column:
        has = lambda t: F.array_contains("_held", number[t])
        return reduce(and_, [reduce(or_, [reduce(and_, map(has, sorted(s))) for s in sets]) for sets in query])

    postings = trigram_index(docs, wanted, id_col, text_col)
    met = postings.groupBy("id").agg(F.collect_set("trigram").alias("_held"))
    rules = F.array_compact(F.array(*[F.when(holds(query), F.lit(k)) for k, query in queries.items()]))
    return met.select(F.col("id").alias("_id"), rules.alias("_rules")).where(F.size("_rules") > 0)


def spans(text: Column, rule: SecretRule, number: int) -> Column:
    """Array of ``start, rule, end`` of the rule's spans, in characters from 0, end exclusive. The
    pieces between matches and the matches themselves add up to each match's place."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    none = F.array().cast("array<struct<start:int,rule:int,end:int,counts:boolean>>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        counts = F.coalesce(F.length(x["part"]) >= rule.least, F.lit(False))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"), counts.alias("counts"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    placed = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.transform(F.filter(placed, lambda s: s["counts"]), lambda s: F.struct(s["start"], s["rule"], s["end"]))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with ``_secrets``, an array of ``start, rule, end`` sorted in that order;
    ``rule`` is the rule's number in ``rules``.

    A null or empty text has no secrets, and neither missing nor repeated ids change what is found
    in a row. An empty table gives an empty result. Other columns may have any names; one named
    ``_secrets`` is replaced.
    """
    docs, own = own_names(docs)
    id_col, text_col = own[id_col], own[text_col]
    queries = {i: trigram_query(rule.pattern) for i, rule in enumerate(rules)}
    selective = {i: query for i, query in queries.items() if query}
    text, none = F.col(text_col).cast("string"), F.array().cast("array<struct<start:int,rule:int,end:int>>")
    rows, needed = docs, {i: text.rlike(rule.pattern) for i, rule in enumerate(rules)}
    if selective:
        marked = candidates(docs, selective, id_col, text_col)
        rows = docs.join(marked, F.col(id_col).eqNullSafe(F.col("_id")), "left")
        needed |= {i: F.array_contains("_rules", i) for i in selective}
    found = [F.when(needed[i], spans(text, rule, i)).otherwise(none) for i, rule in enumerate(rules)]
    kept = [docs[c].alias(name) for name, c in own.items() if name != "_secrets"]
    return rows.select(*kept, F.array_sort(F.flatten(F.array(*found))).alias("_secrets"))


def redact_secrets(
    docs: DataFrame, mask: str = "[secret]", rules: Sequence[SecretRule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with every secret in the text replaced by ``mask``; overlapping spans are
    replaced as one."""
    docs, own = own_names(docs)
    id_col, text_col = own[id_col], own[text_col]
    text = F.col(text_col)

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        apart = s["start"] >= done["at"]
        out = F.when(apart, F.concat(done["out"], gap, F.lit(mask))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    masked = F.when(F.size("_secrets") > 0, F.aggregate("_secrets", start, add, rest)).otherwise(text)
    found = find_secrets(docs, rules, id_col, text_col).withColumn(text_col, masked)
    return found.select(*[F.col(c).alias(name) for name, c in own.items()])


def _listed(found: Column, rules: Sequence[SecretRule]) -> Column:
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", kinds[s["rule"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets: counts of the three general kinds, a digest of their
    places, and all places as kind:start:end."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "_secrets")
    general = F.filter("_secrets", lambda s: s["rule"] < len(BASE_RULES))
    count = lambda i: F.size(F.filter("_secrets", lambda s: s["rule"] == i)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{rule.kind}") for i, rule in enumerate(BASE_RULES)],
        F.sha2(_listed(general, RULES), 256).alias("base_sha256"),
        _listed(F.col("_secrets"), RULES).alias("spans"),
    )
