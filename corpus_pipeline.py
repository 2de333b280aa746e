"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data folder) that works on all that the stage before
kept. Its result is written as Parquet and read again as the next stage's documents, so a lost
executor repeats one stage at most. All stages but the last return the columns of the documents. Rows
read from files come in any order, so mixing adds the time at which training reads each row, and
packing sorts by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.llm.mixing import mixed_copies
from cardscreen.llm.packing import pack_documents
from cardscreen.llm.quality import assess_quality
from cardscreen.llm.secrets import redact_secrets
from cardscreen.llm.simhash import drop_near_copies
from cardscreen.llm.token_counts import default_tokenizer
from cardscreen.session import stored
from cardscreen.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return assess_quality(docs, keep_columns=True)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts."""
    return _recount(redact_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' target weights; ``training_time`` gives
    their order."""
    return _recount(mixed_copies(docs, time_col="training_time"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents in training sequences, whose ids ascend in training order."""
    ordered = docs.select("doc_id", "text", "training_time").orderBy("training_time", "doc_id")
    return pack_documents(ordered, default_tokenizer(), with_ids=True)


def _recount(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_copies),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the data folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
