"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are encoded in batches as ragged numpy arrays (see :mod:`cardscreen.llm.bpe`). Nothing is
shuffled: each task counts the rows it reads, and its memory is bounded by one group of texts.
The Spark driver reads the tokenizer file once and ships it, so executors need no copy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.llm.bpe import BytePairEncoder, shared_encoder
from cardscreen.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def load_encoder(path: str) -> BytePairEncoder:
    return shared_encoder(Path(path).read_text(encoding="utf-8"))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Special strings of the vocabulary inside a text count as their one token. A null or empty
    text has 0 tokens, repeated rows are counted each by themselves, other columns are not read,
    and an empty table gives an empty result.
    """
    encoder = load_encoder(tokenizer)
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), n_bytes, pa.array(encoder.count(texts), pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    kind = narrow.schema["id"].dataType.simpleString()
    counted = narrow.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds a context of 1,024 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer())
