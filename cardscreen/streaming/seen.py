"""Which records of a topic a stream has seen, as one bit per offset.

Offsets of a topic partition are dense. So the state holds one bitmap per block of ``BLOCK``
offsets instead of one key per record: 4 KB for 32,768 records. Nothing expires, and a copy is
recognised however late it comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType, TimestampType

BLOCK = 1 << 15


def distinct_records(stream: DataFrame) -> DataFrame:
    """The first row of each record (topic, partition and offset) across the whole stream.

    ``stream`` may carry other columns of text, numbers without nulls and times. They pass through Python
    workers, so what is not needed should be left out before.
    """
    size, offset, block = BLOCK, "msg_offset", "_block"
    times = [f.name for f in stream.schema if isinstance(f.dataType, TimestampType)]
    plain = stream.withColumns({name: F.unix_micros(name) for name in times})
    schema = StructType(plain.schema.fields)

    def unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(size, np.uint8)
        for frame in frames:
            at = (frame[offset] % size).to_numpy()
            new = ~frame[offset].duplicated().to_numpy() & (seen[at] == 0)
            seen[at] = 1
            yield frame.loc[new].drop(columns=block)
        state.update((np.packbits(seen).tobytes(),))

    blocks = plain.withColumn(block, F.expr(f"{offset} div {size}"))
    new = blocks.groupBy("topic", "kafka_partition", block).applyInPandasWithState(
        unseen, schema, "seen BINARY", "append", GroupStateTimeout.NoTimeout
    )
    return new.withColumns({name: F.timestamp_micros(name) for name in times})
