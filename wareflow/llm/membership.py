"""A fixed-size filter for ids, to thin rows before a join shuffles them.

The filter has ``BITS`` bits whatever the number of ids, so it is always small
enough to send to every task. It never misses an id; the more ids it holds, the
more others pass too, and the join that follows drops those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

BITS = 1 << 24


def id_filter(ids: DataFrame) -> Callable[[Column], Column]:
    """A function that tells whether a bigint column may be in ``ids``, a
    DataFrame of one bigint column. It is false for null."""
    place = F.pmod(F.xxhash64(ids.columns[0]), F.lit(BITS))
    # 64 bits to a row: the driver gets BITS / 64 rows at most.
    rows = (ids.where(F.col(ids.columns[0]).isNotNull())
            .groupBy(F.floor(place / 64).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(xxhash64(`{ids.columns[0]}`), 64)))")).alias("bits"))
            .toArrow())
    words = np.zeros(BITS // 64, dtype=np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf(BooleanType())
    def held(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    def may_hold(column: Column) -> Column:
        return column.isNotNull() & held(F.pmod(F.xxhash64(column), F.lit(BITS)))
    return may_hold
