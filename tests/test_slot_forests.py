"""Tests that per-slot forests are batched by ride and use small row groups for cheap reads."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotcast.models import groups
from slotcast.plans.comparison import BY_SLOT


def test_large_rows_are_stored_in_small_row_groups(spark, store):
    df = spark.range(0, 400, 1, 1).selectExpr(
        "transform(sequence(1, 5000), n -> rand(0)) value"
    )
    assert store.save("long_rows", df).count() == 400
    [metadata] = map(pq.read_metadata, Path(store.root, "long_rows").glob("*.parquet"))
    assert (
        max(metadata.row_group(i).num_rows for i in range(metadata.num_row_groups))
        <= 200
    )
