"""Test that the feature table exports as compressed CSV readable by standard tools."""

import gzip
from pathlib import Path

from slotcast.plans.processing import export_features
from tests.comparing import assert_rows_equal


def test_export_writes_lossless_gzipped_csv(store, stored_features):
    features_df = stored_features.filter("date >= '2025-04-01'")
    assert_rows_equal(
        export_features(store, features_df), features_df.toArrow(), slack=0
    )
    compressed = [
        path.read_bytes() for path in Path(store.feature_export.path).glob("part-*")
    ]
    decompressed = [gzip.decompress(part) for part in compressed]
    assert all(content.startswith(b"ride,ts,date,wait,") for content in decompressed)
    assert sum(map(len, compressed)) < sum(map(len, decompressed)) / 3
