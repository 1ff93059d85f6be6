"""Test that rollback restores all artifacts of an earlier model version."""

import pytest

from slotcast.cli import main
from tests.interrupting import SimulatedCrash


def test_rollback_skips_incomplete_versions_and_keeps_last_remaining_version(
    spark, store
):
    def save_version(model_id: int) -> None:
        df = spark.range(model_id, model_id + 1, numPartitions=1)
        store.save_models("pair", model=df, scaler=df)

    def load_current_ids() -> list[int]:
        return [
            store.current_models("pair").load(name).first().id
            for name in ("model", "scaler")
        ]

    save_version(1)
    with pytest.raises(SimulatedCrash), store.new_models("pair") as version:
        version.save("model", spark.range(2, 3))
        raise SimulatedCrash
    save_version(3)
    assert load_current_ids() == [3, 3]

    main(["roll-back", "--store", store.root, "--name", "pair"])
    with pytest.raises(FileNotFoundError, match="no earlier"):
        store.roll_back_models("pair")
    assert load_current_ids() == [1, 1]

    save_version(4)
    assert load_current_ids() == [4, 4]
    assert store.roll_back_models("pair") == store.current_models(
        "pair"
    ) and load_current_ids() == [1, 1]
