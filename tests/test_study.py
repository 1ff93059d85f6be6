"""A study persists trials, resumes without rerunning them, and publishes best models atomically."""

import numpy as np
import pytest
from slotcast.settings import FULL_BUDGET, HALVING_BUDGET, SearchBudget

BUDGET = SearchBudget(trials=6, epochs=3)
HALVED = SearchBudget(trials=6, epochs=3, halving=3)


def test_rungs_start_with_all_trials_and_end_at_max_epochs():
    assert FULL_BUDGET.rungs == [(30, 50)]
    assert HALVING_BUDGET.rungs == [(30, 2), (10, 6), (4, 17), (2, 50)]
    assert SearchBudget(trials=2, epochs=50, halving=3).rungs == [(2, 50)]
    with pytest.raises(ValueError):
        SearchBudget(halving=0)
