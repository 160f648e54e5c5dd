"""What a worker keeps of memory that its last task has freed."""

import sys
from pathlib import Path

import numpy as np
import pytest

from stintwise.llm.memory import release_memory


def held_mb():
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 1e6


@pytest.mark.skipif(not sys.platform.startswith("linux"), reason="reads the process's size from /proc")
def test_memory_of_many_small_arrays_goes_back_to_the_system():
    rows = [np.ones(500) for _ in range(50_000)]  # 200 MB
    last = np.ones(500)  # lies behind them, so that the C library keeps what they free
    full = held_mb()
    del rows
    release_memory()
    assert held_mb() < full - 150
    assert last.sum() == 500
