"""Memory of the stream functions when one device sends a large share of all readings."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from dwell.streaming import alerts, live

READINGS, BATCH = 200_000, 10_000


class State:
    """What a stream function keeps of one device, before any watermark."""

    exists = False

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, at_ms):
        self.timer = at_ms

    def update(self, values):
        self.values = values


def batches():
    for low in range(0, READINGS, BATCH):
        n = np.arange(low, low + BATCH)
        yield pd.DataFrame({"id": n, "ts_us": 1_790_000_000_000_000 + n * 1_000_000, "state": n % 2})


@pytest.mark.parametrize("step", [live._pair_device, alerts._watch(1_800_000_000, 14 * 86_400_000_000)], ids=["pairing", "alerts"])
def test_held_readings_take_few_bytes_each(step):
    state = State()
    tracemalloc.start()
    try:
        assert not list(step(("A",), batches(), state))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(len(v) for v in state.values if isinstance(v, bytes)) <= 16 * READINGS
    assert peak < 80 * READINGS
