"""Memory of the helpers that cut texts into slices."""

import sys

import pyarrow as pa
import pytest

from marketframe.llm.words import slices


def resident_mb():
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * 4096 / 1e6


@pytest.mark.skipif(sys.platform != "linux", reason="reads the process's memory from /proc")
def test_slices_return_freed_memory():
    held = [bytes(50_000) + bytes([k % 256]) for k in range(4000)]
    held = held[::40]  # what is left lies between the freed pieces
    before = resident_mb()
    batch = pa.RecordBatch.from_pydict({"text": ["a b", None]})
    assert sum(b.num_rows for b in slices(iter([batch]), "text")) == 2
    assert resident_mb() < before - 100
    assert len(held) == 100
