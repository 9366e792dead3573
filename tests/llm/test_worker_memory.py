"""What a task leaves behind in its Python worker."""

import resource

import numpy as np
import pyarrow as pa

from railboard.llm.worker_memory import releasing


def resident_mb():
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * resource.getpagesize() / 1e6


def test_a_finished_task_gives_its_memory_back():
    kept = []

    def run(batches):
        for batch in batches:
            used = []
            for _ in range(2000):
                used.append(np.ones(12_000))
                kept.append(np.ones(200))  # between the others, so that the C library alone returns nothing
            yield batch

    before = resident_mb()
    batch = pa.record_batch([pa.array([1])], ["n"])
    assert list(releasing(run)(iter([batch]))) == [batch]
    assert resident_mb() - before < 60
