"""Python workers give back memory that they no longer use."""

import re
from pathlib import Path

from tidewater.llm.worker_memory import release_memory, releasing


def held_mb() -> float:
    """Memory of this process that is not a mapped file."""
    return int(re.search(r"\nRssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


def test_a_finished_function_leaves_no_freed_memory_behind():
    last = []

    def fragment(batches):
        for batch in batches:
            blocks = [bytes([batch]) * 4000 for _ in range(50_000)]
            last.append(blocks[-1])  # a live block at the end keeps the allocator from shrinking by itself
            yield len(blocks)

    release_memory()
    before = held_mb()
    assert list(releasing(fragment)(iter([1, 2]))) == [50_000, 50_000]
    assert held_mb() - before < 50
    assert len(last) == 2
