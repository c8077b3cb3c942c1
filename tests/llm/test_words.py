"""Scanning texts in a worker process that lives on."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from tagwise.llm.words import text_slices


def _resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_freed_memory_is_given_back_after_a_batch():
    arrays = [np.ones(12_000) for _ in range(2_000)]  # 192 MB in pieces that the C library keeps when they are freed
    last = arrays[-1]
    held = _resident_mb()
    del arrays
    assert [part.rows for part in text_slices(pa.array(["one text", None]))] == [2]
    assert held - _resident_mb() > 100
    assert last.sum() == 12_000
