"""Texts as runs of bytes."""

import os
import sys

import numpy as np
import pyarrow as pa
import pytest

from statframe.llm.text_buffers import text_slices


def _resident() -> int:
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


@pytest.mark.skipif(sys.platform != "linux", reason="reads the process's size from /proc")
def test_memory_is_given_back_after_the_last_text():
    for _ in text_slices([pa.record_batch({"text": ["a"]})], "text"):
        parts = [np.ones(10_000) for _ in range(2_000)]
        last = parts[-1]  # lies above the others, so that freeing those alone gives nothing back
        del parts
        held = _resident()
    assert last[0] == 1 and _resident() < held - 100_000_000
