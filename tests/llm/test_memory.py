"""Tests for worker memory usage after a task completes."""

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa

from touchcredit.llm.arrays import split_text_batches


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_batch_memory_is_released_to_os():
    for _ in split_text_batches([pa.record_batch({"text": ["some words"]})]):
        buffers = [np.ones(50_000, np.uint8) for _ in range(2000)]
        peak_rss = get_rss_bytes()
        # Retain a few buffers so the allocator cannot shrink the heap on its own.
        buffers = buffers[99::100]
    assert get_rss_bytes() < peak_rss - 60_000_000
