"""Model files are mapped, not copied."""

import numpy as np
import pyarrow as pa

from nodflow.llm import language_model


def test_opening_a_file_takes_no_memory_of_its_own(tmp_path):
    keys = np.arange(1 << 20, dtype=np.uint64)
    uri = language_model.store(f"file://{tmp_path}", "pairs", 0, key=keys, n=keys.astype(np.uint8))
    before = pa.total_allocated_bytes()
    columns = language_model.opened(uri)
    assert pa.total_allocated_bytes() == before
    assert not columns["key"].flags.owndata and np.array_equal(columns["key"], keys)
    empty = language_model.opened(language_model.store(f"file://{tmp_path}", "pairs", 1, key=keys[:0]))
    assert len(empty["key"]) == 0
