import numpy as np
import pytest

from eventlake.llm.token_counts import count_tokens


@pytest.mark.parametrize("block_bytes", [2, 7, 64, 2**20])
def test_counts_equal_splitting_whole_files(spark, tmp_path, block_bytes):
    made = np.random.default_rng(5)
    files = {"a": made.integers(0, 6, 300), "b": np.array([2, 2, 1, 2]), "c": np.array([1, 1, 1]), "d": np.array([], int),
             "e": np.array([2]), "f": np.append(np.ones(100, int), 2)}
    expected = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(ids.astype("<u2").tobytes() + (b"\x02" if name == "b" else b""))
        start = 0
        for end in np.flatnonzero(ids == 2):
            expected.append((name, start, end - start, True))
            start = end + 1
        if start < len(ids):
            expected.append((name, start, len(ids) - start, False))
    found = count_tokens(spark, str(tmp_path), 2, block_bytes=block_bytes).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.start, r.n_tokens, r.closed) for r in found) == sorted(expected)
