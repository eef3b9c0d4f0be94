"""Comparing signatures inside buckets against a plain double loop."""

import numpy as np
import pyarrow as pa

from linkledger.llm.near_dedup import SMALL_BUCKET, _similar


def test_small_large_and_split_buckets_give_all_similar_members():
    rng = np.random.default_rng(5)
    # Buckets of one block (side -1) and of two blocks (sides 0 and 1), below and above the bound.
    buckets = [(3, False), (1, False), (SMALL_BUCKET + 9, False), (6, True), (SMALL_BUCKET + 20, True)]
    key = np.repeat(np.arange(len(buckets)), [n for n, _ in buckets])
    side = np.concatenate([np.arange(n) % 2 if split else np.full(n, -1) for n, split in buckets])
    signature = rng.integers(0, 2, (len(key), 12)).astype("<u2")
    table = pa.table({"bucket": key, "low": key * 0, "high": key * 0, "side": side,
                      "signature": pa.array([s.tobytes() for s in signature], pa.binary())})
    got = [(i, j) for rows, cols, _ in _similar(table, 0.5) for i, j in zip(rows.tolist(), cols.tolist())]
    expected = {(i, j) for i in range(len(key)) for j in range(len(key))
                if i != j and key[i] == key[j] and (side[i] < 0 or side[i] < side[j])
                and (signature[i] == signature[j]).mean() >= 0.5}
    assert len(got) == len(set(got)) and set(got) == expected
