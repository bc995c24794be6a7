"""Bucketed per-group top-k equals a plain window ranking, with one hot group."""

from __future__ import annotations

import random

from retailmart.functions.ids import consecutive_ids


def test_consecutive_ids_follow_the_order_with_a_hot_key(spark):
    # Made-up rows: one file name holds a third of the lines.
    rows = [("hot" if i % 3 == 0 else f"f{i % 97}", i) for i in range(20000)]
    df = spark.createDataFrame(rows, "file_name string, line_no long")
    numbered = consecutive_ids(df, ["file_name", "line_no"], 100, "oid").collect()
    expect = sorted((r.file_name, r.line_no) for r in numbered)
    by_id = [(r.file_name, r.line_no) for r in sorted(numbered, key=lambda r: r.oid)]
    assert by_id == expect
    assert sorted(r.oid for r in numbered) == list(range(100, 100 + len(rows)))
