"""Reading a landing folder of real files into staged lines."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from retailmart.functions.ids import materialize
from retailmart.operators import load
from retailmart.operators.load import number_lines
from retailmart.sources import staged


def test_landing_folder_round_trip(spark):
    # Made-up order files for the test: a quoted amount, a short line, a
    # carriage return, a blank line and a header-only file.
    root = tempfile.mkdtemp(prefix="run-landing-")
    files = {
        "Store_7_20240801.csv": [
            "DateID,ProductID,StoreID,CustomerID,QuantityOrdered,OrderAmount,DiscountAmount,Shipping Cost,TotalAmount",
            "20240801,5,1,9,2,\"300\",10.005,20.1,269.895\r",
            "20240801,5,7,9",
            "",
            "20240801,6,7,10,1,500,25,40,435",
        ],
        "Store_8_20240801.csv": [
            "DateID,ProductID,StoreID,CustomerID,QuantityOrdered,OrderAmount,DiscountAmount,Shipping Cost,TotalAmount",
        ],
    }
    for name, lines in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    got = staged.read_landed_lines(spark, root)
    rows = {(r.file_name, r.line_no): r.line for r in got.collect()}
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            assert rows[(name, i)] == line
    listing = staged.list_landing_files(spark, root).collect()
    assert sorted(r.file_name for r in listing) == sorted(files)
    accepted = load.accepted_bursts(got).orderBy("line_no").collect()
    assert [(r.store_id, r.line_no, str(r.discount_amount)) for r in accepted] == [
        (7, 2, "10.01"), (7, 5, "25.00")
    ]
    rejected = load.split_burst_rejects(got).collect()
    assert [(r.line_no, r.reason) for r in rejected] == [(3, "field_count")]
    preview = staged.staged_project(got, positions=(1, 2), limit=1)
    assert preview.count() == 1 and preview.columns[-2:] == ["c1", "c2"]
    assert got.filter(F.col("line_no") == 1).count() == 2


def test_scan_landing(spark):
    # Made-up customer lines for the test.
    root = tempfile.mkdtemp(prefix="run-landing-")
    with open(os.path.join(root, "customers_001_20240801.csv"), "w", encoding="utf-8") as fh:
        fh.write("FirstName,LastName,DateOfBirth\nAda,\"Lo, Vel\",1990-01-02\n\nBo,,\n")
    rows = staged.scan_landing(spark, root, 3).orderBy("line_no").collect()
    assert [(r.c1, r.c2, r.c3) for r in rows] == [("Ada", "Lo, Vel", "1990-01-02"), ("Bo", None, None)]


def test_lines_are_numbered_across_files_days_and_stretches(spark):
    rng = random.Random(1)
    at = lambda day, hour: dt.datetime(2024, 8, day, hour, tzinfo=dt.timezone.utc)
    files = [("b.csv", at(3, 1), 5), ("a.csv", at(3, 1), 70_000), ("c.csv", at(1, 9), 2), ("a.csv", at(2, 4), 3), ("d.csv", at(5, 0), 140_000)]
    rows = [(name, landed, line) for name, landed, n in files for line in range(2, n + 2) if n < 10 or rng.random() < 0.3]
    rng.shuffle(rows)
    table = materialize(spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int"), "numbered")
    got = number_lines(table, 11, "order_id").collect()
    order = sorted(got, key=lambda r: (r.landed_at, r.file_name, r.line_no))
    assert [r.order_id for r in order] == list(range(11, 11 + len(rows)))
    assert number_lines(table.limit(0), 1, "order_id").count() == 0


def test_split_files_are_numbered_exactly(spark):
    rng = random.Random(2)
    root = tempfile.mkdtemp(prefix="run-landing-")
    texts = {f"{name}.csv": [f"{i}," + "é" * rng.randrange(40) for i in range(n)] for name, n in (("a", 4000), ("b", 1), ("c", 700))}
    for name, lines in texts.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = staged.source_lines(spark.read.format("text").options(**staged.TEXT_OPTIONS).load(root))
        assert read.select("path", "split_start").distinct().count() > 20
        got = staged.number_file_lines(read).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(r.file_name, r.line_no, r.line) for r in got} == {
        (name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, start=1)
    }
    assert len(got) == sum(map(len, texts.values()))
