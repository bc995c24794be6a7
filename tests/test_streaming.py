"""Streaming loads of landed order files."""

from __future__ import annotations

import glob
import os
import tempfile

from retailmart.functions.ids import scratch_path
from retailmart.schema import FACT_ORDERS
from retailmart.streaming import bursts

# Made-up order files for the test: a first line that would pass as an order, padded and quoted
# fields, a carriage return, blank lines, a short line, a wrong number and a second landing.
HEADER = "DateID,ProductID,StoreID,CustomerID,QuantityOrdered,OrderAmount,DiscountAmount,Shipping Cost,TotalAmount"
LANDINGS = [
    ("20240802T010000.000001Z", "Store_7_20240801.csv", [
        "20240801,1,1,1,1,1,1,1,1", "20240801,5,1,9,2,\"300\",10.005,20.1,269.895\r", "", " \t\r",
        " 20240801 , 6,7 ,\t10,1,500,25,40, 435 ", "20240801,5,7,9", "20240801,x,7,10,1,500,25,40,435",
    ]),
    ("20240802T020000.000000Z", "Store_8_20240801.csv", [HEADER]),
    ("20240803T010000.000000Z", "Store_7_20240801.csv", [HEADER, "20240801,7,7,7,7,7,7,7,7"]),
    ("20240803T020000.000000Z", "Store_9_20240802.csv", [HEADER, "20240802,8,9,,3,30,1,2,"]),
]


def test_orders_of_a_stream_are_checked_once_and_stored_once(spark):
    root = tempfile.mkdtemp(prefix="run-stream-")
    for i, (at, name, lines) in enumerate(LANDINGS):
        os.makedirs(f"{root}/landing/{at}")
        with open(f"{root}/landing/{at}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(f"{root}/landing/{at}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    scratch = os.path.dirname(scratch_path(spark, "any"))
    before = set(glob.glob(f"{scratch}/*"))
    bursts.ingest_store_bursts(
        spark, f"{root}/landing", f"{root}/orders", f"{root}/rejects", f"{root}/progress",
        spark.createDataFrame([], FACT_ORDERS), max_files_per_trigger=2, landed_at_from="folder",
    )
    orders = spark.read.parquet(f"{root}/orders").orderBy("order_id").collect()
    assert [(r.order_id, r.store_id, r.line_no, r.product_id, r.customer_id, str(r.total_amount)) for r in orders] == [
        (1, 7, 2, 5, 9, "269.90"), (2, 7, 5, 6, 10, "435.00"), (3, 9, 2, 8, None, "None"),
    ]
    rejects = spark.read.parquet(f"{root}/rejects").orderBy("line_no").collect()
    assert [(r.line_no, r.line, r.reason) for r in rejects] == [
        (6, "20240801,5,7,9", "field_count"), (7, "20240801,x,7,10,1,500,25,40,435", "bad_value"),
    ]
    stored = [spark.read.parquet(folder) for folder in set(glob.glob(f"{scratch}/*")) - before]
    assert sum(table.count() for table in stored if "line" in table.columns) == sum(len(lines) for _, _, lines in LANDINGS)
