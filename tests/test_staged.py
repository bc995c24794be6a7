"""Staged-file queries and loads against brute-force Python versions."""

from __future__ import annotations

import collections
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retailmart import jobs
from retailmart.functions import csvline
from retailmart.operators import load

from . import brute_force_loads as ref


def _norm(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _collect(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return [tuple(r) for r in df.select(cols).collect()]


def _micros(ts):
    import datetime as dt

    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


FOLDERS = ["sf01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_field_splitting_on_made_up_lines(spark):
    # Lines invented for the test: quotes, doubled quotes, empty and padded fields.
    lines = [
        'a,b,c',
        '"x,y",z',
        '"He said ""hi""",2',
        ',,',
        ' 7 , "8" ,9',
        '"unclosed,field',
        '',
        'a,"b"c,d',
        '"' + "long text " * 3000 + '",end',
    ]
    df = spark.createDataFrame([(s,) for s in lines], "text string")
    for trim in (True, False):
        arr = df.select(csvline.fields(F.col("text"), trim=trim).alias("a"))
        got = [
            [v if v != "" else None for v in r[0]]
            for r in arr.collect()
        ]
        assert got == [ref.fields(s, trim=trim) for s in lines]
        first = [r[0] for r in arr.select(csvline.field(F.col("a"), 1)).collect()]
        assert first == [ref.fields(s, trim=trim)[0] for s in lines]


def test_scan_staged_bursts(spark, folder):
    rows = ref.read_lines(folder, "staged_burst_lines")
    expect = []
    for r in rows:
        t = ref.strip_cr(r["line"])
        if r["line_no"] > 1 and t != "":
            f = ref.fields(t, trim=False)[:9]
            f += [None] * (9 - len(f))
            expect.append((r["file_name"], r["line_no"], _micros(r["landed_at"]), *f))
    got = _collect(jobs.scan_staged_bursts(spark, folder))
    assert _norm(got) == _norm(expect)


def test_burst_load_and_rejects(spark, folder):
    rows = ref.read_lines(folder, "staged_burst_lines")
    fact = pq.read_table(f"{folder}/fact_orders.parquet", columns=["order_id"]).to_pylist()
    start = max(r["order_id"] for r in fact) + 1
    good, bad = ref.burst_load(rows, start)
    got = _collect(jobs.load_store_bursts(spark, folder))
    assert _norm(got) == _norm(good)
    rej = _collect(jobs.split_burst_rejects(spark, folder))
    assert _norm(rej) == _norm(bad)
    # Accepted and rejected lines together are exactly the data lines.
    assert len(good) + len(bad) == len(ref.load_data_lines(rows))


def test_staged_burst_store_day_sales(spark, folder):
    rows = ref.read_lines(folder, "staged_burst_lines")
    good, _ = ref.burst_load(rows, 1)
    agg = collections.defaultdict(lambda: [0, None])
    for g in good:
        a = agg[(g[5], g[3])]
        a[0] += 1
        if g[11] is not None:
            a[1] = (a[1] or Decimal(0)) + g[11]
    expect = [(k[0], k[1], v[0], v[1]) for k, v in agg.items()]
    got = _collect(jobs.staged_burst_store_day_sales(spark, folder))
    assert _norm(got) == _norm(expect)


def test_customer_load_and_rejects(spark, folder):
    rows = ref.read_lines(folder, "staged_customer_lines")
    dim = pq.read_table(f"{folder}/dim_customer.parquet", columns=["customer_id"]).to_pylist()
    start = max(r["customer_id"] for r in dim) + 1
    good, bad = [], []
    for r in ref.load_data_lines(rows):
        reason, vals = ref.classify_customer(r["text"])
        if reason:
            bad.append((r["file_name"], r["line_no"], r["line"], reason))
        else:
            good.append((r, vals))
    good.sort(key=lambda x: (x[0]["landed_at"], x[0]["file_name"], x[0]["line_no"]))
    expect = [(r["file_name"], r["line_no"], start + i, *v) for i, (r, v) in enumerate(good)]
    assert _norm(_collect(jobs.load_customer_file(spark, folder))) == _norm(expect)
    assert _norm(_collect(jobs.split_customer_rejects(spark, folder))) == _norm(bad)


def test_burst_store_mismatch(spark, folder):
    rows = ref.latest(ref.read_lines(folder, "staged_burst_lines"))
    per = {}
    for r in rows:
        n = ref.store_of(r["file_name"])
        p = per.setdefault(r["file_name"], [n, 0, 0])
        t = ref.strip_cr(r["line"])
        if r["line_no"] > 1 and t.strip(ref.WS) != "":
            p[1] += 1
            f = ref.fields(t, trim=True)
            f3 = f[2] if len(f) >= 3 else None
            if f3 is not None and (n is None or f3 != str(n)):
                p[2] += 1
    expect = [(k, *v) for k, v in per.items()]
    assert _norm(_collect(jobs.burst_store_mismatch(spark, folder))) == _norm(expect)


def test_staged_counts_and_filters(spark, folder):
    rows = ref.read_lines(folder, "staged_customer_lines")
    data = []
    for r in rows:
        t = ref.strip_cr(r["line"])
        if r["line_no"] > 1 and t != "":
            data.append((r, ref.fields(t, trim=False)))
    count = sum(1 for _, f in data if f and f[0] is not None)
    assert _collect(jobs.staged_count(spark, folder)) == [(count,)]
    expect = []
    for r, f in data:
        g = f[:6] + [None] * (6 - len(f[:6]))
        if g[3] is not None and g[3] > "2000-01-01":
            expect.append((r["file_name"], r["line_no"], _micros(r["landed_at"]), *g))
    assert _norm(_collect(jobs.staged_filter(spark, folder))) == _norm(expect)

    loy = []
    for r in ref.read_lines(folder, "staged_loyalty_lines"):
        t = ref.strip_cr(r["line"])
        if r["line_no"] > 1 and t != "":
            loy.append(ref.fields(t, trim=False))
    tiers = collections.Counter()
    for _, f in data:
        k = f[11] if len(f) >= 12 else None
        for lf in loy:
            if k is not None and lf and lf[0] == k:
                tiers[lf[2] if len(lf) >= 3 else None] += 1
    assert _norm(_collect(jobs.staged_tier_counts(spark, folder))) == _norm(list(tiers.items()))


def test_new_customer_ids_are_dense(spark, sf01):
    df = jobs.load_customer_file(spark, sf01)
    ids = sorted(r[0] for r in df.select("customer_id").collect())
    assert ids == list(range(ids[0], ids[0] + len(ids)))


STORE_KINDS = [("text", 100), ("text", 50), ("date", None), ("text", 255), ("text", 50),
               ("text", 50), ("text", 50), ("text", 100)]
PRODUCT_KINDS = [("text", 100), ("text", 50), ("text", 50), ("price", None)]
LOYALTY_KINDS = [("bigint", None), ("text", None), ("text", None), ("bigint", None)]


@pytest.mark.parametrize("job,table,dim,key,kinds", [
    ("load_store_file", "staged_store_lines", "dim_store", "store_id", STORE_KINDS),
    ("load_product_file", "staged_product_lines", "dim_product", "product_id", PRODUCT_KINDS),
    ("load_loyalty_file", "staged_loyalty_lines", None, None, LOYALTY_KINDS),
])
def test_dimension_loads(spark, folder, job, table, dim, key, kinds):
    rows = ref.read_lines(folder, table)
    good = []
    for r in ref.load_data_lines(rows):
        reason, vals = ref.classify_line(r["text"], kinds, trim=False)
        if reason is None:
            good.append((r, vals))
    good.sort(key=lambda x: (x[0]["landed_at"], x[0]["file_name"], x[0]["line_no"]))
    if dim is None:
        expect = [(r["file_name"], r["line_no"], *v) for r, v in good]
    else:
        ids = pq.read_table(f"{folder}/{dim}.parquet", columns=[key]).to_pylist()
        start = max(x[key] for x in ids) + 1
        expect = [(r["file_name"], r["line_no"], start + i, *v) for i, (r, v) in enumerate(good)]
    assert _norm(_collect(getattr(jobs, job)(spark, folder))) == _norm(expect)


def test_staged_customer_tiers(spark, folder):
    cust, loy = [], []
    for name, out in (("staged_customer_lines", cust), ("staged_loyalty_lines", loy)):
        for r in ref.read_lines(folder, name):
            t = ref.strip_cr(r["line"])
            if r["line_no"] > 1 and t != "":
                out.append((r, ref.fields(t, trim=False)))
    expect = []
    for r, f in cust:
        k = f[11] if len(f) >= 12 else None
        for lr, lf in loy:
            if k is not None and lf and lf[0] == k:
                expect.append((r["file_name"], r["line_no"], _micros(r["landed_at"]), f[0],
                               lf[2] if len(lf) >= 3 else None, lr["file_name"], _micros(lr["landed_at"])))
    assert _norm(_collect(jobs.staged_customer_tiers(spark, folder))) == _norm(expect)


def test_new_customers_numbered_in_file_order(spark, folder):
    from retailmart.operators import load
    from retailmart.sources.staged import read_staged

    rows = ref.read_lines(folder, "staged_customer_lines")
    good = []
    for r in ref.load_data_lines(rows):
        reason, _ = ref.classify_customer(r["text"])
        if reason is None:
            good.append(r)
    good.sort(key=lambda r: (r["landed_at"], r["file_name"], r["line_no"]))
    min_id = 5
    expect = []
    for i, r in enumerate(good, start=1):
        if i > min_id:
            f = ref.fields(r["text"], trim=False)
            expect.append((i, f[0], f[1], f[3], f[4], f[5]))
    lines = read_staged(spark, folder, "staged_customer_lines")
    got = _collect(load.staged_new_customers_above_id(lines, min_id=min_id))
    assert _norm(got) == _norm(expect)


def test_region_category_sales_with_bursts(spark, folder):
    import duckdb

    rows = ref.read_lines(folder, "staged_burst_lines")
    good, _ = ref.burst_load(rows, 1)
    con = duckdb.connect()
    for t in ("fact_orders", "dim_date", "dim_store", "dim_product"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute("CREATE TABLE burst (date_id INTEGER, product_id BIGINT, store_id BIGINT, total_amount DECIMAL(10,2))")
    con.executemany("INSERT INTO burst VALUES (?, ?, ?, ?)", [(g[3], g[4], g[5], g[11]) for g in good])
    expect = con.sql("""
        WITH o AS (SELECT date_id, product_id, store_id, total_amount FROM fact_orders
                   UNION ALL SELECT date_id, product_id, store_id, total_amount FROM burst)
        SELECT s.region, p.category, CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS total_sales
        FROM o JOIN dim_date d ON o.date_id = d.date_id JOIN dim_store s ON o.store_id = s.store_id
        JOIN dim_product p ON o.product_id = p.product_id
        WHERE d.date >= DATE '2023-11-17' GROUP BY 1, 2""").fetchall()
    got = _collect(jobs.region_category_sales_with_bursts(spark, folder))
    assert _norm(got) == _norm([tuple(r) for r in expect])


def test_late_file_impact(spark, folder):
    import datetime as dt

    rows = ref.read_lines(folder, "staged_burst_lines")
    landed = {r["file_name"]: r["landed_at"] for r in ref.latest(rows)}
    good, _ = ref.burst_load(rows, 1)
    per_file = dict.fromkeys(landed)
    for g in good:
        if g[11] is not None:
            per_file[g[0]] = (per_file[g[0]] or Decimal(0)) + g[11]
        else:
            per_file.setdefault(g[0], None)
    days = {}
    import re

    for name, s in per_file.items():
        m = re.fullmatch(r"Store_[0-9]+_([0-9]{8})\.csv", name)
        if not m:
            continue
        try:
            day = dt.datetime.strptime(m.group(1), "%Y%m%d").date()
        except ValueError:
            continue
        utc = landed[name].astimezone(dt.timezone.utc).date()
        late = utc >= day + dt.timedelta(days=2)
        d = days.setdefault(day, [0, 0, None, None])
        d[0] += 1
        d[1] += int(late)
        if s is not None:
            d[2] = (d[2] or Decimal(0)) + s
            if late:
                d[3] = (d[3] or Decimal(0)) + s
    got = {r.file_date: r for r in jobs.late_file_impact(spark, folder).collect()}
    assert set(got) == set(days)
    for day, (files, late_files, landed_sales, late_sales) in days.items():
        r = got[day]
        assert (r.files, r.late_files, r.landed_sales, r.late_sales) == (files, late_files, landed_sales, late_sales)
        if landed_sales:
            assert abs(r.late_share - float(late_sales or 0) / float(landed_sales)) < 1e-9


def test_order_history_is_numbered_without_sorting_all_orders(spark, monkeypatch):
    def sort(*_):
        raise AssertionError("sorted all orders")

    monkeypatch.setattr(load, "consecutive_ids", sort)
    line = "20240101,{},3,4,1,5.00,0.00,1.00,6.00"
    # Invented for the test: the first file by name landed last, and one line is broken.
    lines = [("b.csv", 2, line.format(30), 1), ("b.csv", 70_000, line.format(40), 1), ("a.csv", 2, line.format(10), 9),
             ("a.csv", 3, "20240101,1", 9), ("a.csv", 4, line.format(20), 9)]
    made = spark.createDataFrame(lines, "file_name string, line_no int, line string, day int").selectExpr(
        "file_name", "line_no", "line", "timestamp_seconds(day * 86400) AS landed_at"
    )
    rows = load.load_order_history(made).rows.orderBy("order_id").select("order_id", "product_id", "store_id").collect()
    assert [tuple(r) for r in rows] == [(1, 10, 3), (2, 20, 3), (3, 30, 3), (4, 40, 3)]


def test_order_history_counts_its_lines_once(spark):
    line = "20240101,{},3,4,1,5.00,0.00,1.00,6.00"
    # Invented for the test: a.csv landed twice, has a broken line, and a line that comes twice.
    lines = [("a.csv", 2, line.format(9), 1), ("a.csv", 2, line.format(10), 2), ("a.csv", 3, "20240101,1", 2),
             ("a.csv", 4, line.format(20), 2), ("a.csv", 4, line.format(20), 2), ("a.csv", 70_000, "x" + line.format(1), 2),
             ("b.csv", 2, line.format(30), 1), ("b.csv", 3, " ", 1), ("c.csv", 1, "header", 1), (None, 2, line.format(1), 1)]
    made = spark.createDataFrame(lines, "file_name string, line_no int, line string, day int").selectExpr(
        "file_name", "line_no", "line", "timestamp_seconds(day * 86400) AS landed_at"
    )
    found = load.load_order_history(made, 5)
    got = found.rows.orderBy("order_id").select("order_id", "product_id").collect()
    assert [tuple(r) for r in got] == [(5, 10), (6, 20), (7, 20), (8, 30)]
    report = found.report.drop("landed_at").orderBy("file_name").collect()
    assert [tuple(r) for r in report] == [("a.csv", 5, 3, 1, 1, 0, 0), ("b.csv", 1, 1, None, None, None, None)]
    # The checked lines themselves are read once for the orders and not at all for the report.
    reads = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Relation [file_name#")
    assert (reads(found.rows), reads(found.report)) == (1, 0)
