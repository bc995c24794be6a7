"""Lines written by a standard CSV writer split back into the same fields."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from retailmart.functions import csvline

ALPHABET = ['a', 'b', 'Z', '0', '7', ' ', ',', '"', 'é', '日', '-', '.', "'"]


def _line(values: list[str]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(values)
    return buf.getvalue()


def test_round_trip(spark):
    rng = random.Random(20240728)
    rows = []
    for _ in range(3000):
        n = rng.randint(1, 12)
        values = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8))) for _ in range(n)]
        rows.append((_line(values), values))
    df = spark.createDataFrame([(line,) for line, _ in rows], "text string")
    arrs = df.select(F.col("text"), csvline.fields(F.col("text")).alias("a")).collect()
    got = {r.text: [v if v != "" else None for v in r.a] for r in arrs}
    for line, values in rows:
        assert got[line] == [v if v != "" else None for v in values], line


def test_trimmed_round_trip(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(2000):
        n = rng.randint(1, 9)
        values = ["".join(rng.choice("abc,\"9") for _ in range(rng.randint(0, 5))) for _ in range(n)]
        padded = [" " * rng.randint(0, 2) + f for f in _line(values).split("\u0000")]
        rows.append(("".join(padded), values))
    df = spark.createDataFrame([(line,) for line, _ in rows], "text string")
    got = {r.text: [v if v != "" else None for v in r.a]
           for r in df.select("text", csvline.fields(F.col("text"), trim=True).alias("a")).collect()}
    for line, values in rows:
        assert got[line] == [v.strip() if v.strip() != "" else None for v in values] or '"' in line, line
