"""Brute-force Python versions of the raw-file rules, for checking the Spark jobs.

Everything here runs on the driver over small test tables, one line at a time,
with plain string handling and :class:`decimal.Decimal`; nothing is shared
with the library's column expressions.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

WS = " \t\n\r\f\v"


def read_lines(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen[(r["file_name"], r["landed_at"], r["line_no"])] = r
    return list(seen.values())


def split_raw(text: str) -> list[str]:
    """Split at commas; a field opening with a quote runs to its closing quote."""
    out, i, n = [], 0, len(text)
    while True:
        k = text.find(",", i)
        if i < n and text[i] == '"':
            j, closed = i + 1, False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                j += 1
            if closed and (j == n or text[j] == ","):
                k = j if j < n else -1
        end = n if k < 0 else k
        out.append(text[i:end])
        if k < 0:
            return out
        i = k + 1


def unquote(f: str) -> str:
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def fields(text: str, trim: bool) -> list[str | None]:
    res = []
    for f in split_raw(text):
        v = unquote(f.strip(WS) if trim else f)
        res.append(v if v != "" else None)
    return res


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def latest(rows: list[dict]) -> list[dict]:
    last = {}
    for r in rows:
        last[r["file_name"]] = max(last.get(r["file_name"], r["landed_at"]), r["landed_at"])
    return [r for r in rows if r["landed_at"] == last[r["file_name"]]]


def earliest(rows: list[dict]) -> list[dict]:
    first = {}
    for r in rows:
        first[r["file_name"]] = min(first.get(r["file_name"], r["landed_at"]), r["landed_at"])
    return [r for r in rows if r["landed_at"] == first[r["file_name"]]]


def load_data_lines(rows: list[dict]) -> list[dict]:
    out = []
    for r in latest(rows):
        t = strip_cr(r["line"])
        if r["line_no"] > 1 and t.strip(WS) != "":
            out.append({**r, "text": t})
    return out


INT_LIMITS = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def as_int(v: str | None, kind: str):
    if v is None:
        return None, False
    t = v.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None, True
    x = int(t)
    lo, hi = INT_LIMITS[kind]
    return (x, False) if lo <= x <= hi else (None, True)


def as_money(v: str | None, plain: bool):
    """(value, bad, overflow)."""
    if v is None:
        return None, False, False
    t = v.strip(WS)
    pat = r"[+-]?[0-9]+(\.[0-9]+)?" if plain else r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if not re.fullmatch(pat, t):
        return None, True, False
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None, True, False
    r = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(r) >= Decimal(100000000):
        return None, False, True
    return r, False, False


def as_date(v: str | None):
    if v is None:
        return None, False
    t = v.strip(WS)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None, True
    try:
        return dt.date.fromisoformat(t), False
    except ValueError:
        return None, True


def classify_burst(text: str):
    f = fields(text, trim=True)
    if len(f) != 9:
        return "field_count", None
    vals, bad, over = [], False, False
    for i, kind in enumerate(["int", "bigint", "bigint", "bigint", "bigint"]):
        x, b = as_int(f[i], kind)
        vals.append(x)
        bad |= b
    for i in range(5, 9):
        x, b, o = as_money(f[i], plain=False)
        vals.append(x)
        bad |= b
        over |= o
    if bad:
        return "bad_value", None
    if over:
        return "overflow", None
    return None, vals


def store_of(name: str):
    m = re.fullmatch(r"Store_([0-9]+)_([0-9]{8})\.csv", name)
    return int(m.group(1)) if m else None


CUSTOMER_WIDTHS = {1: 100, 2: 300, 3: 50, 5: 100, 6: 300, 7: 900, 8: 100, 9: 100, 10: 100, 11: 100}


def classify_customer(text: str):
    f = fields(text, trim=False)
    if len(f) != 12:
        return "field_count", None
    dob, b1 = as_date(f[3])
    loy, b2 = as_int(f[11], "bigint")
    if b1 or b2:
        return "bad_value", None
    for pos, w in CUSTOMER_WIDTHS.items():
        if f[pos - 1] is not None and len(f[pos - 1]) > w:
            return "too_long", None
    return None, f[:3] + [dob] + f[4:11] + [loy]


def burst_load(rows: list[dict], start: int):
    good, bad = [], []
    for r in load_data_lines(rows):
        reason, vals = classify_burst(r["text"])
        if reason:
            bad.append((r["file_name"], r["line_no"], r["line"], reason))
        else:
            good.append((r, vals))
    good.sort(key=lambda x: (x[0]["landed_at"], x[0]["file_name"], x[0]["line_no"]))
    out = []
    for i, (r, v) in enumerate(good):
        out.append((r["file_name"], r["line_no"], start + i, v[0], v[1], store_of(r["file_name"]),
                    v[3], v[4], v[5], v[6], v[7], v[8]))
    return out, bad


def classify_line(text: str, kinds: list[tuple[str, int | None]], trim: bool):
    """Generic rule: field count, then bad values, then overflow, then too long."""
    f = fields(text, trim=trim)
    if len(f) != len(kinds):
        return "field_count", None
    vals, bad, over, long = [], False, False, False
    for v, (kind, width) in zip(f, kinds):
        if kind in ("int", "bigint"):
            x, b = as_int(v, kind)
            bad |= b
        elif kind == "date":
            x, b = as_date(v)
            bad |= b
        elif kind in ("money", "price"):
            x, b, o = as_money(v, plain=(kind == "price"))
            bad |= b
            over |= o
        else:
            x = v
            if width is not None and v is not None and len(v) > width:
                long = True
        vals.append(x)
    if bad:
        return "bad_value", None
    if over:
        return "overflow", None
    if long:
        return "too_long", None
    return None, vals
