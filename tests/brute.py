"""Brute-force versions of the layer rules in plain Python, for small inputs.

They follow the rules row by row (whole files assembled in memory, Python's
csv module, sorting in Python) so that the distributed versions can be
checked against them.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import defaultdict

import pyarrow.parquet as pq

from strata.functions.names import snake_case

DATA_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "product_id", "category", "sub_category", "product_name",
    "sales", "quantity", "discount", "channel",
]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def store_files(data_dir: str) -> dict[int, str]:
    """Each store file's text: lines without a trailing carriage return, joined by newline."""
    lines = defaultdict(list)
    for r in table(data_dir, "feed_lines"):
        lines[r["delivery_id"]].append((r["line_no"], r["line"]))
    out = {}
    for k, ls in lines.items():
        out[k] = "\n".join(re.sub("\r$", "", t) for _, t in sorted(ls))
    return out


def store_records(data_dir: str) -> list[dict]:
    """Every store record as text: header names snake-cased, empty field NULL, short records padded."""
    out = []
    for delivery_id, text in store_files(data_dir).items():
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header = [snake_case(h) for h in rows[0]]
        for r in rows[1:]:
            rec = {c: None for c in DATA_COLUMNS}
            for name, value in zip(header, r):
                rec[name] = value if value != "" else None
            rec["delivery_id"] = delivery_id
            out.append(rec)
    return out


DAY_FIRST = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse_date(text):
    if text is None or not DAY_FIRST.match(text):
        return None
    d, m, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_sales(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if DECIMAL.match(t):
        return float(t)
    if t == "NaN":
        return float("nan")
    return None


def to_bigint(text):
    if text is None:
        return None
    t = text.strip()
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def records(data_dir: str) -> list[dict]:
    """All records of both channels, prepared as bronze prepares them (before de-duplication)."""
    files = {r["delivery_id"]: r for r in table(data_dir, "deliveries")}
    out = []
    for r in table(data_dir, "order_lines"):
        out.append({c: r.get(c) for c in DATA_COLUMNS} | {"delivery_id": r["delivery_id"]})
    for r in store_records(data_dir):
        r = dict(r)
        r["row_id"] = to_bigint(r["row_id"])
        out.append(r)
    for r in out:
        f = files[r["delivery_id"]]
        r["order_date"] = parse_date(r["order_date"])
        r["ship_date"] = parse_date(r["ship_date"])
        r["file_path"] = f["file_name"]
        r["execution_datetime"] = f["delivered_at"]
        d = r["order_date"]
        r["order_year"], r["order_month"], r["order_day"] = (d.year, d.month, d.day) if d else (None, None, None)
    return out


def _nulls_last(values):
    return tuple((v is None, v if v is not None else 0) if not isinstance(v, str) else (v is None, v.encode()) for v in values)


LAYER = DATA_COLUMNS + ["file_path", "execution_datetime", "order_year", "order_month", "order_day"]


def bronze(data_dir: str) -> dict:
    """Newest version per row_id; ties inside a file broken by the least row in column order."""
    return bronze_of(records(data_dir))


def bronze_of(recs: list[dict]) -> dict:
    best = {}
    for r in recs:
        key = r["row_id"]
        rank = ((-r["execution_datetime"].timestamp(), -r["delivery_id"]), _nulls_last([r[c] for c in LAYER]))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    return {k: {c: v[1][c] for c in LAYER} for k, v in best.items()}


def simple_upper(s: str) -> str:
    return "".join(ch.upper() if len(ch.upper()) == 1 else ch for ch in s)


def silver(data_dir: str) -> list[dict]:
    return silver_of(bronze(data_dir))


def silver_of(rows: dict) -> list[dict]:
    out = []
    for r in rows.values():
        s = dict(r)
        s["sales"] = parse_sales(r["sales"])
        s["country"] = simple_upper(r["country"].strip(" ")) if r["country"] is not None else None
        for c in ("state", "city", "segment", "category", "sub_category", "product_name"):
            s[c] = r[c].strip(" ") if r[c] is not None else None
        for c in DATA_COLUMNS:
            if isinstance(s[c], str):
                s[c] = re.sub("[\n\r\t,]", " ", s[c])
        out.append(s)
    return out


def piece(name, i):
    if name is None:
        return None
    parts = name.split(" ")
    return parts[i].strip(" ") if i < len(parts) else None


def customer_counts(rows: list[dict], as_of: dt.date, windows=(30, 180, 365)) -> dict:
    groups = defaultdict(lambda: defaultdict(list))
    for r in rows:
        g = (r["customer_id"], piece(r["customer_name"], 0), piece(r["customer_name"], 1), r["segment"], r["country"])
        groups[g][r["order_id"]].append(r["order_date"])
    out = {}
    for g, orders in groups.items():
        counts = []
        for w in windows:
            cut = as_of - dt.timedelta(days=w)
            counts.append(sum(1 for o, ds in orders.items() if o is not None and any(d is not None and d >= cut for d in ds)))
        counts.append(sum(1 for o in orders if o is not None))
        out[g] = tuple(counts)
    return out


def file_order(data_dir: str) -> list[int]:
    files = table(data_dir, "deliveries")
    return [f["delivery_id"] for f in sorted(files, key=lambda f: (f["delivered_at"], f["delivery_id"]))]


def part(r):
    return (r["order_year"], r["order_month"], r["order_day"])


def replay(data_dir: str):
    """Apply files one by one; yield (delivery_id, state before, file rows per row_id, state after)."""
    recs = records(data_dir)
    state: dict = {}
    for k in file_order(data_dir):
        mine = bronze_of([r for r in recs if r["delivery_id"] == k])
        before = dict(state)
        state.update(mine)
        yield k, before, mine, dict(state)
