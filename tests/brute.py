"""Straightforward single-process Python versions of the layer rules.

They read the Parquet logs with pyarrow and apply the rules row by row, as
an independent check of the Spark plans on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from turnstile.domains import Domain

TIME_RE = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?\Z", re.ASCII
)
UTC = dt.timezone.utc


def log_rows(data_dir: str, domain: Domain) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{domain.log_table}.parquet")).to_pylist()


def decode(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", "replace")


def parse_time(s) -> dt.datetime | None:
    if not isinstance(s, str):
        return None
    m = TIME_RE.match(s)
    if not m:
        return None
    y, mo, d, hh, mm, ss, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mm or 0), int(ss or 0),
                        int((frac or "0")[:6].ljust(6, "0")), tzinfo=UTC)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def parse_payload(value: str | None, domain: Domain) -> list:
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return [None] * 7
    out = []
    for i, f in enumerate(domain.fields):
        v = obj.get(f)
        if i in (4, 5):
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
            out.append(v if ok else None)
        else:
            out.append(v if isinstance(v, str) else None)
    return out


def tidy(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(w[:1].upper() + w[1:].lower() for w in s.strip(" ").split(" "))


def bronze(data_dir: str, domain: Domain) -> list[dict]:
    rows = []
    for r in log_rows(data_dir, domain):
        value = decode(r["value"])
        p = parse_payload(value, domain)
        row = {"topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "key": decode(r["key"]),
               "value": value, "kafka_timestamp": r["timestamp"]}
        row.update(dict(zip(domain.fields[:6], p[:6])))
        row[domain.time_col] = parse_time(p[6])
        rows.append(row)
    return rows


def broken_rules(row: dict, domain: Domain) -> list[str]:
    out = []
    if row[domain.id_col] is None:
        out.append(f"missing_{domain.id_col}")
    for c in domain.required_text:
        if row[c] is None:
            out.append(f"missing_{c}")
    for c in (domain.quantity, "price"):
        if row[c] is None or row[c] <= 0:
            out.append(f"bad_{c}")
    return out


def silver(data_dir: str, domain: Domain) -> list[dict]:
    out = []
    for r in bronze(data_dir, domain):
        if broken_rules(r, domain):
            continue
        s = dict(r)
        for c in domain.text_cols:
            s[c] = tidy(s[c])
        s[domain.revenue] = s[domain.quantity] * s["price"]
        t = s[domain.time_col]
        p = domain.time_prefix
        s[f"{p}_year"] = t.year if t else None
        s[f"{p}_month"] = t.month if t else None
        s[f"{p}_day"] = t.day if t else None
        s[f"{p}_hour"] = t.hour if t else None
        out.append(s)
    return out


def avg2(total: int, n: int) -> float:
    return float((Decimal(total) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) if n else None


def gold(rows: list[dict], spec) -> list[tuple]:
    groups: dict = defaultdict(list)
    for r in rows:
        groups[r[spec.key]].append(r)
    out = []
    for k, rs in groups.items():
        vals = [k]
        for m in spec.measures:
            if m.kind == "count":
                vals.append(len(rs))
            elif m.kind == "sum":
                vals.append(sum(r[m.column] for r in rs))
            else:
                vals.append(avg2(sum(r[m.column] for r in rs), len(rs)))
        out.append(tuple(vals))
    names = [spec.key] + [m.name for m in spec.measures]

    def keyfun(t):
        key = t[0]
        knull = (0, "") if key is None else (1, key)
        if spec.sort_by is None:
            return knull
        return (-t[names.index(spec.sort_by)], knull)

    return sorted(out, key=keyfun)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b
