"""A plain-Python reading of landed CSV lines, used as the brute-force
reference for the Spark landing jobs."""

from __future__ import annotations

import csv
import datetime as dt
import re

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FEEDS = {
    "txns": (["txnid", "dt", "cid", "amt", "category", "product", "city", "state", "transtype"],
             ["bigint", "date", "bigint", "double", "string", "string", "string", "string", "string"], None),
    "cust": (["id", "name", "age"], ["bigint", "string", "int"], None),
    "patients": (["patientid", "visit", "drugid", "dose", "status"],
                 ["bigint", "int", "bigint", "double", "string"], "patientid,visit,drugid,dose,status"),
}


def strip_cr(s: str) -> str:
    return s[:-1] if s.endswith("\r") else s


def fields(text: str) -> list[str]:
    return next(csv.reader([text], quotechar='"', doublequote=True, strict=False), [])


def to_int(v, bits):
    if v is None or not re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def to_double(v):
    if v is None or not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v):
        return None
    return float(v)


def to_date(v):
    if v is None:
        return None
    s = v.strip()
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", s)
    try:
        if m:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        m = re.fullmatch(r"(\d{2})-([A-Za-z]{3})-(\d{2})", s)
        if m and m[2].lower() in MONTHS:
            return dt.date(2000 + int(m[3]), MONTHS.index(m[2].lower()) + 1, int(m[1]))
    except ValueError:
        return None
    return None


def convert(v, t):
    if v is None or v == "":
        return None
    if t == "bigint":
        return to_int(v, 64)
    if t == "int":
        return to_int(v, 32)
    if t == "double":
        return to_double(v)
    if t == "date":
        return to_date(v)
    return v


def parsed(lines, feed):
    """(file, line_no, n_fields, raw fields, typed values) per data line."""
    cols, types, header = FEEDS[feed]
    out = []
    for file, line_no, line in lines:
        if not file.startswith(f"landing/{feed}/"):
            continue
        text = strip_cr(line)
        if re.fullmatch(r"\s*", text) or (header is not None and text == header):
            continue
        f = fields(text)
        raw = [(f[i] if i < len(f) and f[i] != "" else None) for i in range(len(cols))]
        out.append((file, line_no, len(f), raw, [convert(r, t) for r, t in zip(raw, types)]))
    return out
