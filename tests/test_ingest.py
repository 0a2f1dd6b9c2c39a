"""Ingest and export jobs against plain-Python readings of the same rules."""

from __future__ import annotations

import glob
import json
import math
import os
import re
from datetime import datetime, timezone

import pandas as pd
import pytest

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SPACE = " \t\n\x0b\x0c\r"


def split_record(line: str, delim: str) -> list[str]:
    fields, cur, inside, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if inside:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                inside = False
            else:
                cur.append(ch)
        elif ch == '"':
            inside = True
        elif ch == delim:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return [f.strip(SPACE) for f in fields]


def number(text):
    if text is None or not NUMBER.match(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def _tables(base):
    files = pd.read_parquet(os.path.join(base, "csv_files.parquet"))
    lines = pd.read_parquet(os.path.join(base, "csv_lines.parquet")).drop_duplicates(["file_id", "line_no"])
    return files, lines


def _file_lines(files, lines):
    for f in files.itertuples():
        ls = lines[lines.file_id == f.file_id].sort_values("line_no")
        yield f, [(int(r.line_no), r.line[:-1] if r.line.endswith("\r") else r.line) for r in ls.itertuples()]


def expected_text_cells(base):
    files, lines = _tables(base)
    out = {}
    for f, ls in _file_lines(files, lines):
        for no, line in ls:
            if line == "":
                continue
            for k, cell in enumerate(split_record(line, f.delimiter)):
                out[(f.file_id, no, k)] = cell
    return out


def expected_numeric_cells(base):
    files, lines = _tables(base)
    out = {}
    for f, ls in _file_lines(files, lines):
        ls = [(no, line) for no, line in ls if no >= f.skip_rows]
        names = None
        if f.has_header and ls and ls[0][0] == f.skip_rows:
            names = split_record(ls[0][1], f.delimiter)
            ls = ls[1:]
        recs = [split_record(line, f.delimiter) for _, line in ls if line != ""]
        if names is None:
            names = [f"column_{k}" for k in range(max([len(r) for r in recs] or [0]))]
        for row_no, rec in enumerate(recs):
            for k, name in enumerate(names):
                out[(f.file_id, row_no, k)] = (name, number(rec[k] if k < len(rec) else None))
    return out


def _decode(body):
    def bad_constant(name):
        raise ValueError(name)

    try:
        return json.loads(body, parse_constant=bad_constant)
    except ValueError:
        return None


def _json_value(e):
    if isinstance(e, bool) or e is None:
        return None
    if isinstance(e, (int, float)):
        v = float(e)
        return v if math.isfinite(v) else None
    if isinstance(e, str):
        return number(e.strip(" "))
    return None


def expected_json_cells(base):
    docs = pd.read_parquet(os.path.join(base, "json_docs.parquet")).drop_duplicates("doc_id")
    out = {}
    for d in docs.itertuples():
        v = _decode(d.body)
        if not isinstance(v, dict):
            continue
        cols, data = v.get("columns"), v.get("data")
        if not isinstance(cols, list) or not all(isinstance(c, str) for c in cols):
            continue
        if not isinstance(data, list) or not all(isinstance(r, list) for r in data):
            continue
        for row_no, row in enumerate(data):
            for k, name in enumerate(cols):
                out[(d.doc_id, row_no, k)] = (name, _json_value(row[k]) if k < len(row) else None)
    return out


def test_made_up_split_document(spark):
    # a made-up document: numbers, a null, a text cell and a short row
    body = '{"columns":["a","b"],"data":[[1,2.5],[null,"x"],[" 7 "]],"note":1}'
    df = spark.createDataFrame([(1, body)], "doc_id long, body string")
    from numtable.sources import json_split as js
    got = sorted(tuple(r) for r in js.split_cells(js.parse_documents(df)).collect())
    assert got == [(1, 0, 0, "a", 1.0), (1, 0, 1, "b", 2.5), (1, 1, 0, "a", None), (1, 1, 1, "b", None),
                   (1, 2, 0, "a", 7.0), (1, 2, 1, "b", None)]
