"""Raw export parsing against an independent pure-Python reading of the same lines."""

from __future__ import annotations

import csv
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from adpulse.plans import exports
from adpulse.schema import AD_LOG_COLUMNS, INTEGER_COLUMNS, MEASURES, NA_TOKENS

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(nan|inf|infinity)$", re.I)
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def _norm(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def _whole(cell: str):
    t = cell.strip(" \t")
    if INTEGER.match(t):
        return int(t)
    d = float(t)
    if math.isfinite(d) and d == math.floor(d):
        return int(d)
    return None


def brute_force(source_dir: str):
    table = pq.read_table(os.path.join(source_dir, "ad_exports.parquet")).to_pylist()
    files = defaultdict(list)
    for r in table:
        files[r["export_file"]].append((r["line_no"], r["line"]))
    out = {}
    for name, lines in files.items():
        lines.sort()
        header = next(csv.reader([lines[0][1].lstrip("﻿")]))
        names = [_norm(h) for h in header]
        pos = {}
        for i, n in enumerate(names):
            pos.setdefault(n, i)
        bad, rows = None, []
        for no, line in lines[1:]:
            if line.strip(" \t") == "":
                continue
            fields = next(csv.reader([line])) if line else [""]
            problem = None
            cells = {}
            for c in AD_LOG_COLUMNS + ("notes",):
                v = fields[pos[c]] if c in pos and pos[c] < len(fields) else None
                cells[c] = None if v is None or v in NA_TOKENS else v
            if len(fields) > len(names):
                problem = "surplus_field"
            elif any(cells[c] is not None and not NUMBER.match(cells[c].strip(" \t")) for c in INTEGER_COLUMNS + ("spent",)):
                problem = "not_a_number"
            elif any(cells[c] is not None and _whole(cells[c]) is None for c in INTEGER_COLUMNS):
                problem = "fraction"
            if problem and bad is None:
                bad = (no, problem)
            rows.append(cells)
        out[name] = {"names": names, "raw": header, "bad": bad, "rows": rows}
    return out


def cleaned(rows, absent=()):
    """The cleaning rules, row by row; columns that the file lacks stay missing."""
    kept = []
    for cells in rows:
        typed = {}
        for c in AD_LOG_COLUMNS:
            v = cells[c]
            if c in INTEGER_COLUMNS:
                typed[c] = None if v is None else _whole(v)
            elif c == "spent":
                typed[c] = None if v is None else float(v.strip(" \t"))
            else:
                typed[c] = v
        if all(typed[c] is None for c in AD_LOG_COLUMNS):
            continue
        for m in MEASURES:
            if typed[m] is None or (isinstance(typed[m], float) and math.isnan(typed[m])):
                typed[m] = 0.0 if m == "spent" else 0
        if any(typed[m] < 0 for m in MEASURES):
            continue
        typed["age"] = None if typed["age"] is None else typed["age"].strip()
        typed["gender"] = None if typed["gender"] is None else typed["gender"].strip().lower()
        typed["interest"] = "NA" if typed["interest"] is None else str(typed["interest"])
        typed["notes"] = cells["notes"]
        typed.update(dict.fromkeys(absent))
        kept.append(typed)
    return kept


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def source(request):
    from tests.conftest import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    return path, brute_force(path)


def test_malformed_files(spark, source):
    path, bf = source
    got = {r.export_file: (r.first_bad_line, r.problem) for r in exports.malformed_export_files(spark, path).collect()}
    want = {f: v["bad"] for f, v in bf.items() if v["bad"]}
    assert got == want


def test_header_map_and_drift(spark, source):
    path, bf = source
    hm = exports.export_header_map(spark, path).collect()
    assert len(hm) == sum(len(v["names"]) for v in bf.values())
    for r in hm:
        v = bf[r.export_file]
        assert r.raw_name == v["raw"][r.position - 1]
        assert r.column_name == v["names"][r.position - 1]
        assert r.duplicate == (v["names"].count(r.column_name) > 1)
    for r in exports.schema_drift_report(spark, path).collect():
        names = bf[r.export_file]["names"]
        assert r.missing_columns == sorted(set(AD_LOG_COLUMNS) - set(names))
        assert r.extra_columns == sorted(set(names) - set(AD_LOG_COLUMNS))
        order = [n for n in dict.fromkeys(names) if n in AD_LOG_COLUMNS]
        assert r.reordered == (order != [c for c in AD_LOG_COLUMNS if c in order])


def _key(d):
    return tuple((k, repr(d[k])) for k in sorted(d))


def test_ingest_matches_row_by_row_cleaning(spark, source):
    path, bf = source
    want = []
    for f, v in bf.items():
        if v["bad"] is None:
            for r in cleaned(v["rows"], set(AD_LOG_COLUMNS) - set(v["names"])):
                want.append({"export_file": f, **r})
    got = [r.asDict() for r in exports.ingest_ad_exports(spark, path).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, want))


def test_row_audit_adds_up(spark, source):
    path, bf = source
    audit = {r.export_file: r for r in exports.ingest_row_audit(spark, path).collect()}
    total = exports.ingest_ad_exports(spark, path).count()
    assert sum(r.rows_written for r in audit.values()) == total
    for f, v in bf.items():
        r = audit[f]
        assert r.rejected == (v["bad"] is not None)
        if not r.rejected:
            assert r.rows_read == len(v["rows"])
            assert r.rows_written == len(cleaned(v["rows"]))


def test_column_types(spark, source):
    path, bf = source
    got = {(r.export_file, r.column_name): (r.inferred_type, r.non_missing) for r in exports.export_column_types(spark, path).collect()}
    for f, v in bf.items():
        if v["bad"] is not None:
            assert not any(k[0] == f for k in got)
            continue
        for name in dict.fromkeys(v["names"]):
            vals = [c[name] for c in v["rows"]] if name in AD_LOG_COLUMNS + ("notes",) else None
            if vals is None:
                continue
            present = [x for x in vals if x is not None]
            if not present:
                kind = "double"
            elif all(INTEGER.match(x.strip(" \t")) for x in present):
                kind = "bigint"
            elif all(NUMBER.match(x.strip(" \t")) for x in present):
                kind = "double"
            else:
                kind = "string"
            assert got[(f, name)] == (kind, len(present)), (f, name)


def test_large_ids_absent_columns_and_header_only_files(spark, tmp_path):
    # Export lines made up for this test: one file without a spend column, one with a header only.
    rows = [("a", 1, "ad_id,Clicks"), ("a", 2, "9007199254740993.0,3"), ("b", 1, "ad_id,Spent")]
    spark.createDataFrame(rows, "export_file string, line_no int, line string").write.parquet(str(tmp_path / "ad_exports.parquet"))
    got = exports.ingest_ad_exports(spark, str(tmp_path)).collect()
    assert [(r.ad_id, r.clicks, r.spent, r.interest) for r in got] == [(9007199254740993, 3, None, None)]
    types = {(r.export_file, r.column_name) for r in exports.export_column_types(spark, str(tmp_path)).collect()}
    assert types == {("a", "ad_id"), ("a", "clicks"), ("b", "ad_id"), ("b", "spent")}
