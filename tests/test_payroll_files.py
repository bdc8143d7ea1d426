"""Yearly pay files with differently named agency columns integrate into one table."""

import csv
import os
import tempfile

import pyarrow.parquet as pq

from lakeloom.plans import payroll


def test_pay_files_with_their_own_headers(spark, small_root):
    rows = pq.read_table(os.path.join(small_root, "payroll.parquet")).to_pylist()
    folder = tempfile.mkdtemp(prefix="lakeloom-pay-")
    paths = []
    for name in sorted({r["source_file"] for r in rows}):
        part = [r for r in rows if r["source_file"] == name]
        renamed = "AgencyCode" if all(r["AgencyID"] is None for r in part) else "AgencyID"
        dropped = "AgencyID" if renamed == "AgencyCode" else "AgencyCode"
        columns = [c for c in part[0] if c not in (dropped, "source_file")]
        path = os.path.join(folder, name)
        with open(path, "w", newline="", encoding="utf-8") as fh:
            writer = csv.writer(fh)
            writer.writerow(columns)
            for r in part:
                writer.writerow(["" if r[c] is None else r[c] for c in columns])
        paths.append(path)
    stacked = payroll.read_pay_files(spark, paths)
    got = payroll.integrate_payroll(stacked)
    expected = payroll.integrate_payroll(spark.read.parquet(os.path.join(small_root, "payroll.parquet")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
