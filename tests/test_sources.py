"""Readers of hand-kept name lists and text lines, and SQL stages: exact round trips."""

from __future__ import annotations

import csv
import os
import tempfile

from tagwise.operators.models import sql_stage
from tagwise.sources.files import read_name_csv, read_text_lines

# Names made up for the test, including a quoted comma, a line break, an empty and a missing value.
NAMES = [
    ("1", "Sector 18"),
    ("2", "Hauz Khas, Village"),
    ("3", "Line one\nline two"),
    ("4", ""),
    ("5", None),
    ("6", "  padded  "),
]


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="tagwise-csv-")
    path = os.path.join(folder, "names.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["id", "name"])
        for i, name in NAMES:
            w.writerow([i, "" if name is None else name])
    rows = {r["id"]: r["name"] for r in read_name_csv(spark, path, ["id", "name"], multi_line=True).collect()}
    assert len(rows) == len(NAMES)
    for i, name in NAMES:
        expected = name if name else None
        assert rows[i] == expected, (i, rows[i])


def test_text_lines_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="tagwise-text-")
    path = os.path.join(folder, "queries.txt")
    lines = ["pizza in sector 18", "", "  cafe near saket  ", "dominos"]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = [r["value"] for r in read_text_lines(spark, path).collect()]
    assert got == lines


def test_sql_stage_derives_columns(spark):
    df = spark.createDataFrame([("sector 18",), ("pizza",)], "gram string")
    out = sql_stage(df, "SELECT gram, length(gram) AS chars FROM __THIS__")
    assert sorted(tuple(r) for r in out.collect()) == [("pizza", 5), ("sector 18", 9)]
