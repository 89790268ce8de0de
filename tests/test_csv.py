import csv
import datetime as dt
import glob

import pandas as pd

from helpers import  segments_frame
from tillroll.plans.segments import segments_file_export

# Made-up product texts that stress the CSV format: accents, a non-breaking
# space, commas, doubled quotes, edge blanks, a long text and empty text.
ODD_TEXTS = [
    "CAFÉ MUG",
    "crème brûlée dish",
    "LAMP 12in",
    'LAMP 12", RED',
    '  padded both  ',
    ' lead',
    'trail ',
    '"quoted"',
    "x" * 5000,
    "",
]


def test_segments_file_is_one_plain_csv_that_a_rerun_replaces(spark, scratch):
    # Made-up segment names that stress the format: edge blanks, accents, separators, quotes and line breaks.
    names = [" Gold ", "crème", 'a "b", c', "two\nlines", "two\r\nlines", "a\rb", "", None, "\\", '\\"', "#x", "'"]
    rows = [(i, 1.0 / (i + 3), i, None if i % 2 else 1e-7 * i, i, None, "Low", 0.1 + i, name) for i, name in enumerate(names)]
    path = f"{scratch}/customer_segments.csv"
    segments_file_export(segments_frame(spark, [*rows, *rows]), path)
    back = segments_file_export(segments_frame(spark, rows), path)
    assert back.columns == ["CustomerID", "TotalSpend", "NumOrders", "AvgOrderValue", "RecencyDays", "Cluster", "Churn_Risk", "CLV_Estimate", "Segment"]
    assert sorted(map(tuple, back.collect())) == [r[:8] + (r[8] or None,) for r in rows]
    with open(path, newline="", encoding="utf-8") as file:
        plain = list(csv.DictReader(file))
    assert [r["Segment"] for r in sorted(plain, key=lambda r: int(r["CustomerID"]))] == [n or "" for n in names]
    assert pd.read_csv(path, float_precision="round_trip").sort_values("CustomerID").TotalSpend.tolist() == [r[1] for r in rows]
    segments_file_export(segments_frame(spark, []), path)
    assert pd.read_csv(path).empty and list(pd.read_csv(path).columns) == back.columns
