"""The personal-data scan equals a row-by-row Python scan of the same tables."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

from wardlake.functions.privacy import PHI_VALUE_PATTERNS
from wardlake.plans import research


def test_value_scan_matches_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {(r.table_name, r.column_name, r.pattern): r.match_count
           for r in research.phi_value_scan(spark, data_dir).collect()}
    want = {}
    for table in research.PHI_SCAN_TABLES:
        tab = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
        for field in tab.schema:
            if str(field.type) != "string":
                continue
            values = [v for v in tab.column(field.name).to_pylist() if v is not None]
            for label, pattern in PHI_VALUE_PATTERNS:
                rx = re.compile(pattern.replace(r"\d", "[0-9]"))
                n = sum(1 for v in values if rx.search(v))
                if n:
                    want[(table, field.name, label)] = n
    assert got == want
