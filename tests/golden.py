"""A small invented fleet carried from one raw export to the report.

All names, capacities and readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from fleetpulse.sources.tables import SCHEMAS

AS_OF = dt.datetime(2024, 1, 4, 0, 0, tzinfo=dt.timezone.utc)

RAW_EXPORT = """\
,ALPHA 1,ALPHA 1,BRAVO 1,CHARLIE 1,DELTA 1,ECHO 1,RIVER 1
,Nuclear,Nuclear,Nuclear,Nuclear,Nuclear,Nuclear,Hydro Water Reservoir
,Actual Aggregated,Actual Consumption,Actual Aggregated,Actual Aggregated,Actual Aggregated,Actual Aggregated,Actual Aggregated
2024-01-01 00:00:00+01:00,900.0,,1300.0,50.0,800.0,100.0,40.0
2024-01-01 01:00:00+01:00,850.0,3.0,1290.0,,790.0,,41.0
2024-01-03 07:00:00+01:00,,12.0,oops,60.0,,90.0,42.0
2024-01-03 12:00:00+01:00,,15.0,260.0,70.0,,,43.0"""

CLEANED_EXPORT = """\
TIME,ALPHA 1,BRAVO 1,CHARLIE 1,DELTA 1,ECHO 1
2024-01-01T00:00:00+01:00,900.0,1300.0,50.0,800.0,100.0
2024-01-01T01:00:00+01:00,850.0,1290.0,,790.0,
2024-01-03T07:00:00+01:00,-12.0,oops,60.0,,90.0
2024-01-03T12:00:00+01:00,-15.0,260.0,70.0,,"""

UNITS = [
    (1, "ALPHA 1", "Alpha", "Nuclear", dt.date(1984, 1, 4), {}, 900.0, "FR"),
    (2, "BRAVO 1", "Bravo", "Nuclear", dt.date(1994, 1, 4), {}, 1300.0, "FR"),
    (3, "CHARLIE 1", "Charlie", "Nuclear", None, {}, 1000.0, "FR"),
    (4, "DELTA 1", "Delta", "Nuclear", dt.date(2004, 1, 4), {}, 900.0, "FR"),
    (5, "ECHO 1", "Echo", "Nuclear", dt.date(2014, 1, 4), {}, 1500.0, "FR"),
    (6, "FOXTROT 1", "Foxtrot", "Nuclear", dt.date(2020, 1, 4), {}, None, "FR"),
]


def write_tables(spark, folder: str, raw: bool = True, cleaned: bool = False) -> str:
    """Write the invented fleet's tables as Parquet under ``folder``."""
    def put(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))

    put("areas", [("FR", "Test fleet", "Europe/Paris", "ALPHA 1")])
    put("units", UNITS)
    put("production", [])
    put("fetch_windows", [])
    put("fetched_cells", [])
    files, lines = [], []
    if raw:
        f = "landing/FR/HIST_FR_202401010000_to_202401031200_1_output.csv"
        files.append((f, "FR", dt.datetime(2024, 1, 3, 12, 30), len(RAW_EXPORT)))
        lines += [(f, i + 1, ln) for i, ln in enumerate(RAW_EXPORT.split("\n"))]
    if cleaned:
        f = "landing/FR/HIST_FR_202401010000_to_202401031200_1_output_filtered.csv"
        files.append((f, "FR", dt.datetime(2024, 1, 3, 12, 40), len(CLEANED_EXPORT)))
        lines += [(f, i + 1, ln) for i, ln in enumerate(CLEANED_EXPORT.split("\n"))]
    put("export_files", files)
    put("export_lines", lines)
    put("low_state", [(1, "FR", dt.datetime(2024, 1, 3, 11, 50), '["ALPHA 1", "DELTA 1"]')])
    return folder
