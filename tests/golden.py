"""A hand-checkable landing folder: eight invented case records (plus an
older version and an exact repeat) and five invented indicator rows.

All values are made up for the tests.  What they pin down:

* cases 1 and 2 differ only in their id, so cleaning merges them; case 3
  differs only in the time of day of its report, so it stays;
* case 1 also has an older 'Activo' version, which cleaning drops, and
  case 5 landed twice with the same landing time (an exact repeat);
* ALFA exists in two departments; its recovery durations 10, 10, 20, 30
  separate the lower median (10) from the interpolated one (15);
* case 7 has a death date but no outcome and no indicator row for its date;
* case 8 has no report date, lower-case labels and a negative duration;
* the first two indicator rows differ only in positive cases (dropped), and
  2021-03-02 has two different rows, so its cases fan out in the join.
"""

from __future__ import annotations

import datetime as dt

from epiflow.schemas import CASE_REPORT, INDICATOR_RAW

T0 = dt.datetime(2021, 3, 10, 8, 0, 0)
EARLY = dt.datetime(2021, 3, 2, 8, 0, 0)

_CASES = [
    # id, report, dept, muni, age, sex, outcome, onset, diagnosis, recovery, death
    (1, "2021-03-01 00:00:00", "NORTE", "ALFA", 30, "F", "Recuperado",
     "2021-02-24", "2021-02-28", "2021-03-06", None),
    (2, "2021-03-01 00:00:00", "NORTE", "ALFA", 30, "F", "Recuperado",
     "2021-02-24", "2021-02-28", "2021-03-06", None),
    (3, "2021-03-01 09:30:00", "NORTE", "ALFA", 30, "F", "Recuperado",
     "2021-02-24", "2021-02-28", "2021-03-06", None),
    (4, "2021-03-01 00:00:00", "NORTE", "ALFA", 60, "M", "Fallecido",
     "2021-02-20", "2021-02-27", None, "2021-03-05"),
    (5, "2021-03-02 00:00:00", "SUR", "ALFA", 40, "M", "Recuperado",
     "2021-02-25", "2021-03-01", "2021-03-17", None),
    (6, "2021-03-02 00:00:00", "SUR", "ALFA", None, "F", "Recuperado",
     "2021-02-26", "2021-03-01", "2021-03-28", None),
    (7, "2021-03-03 00:00:00", "SUR", "BETA", 80, None, None,
     None, "2021-03-02", None, "2021-03-09"),
    (8, None, "SUR", "BETA", 30, "f", "recuperado",
     "2021-03-04", "2021-03-02", None, None),
]

_INDICATORS = [
    ("2021-03-01", 10, 100, 1000, 50.0, 1.25, "Cuarentena"),
    ("2021-03-01", 11, 100, 1000, 50.0, 1.25, "Cuarentena"),
    ("2021-03-02", 12, 120, 2000, 60.0, 1.25, "Ninguna"),
    ("2021-03-02", 12, 120, 4000, 70.0, 0.75, None),
    ("2021-03-04", 9, 90, 5000, 40.0, 0.5, "Ninguna"),
]


def case_row(case, landed=T0, outcome=None):
    (cid, report, dept, muni, age, sex, out, onset, diag, rec, death) = case
    codes = {"NORTE": 1, "SUR": 2}
    return (cid, report, None, codes[dept], dept, codes[dept] * 1000 + (1 if muni == "ALFA" else 2),
            muni, age, 1, sex, None, "Casa", "Leve", outcome if outcome else out, onset, diag,
            rec, death, None, 6, None, landed)


def golden_case_rows():
    rows = [case_row(c) for c in _CASES]
    rows.append(case_row(_CASES[0], landed=EARLY, outcome="Activo"))
    rows.append(case_row(_CASES[4]))
    return rows


def write_golden_landing(spark, root: str) -> None:
    spark.createDataFrame(golden_case_rows(), CASE_REPORT).coalesce(1) \
        .write.mode("overwrite").parquet(f"{root}/case_reports.parquet")
    spark.createDataFrame(_INDICATORS, INDICATOR_RAW).coalesce(1) \
        .write.mode("overwrite").parquet(f"{root}/indicators.parquet")
