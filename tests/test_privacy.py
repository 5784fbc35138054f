"""Anonymised logs; all names, ids and remarks are made up for the test."""

import datetime as dt

from hourglass.plans.privacy import anonymise_departed
from tests import fixtures as fx

CHANGES = "change_id long, qai_id string, full_name string, resource_type string, resource_allocation string, joining_date string, op string, changed_at timestamp"


def test_departed_members_leave_only_their_hours(spark):
    change = lambda n, key, name, op: (n, key, name, "QA", "Full", None, op, dt.datetime(2026, 1, n))
    changes = spark.createDataFrame([
        change(1, "M1", "Ada Lo", "upsert"), change(2, "M2", "Bo", "upsert"), change(3, "M3", "J. O'Ne (x)", "upsert"),
        change(4, "M1", None, "delete"), change(5, "M3", None, "delete"),
    ], CHANGES)
    rows = [  # id, name, remark -> id (None: a pseudonym), name, remark
        ("M1", "Ada Lo", "ok", None, "", ""),
        (" m1 ", "Ada Lovel", "", None, "", ""),
        ("M3", "", "", None, "", ""),
        ("  ", "ADA  lo ", "mine", "  ", "", ""),
        ("", "Bo", "with ada\tLO.", "", "Bo", ""),
        ("M2", "Bo", "with Ada Lovel!", "M2", "Bo", ""),
        ("M2", "Bo", "with Ada Lovely, Xada Lo, Ada-Lo", "M2", "Bo", "with Ada Lovely, Xada Lo, Ada-Lo"),
        ("M2", "Bo", "(j. o'ne (X))", "M2", "Bo", ""),
        ("M2", "Bo", "j . o'ne (x)", "M2", "Bo", "j . o'ne (x)"),
        ("M2", "Bo", "Bo", "M2", "Bo", "Bo"),
        ("M2", "Bo", "Bo", "M2", "Bo", "Bo"),
        ("M9", None, None, "M9", None, None),
    ]
    log = fx.log(spark, [("2026-01", i, name, "QA", "Full", dict(effective_work_hour=str(n)), None, "p", "", remark) for n, (i, name, remark, *_) in enumerate(rows)])
    found = sorted(anonymise_departed(log, changes).collect(), key=lambda r: int(r.effective_work_hour))
    assert len(found) == len(rows)
    for got, (*_, key, name, remark) in zip(found, rows):
        assert (got.full_name, got.remarks) == (name, remark)
        assert got.qai_id == key or key is None
    ada, again, other = (r.qai_id for r in found[:3])
    assert ada == again != other and not {ada, other} & {"M1", "M3"}
    secret = lambda word: {r.qai_id for r in anonymise_departed(log, changes, word).collect()}
    assert secret("a") == secret("a") != secret("b")


def test_nobody_left(spark):
    log = fx.log(spark)
    assert anonymise_departed(log, spark.createDataFrame([], CHANGES)).exceptAll(log).isEmpty()
    assert anonymise_departed(log.limit(0), spark.createDataFrame([], CHANGES)).isEmpty()
