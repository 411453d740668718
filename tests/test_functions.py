"""Scalar column functions on small hand-made values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from autotrail import functions as af
from autotrail.operators.ordering import global_position


def _one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("out")).collect()[0].out


def test_listing_id(spark):
    cases = {"/x---ab12/": "ab12", "/a---v8-gt---ab12/": "v8", "/x---AB": None, "/x": None,
             None: None, "/----ab": "ab"}
    for href, want in cases.items():
        assert _one(spark, af.listing_id("v"), href) == want, href


def test_leading_int_and_falsy(spark):
    mileage = af.falsy_to_null(af.leading_int("v", strip_commas=True), 0)
    for text, want in {"12,345 km": 12345, "0 km": None, "N/A": None, " +7x": 7, "-3": -3}.items():
        assert _one(spark, mileage, text) == want, text
    assert _one(spark, af.leading_int("v"), "4.0") == 4
    assert _one(spark, af.leading_int("v"), " 2019") == 2019


def test_clean_text_and_title(spark):
    assert _one(spark, af.clean_text("v"), "  Old Town﻿\n") == "Old Town"
    assert _one(spark, af.join_title("v"), [" A ", "", "B"], "v array<string>") == "A  B"
    assert _one(spark, af.join_title("v"), [], "v array<string>") == ""


def test_remove_first_keyword_badges_url(spark):
    assert _one(spark, af.remove_first("v", " Specs"), "GCC Specs") == "GCC"
    assert _one(spark, af.remove_first("v", " Specs"), "A Specs B Specs") == "A B Specs"
    for text, want in {"NEGOTIABLE": True, "Non-negotiable": True, "Firm": False}.items():
        assert _one(spark, af.keyword_flag("v", "negotiable"), text) is want
    assert _one(spark, af.clean_badges("v"), ["New undefined", "undefined"],
                "v array<string>") == ["New ", ""]
    assert _one(spark, af.absolute_url("v", "https://o.example"), "/a") == "https://o.example/a"
    assert _one(spark, af.absolute_url("v", "https://o.example"), "") is None


def test_times(spark):
    assert _one(spark, af.epoch_to_iso("v"), 1735689600.0, "v double") == "2025-01-01T00:00:00.000Z"
    assert _one(spark, af.epoch_to_iso("v"), 0.0, "v double") is None
    base = dt.datetime(2025, 1, 1, 8, 0, 31)
    for name, ms in {"2025-01-01T08-00-31-0.json": 0, "2025-01-01T08-00-31-25.json": 250,
                     "2025-01-01T08-00-31-39975.json": 399}.items():
        assert _one(spark, af.batch_timestamp("v"), name) == base + dt.timedelta(milliseconds=ms)
    assert _one(spark, af.batch_timestamp("v"), "notes.json") is None
    assert _one(spark, af.batch_timestamp("v"), "2025-13-01T08-00-31-5.json") is None
    assert _one(spark, af.iso_to_timestamp("v"), "2025-01-01T00:00:00.000Z") == dt.datetime(2025, 1, 1)
    assert _one(spark, af.iso_to_timestamp("v"), "") is None
    name = spark.createDataFrame([(base, 25)], "t timestamp, n long").select(
        af.batch_name("t", "n").alias("o")).collect()[0].o
    assert name == "2025-01-01T08-00-31-25.json"


def test_global_position_matches_row_number(spark):
    rows = [(f"f{i % 3}", i // 3, i % 5) for i in range(200)] + [("f1", 7, 2)]
    df = spark.createDataFrame(rows, "f string, p long, w long")
    got = global_position(df, {"_bf": F.col("f"), "_bp": F.floor(F.col("p") / 10)},
                          [F.col("p").asc()], "end", weight=F.col("w"))
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    ends = sorted(r.end for r in got.collect())
    running, want = 0, []
    for r in ordered:
        running += r[2]
        want.append(running)
    assert ends == sorted(want)
