"""Golden cases for title normalisation, matching keys, parsing and variant ids."""

import hashlib

import pytest
from pyspark.sql import functions as F

from slabstack.functions import (
    base_card_name,
    extract_card_number,
    extract_grade,
    is_non_card,
    normalize_text,
    parse_price,
    parse_slash_date,
    parse_whole_number,
    path_date,
    variant_id,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_card_name_base_names(spark):
    names = ["Drakon-EX", "Drakon VMAX δ", "Drakon LV.X", "Fée d'Or GX", "Vex Artist", "Gold Foil Drakon v"]
    assert one_col(spark, names, base_card_name) == [
        "drakon", "drakon", "drakon lv x", "fée d or", "vex artist", "drakon"]


def test_normalize_is_idempotent_and_keeps_accents(spark):
    raw = ["⭐️DRAKON #4/102 psa9", "  Base-Set__x  ", "Ünïcode—dash", ""]
    once = one_col(spark, raw, normalize_text)
    assert once == ["drakon 4 102 psa9", "base set__x", "ünïcode dash", ""]
    assert one_col(spark, once, normalize_text) == once


def test_card_number_first_match_raw_title(spark):
    titles = ["Drakon EX 4/102 Base Set", "Drakon 5/102 4/102", "Drakon 004/102", "TG04/TG30",
              "x1234/102", "#4/102!", None]
    assert one_col(spark, titles, extract_card_number) == [
        "4/102", "5/102", "004/102", None, None, "4/102", None]


def test_grade_rules(spark):
    titles = ["drakon psa 10", "drakon psa9", "drakon psa 9 5", "drakonite psa 100",
              "drakon bgs 9", "psax psa 7", "psa 10x"]
    assert one_col(spark, titles, extract_grade) == [10, 9, 9, None, None, 7, None]


def test_non_card_screen(spark):
    titles = ["drakon 4 102 misprint", "drakon fan made 4 102", "drakon 4 102 bluefoil",
              "drakon gold foil", "drakon silver foils", "drakon 4 102 base set"]
    assert one_col(spark, titles, is_non_card) == [True, True, True, True, False, False]


@pytest.mark.parametrize("text,value", [
    ("9.09", 9.09), (" 12.50", 12.5), ("1,299.00", None), ("12,50", None), ("n/a", None),
    ("", None), ("Best Offer", None), ("-3", -3.0), ("1e3", 1000.0), (".5", 0.5),
    ("NaN", None), ("inf", None), ("1e999", None), (None, None), ("1_000", None),
])
def test_parse_price(spark, text, value):
    assert one_col(spark, [text], parse_price) == [value]


def test_whole_numbers_and_dates(spark):
    assert one_col(spark, ["3000", " 12 ", "12.5", "x", None, "99999999999"], parse_whole_number) == [
        3000, 12, None, None, None, None]
    got = one_col(spark, ["2003/7/4", "1999/01/09", "TBA", None, "2003/02/30"], parse_slash_date)
    assert [d.isoformat() if d else None for d in got] == ["2003-07-04", "1999-01-09", None, None, None]
    paths = ["raw/catalog/cards/2025-01-06/cards_x.json",
             "raw/catalog/cards/ingestion_date=2025-01-27/backfill.json",
             "raw/2025-01-06x/cards.json"]
    got = one_col(spark, paths, path_date)
    assert [d.isoformat() if d else None for d in got] == ["2025-01-06", "2025-01-27", None]


def _sha1_id(card_id, price_type):
    digest = hashlib.sha1(f"{card_id}|{price_type}".encode("utf-8")).digest()
    return int.from_bytes(digest, "big") % 10**18


def test_variant_ids_match_sha1(spark):
    keys = [("ba1-4", "holofoil"), ("ba1-4", "normal"), ("base1-4", "holofoil"),
            ("c-0", "holofoil"), ("fée-1", "1stEditionHolofoil"), ("", "")]
    df = spark.createDataFrame(keys, "c string, p string")
    got = [r[0] for r in df.select(variant_id("c", "p")).collect()]
    assert got == [_sha1_id(c, p) for c, p in keys]
    assert got[0] == 554250437804545204 and got[1] == 888773115668654269
    assert got[2] == 438999302482690995 and got[3] == 563979738065483747
