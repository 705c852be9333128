"""Rack codes, accent removal and name normalisation against direct Python versions."""

from __future__ import annotations

import os
import re
import unicodedata

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from panier.functions.text import bulk_goods_name, normalize_name, strip_accents


def py_strip(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


def py_normalize(s):
    if not s:
        return s
    out = re.sub(r"\s+", " ", py_strip(s.strip())).upper()
    return re.sub(r"(\d) G\b", r"\1G", out)


# Names made up for the test: accents, ligatures, odd spaces, units and empty text.
ODD_NAMES = ["  Crème brûlée 500 g ", "ÉPEAUTRE  bio\t1 KG", "2 GROS œufs", "Straße 250 G", "ﬁlet ½ kg",
             "Ñora 6 x 33cl", "", None, "déjà 10 G, 20 GR", "ÀÉÎÕÜ àéîõü ç Ç", "Ǖ ǖ ǘ Ḝ ḝ", "æ Æ ß ẞ"]


def _names(small_dir):
    names = list(ODD_NAMES)
    for folder in (small_dir, os.path.join(os.path.dirname(small_dir), "sf0.01")):
        names += pq.read_table(os.path.join(folder, "product_catalog.parquet")).column("name").to_pylist()
    return names


def test_strip_accents_matches_nfd(spark, small_dir):
    names = _names(small_dir)
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = {r.i: r.p for r in df.select("i", strip_accents(F.col("n")).alias("p")).collect()}
    for i, n in enumerate(names):
        assert got[i] == py_strip(n), (n, got[i])


def test_normalize_name_matches_direct_version_and_is_idempotent(spark, small_dir):
    names = _names(small_dir)
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    once = df.select("i", normalize_name(F.col("n")).alias("a"))
    twice = once.select("i", "a", normalize_name(F.col("a")).alias("b"))
    for r in twice.collect():
        assert r.a == py_normalize(names[r.i]), (names[r.i], r.a)
        assert r.b == r.a
    assert py_normalize("500 g") == "500G"
    assert py_normalize("2 GROS") == "2 GROS"


def test_bulk_goods_names(spark):
    rows = [("(EN) VRAC BLE 500G",), ("EN VRAC RIZ",), ("V - RIZ",), ("VRAC  NOIX (VRAC)",), ("PATES VRAC",)]
    df = spark.createDataFrame(rows, "n string")
    got = [r.b for r in df.select(bulk_goods_name(F.col("n")).alias("b")).collect()]
    assert got == ["V - (EN) BLE 500G", "V - RIZ", "V - RIZ", "V - NOIX", "V - PATES"]
