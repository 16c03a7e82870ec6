"""Scalar rules and exact ordering, on small rows built here (odd rows included)."""

import random

from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from helpers import bag
from shelfcast.functions.numbers import demand_units, round_cents, round_half_up
from shelfcast.functions.ordering import global_position, position_in_group
from shelfcast.functions.text import digits_to_long, is_decimal_digits, parse_decimal, strip


def test_strip_unicode_white_space(spark):
    rows = [(" \tAcme ",), ("　",), ("a  b",), (None,), ("",), (" x\n",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(strip("s")).collect()]
    assert got == ["Acme", None, "a  b", None, None, "x"]


def test_digits_accept_only_unicode_decimal_digits(spark):
    rows = [("5",), ("0",), ("-3",), ("+4",), ("2.5",), ("1e2",), ("３",), ("12 units",), ("99999999999999999999",)]
    df = spark.createDataFrame(rows, "s string")
    got = [(r[0], r[1]) for r in df.select(is_decimal_digits("s"), digits_to_long("s")).collect()]
    assert [g[0] for g in got] == [True, True, False, False, False, False, True, False, True]
    assert got[0][1] == 5 and got[1][1] == 0 and got[6][1] == 3
    assert got[8][1] is None  # too large for BIGINT


def test_parse_decimal_form_text(spark):
    rows = [(" 9.99 ",), ("12.",), ("NaN",), ("-4.50",), ("abc",), ("",), ("1,299.00",), ("₹450",), (".5",), ("1e3",), ("inf",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got[0] == 9.99 and got[1] == 12.0 and got[2] != got[2] and got[3] == -4.5
    assert got[4:8] == [None, None, None, None]
    assert got[8] == 0.5 and got[9] == 1000.0 and got[10] is None


def test_roundings(spark):
    df = spark.createDataFrame([(-1.2,), (2.5,), (3.5,), (1.005,), (16.5,)], "x double")
    got = df.select(demand_units(F.col("x")), round_half_up(F.col("x")), round_cents(F.col("x"))).collect()
    assert [r[0] for r in got] == [0, 2, 4, 1, 16]
    assert [r[1] for r in got] == [-1, 3, 4, 1, 17]
    assert got[3][2] == 1.01


def test_global_position_matches_a_single_sort(spark):
    rnd = random.Random(7)
    # One key holds about a third of the rows; ties broken by a unique id.
    rows = [Row(k="hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 50)}", v=rnd.randint(0, 9), id=i) for i in range(3000)]
    df = spark.createDataFrame(rows).repartition(13)
    order = [F.col("k").asc(), F.col("v").asc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in global_position(df, order, partitions=7).collect()}
    want = sorted(rows, key=lambda r: (r.k, r.v, r.id))
    assert got == {r.id: i for i, r in enumerate(want)}


def test_position_in_group_with_nulls(spark):
    rows = [("b", "z"), ("b", "a"), (None, "q"), ("a", "m"), ("b", "c"), (None, "p")]
    df = spark.createDataFrame(rows, "g string, x string")
    got = bag(position_in_group(df, ["g"], [F.col("x").asc()]).collect())
    want = bag(df.select("*", (F.row_number().over(Window.partitionBy("g").orderBy("x")) - 1).alias("p")).collect())
    assert got == want
