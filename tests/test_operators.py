"""Stock, receipts, checkout and advice rules on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import bag
from shelfcast.operators import checkout as co
from shelfcast.operators import forecast as fc
from shelfcast.operators import inventory as inv
from shelfcast.sources import schemas

STOCK = "seq long, product_id string, brand string, category string, subcategory string, product_name string, stock long"


def _stock(spark, rows):
    return spark.createDataFrame(rows, STOCK)


def test_low_stock_count_and_status(spark):
    stock = _stock(spark, [(i, None, "B", None, None, f"n{i}", s) for i, s in enumerate([0, 9, 10, 11, None, -1])])
    assert inv.low_stock_count(stock).first()["n"] == 3
    status = [r["status"] for r in inv.stock_status(stock).orderBy("seq").collect()]
    assert status == ["low", "low", "in-stock", "in-stock", "low", "low"]


def test_search_treats_percent_literally(spark):
    stock = _stock(spark, [(1, None, "Acme", None, None, "Lip 100%", 1), (2, None, "Acme", None, None, "Lip 100", 1), (3, None, None, None, None, None, 1)])
    assert [r["seq"] for r in inv.search_stock(stock, " ACME ", None, None).collect()] == [1, 2]
    assert [r["seq"] for r in inv.search_stock(stock, "%", None, None).collect()] == [1]


def test_receipt_validation_reasons(spark):
    rows = [(i, dt.datetime(2026, 7, 1), b, p, q) for i, (b, p, q) in enumerate([
        ("B", "n", "5"), ("B", "n", " 5 "), ("B", "n", "0"), ("B", "n", "-3"), ("B", "n", "2.5"), ("B", "n", ""),
        (" ", "n", "1"), ("B", None, "1"), ("B", "n", None), ("B", "n", "３"),
    ])]
    receipts = spark.createDataFrame(rows, schemas.STOCK_RECEIPTS)
    reasons = {r["receipt_id"]: r["reason"] for r in inv.rejected_receipts(receipts).collect()}
    assert reasons == {3: "bad_quantity", 4: "bad_quantity", 5: "bad_quantity", 6: "missing_brand", 7: "missing_product", 8: "bad_quantity"}


def test_restock_adds_to_every_matching_row_and_inserts_new_keys(spark):
    stock = _stock(spark, [(1, "P1", "B", "c", "s", "n", 1), (2, "P2", "B", "c", "s", "n", 4), (3, "P3", "C", "c", "s", "m", None)])
    t = dt.datetime(2026, 7, 1)
    receipts = spark.createDataFrame(
        [(1, t, "B", "n", "2"), (2, t, "B", "n", "3"), (2, t, "B", "n", "3"), (3, t, "New", "x", "7"), (4, t, "New", "x", "1")],
        schemas.STOCK_RECEIPTS,
    )
    out = inv.restock(stock, receipts)
    got = bag(out.select("seq", "brand", "product_name", "stock").collect())
    assert got == bag([(1, "B", "n", 6), (2, "B", "n", 9), (3, "C", "m", None), (None, "New", "x", 8)])
    before = 1 + 4
    after = out.agg(F.sum(F.coalesce("stock", F.lit(0)))).first()[0]
    assert after == before + 5 * 2 + 8


CART = schemas.CART_ORDERS


def _carts(spark):
    t = dt.datetime(2026, 7, 1, 10, 0, 0, tzinfo=dt.timezone.utc)
    def line(p, q):
        return ("Acme", "Lip", None, p, q)

    rows = [
        (1, t, t, "u", "S001", " FESTIVE10 ", [line(94.51, 1), line(2.0, 0)]),
        (1, t, t, "u", "S001", " FESTIVE10 ", [line(94.51, 1), line(2.0, 0)]),
        (2, t, t, "u", "S002", "festive10", [line(94.51, None)]),
        (3, t, t, "u", "S002", None, []),
        (4, t, t, "u", "S001", "FESTIVE 10", [line(1.005, 1)]),
    ]
    return spark.createDataFrame(rows, CART)


def test_checkout_prices_each_cart_once(spark):
    lines = co.checkout_carts(_carts(spark)).orderBy("cart_id", "line_no").collect()
    assert [(r["cart_id"], r["line_no"]) for r in lines] == [(1, 0), (1, 1), (2, 0), (4, 0)]
    assert lines[0]["price"] == 94.51 * 0.9 == 85.05900000000001
    assert lines[1]["quantity"] == 1 and lines[2]["price"] == 94.51
    assert lines[0]["tx_id"] == lines[2]["tx_id"] and lines[0]["date"] == dt.date(2026, 7, 1)


def test_cart_subtotals_and_summaries(spark):
    carts = _carts(spark)
    subtotal = {(r["cart_id"], r["line_no"]): r["subtotal"] for r in co.cart_subtotals(carts).collect()}
    assert subtotal[(4, 0)] == 1.01 and subtotal[(1, 1)] == 2.0
    summary = {r["cart_id"]: r for r in co.cart_summaries(carts).collect()}
    assert summary[3]["n_lines"] == 0 and summary[3]["units"] == 0 and summary[3]["gross"] == 0.0
    assert summary[1]["promo_applied"] and not summary[2]["promo_applied"]
    assert len(summary) == 4


def test_advice_rules(spark):
    rows = [(i, True, 10.0, s, e) for i, (s, e) in enumerate([(7, "valentines"), (10, "festive"), (12, "clearance"), (0, "none"), (0, " festive")])]
    df = spark.createDataFrame(rows, "request_id long, scored boolean, prediction double, stock long, holiday_context string")
    got = {r["request_id"]: r for r in fc.reorder_advice(df, F.col("prediction")).collect()}
    assert [got[i]["deficit"] for i in range(3)] == [3, 0, 0]
    assert [got[i]["adjusted_demand"] for i in range(5)] == [17, 14, 12, 10, 10]
    assert got[4]["strategy"] is None and got[0]["strategy"] == "restock_now"
    assert got[0]["recommendation"] == "add_stock" and got[1]["recommendation"] == "sufficient"


def test_holiday_flag_months(spark):
    ts = [dt.datetime(2026, 8, 31, 23, 59, tzinfo=dt.timezone.utc), dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc),
          dt.datetime(2026, 11, 30, 12, tzinfo=dt.timezone.utc), dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    assert [r[0] for r in df.select(fc.holiday_flag(F.col("t"))).collect()] == [0, 1, 1, 0]


def test_nested_catalog_map_keeps_first_seen_order(spark):
    from shelfcast.operators import catalog as cat

    rows = [(3, "B", "late", 5.0), (1, "B", "first", None), (2, "B", "second", 2.0), (4, "B", "first", 9.0), (5, None, "x", 1.0)]
    history = spark.createDataFrame(rows, "seq long, brand string, product_name string, price double")
    got = {r["brand"]: [(p["product_name"], p["price"]) for p in r["products"]] for r in cat.catalog_map_nested(history).collect()}
    assert got == {"B": [("first", 0.0), ("second", 2.0), ("late", 5.0)]}


def test_keep_shade_and_json_carts(spark):
    import json

    # Invented cart text, as a till form would post it.
    text = json.dumps([{"brand": "Acme", "product_name": "Lip", "shade": "Rose", "price": 3.0, "quantity": 2},
                       {"brand": "Acme", "product_name": "Lip", "shade": None, "price": 3.0, "quantity": None}])
    t = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(9, t, t, "u", "S001", None, text), (10, t, t, "u", "S001", None, "not json")],
                                "cart_id long, checkout_ts timestamp, received_at timestamp, username string, branch string, promo_code string, cart_json string")
    carts = co.carts_from_json(raw)
    shades = [r["shade"] for r in co.checkout_carts(carts, keep_shade=True).orderBy("line_no").collect()]
    assert shades == ["Rose", "Default"]
    assert [r["shade"] for r in co.checkout_carts(carts).collect()] == ["Default", "Default"]


def test_dashboard_json_and_date_sort(spark):
    import json

    from shelfcast.operators import features as feat
    from shelfcast.operators import sales as so

    sales = spark.createDataFrame([(1, "Acme", 2, dt.date(2026, 6, 1)), (2, None, None, None)], "seq long, brand string, quantity long, date date")
    stock = spark.createDataFrame([(1, 3), (2, None)], "seq long, stock long")
    record = json.loads(so.dashboard_metrics_json(sales, stock).first()["metrics"])
    assert record == {"trend": {"2026-06-01": 2}, "brands": {"Acme": 2}, "low_stock_items": 1}
    rows = spark.createDataFrame([(0, 2, None), (1, 1, dt.date(2026, 1, 1)), (0, 3, dt.date(2026, 1, 1))], "src int, seq long, date date")
    assert [r["seq"] for r in feat.sort_by_date(rows).collect()] == [3, 1, 2]


def test_nested_catalog_map_equals_flat_map(spark):
    from conftest import data_dir
    from shelfcast.plans import catalog as plans

    folder = data_dir("sf0.001")
    nested = plans.catalog_map_nested(spark, folder)
    exploded = nested.select("brand", F.posexplode("products").alias("position", "p")).select(
        "brand", F.col("position").cast("int").alias("position"), "p.product_name", "p.price"
    )
    assert bag(exploded.collect()) == bag(plans.catalog_map(spark, folder).collect())
