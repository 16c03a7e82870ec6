"""Laws that hold for any input, checked on generated rows (odd values included)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.operators import inventory as inv
from shelfcast.operators import sales as so
from shelfcast.sources import schemas
from shelfcast.sources.tables import clean_sales, clean_stock

KEYS = st.sampled_from([("A", "x"), ("A", "y"), ("B", "x"), (" A ", "x"), (None, "x")])
FEW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FEW
@given(
    stock=st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(-1, 20))), max_size=8),
    receipts=st.lists(st.tuples(st.integers(0, 6), KEYS, st.sampled_from(["3", " 4 ", "-2", "x", "０", None])), max_size=10),
)
def test_restock_conserves_units(spark, stock, receipts):
    sheet = spark.createDataFrame(
        [(i, None, b, None, None, p, s) for i, ((b, p), s) in enumerate(stock)], schemas.STOCK_SHEET
    ).select([F.col(c) for c in inv.STOCK_COLUMNS])
    sheet = clean_stock(sheet)
    t = dt.datetime(2026, 7, 1)
    # Copies of one receipt id are identical rows, as redeliveries are.
    first = {}
    for rid, key, q in receipts:
        first.setdefault(rid, (key, q))
    rows = [(rid, t, k[0], k[1], q) for rid, (k, q) in first.items()]
    rows += rows[:2]
    rec = spark.createDataFrame(rows, schemas.STOCK_RECEIPTS)
    after = inv.restock(sheet, rec)
    totals = inv.receipt_totals(rec).collect()
    matches = {(r["brand"], r["product_name"]): 0 for r in totals}
    for r in sheet.collect():
        if (r["brand"], r["product_name"]) in matches:
            matches[(r["brand"], r["product_name"])] += 1
    before = sheet.agg(F.coalesce(F.sum(F.coalesce("stock", F.lit(0))), F.lit(0))).first()[0]
    got = after.agg(F.coalesce(F.sum(F.coalesce("stock", F.lit(0))), F.lit(0))).first()[0]
    assert got == before + sum(r["qty"] * max(1, matches[(r["brand"], r["product_name"])]) for r in totals)


@FEW
@given(
    lines=st.lists(
        st.tuples(
            st.sampled_from(["Acme", "acme", " Acme", None]),
            st.one_of(st.none(), st.integers(0, 9)),
            st.one_of(st.none(), st.dates(dt.date(2026, 1, 1), dt.date(2026, 1, 5))),
        ),
        max_size=12,
    )
)
def test_brand_and_daily_totals_agree(spark, lines):
    raw = spark.createDataFrame(
        [(i, None, None, "S001", b, None, None, q, None, None, d) for i, (b, q, d) in enumerate(lines)], schemas.CHECKOUT_LOG
    )
    sales = clean_sales(raw)
    by_brand = sum(r["units"] for r in so.units_by_brand(sales).collect())
    daily = sum(r["units"] for r in so.daily_units(sales).collect())
    null_brand = sum(q or 0 for b, q, d in lines if b is None)
    null_date = sum(q or 0 for b, q, d in lines if d is None)
    assert daily == by_brand + null_brand - null_date
    shares = [r["share"] for r in so.brand_share(sales).collect()]
    if by_brand > 0:
        assert abs(sum(shares) - 1.0) < 1e-9
    else:
        assert all(s is None for s in shares)
