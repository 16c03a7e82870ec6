"""Pieces shared by the reference SQL kept beside each plan.

The SQL texts are DuckDB queries over the raw tables (registered as views
under their own names).  Tests run them and compare with the Spark plans.
"""

from __future__ import annotations

from shelfcast.functions.text import WHITESPACE

# DuckDB expression holding the same white-space characters as the Spark strip.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def strip(expr: str) -> str:
    """DuckDB text for: strip Unicode white space at both ends, empty -> NULL."""
    return f"nullif(trim({expr}, {WS}), '')"


def clean_history() -> str:
    cols = ["store_id", "product_id", "brand", "subcategory", "product_name", "category", "region", "location_detail"]
    text = ", ".join(f"{strip(c)} AS {c}" for c in cols)
    return f"SELECT seq, date, {text}, units_sold, inventory_level, price, holiday_promotion FROM demand_history"


def clean_stock() -> str:
    text = ", ".join(f"{strip(c)} AS {c}" for c in ["product_id", "brand", "category", "subcategory", "product_name"])
    return f"SELECT seq, {text}, stock FROM stock_sheet"


def clean_sales() -> str:
    text = ", ".join(f"{strip(c)} AS {c}" for c in ["tx_id", "username", "branch", "brand", "product_name", "shade"])
    return f"SELECT seq, {text}, quantity, price, total, date FROM checkout_log"
