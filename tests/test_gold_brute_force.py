"""Gold tables at sf0.001 against a brute-force computation from the Silver rows."""

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conformant.plans import queries


@pytest.fixture(scope="module")
def gold(spark, data_dir):
    return queries.open_gold(spark, f"{data_dir}/sf0.001")


def amount(q, p):
    if q is None or p is None:
        return None
    return float(Decimal(repr(float(q * p))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def date_key(ts):
    if ts is None or not (dt.date(2020, 1, 1) <= ts.date() <= dt.date(2030, 12, 31)):
        return None
    return ts.year * 10000 + ts.month * 100 + ts.day


def test_fact_matches_a_python_join(gold):
    silver = gold.silver
    lines = silver.order_items.collect()
    orders = silver.orders.collect()
    customers = {r["global_customer_id"] for r in silver.customers.collect() if r["global_customer_id"]}
    products = {r["product_code"] for r in silver.products.collect() if r["product_code"] is not None}
    by_order = {}
    for o in orders:
        by_order.setdefault(o["global_order_id"], []).append(o)
    expected = Counter()
    for line in lines:
        for o in by_order.get(line["order_id"], []) if line["order_id"] is not None else []:
            expected[(
                line["order_id"], line["line_number"], line["source_system"],
                date_key(o["order_date"]), date_key(o["ship_date"]),
                o["global_customer_id"] in customers, line["product_code"] in products,
                line["quantity"], line["unit_price_eur"], amount(line["quantity"], line["unit_price_eur"]),
            )] += 1
    got = Counter(
        (r["global_order_id"], r["line_number"], r["source_system"], r["date_sk_order"], r["date_sk_ship"],
         r["customer_sk"] is not None, r["product_sk"] is not None, r["quantity"], r["unit_price_eur"],
         r["amount_eur"])
        for r in gold.fact_order_item.collect()
    )
    assert got == expected


def test_dimension_keys_cover_the_silver_keys(gold):
    silver = gold.silver
    ids = {r[0] for r in silver.customers.select("global_customer_id").collect() if r[0] is not None}
    assert {r[0] for r in gold.dim_customer.select("global_customer_id").collect()} == ids
    codes = {r[0] for r in silver.products.select("product_code").collect() if r[0] is not None}
    assert {r[0] for r in gold.dim_product.select("product_code").collect()} == codes
    cats = {r[0] for r in silver.categories.select("category_code").collect() if r[0] is not None}
    assert {r[0] for r in gold.dim_category.select("category_code").collect()} == cats
    geo = {
        "|".join(v for v in (r["country"], r["city"]) if v is not None)
        for r in silver.customers.select("country", "city").collect()
    }
    assert gold.dim_geo.count() == len(geo)
    ships = {r[0] for r in silver.orders.select("shipping_method_id").collect() if r[0] is not None}
    assert {r[0] for r in gold.dim_shipping_method.select("shipping_method_code").collect()} == ships
    # Each dimension row equals some Silver row of its key, taken whole.
    silver_rows = {tuple(r) for r in silver.customers.drop("loaded_at").collect()}
    dim_rows = gold.dim_customer.select(
        "global_customer_id", "customer_id", "gov_id", "customer_name", "email", "country", "region", "city",
        "postal_code", "address", "registration_date", "deactivation_date", "activation_date",
    ).collect()
    assert all(tuple(r) in silver_rows for r in dim_rows)


def test_sales_by_category_month_matches_python(gold):
    from conformant.plans import analytics

    silver = gold.silver
    attrs = ["category_code_es", "product_name_es", "supplier_es", "unit_price_es",
             "category_code_uk", "product_name_uk", "supplier_uk", "unit_price_uk"]

    def order_key(row):
        return tuple((row[a] is not None, row[a] if row[a] is not None else 0) for a in attrs)

    kept = {}
    for r in silver.products.collect():
        code = r["product_code"]
        if code is not None and (code not in kept or order_key(r) < order_key(kept[code])):
            kept[code] = r
    names = {}
    for r in silver.categories.collect():
        c = r["category_code"]
        if c is not None and (c not in names or (r["category_name_es"], r["category_name_uk"]) < names[c]):
            names[c] = (r["category_name_es"], r["category_name_uk"])
    orders = {}
    for o in silver.orders.collect():
        orders.setdefault(o["global_order_id"], []).append(o)
    expected = {}
    for line in silver.order_items.collect():
        for o in orders.get(line["order_id"], []) if line["order_id"] is not None else []:
            key = date_key(o["order_date"])
            year, month = (key // 10000, key // 100 % 100) if key else (None, None)
            p = kept.get(line["product_code"])
            code = None
            if p is not None:
                code = p["category_code_es"] if p["category_code_es"] != "not_defined" else p["category_code_uk"]
                code = None if code == "not_defined" else code
            group = (year, month, code)
            n, total = expected.get(group, (0, None))
            a = amount(line["quantity"], line["unit_price_eur"])
            if a is not None:
                total = (total or Decimal(0)) + Decimal(repr(a))
            expected[group] = (n + 1, total)
    got = {
        (r["order_year"], r["order_month"], r["category_code"]): (r["n_lines"], r["gross_amount_eur"], r["category_name_es"])
        for r in analytics.sales_by_category_month(gold).collect()
    }
    assert set(got) == set(expected)
    for group, (n, total) in expected.items():
        assert got[group][0] == n
        assert got[group][1] == (float(total) if total is not None else None)
        assert got[group][2] == (names[group[2]][0] if group[2] in names else None)


def test_customer_enriched_matches_python(gold):
    geo = {(r["country"], r["region"], r["city"]): r["geo_sk"] for r in gold.dim_geo.collect()}
    for r in gold.customer_enriched.collect():
        assert r["date_sk_registration"] == date_key(r["registration_date"])
        assert r["date_sk_activation"] == date_key(r["activation_date"])
        assert r["date_sk_deactivation"] == date_key(r["deactivation_date"])
        parts = (r["country"], r["region"], r["city"])
        want = geo.get(parts) if None not in parts else None
        assert r["geo_sk"] == want
    assert gold.customer_enriched.count() == gold.dim_customer.count()
