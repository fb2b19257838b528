import datetime as dt

from conformant.functions.text import NOT_DEFINED
from conformant.plans.silver import SilverLayer
from tests.feeds_builder import T0, clean_rows, make_feeds


def silver_of(spark, rows):
    return SilverLayer(make_feeds(spark, rows))


def test_categories_full_outer_on_raw_code(spark):
    rows = {
        ("categories", "ES"): [("C001", " Hogar "), ("C001", "Casa"), (" C002", "Jardín"), (None, "Sin código"), ("c004", None)],
        ("categories", "UK"): [("C001", "Home"), ("C002", "Garden"), (None, "No code")],
    }
    def order(t):
        return tuple("" if v is None else v for v in t)

    got = sorted((tuple(r) for r in silver_of(spark, rows).categories.collect()), key=order)
    assert got == sorted([
        ("C001", "Hogar", "Home"),
        ("C001", "Casa", "Home"),
        ("C002", "Jardín", NOT_DEFINED),
        ("C002", NOT_DEFINED, "Garden"),
        (None, "Sin código", NOT_DEFINED),
        (None, NOT_DEFINED, "No code"),
        ("c004", NOT_DEFINED, NOT_DEFINED),
    ], key=order)


def test_products_side_by_side(spark):
    s = silver_of(spark, clean_rows())
    by_code = {r["product_code"]: r.asDict() for r in s.products.collect()}
    assert by_code["P00001"]["unit_price_es"] == 1234.5
    assert by_code["P00001"]["unit_price_uk"] == 1073.5
    assert by_code["P00002"]["product_name_es"] == "Silla"
    assert by_code["P00002"]["product_name_uk"] == NOT_DEFINED
    assert by_code["P00002"]["category_code_uk"] == NOT_DEFINED
    assert by_code["P00002"]["unit_price_uk"] is None
    assert by_code["P00003"]["supplier_es"] == NOT_DEFINED


def test_customers_clean_and_parse(spark):
    s = silver_of(spark, clean_rows())
    rows = {(r["customer_id"], r["country"]): r for r in s.customers.collect()}
    ana = rows[(1, "ES")]
    assert ana["email"] == "ana@example.com"
    assert ana["postal_code"] == "00420"
    assert ana["registration_date"] == dt.datetime(2023, 4, 3)
    assert ana["activation_date"] == dt.datetime(2023, 4, 5)
    assert ana["deactivation_date"] == dt.datetime(1700, 1, 1)
    assert ana["global_customer_id"] == "06e85f416d34"
    assert (2, "ESPAÑA") in rows
    jo = rows[(1, "UK")]
    assert jo["registration_date"] == dt.datetime(2023, 3, 4)
    assert jo["deactivation_date"] == dt.datetime(2023, 4, 1)
    assert jo["activation_date"] == dt.datetime(1700, 1, 1)


def test_orders_labels_and_ids(spark):
    s = silver_of(spark, clean_rows())
    rows = {(r["source_system"], r["order_id_source"]): r for r in s.orders.collect()}
    es10 = rows[("ES", 10)]
    assert es10["delivery_method"] == "estandar" and es10["shipping_method_id"] == "SM001"
    assert es10["status"] == " ENTREGADO"
    assert es10["order_date"] == dt.datetime(2024, 4, 3)
    assert rows[("ES", 11)]["shipping_method_id"] == NOT_DEFINED
    assert rows[("ES", 11)]["order_date"] == dt.datetime(2024, 1, 31, 10, 30)
    uk10 = rows[("UK", 10)]
    assert uk10["shipping_method_id"] == "SM003"
    assert uk10["order_date"] == dt.datetime(2024, 3, 4)
    assert uk10["global_order_id"] != es10["global_order_id"]


def test_line_numbers_follow_record_order(spark):
    t = T0
    rows = {
        ("order_items", "ES"): [
            (7, "P00001", 1, "1,00", False, 30, t),
            (8, "P00002", 1, "2,00", False, 10, t),
            (7, "P00003", 1, "3,00", False, 20, t),
            (7, "P00003", 1, "3,00", False, 20, t),
            (None, "P00004", 1, "4,00", False, 40, t),
            (7, "P00005", None, "5,00", None, 5, t + dt.timedelta(days=3)),
        ],
    }
    s = silver_of(spark, rows)
    got = sorted((r["record_no"], r["line_number"]) for r in s.order_items.collect())
    assert got == [(5, 1), (10, 1), (20, 2), (20, 3), (30, 4), (40, None)]
    lines = {r["record_no"]: r for r in s.order_items.collect()}
    assert lines[40]["order_id"] is None
    assert lines[30]["unit_price_eur"] == 1.0 and lines[30]["source_system"] == "ES"


def test_uk_lines_are_converted_to_euro(spark):
    s = silver_of(spark, clean_rows())
    uk = {r["record_no"]: r for r in s.order_items.where("source_system = 'UK'").collect()}
    assert uk[1]["original_unit_price"] == 0.10 and uk[1]["unit_price_eur"] == 0.12
    assert uk[2]["unit_price_eur"] == 0.34
