"""Feeds landed as CSV text are bound by header name and typed by column."""

import datetime as dt
import os
import tempfile

import pytest

from conformant.operators.harmonize import MissingColumnsError
from conformant.plans.feeds import RetailFeeds
from conformant.plans.gold import GoldLayer
from conformant.plans.jobs import run_warehouse_build
from conformant.plans.retail import ENTITIES, ES, SHOPS
from conformant.plans.silver import SilverLayer
from conformant.sources.tables import TextFormat
from tests.feeds_builder import clean_rows, make_feeds

ES_CUSTOMERS = (
    # Made-up customers; the header order differs from the usual one on purpose.
    "nombre,id_cliente,id_oficial,correo,pais,region,ciudad,codigo_postal,direccion,"
    "fecha_registro,fecha_baja,fecha_alta,loaded_at,extra\r\n"
    '"Ana ""la"" Pérez",7,12345678Z, Ana@Example.COM ,España,Centro,Madrid,00420,'
    '"Calle Mayor, 1",03/04/2023,,,2024-01-01 08:00:00,x\r\n'
)
UK_CUSTOMERS = (
    "customer_id,gov_id,name,email,country,region,city,postal_code,address,"
    "registration_date,deactivation_date,activation_date,loaded_at\r\n"
    "007,AB123456C,Jo,jo@example.com,UK,North,Leeds,LS1 1AA,1 Road,03/04/2023,,,2024-01-01 08:00:00\r\n"
)


def test_csv_customers_bind_by_name(spark):
    folder = tempfile.mkdtemp(prefix="conformant-csv-")
    for name, text in (("customers_es", ES_CUSTOMERS), ("customers_uk", UK_CUSTOMERS)):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    silver = SilverLayer(RetailFeeds(spark, folder, fmt="csv"))
    rows = {r["country"]: r for r in silver.customers.collect()}
    es, uk = rows["ESPAÑA"], rows["UK"]
    assert es["customer_name"] == 'Ana "la" Pérez'
    assert es["postal_code"] == "00420" and es["address"] == "Calle Mayor, 1"
    assert es["email"] == "ana@example.com" and es["customer_id"] == 7
    assert es["registration_date"] == dt.datetime(2023, 4, 3)
    assert es["loaded_at"] == dt.datetime(2024, 1, 1, 8, 0)
    assert uk["customer_id"] == 7 and uk["registration_date"] == dt.datetime(2023, 3, 4)
    from tests.test_functions import global_id_py

    assert uk["global_customer_id"] == global_id_py("UK", 7)


LINES_HEADER = "id_pedido,codigo_producto,cantidad,precio_unitario,devuelto\n"


@pytest.mark.parametrize("line_breaks", [True, False])
def test_lines_are_numbered_across_files(spark, tmp_path, line_breaks):
    # one made-up order runs over three files of very different lengths
    codes, start = [f"P{i:05}" for i in range(700)], 0
    for part, n in (("a", 3), ("b", 600), ("c", 97)):
        rows = "".join(f"10,{code},1,\"1,00\",false\n" for code in codes[start : start + n])
        (tmp_path / f"order_items_es-{part}.csv").write_text(LINES_HEADER + rows)
        start += n
    (tmp_path / "order_items_uk.csv").write_text("order_id,product_code,quantity,unit_price,returned\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        feeds = RetailFeeds(spark, str(tmp_path), "csv", {"order_items_es": TextFormat(line_breaks=line_breaks)})
        found = {r.product_code: r.line_number for r in SilverLayer(feeds).order_items.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {code: i for i, code in enumerate(codes, 1)}


def test_fields_keep_line_breaks_and_null_texts_differ_by_feed(spark, tmp_path):
    (tmp_path / "categories_es.csv").write_text('codigo,nombre\nC001,"Hogar\n y ""jardín"", etc "\nC002,NA\n"NULL",""\n')
    (tmp_path / "categories_uk.csv").write_text("code,name\nC001,NA\nC002,-\n")
    feeds = RetailFeeds(spark, str(tmp_path), "csv", {"categories_uk": TextFormat(null_texts=("-",))})
    es, uk = ({tuple(r) for r in feeds.raw("categories", shop).collect()} for shop in SHOPS)
    assert es == {("C001", 'Hogar\n y "jardín", etc '), ("C002", None), (None, None)}
    assert uk == {("C001", "NA"), ("C002", None)}


def test_files_with_another_header_fail(spark, tmp_path):
    (tmp_path / "categories_es-1.csv").write_text("codigo,nombre\nC001,Hogar\n")
    (tmp_path / "categories_es-2.csv").write_text("nombre,codigo\nHogar,C001\n")
    with pytest.raises(Exception, match="(?i)header"):
        RetailFeeds(spark, str(tmp_path), "csv").raw("categories", ES).collect()


def _export(feeds, folder, without=None):
    """One CSV file for each feed, with its required columns."""
    for entity in ENTITIES:
        for shop, raw in feeds.each(entity):
            names = [c for c in shop.required(entity) if c != without]
            rows = raw.orderBy("record_no") if entity == "order_items" else raw
            rows.select(names).toPandas().to_csv(folder / f"{shop.feed_name(entity)}.csv", index=False)


def test_a_warehouse_from_text_equals_one_from_tables(spark, tmp_path):
    rows = clean_rows()
    rows["customers", "ES"].append(rows["customers", "ES"][0])  # a broken rule doesn't stop the build
    feeds = make_feeds(spark, rows)
    _export(feeds, tmp_path)
    fact = run_warehouse_build(RetailFeeds(spark, str(tmp_path), "csv"), str(tmp_path / "out"))
    assert sorted(map(str, fact.collect())) == sorted(map(str, GoldLayer(SilverLayer(feeds)).fact_order_item.collect()))
    assert len(os.listdir(tmp_path / "out/silver")) == 5 and len(os.listdir(tmp_path / "out/gold")) == 9


def test_a_warehouse_needs_all_required_columns(spark, tmp_path):
    _export(make_feeds(spark, clean_rows()), tmp_path, without="nombre")
    with pytest.raises(MissingColumnsError, match="categories_es.*products_es.*customers_es"):
        run_warehouse_build(RetailFeeds(spark, str(tmp_path), "csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
