"""Small raw feeds built row by row for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq

from conformant.plans.feeds import RetailFeeds
from conformant.plans.retail import SHOPS

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)

SCHEMAS = {
    ("categories", "ES"): "codigo string, nombre string",
    ("categories", "UK"): "code string, name string",
    ("products", "ES"): "codigo string, codigo_categoria string, nombre string, proveedor string, precio_unitario string",
    ("products", "UK"): "code string, category_code string, name string, supplier string, unit_price string",
    ("customers", "ES"): (
        "id_cliente long, id_oficial string, nombre string, correo string, pais string, region string, "
        "ciudad string, codigo_postal string, direccion string, fecha_registro string, fecha_baja string, "
        "fecha_alta string, loaded_at timestamp_ntz"
    ),
    ("customers", "UK"): (
        "customer_id long, gov_id string, name string, email string, country string, region string, "
        "city string, postal_code string, address string, registration_date string, deactivation_date string, "
        "activation_date string, loaded_at timestamp_ntz"
    ),
    ("orders", "ES"): (
        "id_pedido long, id_cliente long, fecha_pedido string, fecha_envio string, metodo_pago string, "
        "estado_pedido string, metodo_envio string, loaded_at timestamp_ntz"
    ),
    ("orders", "UK"): (
        "id long, customer_id long, order_date string, ship_date string, payment_type string, "
        "status string, delivery_method string, loaded_at timestamp_ntz"
    ),
    ("order_items", "ES"): (
        "id_pedido long, codigo_producto string, cantidad int, precio_unitario string, devuelto boolean, "
        "record_no long, loaded_at timestamp_ntz"
    ),
    ("order_items", "UK"): (
        "order_id long, product_code string, quantity int, unit_price string, returned boolean, "
        "record_no long, loaded_at timestamp_ntz"
    ),
}


def make_feeds(spark, rows: dict) -> RetailFeeds:
    """Feeds from {(entity, source): [tuples]}; absent feeds are empty."""
    frames = {key: spark.createDataFrame(rows.get(key, []), schema) for key, schema in SCHEMAS.items()}
    return RetailFeeds.from_frames(spark, frames)


def land_feeds(spark, rows: dict, files: Path, folders: Path) -> None:
    """Land the same feeds twice: each as one file in ``files``, and as a folder of two files in ``folders``."""
    for shop in SHOPS:
        for (entity, source), schema in SCHEMAS.items():
            if source == shop.source:
                table, name = spark.createDataFrame(rows[entity, source], schema).toArrow(), f"{shop.feed_name(entity)}.parquet"
                pq.write_table(table, files / name)
                (folders / name).mkdir()
                pq.write_table(table.slice(0, 1), folders / name / "part-0.parquet")
                pq.write_table(table.slice(1), folders / name / "part-1.parquet")


def clean_rows() -> dict:
    """A small consistent data set that passes every blocking rule."""
    t = T0
    return {
        ("categories", "ES"): [("C001", "Hogar"), ("C002", "Jardín")],
        ("categories", "UK"): [("C001", "Home"), ("C003", "Pets")],
        ("products", "ES"): [
            ("P00001", "C001", "Lámpara", "Grupo Uno", "1.234,50"),
            ("P00002", "C002", "Silla ", "Dos, S.A.", "12,00"),
        ],
        ("products", "UK"): [
            ("P00001", "C001", "Lamp", "Group One", "1,073.50"),
            ("P00003", "C003", "Bowl", "Pet & Co", "4.00"),
        ],
        ("customers", "ES"): [
            (1, "12345678Z", "Ana", " Ana@Example.COM\t", " Spain ", "Centro", "Madrid", "00420",
             "Calle 1", "03/04/2023", None, "05/04/2023", t),
            (2, "87654321X", "Luis", "luis@example.com", "España", "Centro", "Madrid", "28001",
             "Calle 2", "2023-01-02", None, None, t),
        ],
        ("customers", "UK"): [
            (1, "AB123456C", "Jo", "jo@example.com", "UK", "North", "Leeds", "LS1 1AA",
             "1 Road", "03/04/2023", "04/01/2023", None, t),
        ],
        ("orders", "ES"): [
            (10, 1, "03/04/2024", "05/04/2024", "Tarjeta", " ENTREGADO", " Estandar ", t),
            (11, 2, "2024-01-31 10:30", "2024-02-25", "bizum", "pendiente", "urgente", t),
        ],
        ("orders", "UK"): [
            (10, 1, "03/04/2024", "03/06/2024", "card", "Shipped", "pickup", t),
        ],
        ("order_items", "ES"): [
            (10, "P00001", 2, "10,05", False, 2, t),
            (10, "P00002", 1, "3,50", True, 1, t),
            (11, "P00002", 3, "12,00", False, 3, t),
        ],
        ("order_items", "UK"): [
            (10, "P00003", 4, "0.10", False, 1, t),
            (10, "P00001", 1, "0.30", None, 2, t),
        ],
    }
