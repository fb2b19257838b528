"""Everything that is specific to the two retail shops (ES and UK).

Operators elsewhere are generic; this module says how each shop names its
columns, writes dates and prices, prices goods and labels deliveries, and
which catalogs the warehouse uses.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from conformant.sources.catalogs import AliasCatalog, AliasMember, AttributeCatalog

ENTITIES = ("categories", "products", "customers", "orders", "order_items")


@dataclass(frozen=True)
class ShopSpec:
    """How one shop writes its feeds."""

    source: str
    suffix: str
    day_first: bool
    decimal_comma: bool
    currency: str
    columns: Mapping[str, Mapping[str, str]]
    shipping_vocabulary: Mapping[str, str]
    country_aliases: Mapping[str, str] | None

    def feed_name(self, entity: str) -> str:
        return f"{entity}_{self.suffix}"

    def required(self, entity: str) -> list[str]:
        return list(self.columns[entity])


# Raw column name -> common (English) name, per entity, for the Spanish shop.
ES = ShopSpec(
    source="ES",
    suffix="es",
    day_first=True,
    decimal_comma=True,
    currency="EUR",
    columns={
        "categories": {"codigo": "category_code", "nombre": "category_name"},
        "products": {
            "codigo": "product_code",
            "codigo_categoria": "category_code",
            "nombre": "product_name",
            "proveedor": "supplier",
            "precio_unitario": "unit_price",
        },
        "customers": {
            "id_cliente": "customer_id",
            "id_oficial": "gov_id",
            "nombre": "customer_name",
            "correo": "email",
            "pais": "country",
            "region": "region",
            "ciudad": "city",
            "codigo_postal": "postal_code",
            "direccion": "address",
            "fecha_registro": "registration_date",
            "fecha_baja": "deactivation_date",
            "fecha_alta": "activation_date",
        },
        "orders": {
            "id_pedido": "order_id_source",
            "id_cliente": "customer_id_source",
            "fecha_pedido": "order_date",
            "fecha_envio": "ship_date",
            "metodo_pago": "payment_type",
            "estado_pedido": "status",
            "metodo_envio": "delivery_method",
        },
        "order_items": {
            "id_pedido": "order_id",
            "codigo_producto": "product_code",
            "cantidad": "quantity",
            "precio_unitario": "unit_price",
            "devuelto": "returned",
        },
    },
    # Delivery label -> shipping-method code.
    shipping_vocabulary={"estandar": "SM001", "express": "SM002", "recogida": "SM003"},
    # Whole upper-cased country values replaced by a code.
    country_aliases={"SPAIN": "ES"},
)

# Raw column name -> common name, per entity, for the United Kingdom shop.
UK = ShopSpec(
    source="UK",
    suffix="uk",
    day_first=False,
    decimal_comma=False,
    currency="GBP",
    columns={
        "categories": {"code": "category_code", "name": "category_name"},
        "products": {
            "code": "product_code",
            "category_code": "category_code",
            "name": "product_name",
            "supplier": "supplier",
            "unit_price": "unit_price",
        },
        "customers": {
            "customer_id": "customer_id",
            "gov_id": "gov_id",
            "name": "customer_name",
            "email": "email",
            "country": "country",
            "region": "region",
            "city": "city",
            "postal_code": "postal_code",
            "address": "address",
            "registration_date": "registration_date",
            "deactivation_date": "deactivation_date",
            "activation_date": "activation_date",
        },
        "orders": {
            "id": "order_id_source",
            "customer_id": "customer_id_source",
            "order_date": "order_date",
            "ship_date": "ship_date",
            "payment_type": "payment_type",
            "status": "status",
            "delivery_method": "delivery_method",
        },
        "order_items": {
            "order_id": "order_id",
            "product_code": "product_code",
            "quantity": "quantity",
            "unit_price": "unit_price",
            "returned": "returned",
        },
    },
    shipping_vocabulary={"standard": "SM001", "express": "SM002", "pickup": "SM003"},
    country_aliases=None,
)

SHOPS = (ES, UK)

# Landing columns carried through from every feed that has them.
LANDING_COLUMNS = ("record_no", "loaded_at")

# Format rules of raw codes and official ids.
CATEGORY_CODE_PATTERN = r"C[0-9]{3}"
PRODUCT_CODE_PATTERN = r"P[0-9]{5}"
GOV_ID_PATTERN = r"[0-9]{8}[A-Z]|[A-Z]{2}[0-9]{6}[A-Z]"

# Longest accepted gap between order and shipment before a warning, in whole days.
MAX_SHIP_DELAY_DAYS = 20
# Largest quantity the line audit accepts.
MAX_LINE_QUANTITY = 15

# Days of every year on which neither shop ships, as month and day.
YEARLY_HOLIDAYS = ("01-01", "12-25")

# Payment types: code, name, aliases.
PAYMENT_TYPES = AliasCatalog(
    members=(
        AliasMember("CC", "Credit Card", ("tarjeta", "card", "credit card", "tarjeta de credito")),
        AliasMember("TR", "Bank Transfer", ("transferencia", "bank transfer")),
        AliasMember("COD", "Cash on Delivery", ("contra reembolso", "cash on delivery")),
    ),
    code_type="string",
)

# Order statuses: code, name, aliases.
ORDER_STATUSES = AliasCatalog(
    members=(
        AliasMember(0, "Delivered", ("delivered", "entregado")),
        AliasMember(1, "Shipped", ("shipped", "enviado")),
        AliasMember(2, "Pending", ("pending", "pendiente")),
    ),
    code_type="long",
)

# Shipping methods: code, name, description, expedited flag, SLA days.
SHIPPING_METHODS = AttributeCatalog(
    schema=(
        "code string, name string, description string, is_expedited long, "
        "sla_min_days long, sla_max_days long"
    ),
    rows=(
        ("SM001", "Standard", "Standard delivery 3–5 days", 0, 3, 5),
        ("SM002", "Express", "Fast delivery 1–2 days", 1, 1, 2),
        ("SM003", "Pickup", "Pick up at store or collection point", 0, 0, 0),
    ),
)
