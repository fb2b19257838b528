"""Recognising customers in two lists that share no id or email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformant.functions.text import normalize_text
from conformant.operators.linkage import linked_records

DETAILS = ("customer_name", "city", "postal_code", "address", "registration_date")
TYPING_ERRORS = 2


def _prepared(customers: DataFrame) -> DataFrame:
    """``id`` and the details in the form in which they are compared. Empty details are missing."""
    filled = lambda name: F.when(F.char_length(normalize_text(name)) > 0, normalize_text(name))
    words = F.array_join(F.array_sort(F.split(filled("customer_name"), r"\s+")), " ")
    texts = [filled(c).alias(c) for c in DETAILS if c != "registration_date"]
    return customers.select("id", *texts, words.alias("name_words"), F.to_date("registration_date").cast("string").alias("registered"))


def _level(a: Column, b: Column, *conditions: Column) -> Column:
    """The closest agreement whose condition holds, the last being the closest; -1 if a value is missing."""
    level = F.when(a.isNull() | b.isNull(), -1)
    for i, condition in reversed(list(enumerate(conditions, 1))):
        level = level.when(condition, i)
    return level.otherwise(0)


def linked_customers(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of customers of two lists who are probably one person, despite typing errors and missing details.

    Both lists have a unique ``id``, ``customer_name``, ``city``, ``postal_code``, ``address`` and ``registration_date``. Customers are compared if two of name, postal
    code and sign-up date agree, whatever the order of the name's words, or if address ending and one of the others do.
    """
    key = lambda *parts: F.concat(*[p for part in parts for p in (F.col(part) if isinstance(part, str) else part, F.lit("|"))])
    ending = F.right("address", F.lit(10))
    blocks = [key("postal_code", "registered"), key("name_words", "registered"), key("name_words", "postal_code"), key(ending, "postal_code"), key(ending, "registered")]
    a, b = (lambda name: F.col(f"a.{name}")), (lambda name: F.col(f"b.{name}"))
    same = lambda name: a(name) == b(name)
    near = lambda name: F.levenshtein(a(name), b(name), TYPING_ERRORS) >= 0  # -1 beyond that many
    tail = a("address").endswith(b("address")) | b("address").endswith(a("address"))
    levels = {
        "name": (_level(a("name_words"), b("name_words"), near("name_words") | near("customer_name"), same("name_words")), 3),
        "city": (_level(a("city"), b("city"), same("city")), 2),
        "postal_code": (_level(a("postal_code"), b("postal_code"), same("postal_code")), 2),
        "address": (_level(a("address"), b("address"), tail, same("address")), 3),
        "registered": (_level(a("registered"), b("registered"), same("registered")), 2),
    }
    return linked_records(_prepared(left), _prepared(right), blocks, levels)
