"""Made-up customers and copies of them with errors."""

import datetime as dt
import random

from conformant.plans.customer_linkage import linked_customers

SCHEMA = "id string, customer_name string, city string, postal_code string, address string, registration_date timestamp_ntz"


def _people(n):
    pick = random.Random(5)
    name = lambda: "".join(pick.choice(["ba", "ri", "lo", "mu", "te", "sa"]) for _ in range(3)).title()
    day = lambda: dt.datetime(2020, 1, 1) + dt.timedelta(days=pick.randrange(600))
    return [(str(i), f"{name()} {name()}", pick.choice(["Leeds", "York"]), f"LS{pick.randrange(90)}", f"{pick.randrange(200)} {name()} Road", day()) for i in range(n)]


def _with_errors(i, row):
    id_, name, city, postal, address, day = row
    return [
        (id_, name[:2] + name[3:], city, postal, address, day), (id_, " ".join(name.split()[::-1]), city, postal, None, day),
        (id_, f" {name} ", city.upper(), None, address, day), (id_, name, city, postal, address[3:], None), (id_, name, None, "", address, day),
    ][i % 5]


def test_copies_with_errors_are_found(spark):
    people = _people(400)
    copies = [_with_errors(i, row) for i, row in enumerate(people[:300])]
    strangers = [(f"x{row[0]}", *row[1:]) for row in _people(500)[400:]]
    nobody = [("none", None, None, None, None, None), ("blank", "", " ", "", "", None)]
    found = linked_customers(spark.createDataFrame(people + nobody, SCHEMA), spark.createDataFrame(copies + strangers + nobody, SCHEMA)).collect()
    right = {r.left_id for r in found if r.left_id == r.right_id}
    assert len(right) >= 285 and len(right) >= 0.95 * len(found)
    assert all(0.5 <= r.match_probability <= 1 for r in found) and not right & {"none", "blank"}


def test_empty_lists(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert linked_customers(empty, empty).count() == 0
