"""Tests for related-order and customer identity groups, checked against a reference graph traversal."""

import pytest

from gatetake.audits.queries import customer_identity_groups, related_order_groups
from gatetake.warehouse.sql import ORDERS
from tests.support.compare import assert_rows_equal, records
from tests.support.plain_graph import groups_of

pytestmark = pytest.mark.parametrize("folder", ["sample", "hostile", "empty"])


def test_related_order_groups(spark, folders, folder):
    orders = records(folders[folder], f"FROM {ORDERS} WHERE order_id IS NOT NULL")
    order_id_lookup = {str(order["order_id"]): order["order_id"] for order in orders}
    edges = [
        (order["order_id"], order_id_lookup.get(related_id.strip(), order["order_id"]))
        for order in orders
        for related_id in (order["related_order_ids"] or "").split(";")
    ]
    expected = [
        (order_id, group[0], len(group))
        for group in map(sorted, groups_of(edges))
        for order_id in group
    ]
    assert_rows_equal(related_order_groups(spark, folders[folder]), expected)


def test_customer_identity_groups(spark, folders, folder):
    orders = records(folders[folder], f"FROM {ORDERS} WHERE ext_id <> ''")
    edges = [
        (
            row["ext_id"],
            row["ext_id"] if row["customer_id"] is None else row["customer_id"],
        )
        for row in orders
    ]
    expected = []
    for group in groups_of(edges):
        ext_ids = sorted(node for node in group if isinstance(node, str))
        expected += [
            (ext_id, ext_ids[0], len(ext_ids), len(group) - len(ext_ids))
            for ext_id in ext_ids
        ]
    assert_rows_equal(customer_identity_groups(spark, folders[folder]), expected)
