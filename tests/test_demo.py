"""Cases on the garden shop, with results worked out by hand."""

from decimal import Decimal as D

import pytest

from demo import (BEANS, CAN, DEMO, FORK, LOFT, QUAY, TWINE, adjustment_row, at, catalog_row, operation, request_row,
                  write_demo)
from stockroom.operators.dashboard import dashboard_scope
from stockroom.operators.ledger import balances_from_ledger, ledger_history
from stockroom.operators.merges import create_products, set_operation_status
from stockroom.operators.posting import adjust_stock, post_validations
from stockroom.sources.tables import Tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return Tables(spark, write_demo(spark, str(tmp_path_factory.mktemp("shop"))))


def _dashboard(t, balances=None, operations=None, **filters):
    """(in stock, low, out), (receipts, deliveries, transfers) and the reorder list."""
    kpis, _, reorder = dashboard_scope(t.products, balances or t.stock_balances, t.locations,
                                       operations or t.operations, t.operation_lines, **filters)
    k = kpis.first()
    return ((k.total_products_in_stock, k.low_stock_items, k.out_of_stock_items),
            (k.pending_receipts, k.pending_deliveries, k.internal_transfers_scheduled),
            {row.id for row in reorder.collect()})


@pytest.mark.parametrize("filters,expected", [
    ({}, ((3, 2, 1), (1, 1, 1), {BEANS, FORK, TWINE})),
    ({"warehouse_id": 2}, ((1, 1, 3), (0, 0, 1), {BEANS, FORK, CAN, TWINE})),
    ({"location_id": QUAY}, ((2, 0, 2), (1, 1, 1), {FORK, TWINE})),
    ({"category_id": 2}, ((2, 1, 0), (0, 1, 1), {FORK})),
    ({"status": "done"}, ((3, 2, 1), (0, 0, 0), {BEANS, FORK, TWINE})),
])
def test_dashboards(shop, filters, expected):
    assert _dashboard(shop, **filters) == expected


def _post(spark, folder, *numbers, extra=None, lines=()):
    """Validate the operations ``numbers``; ``extra`` and ``lines`` (product, quantity) add one as number 9."""
    added = [(90 + place, 9, product, D(quantity)) for place, (product, quantity) in enumerate(lines)]
    t = Tables(spark, write_demo(
        spark, str(folder), operations=DEMO["operations"] + ([extra] if extra else []),
        operation_lines=DEMO["operation_lines"] + added,
        operation_requests=[request_row(seq, action="validate", operation_id=number)
                            for seq, number in enumerate(numbers, 1)]))
    result = post_validations(t.operation_requests, t.operations, t.operation_lines, t.stock_balances, t.stock_ledger)
    return t, result, {(row.product_id, row.location_id): row.quantity for row in result.balances.collect()}


def test_posting_all_pending_operations(spark, tmp_path):
    t, result, stock = _post(spark, tmp_path, 1, 2, 3)
    assert {row.outcome for row in result.outcomes.collect()} == {"validated"}
    assert (stock[BEANS, QUAY], stock[CAN, QUAY], stock[CAN, LOFT]) == (D("16"), D("4"), D("5"))
    assert _dashboard(t, result.balances, result.operations) == ((3, 2, 1), (0, 0, 0), {BEANS, FORK, TWINE})


def test_delivery_stops_at_first_short_line(spark, tmp_path):
    _, result, stock = _post(spark, tmp_path, 9, extra=operation(9, "delivery", "ready", source=QUAY),
                             lines=[(BEANS, 4), (CAN, 12), (BEANS, 1)])
    out = result.outcomes.first()
    assert (out.outcome, out.lines_posted) == ("insufficient_stock", 1)
    assert (stock[BEANS, QUAY], stock[CAN, QUAY]) == (D("5"), D("11"))
    assert result.operations.where("id = 9").first().status == "ready"


def test_same_product_twice_in_one_delivery(spark, tmp_path):
    _, result, stock = _post(spark, tmp_path, 9, extra=operation(9, "delivery", "ready", source=QUAY),
                             lines=[(BEANS, 6), (BEANS, 6)])
    assert result.outcomes.first().lines_posted == 1
    assert stock[BEANS, QUAY] == D("3")


def test_negative_delivery_adds_stock(spark, tmp_path):
    _, result, stock = _post(spark, tmp_path, 9, extra=operation(9, "delivery", "ready", source=QUAY),
                             lines=[(BEANS, -2)])
    assert stock[BEANS, QUAY] == D("11")
    assert [row.quantity for row in result.ledger.collect()] == [D("2")]


def test_same_location_transfer_nets_zero(spark, tmp_path):
    _, result, stock = _post(spark, tmp_path, 9, extra=operation(9, "internal", "ready", source=QUAY, target=QUAY),
                             lines=[(BEANS, 3)])
    assert stock[BEANS, QUAY] == D("9")
    assert result.ledger.count() == 1


def test_adjustments_guard_and_zero_row(spark, tmp_path):
    t = Tables(spark, write_demo(spark, str(tmp_path), adjustment_requests=[
        adjustment_row(seq, str(CAN), str(QUAY), delta) for seq, delta in enumerate(["-12", "-11", "-1"])]))
    result = adjust_stock(t.adjustment_requests, t.products, t.locations, t.stock_balances, t.stock_ledger)
    assert [row.outcome for row in result.outcomes.orderBy("seq").collect()] == ["below_zero", "accepted", "below_zero"]
    # The emptied can keeps a balance row of 0, which is at its reorder level.
    assert _dashboard(t, result.balances)[0] == (2, 3, 2)
    assert CAN in _dashboard(t, result.balances)[2]


def test_cancel_changes_no_stock(shop):
    requests = shop.spark.createDataFrame([request_row(1, action="status", operation_id=1, status="canceled")],
                                          shop.operation_requests.schema)
    changed = set_operation_status(shop.operations, requests)
    assert changed.operations.where("id = 1").first().status == "canceled"
    assert changed.outcomes.first().outcome == "applied"


def test_ledger_cap_applies_before_filter(spark, tmp_path):
    counts = [(100 + i, None, BEANS, "adjustment", None, QUAY, D("1"), "count", 7, at(500 + i)) for i in range(500)]
    t = Tables(spark, write_demo(spark, str(tmp_path), stock_ledger=DEMO["stock_ledger"] + counts))
    history = [t.stock_ledger, t.products, t.categories, t.locations]
    assert ledger_history(*history, document_type="delivery", limit=500).count() == 0
    assert ledger_history(*history, document_type="delivery").count() == 1


def test_rebuilt_balances_miss_unposted_stock(shop):
    assert {row.product_id for row in balances_from_ledger(shop.stock_ledger).collect()} == {BEANS, FORK}


def test_padded_lower_case_sku_is_a_duplicate(spark, tmp_path):
    t = Tables(spark, write_demo(spark, str(tmp_path), catalog_requests=[
        catalog_row(1, entity="product", action="create", name="Beans", sku=" seed-rb ", unit_of_measure="bag")]))
    out = create_products(t.products, t.catalog_requests).outcomes.first()
    assert (out.outcome, out.sku) == ("duplicate_sku", "SEED-RB")
