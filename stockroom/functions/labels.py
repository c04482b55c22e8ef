"""Display labels used by the reports and pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.text import empty_to_null


def reference_label(reference_code: Column, op_id: Column) -> Column:
    """The reference code, or 'OP-<id>' when it is NULL or empty."""
    return F.coalesce(empty_to_null(reference_code),
                      F.concat(F.lit("OP-"), op_id.cast("string")))


def contact_name(customer_name: Column, supplier_name: Column) -> Column:
    """Customer, else supplier; empty text counts as missing, white space does not."""
    return F.coalesce(empty_to_null(customer_name), empty_to_null(supplier_name))


def product_label(name: Column, sku: Column) -> Column:
    return F.concat(name, F.lit(" ("), sku, F.lit(")"))


def category_label(category_name: Column) -> Column:
    return F.coalesce(category_name, F.lit("Uncategorized"))


def site_label(warehouse_name: Column, location_name: Column) -> Column:
    """'warehouse / location' as shown in location pickers; the location alone without a warehouse name."""
    return F.concat_ws(" / ", empty_to_null(warehouse_name), location_name)
