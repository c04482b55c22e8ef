"""Catalogue and site reports: products, categories, warehouses and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.labels import category_label, product_label
from stockroom.functions.text import contains_ci, empty_to_null
from stockroom.operators.keys import number_rows
from stockroom.operators.stock import stock_by_product, zero_qty


def category_names(categories: DataFrame) -> DataFrame:
    """category_id -> name; legacy rows without id cannot be referenced."""
    return (categories.where(F.col("id").isNotNull())
            .groupBy(F.col("id").alias("category_id"))
            .agg(F.min("name").alias("category_name")))


def search_products(products: DataFrame, search: str | None = None,
                    category_id: int | None = None) -> DataFrame:
    """Literal, case-insensitive substring match on name or SKU; optional category."""
    if search:
        products = products.where(contains_ci(F.col("name"), search)
                                  | contains_ci(F.col("sku"), search))
    if category_id:
        products = products.where(F.col("category_id") == category_id)
    return products


def product_catalog(products: DataFrame, categories: DataFrame, balances: DataFrame,
                    search: str | None = None, category_id: int | None = None) -> DataFrame:
    """Products with category names and stock; on hand, free and total are equal."""
    chosen = search_products(products, search, category_id)
    stock = stock_by_product(balances).withColumnRenamed("quantity", "_on_hand")
    joined = (chosen.join(category_names(categories), "category_id", "left")
              .join(stock, chosen["id"] == stock["product_id"], "left"))
    on_hand = F.coalesce("_on_hand", zero_qty())
    return joined.select(
        "id", "name", "sku", "category_id", "category_name", "unit_of_measure",
        "reorder_level", "per_unit_cost", on_hand.alias("on_hand"),
        on_hand.alias("free_to_use"), on_hand.alias("total_stock"),
    )


def display_labels(products: DataFrame, categories: DataFrame) -> DataFrame:
    """'name (sku)' and the category name or 'Uncategorized' per product."""
    joined = products.join(category_names(categories), "category_id", "left")
    return joined.select(
        F.col("id").alias("product_id"),
        product_label(F.col("name"), F.col("sku")).alias("product_label"),
        category_label(F.col("category_name")).alias("category_label"),
    )


def location_sites(locations: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Locations with their warehouse name (NULL when the warehouse is missing)."""
    names = warehouses.select(F.col("id").alias("warehouse_id"),
                              F.col("name").alias("warehouse_name"))
    return locations.join(names, "warehouse_id", "left")


def product_availability(products: DataFrame, locations: DataFrame, warehouses: DataFrame,
                         balances: DataFrame, product_ids: DataFrame | None = None) -> DataFrame:
    """Every requested product at every location, zero-filled, with site names.

    ``product_ids`` (column ``product_id``) narrows the products; an id with
    no product row still gets every location, all zeros.

    Locations are numbered, and the balances of a product become one zero-filled array by
    these numbers.  It is built in one pass and joined to the product; only then is it spread over
    the location dimension, so the large result is generated at the end of the plan instead
    of being shuffled.
    """
    place = F.row_number().over(Window.orderBy("id", "name")) - 1  # a dimension of bounded size
    sites = location_sites(locations.withColumn("_place", place), warehouses).select(
        F.col("id").alias("location_id"), F.col("name").alias("location_name"),
        "warehouse_id", "warehouse_name", "_place")
    pairs = (balances.groupBy("product_id", "location_id")
             .agg(F.sum("quantity").cast("decimal(14,2)").alias("q"))
             .join(sites.select("location_id", "_place"), "location_id"))
    zero = F.lit(0).cast("decimal(14,2)")
    held = pairs.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("_place", "q"))).alias("_held"))
    stock = F.flatten(F.transform("_held", lambda one, at: F.concat(
        F.array_repeat(zero, one["_place"] - F.coalesce(F.get("_held", at - 1)["_place"], F.lit(-1)) - 1), F.array(one["q"]))))
    chosen = (product_ids.select("product_id").distinct() if product_ids is not None
              else products.select(F.col("id").alias("product_id")))
    grid = chosen.join(held.select("product_id", stock.alias("_stock")), "product_id", "left").crossJoin(sites)
    return grid.select("product_id", "location_id", "location_name", "warehouse_id", "warehouse_name",
                       F.coalesce(F.get("_stock", F.col("_place")), zero).alias("quantity"))


def list_categories(categories: DataFrame) -> DataFrame:
    """Categories by binary name order, then id with NULL first."""
    return number_rows(categories, [F.col("name"), F.col("id").asc_nulls_first()]) \
        .select(F.col("position").cast("int"), "id", "name")


def list_locations(locations: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Locations by warehouse name (NULL first) then name in root collation, then id."""
    sites = location_sites(locations, warehouses)
    order = [F.collate("warehouse_name", "UNICODE").asc_nulls_first(),
             F.collate("name", "UNICODE"), F.col("id")]
    return number_rows(sites, order).select(
        F.col("position").cast("int"), "id", "name", "short_code", "warehouse_id",
        "warehouse_name")


def list_warehouses(warehouses: DataFrame) -> DataFrame:
    """Warehouses oldest first; empty codes and addresses become NULL."""
    return number_rows(warehouses, [F.col("created_at"), F.col("id")]).select(
        F.col("position").cast("int"), "id", "name",
        empty_to_null(F.col("short_code")).alias("short_code"),
        empty_to_null(F.col("address")).alias("address"))
