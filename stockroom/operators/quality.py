"""Data-quality checks: duplicate keys, orphan references and column constraints.

Violations are rare, so every check first narrows the data with a cheap
filter or a compact aggregate and only then touches whole rows.  Exact
copies of a row (replayed ledger and line rows) count once everywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import char_len
from stockroom.operators.ledger import MOVE_TYPES
from stockroom.operators.stock import OPERATION_TYPES, STATUSES
from stockroom.session import materialize

# Unique keys per table (besides id, which every table with an id must keep unique).
UNIQUE_KEYS = {
    "categories": [["name"]],
    "warehouses": [["name"]],
    "locations": [["warehouse_id", "name"]],
    "products": [["sku"]],
    "stock_balances": [["product_id", "location_id"]],
    "users": [["email"], ["login_id"]],
}
ID_TABLES = ("categories", "warehouses", "locations", "products", "operations",
             "operation_lines", "stock_ledger", "users")

# Declared references: (child table, column, parent table); parents are keyed by id.
FOREIGN_KEYS = (
    ("locations", "warehouse_id", "warehouses"),
    ("products", "category_id", "categories"),
    ("stock_balances", "product_id", "products"),
    ("stock_balances", "location_id", "locations"),
    ("operations", "from_location_id", "locations"),
    ("operations", "to_location_id", "locations"),
    ("operations", "created_by", "users"),
    ("operation_lines", "operation_id", "operations"),
    ("operation_lines", "product_id", "products"),
    ("stock_ledger", "operation_id", "operations"),
    ("stock_ledger", "product_id", "products"),
    ("stock_ledger", "from_location_id", "locations"),
    ("stock_ledger", "to_location_id", "locations"),
    ("stock_ledger", "created_by", "users"),
)

# Required columns per table.
REQUIRED = {
    "categories": ("id", "name"),
    "warehouses": ("id", "name"),
    "locations": ("id", "name"),
    "products": ("id", "name", "sku"),
    "operations": ("id", "operation_type", "status"),
    "operation_lines": ("id", "operation_id", "product_id", "quantity"),
    "stock_ledger": ("id", "product_id", "quantity", "move_type"),
    "users": ("id", "email", "full_name"),
}

# Maximum lengths in code points per table and column.
MAX_LENGTHS = {
    "categories": {"name": 120},
    "warehouses": {"name": 120},
    "locations": {"name": 120},
    "products": {"name": 180, "sku": 100, "unit_of_measure": 30},
    "operations": {"reference_code": 80, "supplier_name": 160, "customer_name": 160},
    "users": {"full_name": 120, "email": 180, "role": 40},
}


def _row_fingerprints(df: DataFrame) -> tuple[Column, Column]:
    # Hashes skip NULLs, so each column's NULL flag is hashed as well.
    cols = [value for c in df.columns for value in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*cols), F.hash(*cols)


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """The key columns and ``row_count`` of keys held by two or more distinct rows.

    Each key group is summarised by the range of two row hashes, so the
    shuffle carries a few numbers per row instead of whole rows; only groups
    whose rows differ are counted exactly over their full rows.
    """
    h1, h2 = _row_fingerprints(df)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    rows = df.where(present)
    groups = rows.groupBy(*keys).agg(
        F.min(h1).alias("a1"), F.max(h1).alias("b1"), F.min(h2).alias("a2"),
        F.max(h2).alias("b2"))
    candidates = groups.where((F.col("a1") != F.col("b1")) | (F.col("a2") != F.col("b2"))) \
        .select(*keys)
    return (rows.join(candidates, keys, "left_semi").distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") >= 2))


def key_violations(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Repeated keys of one table as report rows."""
    return repeated_keys(df, keys).select(
        F.lit(table).alias("table"), F.lit(",".join(keys)).alias("key_columns"),
        F.concat_ws("|", *(F.col(k).cast("string") for k in keys)).alias("key_value"),
        F.col("row_count").cast("bigint"))


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicated values of every declared unique key and of every id."""
    parts = []
    for table in tables:
        df = tables[table]
        for keys in UNIQUE_KEYS.get(table, []):
            parts.append(key_violations(df, table, keys))
        if table in ID_TABLES:
            parts.append(key_violations(df, table, ["id"]))
    return reduce(DataFrame.unionByName, parts)


def _row_identity(table: str) -> list[str]:
    """Columns that tell distinct rows apart, given that copies share them."""
    return ["product_id", "location_id"] if table == "stock_balances" else ["id"]


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references whose parent id does not exist, with distinct row counts.

    All references of a row become (parent table, id) pairs.  Only distinct pairs are moved and
    checked, in one join over all tables; the few without a parent are then looked up in the rows.
    """
    references = []
    for child in dict.fromkeys(key[0] for key in FOREIGN_KEYS if key[0] in tables):
        pairs = [F.struct(F.lit(column).alias("column"), F.lit(parent).alias("parent"), F.col(column).cast("bigint").alias("missing_id"))
                 for table, column, parent in FOREIGN_KEYS if table == child and parent in tables]
        if pairs:
            row = [F.col(name).cast("bigint") for name in _row_identity(child)]
            references.append(tables[child].select(F.lit(child).alias("table"), row[0].alias("_one"), row[-1].alias("_two"),
                                                   F.inline(F.array(*pairs))))
    rows = reduce(DataFrame.unionByName, references).where("missing_id is not null")
    parents = reduce(DataFrame.unionByName, [
        tables[parent].select(F.lit(parent).alias("parent"), F.col("id").cast("bigint").alias("missing_id"))
        for parent in dict.fromkeys(key[2] for key in FOREIGN_KEYS if key[2] in tables)])
    missing = materialize(rows.select("parent", "missing_id").distinct().join(parents, ["parent", "missing_id"], "left_anti"),
                          "missing-parents")
    return (rows.join(missing, ["parent", "missing_id"], "left_semi").distinct().groupBy("table", "column", "missing_id")
            .agg(F.count(F.lit(1)).alias("row_count")))


def _constraint_rules(table: str) -> list[tuple[str, Column]]:
    rules: list[tuple[str, Column]] = []
    if table == "operations":
        rules.append(("bad_type", ~F.col("operation_type").isin(*OPERATION_TYPES)))
        rules.append(("bad_status", ~F.col("status").isin(*STATUSES)))
    if table == "stock_ledger":
        rules.append(("bad_move_type", ~F.col("move_type").isin(*MOVE_TYPES)))
    if table == "operation_lines":
        rules.append(("zero_quantity", F.col("quantity") == 0))
    for column in REQUIRED.get(table, ()):
        rules.append((f"null_{column}", F.col(column).isNull()))
    for column, limit in MAX_LENGTHS.get(table, {}).items():
        rules.append((f"too_long_{column}", char_len(F.col(column)) > limit))
    return rules


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking enumerations, non-zero quantity, required columns or lengths."""
    parts = []
    for table, df in tables.items():
        rules = _constraint_rules(table)
        if not rules:
            continue
        failed = F.array_compact(F.array(*(
            F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules)))
        any_failed = reduce(lambda a, b: a | b,
                            [F.coalesce(cond, F.lit(False)) for _, cond in rules])
        fingerprint = F.to_json(F.struct(*(F.col(c) for c in df.columns)))
        hits = df.where(any_failed).select(
            F.col("id").alias("row_id"), fingerprint.alias("_row"),
            F.explode(failed).alias("rule"))
        counted = (hits.distinct().groupBy("row_id", "rule")
                   .agg(F.count(F.lit(1)).alias("row_count")))
        parts.append(counted.select(F.lit(table).alias("table"), "row_id", "rule",
                                    F.col("row_count").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def audit_summary(unique: DataFrame, orphans: DataFrame, constraints: DataFrame) -> DataFrame:
    """Violation counts per (check, table, rule) over the three detailed checks."""
    u = unique.groupBy("table", F.col("key_columns").alias("rule")).count() \
        .select(F.lit("unique").alias("check"), "table", "rule", "count")
    o = orphans.groupBy("table", F.col("column").alias("rule")).count() \
        .select(F.lit("orphan").alias("check"), "table", "rule", "count")
    c = constraints.groupBy("table", "rule").count() \
        .select(F.lit("constraint").alias("check"), "table", "rule", "count")
    return u.unionByName(o).unionByName(c).withColumnRenamed("count", "violations") \
        .select("check", "table", "rule", F.col("violations").cast("bigint"))


def tag_violations(table: str, df: DataFrame, tables: dict[str, DataFrame] | None = None
                   ) -> DataFrame:
    """The table's rows with ``rules``: every constraint, orphan and duplicate-key rule broken.

    ``tables`` supplies parents for the orphan rules (skipped without them).
    """
    parts = [F.array(*(F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                       for name, cond in _constraint_rules(table)))] \
        if _constraint_rules(table) else []
    tagged = df
    for i, (child, column, parent) in enumerate(FOREIGN_KEYS):
        if child != table or not tables or parent not in tables:
            continue
        ids = tables[parent].where(F.col("id").isNotNull()) \
            .select(F.col("id").alias(f"_p{i}")).distinct()
        tagged = tagged.join(ids, tagged[column] == ids[f"_p{i}"], "left")
        parts.append(F.array(F.when(F.col(column).isNotNull() & F.col(f"_p{i}").isNull(),
                                    F.lit(f"orphan_{column}"))))
    key_sets = UNIQUE_KEYS.get(table, []) + ([["id"]] if table in ID_TABLES else [])
    for j, keys in enumerate(key_sets):
        dup = repeated_keys(df, keys).select(F.lit(True).alias(f"_d{j}"),
                                             *(F.col(k).alias(f"_k{j}_{k}") for k in keys))
        cond = None
        for k in keys:
            c = tagged[k] == dup[f"_k{j}_{k}"]
            cond = c if cond is None else cond & c
        tagged = tagged.join(dup, cond, "left")
        parts.append(F.array(F.when(F.col(f"_d{j}"), F.lit("duplicate_" + "_".join(keys)))))
    rules = F.array_compact(F.concat(*parts)) if parts else F.array().cast("array<string>")
    return tagged.select(*(tagged[c] for c in df.columns), rules.alias("rules"))
