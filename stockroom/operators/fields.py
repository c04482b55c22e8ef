"""Request field rules: normalisation, number coercion, times and validation issues.

Every rule is a column expression, so a whole request log is checked in one
projection with no shuffle.  Issue lists keep the order the rules are listed
in, which makes them stable for reporting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.numbers import parse_id, parse_quantity
from stockroom.functions.text import WS, char_len, empty_to_null, trim_ws
from stockroom.functions.times import parse_scheduled

ROLES = ("inventory_manager", "warehouse_staff")
LOGIN_PATTERN = r"^[A-Za-z0-9_]{6,12}\z"
_NOT_WS = WS[1:-1]
# One '@' between a non-empty local part and a domain of non-empty dot-separated
# labels with at least one dot; no white space anywhere.
EMAIL_PATTERN = (rf"^[^@{_NOT_WS}]+@[^@.{_NOT_WS}]+(\.[^@.{_NOT_WS}]+)+\z")


def normalize_fields(requests: DataFrame) -> DataFrame:
    """Trim names and units, upper-case SKUs and short codes, empty optionals to NULL."""
    return requests.select(
        "seq",
        trim_ws(F.col("name")).alias("name"),
        F.upper(trim_ws(F.col("sku"))).alias("sku"),
        empty_to_null(F.upper(trim_ws(F.col("short_code")))).alias("short_code"),
        empty_to_null(trim_ws(F.col("address"))).alias("address"),
        trim_ws(F.col("unit_of_measure")).alias("unit_of_measure"),
    )


def coerce_numbers(requests: DataFrame) -> DataFrame:
    """Typed ids and delta of adjustment requests; ``valid`` when all three parse."""
    typed = requests.select(
        "seq",
        parse_id(F.col("product_id")).alias("product_id"),
        parse_id(F.col("location_id")).alias("location_id"),
        parse_quantity(F.col("delta")).alias("delta"),
    )
    return typed.withColumn("valid", F.col("product_id").isNotNull()
                            & F.col("location_id").isNotNull() & F.col("delta").isNotNull())


def derive_times(requests: DataFrame) -> DataFrame:
    """Parsed scheduled time, request date and whether the schedule is after the request."""
    scheduled = parse_scheduled(F.col("scheduled_at"))
    return requests.select(
        "seq", scheduled.alias("scheduled_ts"), F.to_date("ts").alias("request_date"),
        (scheduled > F.col("ts")).alias("scheduled_after_request"),
    )


def _issues(*rules: tuple[str, Column]) -> Column:
    return F.array_compact(F.array(*(F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                     for name, cond in rules)))


def _bad_nonneg_decimal(c: Column, required: bool = False) -> Column:
    parsed = parse_quantity(c)
    bad = parsed.isNull() | (parsed < 0)
    return bad if required else c.isNotNull() & bad


def _bad_id(c: Column, required: bool = False) -> Column:
    bad = parse_id(c).isNull()
    return bad if required else c.isNotNull() & bad


def catalog_request_issues() -> Column:
    """Broken rules of a catalogue request, by entity and action."""
    entity, action = F.col("entity"), F.col("action")
    name_short = char_len(F.col("name")) < 2
    code_long = char_len(F.col("short_code")) > 30
    product_common = [
        ("name_short", name_short),
        ("sku_short", char_len(F.col("sku")) < 2),
        ("unit_short", char_len(F.col("unit_of_measure")) < 1),
    ]
    create = _issues(
        *product_common,
        ("level_bad", _bad_nonneg_decimal(F.col("reorder_level"))),
        ("cost_bad", _bad_nonneg_decimal(F.col("unit_cost"))),
        ("category_bad", _bad_id(F.col("category_id"))),
        ("location_bad", _bad_id(F.col("initial_location_id"))),
        ("stock_bad", F.col("initial_stock").isNotNull()
         & parse_quantity(F.col("initial_stock")).isNull()),
    )
    update = _issues(
        ("target_bad", _bad_id(F.col("target_id"), required=True)),
        *product_common,
        ("level_bad", _bad_nonneg_decimal(F.col("reorder_level"), required=True)),
        ("cost_bad", _bad_nonneg_decimal(F.col("unit_cost"))),
        ("category_bad", _bad_id(F.col("category_id"))),
    )
    return (F.when(entity == "category", _issues(("name_short", name_short)))
            .when(entity == "warehouse", _issues(
                ("name_short", name_short), ("code_long", code_long),
                ("address_long", char_len(F.col("address")) > 200)))
            .when(entity == "location", _issues(
                ("warehouse_bad", _bad_id(F.col("warehouse_id"), required=True)),
                ("name_short", name_short), ("code_long", code_long)))
            .when((entity == "product") & (action == "create"), create)
            .when((entity == "product") & (action == "update"), update)
            .otherwise(F.array(F.lit("request_bad"))))


def operation_request_issues() -> Column:
    """Broken rules of an operation request, by action."""
    action = F.col("action")
    lines = F.col("lines")
    create = _issues(
        ("type_bad", ~F.coalesce(F.col("operation_type").isin(
            "receipt", "delivery", "internal", "adjustment"), F.lit(False))),
        ("status_bad", F.col("status").isNotNull()
         & ~F.col("status").isin("draft", "waiting", "ready")),
        ("from_bad", _bad_id(F.col("from_location_id"))),
        ("to_bad", _bad_id(F.col("to_location_id"))),
        ("no_lines", lines.isNull() | (F.size(lines) == 0)),
        ("line_product_bad", F.exists(lines, lambda e: parse_id(e["product_id"]).isNull())),
        ("line_quantity_bad", F.exists(lines, lambda e: parse_quantity(e["quantity"]).isNull())),
    )
    status = _issues(
        ("status_bad", ~F.coalesce(F.col("status").isin(
            "draft", "waiting", "ready", "done", "canceled"), F.lit(False))),
        ("id_missing", F.col("operation_id").isNull()),
    )
    validate = _issues(("id_missing", F.col("operation_id").isNull()))
    return (F.when(action == "create", create)
            .when(action == "status", status)
            .when(action == "validate", validate)
            .otherwise(F.array(F.lit("action_bad"))))


def account_issues() -> Column:
    """Broken sign-up rules of a stored account (a NULL login_id is a legacy account)."""
    login = F.col("login_id")
    return _issues(
        ("login_bad", login.isNotNull() & ~trim_ws(login).rlike(LOGIN_PATTERN)),
        ("name_short", char_len(F.col("full_name")) < 2),
        ("email_bad", ~F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False))),
        ("role_bad", F.col("role").isNotNull() & ~F.col("role").isin(*ROLES)),
    )


def with_issues(df: DataFrame, key: str, issues: Column) -> DataFrame:
    """Key, ``valid`` and the ``issues`` list."""
    return df.select(key, issues.alias("issues")).select(
        key, (F.size("issues") == 0).alias("valid"), "issues")


def validate_records(df: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) rows of a request log or account table; rejected rows carry issues.

    ``entity`` is 'catalog_request', 'operation_request' or 'account'.
    """
    rules = {"catalog_request": catalog_request_issues, "operation_request":
             operation_request_issues, "account": account_issues}[entity]
    checked = df.withColumn("issues", rules())
    return (checked.where(F.size("issues") == 0).drop("issues"),
            checked.where(F.size("issues") > 0))
