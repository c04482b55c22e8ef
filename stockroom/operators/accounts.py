"""User accounts: identity resolution, public profiles and bulk import.

Passwords and sessions are outside this library; accounts are loaded and
checked without credentials.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.text import char_len, trim_ws
from stockroom.functions.times import reset_expiry
from stockroom.operators.fields import EMAIL_PATTERN, LOGIN_PATTERN, ROLES
from stockroom.operators.links import components
from stockroom.session import materialize


def resolve_accounts(users: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Resolve sign-in identifiers: with '@' by lower-cased email, else by exact login id.

    ``identifiers`` has one column ``identifier``.  Several matches resolve to
    the lowest user id; no match gives NULL.
    """
    by_email = users.groupBy(F.col("email").alias("_key")).agg(F.min("id").alias("user_id")) \
        .withColumn("_kind", F.lit("email"))
    by_login = (users.where(F.col("login_id").isNotNull())
                .groupBy(F.col("login_id").alias("_key")).agg(F.min("id").alias("user_id"))
                .withColumn("_kind", F.lit("login")))
    lookup = by_email.unionByName(by_login)
    text = trim_ws(F.col("identifier"))
    keyed = identifiers.select(
        "identifier",
        F.when(text.contains("@"), "email").otherwise("login").alias("_kind"),
        F.when(text.contains("@"), F.lower(text)).otherwise(text).alias("_key"))
    return keyed.join(lookup, ["_kind", "_key"], "left").select("identifier", "user_id")


def user_profiles(users: DataFrame, ids: DataFrame) -> DataFrame:
    """Public profile fields for the given user ids (unknown ids give no row)."""
    wanted = ids.select(F.col("user_id").alias("id")).distinct()
    return users.join(wanted, "id", "left_semi").select(
        "id", "full_name", "email", "role", "created_at")


def normalized_accounts(users: DataFrame) -> DataFrame:
    """Normalised import rows with a validity flag."""
    login = trim_ws(F.col("login_id"))
    valid = (F.coalesce(login.rlike(LOGIN_PATTERN), F.lit(False))
             & (char_len(F.col("full_name")) >= 2)
             & F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False))
             & (F.col("role").isNull() | F.col("role").isin(*ROLES)))
    return users.select(
        "id", login.alias("login_id"), F.lower("email").alias("email"),
        F.coalesce("role", F.lit("inventory_manager")).alias("role"),
        F.when(valid, None).otherwise(F.lit("invalid")).alias("outcome"))


def _accept_in_order(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accept accounts whose keys are both free; rows come sorted by group and id, and groups share no keys."""
    group, taken = None, set()
    for batch in batches:
        keep = []
        for of, login, email in zip(batch["component_id"], batch["login_id"], batch["email"]):
            if of != group:
                group, taken = of, set()
            keep.append((login, "login") not in taken and (email, "email") not in taken)
            if keep[-1]:
                taken |= {(login, "login"), (email, "email")}
        yield batch.loc[keep, ["id", "login_id", "email"]]


def accepted_accounts(valid: DataFrame) -> DataFrame:
    """(id, login_id, email) of the rows that find both keys free when all are taken in id order.

    An account that comes first with both of its keys is accepted, and whoever shares a key
    with it is out; that settles single accounts and keys that very many rows share.  What two
    such steps leave is decided in order, but only among accounts that share keys, directly or
    over others.  Later copies of a pair of keys can never be accepted.
    """
    left = valid.groupBy("login_id", "email").agg(F.min("id").alias("id"))
    found = []
    for _ in range(2):
        login = left.groupBy("login_id").agg(F.min("id").alias("_login"))
        email = left.groupBy("email").agg(F.min("id").alias("_email"))
        judged = materialize(left.join(login, "login_id").join(email, "email"), "accounts")
        first = judged.where((F.col("id") == F.col("_login")) & (F.col("id") == F.col("_email"))).select("id", "login_id", "email")
        found.append(first)
        left = judged.join(first, "login_id", "left_anti").join(first, "email", "left_anti")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, found)
        left = left.select("id", "login_id", "email")
    left = materialize(left, "accounts")
    shared = [left.select(F.col("id").alias("a"), key).join(left.groupBy(key).agg(F.min("id").alias("b")), key).select("a", "b")
              for key in ("login_id", "email")]
    grouped = left.join(components(shared[0].union(shared[1])).withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
    found.append(grouped.select("id", "login_id", "email", F.coalesce("component_id", "id").alias("component_id"))
                 .repartition("component_id").sortWithinPartitions("component_id", "id")
                 .mapInPandas(_accept_in_order, "id long, login_id string, email string"))
    return reduce(DataFrame.unionByName, found)


def import_accounts(users: DataFrame) -> DataFrame:
    """Import accounts in id order, rejecting duplicates of earlier *accepted* rows.

    A rejected row reserves neither key.  Every row is written once; ``accepted_accounts``
    decides on the keys alone, and the reason of each rejection follows from who holds them.
    """
    rows = materialize(normalized_accounts(users), "accounts")
    accepted = materialize(accepted_accounts(rows.where("outcome is null")), "accepted")
    outcome = (F.when((F.col("_login") == F.col("id")) & F.coalesce(F.col("_email") == F.col("id"), F.lit(False)), "accepted")
               .when(F.col("_login") < F.col("id"), "duplicate_login").otherwise("duplicate_email"))
    return (rows.join(accepted.select("login_id", F.col("id").alias("_login")), "login_id", "left")
            .join(accepted.select("email", F.col("id").alias("_email")), "email", "left")
            .select("id", "login_id", "email", "role", F.coalesce("outcome", outcome).alias("outcome")))


def match_reset_attempts(users: DataFrame, tokens: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per attempt: seq, outcome, user_id, token_id.

    Emails and codes are taken as typed, but for the email's case.  A malformed one
    gives 'invalid_payload', an unknown account 'account_not_found' (the lowest id
    counts where several share an email), and an account without an unused token of
    that code that is valid at ``ts`` 'invalid_or_expired'.  Otherwise the newest
    such token is 'matched'.
    """
    valid = F.coalesce(F.col("email").rlike(EMAIL_PATTERN) & (F.char_length("otp") == 6),
                       F.lit(False))
    accounts = users.groupBy(F.col("email").alias("_email")).agg(F.min("id").alias("user_id"))
    tried = attempts.select("seq", "ts", "otp", valid.alias("_valid"), F.when(valid, F.lower("email")).alias("_email")) \
        .join(accounts, "_email", "left")
    usable = tokens.where(~F.col("used")).select("user_id", F.col("otp_code").alias("otp"), F.col("id").alias("_token"),
                                                 F.col("created_at").alias("_from"), F.col("expires_at").alias("_until"))
    newest = (tried.join(usable, ["user_id", "otp"])
              .where((F.col("_from") <= F.col("ts")) & (F.col("ts") < F.col("_until")))
              .groupBy("seq").agg(F.max_by("_token", F.struct("_from", -F.col("_token"))).alias("token_id")))
    outcome = (F.when(~F.col("_valid"), "invalid_payload").when(F.col("user_id").isNull(), "account_not_found")
               .when(F.col("token_id").isNull(), "invalid_or_expired").otherwise("matched"))
    return tried.join(newest, "seq", "left").select("seq", outcome.alias("outcome"), "user_id", "token_id")


def reset_code_audit(tokens: DataFrame, attempts: DataFrame, matched: DataFrame) -> DataFrame:
    """One row per reset code: its due expiry, whether it outlives it, failed attempts and codes valid alongside.

    ``matched`` is the result of ``match_reset_attempts``.  A code is valid from created_at to before
    expires_at.  The starts and ends of a user's codes and the failed attempts are put in order once;
    running counts at both ends of a code then tell what lies in between, so a user with very many
    codes and attempts takes no more than a sort.
    """
    failed = matched.where("outcome = 'invalid_or_expired'").join(attempts.select("seq", "ts"), "seq").select(
        "user_id", F.col("ts").alias("at"), F.lit(2).alias("turn"), F.lit(None).cast("bigint").alias("token_id"),
        F.lit("attempt").alias("kind"))
    # At one moment, codes end first, then counts are read, then codes begin and attempts happen.
    points = [(("expires_at", 0), "end"), (("created_at", 1), "from"), (("expires_at", 1), "until"), (("created_at", 2), "start")]
    valid = tokens.where("created_at < expires_at").select("user_id", F.col("id").alias("token_id"), F.inline(F.array(*[
        F.struct(F.col(at).alias("at"), F.lit(turn).alias("turn"), F.lit(kind).alias("kind")) for (at, turn), kind in points])))
    so_far = Window.partitionBy("user_id").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    counted = valid.unionByName(failed).select("token_id", "kind", *[
        F.sum((F.col("kind") == kind).cast("bigint")).over(so_far).alias(f"{kind}s") for kind in ("attempt", "start", "end")])

    def at(kind: str, count: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(count)))

    found = counted.where("kind in ('from', 'until')").groupBy("token_id").agg(
        (at("until", "attempts") - at("from", "attempts")).alias("failed_attempts"),
        (at("until", "starts") - at("from", "ends") - 1).alias("overlapping_codes"))
    due = reset_expiry(F.col("created_at"))
    return tokens.select(F.col("id").alias("token_id"), "user_id", due.alias("due_expiry"), (F.col("expires_at") > due).alias("overlong")) \
        .join(found, "token_id", "left").select("token_id", "user_id", "due_expiry", "overlong", *[
            F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("failed_attempts", "overlapping_codes")])
