"""Account jobs: identity resolution, requester profiles and bulk import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import accounts
from stockroom.plans.sql_text import EMAIL_RE, LOGIN_RE, clen, trim
from stockroom.sources.tables import Tables


def resolve_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every stored email and login id, as typed and upper-cased."""
    users = Tables(spark, root).users
    texts = [users.select(F.col("email").alias("identifier")),
             users.select(F.upper("email").alias("identifier")),
             users.where(F.col("login_id").isNotNull()).select(F.col("login_id").alias("identifier")),
             users.where(F.col("login_id").isNotNull())
             .select(F.upper("login_id").alias("identifier"))]
    identifiers = texts[0].unionByName(texts[1]).unionByName(texts[2]).unionByName(texts[3])
    return accounts.resolve_accounts(users, identifiers.distinct())


RESOLVE_ACCOUNTS_SQL = f"""
WITH ids AS (
  SELECT email AS identifier FROM users UNION SELECT upper(email) FROM users
  UNION SELECT login_id FROM users WHERE login_id IS NOT NULL
  UNION SELECT upper(login_id) FROM users WHERE login_id IS NOT NULL
)
SELECT identifier,
  CASE WHEN contains({trim('identifier')}, '@')
       THEN (SELECT min(u.id) FROM users u WHERE u.email = lower({trim('identifier')}))
       ELSE (SELECT min(u.id) FROM users u WHERE u.login_id = {trim('identifier')}) END
    AS user_id
FROM ids
"""


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the users who sent operation requests."""
    t = Tables(spark, root)
    return accounts.user_profiles(t.users, t.operation_requests.select("user_id"))


USER_PROFILES_SQL = """
SELECT id, full_name, email, role, created_at FROM users
WHERE id IN (SELECT user_id FROM operation_requests)
"""


def import_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The users table replayed as an import, in id order."""
    return accounts.import_accounts(Tables(spark, root).users).select(
        "id", "outcome", "login_id", "email", "role")


IMPORT_ACCOUNTS_SQL = f"""
WITH RECURSIVE n AS (
  SELECT id, {trim('login_id')} AS login_id, lower(email) AS email,
         coalesce(role, 'inventory_manager') AS role,
         coalesce(regexp_full_match({trim('login_id')}, '{LOGIN_RE}'), false)
           AND {clen('full_name')} >= 2
           AND coalesce(regexp_full_match(email, '{EMAIL_RE}'), false)
           AND (role IS NULL OR role IN ('inventory_manager', 'warehouse_staff')) AS ok,
         row_number() OVER (ORDER BY id) AS k
  FROM users
),
walk(k, id, outcome, logins, emails) AS (
  SELECT 0, NULL::BIGINT, NULL::VARCHAR, []::VARCHAR[], []::VARCHAR[]
  UNION ALL
  SELECT n.k, n.id,
    CASE WHEN NOT n.ok THEN 'invalid'
         WHEN list_contains(w.logins, n.login_id) THEN 'duplicate_login'
         WHEN list_contains(w.emails, n.email) THEN 'duplicate_email'
         ELSE 'accepted' END,
    CASE WHEN n.ok AND NOT list_contains(w.logins, n.login_id)
              AND NOT list_contains(w.emails, n.email)
         THEN list_append(w.logins, n.login_id) ELSE w.logins END,
    CASE WHEN n.ok AND NOT list_contains(w.logins, n.login_id)
              AND NOT list_contains(w.emails, n.email)
         THEN list_append(w.emails, n.email) ELSE w.emails END
  FROM walk w JOIN n ON n.k = w.k + 1
)
SELECT n.id, w.outcome, n.login_id, n.email, n.role
FROM walk w JOIN n ON n.id = w.id
"""


def match_reset_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Every password-reset attempt with the token it matched, or why none did."""
    return accounts.match_reset_attempts(*(spark.read.parquet(f"{root}/{name}.parquet")
                                           for name in ("users", "password_reset_otps", "reset_attempts")))


MATCH_RESET_ATTEMPTS_SQL = r"""
WITH a AS (
  SELECT r.seq, r.ts, r.otp,
    coalesce(regexp_full_match(r.email, '[^\s@]+@[^\s@.]+(\.[^\s@.]+)+') AND length(r.otp) = 6, false) AS valid,
    lower(r.email) AS email FROM reset_attempts r
), u AS (SELECT a.*, CASE WHEN valid THEN (SELECT min(id) FROM users WHERE users.email = a.email) END AS user_id FROM a),
m AS (
  SELECT u.seq, p.id FROM u JOIN password_reset_otps p
    ON p.user_id = u.user_id AND p.otp_code = u.otp AND NOT p.used AND p.created_at <= u.ts AND u.ts < p.expires_at
  QUALIFY row_number() OVER (PARTITION BY u.seq ORDER BY p.created_at DESC, p.id) = 1
)
SELECT u.seq, CASE WHEN NOT valid THEN 'invalid_payload' WHEN user_id IS NULL THEN 'account_not_found'
  WHEN m.id IS NULL THEN 'invalid_or_expired' ELSE 'matched' END AS outcome, user_id, m.id AS token_id
FROM u LEFT JOIN m ON m.seq = u.seq
"""


def reset_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every reset code with its due expiry, the failed attempts while it was valid, and codes valid alongside."""
    users, codes, attempts = (spark.read.parquet(f"{root}/{name}.parquet")
                              for name in ("users", "password_reset_otps", "reset_attempts"))
    return accounts.reset_code_audit(codes, attempts, accounts.match_reset_attempts(users, codes, attempts))


RESET_CODE_AUDIT_SQL = f"""
WITH failed AS (
    SELECT m.user_id, a.ts FROM ({MATCH_RESET_ATTEMPTS_SQL}) m JOIN reset_attempts a ON a.seq = m.seq
    WHERE m.outcome = 'invalid_or_expired')
SELECT c.id AS token_id, c.user_id, c.created_at + INTERVAL 10 MINUTE AS due_expiry,
       c.expires_at > c.created_at + INTERVAL 10 MINUTE AS overlong,
       (SELECT count(*) FROM failed f
        WHERE f.user_id = c.user_id AND c.created_at <= f.ts AND f.ts < c.expires_at) AS failed_attempts,
       (SELECT count(*) FROM password_reset_otps o
        WHERE o.user_id = c.user_id AND o.id <> c.id AND o.created_at < c.expires_at AND c.created_at < o.expires_at
          AND o.created_at < o.expires_at AND c.created_at < c.expires_at) AS overlapping_codes
FROM password_reset_otps c
"""
