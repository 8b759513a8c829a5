"""Account discovery and request resolution restated as DuckDB SQL."""

from __future__ import annotations

# Accounts with a history database (suffix matched in any case) and their distinct statements.
_ACCOUNTS = """
accounts AS (
  SELECT DISTINCT upper(left(database_name, length(database_name) - 6)) AS account_locator
  FROM database_catalog WHERE upper(database_name) LIKE '%\\_QHIST' ESCAPE '\\' AND length(database_name) > 6)"""

HISTORY_ACCOUNTS_FROM_CATALOG_SQL = f"""
WITH {_ACCOUNTS}
SELECT a.account_locator, coalesce(h.n, 0) AS history_rows
FROM accounts a LEFT JOIN (SELECT account_locator, count(DISTINCT query_id) AS n FROM query_history GROUP BY ALL) h
  ON h.account_locator = a.account_locator"""

# White space at either end of a text, Unicode white space included.
_OUTER_SPACE = r"'^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$'"

RESOLVE_LOAD_ACCOUNTS_SQL = f"""
WITH {_ACCOUNTS},
req AS (SELECT *, upper(regexp_replace(accounts_arg, {_OUTER_SPACE}, '', 'g')) = 'ALL' AS is_all FROM load_requests),
items AS (
  SELECT DISTINCT request_id, as_of, regexp_replace(item, {_OUTER_SPACE}, '', 'g') AS account_locator
  FROM (SELECT request_id, as_of, unnest(string_split(accounts_arg, ',')) AS item
        FROM req WHERE accounts_arg IS NOT NULL AND NOT is_all)
  WHERE regexp_replace(item, {_OUTER_SPACE}, '', 'g') <> '')
SELECT r.request_id, a.account_locator, true AS known, r.as_of FROM req r, accounts a WHERE r.is_all
UNION ALL
SELECT i.request_id, i.account_locator, i.account_locator IN (SELECT account_locator FROM accounts) AS known, i.as_of
FROM items i"""
