"""Which accounts a load covers, where each account's load starts, and its audit.

These operators work on the small control tables (the database catalog and
the load requests) and on per-account aggregates of the large ones, so every
result has at most one row per account, or per request and account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditshare import config

# Selector kinds of a load request item: every account, or one named account.
ALL_KIND = "all"
ACCOUNT_KIND = "account"


def strip_space(text: Column | str) -> Column:
    """``text`` without leading and trailing white space (Unicode white space included)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def history_account_codes(catalog: DataFrame, suffix: str = config.HISTORY_DATABASE_SUFFIX) -> DataFrame:
    """Account codes of the catalog's history databases, ``<account><suffix>`` (suffix in any case)."""
    name = F.col("database_name")
    account = F.upper(F.left(name, F.length(name) - F.lit(len(suffix))))
    return (
        catalog.where(F.upper(name).endswith(suffix.upper()) & (F.length(name) > len(suffix)))
        .select(account.alias("account_locator"))
        .distinct()
    )


def history_accounts(
    catalog: DataFrame, history: DataFrame, suffix: str = config.HISTORY_DATABASE_SUFFIX
) -> DataFrame:
    """Accounts that have a query-history database, with their stored statement count.

    A history database is named ``<account><suffix>``; the suffix is matched
    at the end of the name without regard to case, and the account code is the
    rest of the name, upper-cased.  ``history_rows`` counts distinct
    statements (repeated deliveries once), 0 for an account with none.
    """
    accounts = history_account_codes(catalog, suffix)
    counts = history.groupBy("account_locator").agg(F.countDistinct("query_id").alias("_rows"))
    return accounts.join(counts, "account_locator", "left").select(
        "account_locator", F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("history_rows")
    )


def resolve_load_accounts(
    requests: DataFrame, accounts: DataFrame, all_keyword: str = config.ALL_ACCOUNTS
) -> DataFrame:
    """One row per load request and account it names, flagged ``known`` or not.

    An argument equal to ``all_keyword`` (any case, outer white space
    ignored) selects every account of ``accounts``.  Otherwise it is a comma
    list: items are trimmed, empty items dropped, repeats kept once, and
    compared exactly.  A NULL argument names nothing.

    Both kinds of item resolve through one equi-join against a selector
    table holding each account once under its own code and once under the
    "every account" selector, so the expansion of ``ALL`` is an ordinary
    keyed lookup into the account list.
    """
    arg = F.col("accounts_arg")
    is_all = F.upper(strip_space(arg)) == F.lit(all_keyword.upper())
    everyone = requests.where(is_all).select(
        "request_id", "as_of", F.lit(ALL_KIND).alias("kind"), F.lit("").alias("selector")
    )
    named = (
        requests.where(arg.isNotNull() & ~is_all)
        .select("request_id", "as_of", F.explode(F.split(arg, ",")).alias("item"))
        .select("request_id", "as_of", F.lit(ACCOUNT_KIND).alias("kind"), strip_space("item").alias("selector"))
        .where(F.col("selector") != "")
    )
    codes = accounts.select("account_locator")
    selectors = codes.select(F.lit(ACCOUNT_KIND).alias("kind"), F.col("account_locator").alias("selector"),
                             "account_locator").unionByName(
        codes.select(F.lit(ALL_KIND).alias("kind"), F.lit("").alias("selector"), "account_locator")
    )
    resolved = everyone.unionByName(named).join(selectors, ["kind", "selector"], "left")
    return (
        resolved.where((F.col("kind") == ACCOUNT_KIND) | F.col("account_locator").isNotNull())
        .select(
            "request_id",
            F.coalesce(F.col("account_locator"), F.col("selector")).alias("account_locator"),
            F.col("account_locator").isNotNull().alias("known"),
            "as_of",
        )
        .dropDuplicates(["request_id", "account_locator"])
    )


def watermarks(loaded: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account, the latest loaded ``end_time``; the epoch for an account with none."""
    latest = loaded.groupBy("account_locator").agg(F.max("end_time").alias("_latest"))
    return accounts.select("account_locator").join(latest, "account_locator", "left").select(
        "account_locator", F.coalesce(F.col("_latest"), F.lit(config.EPOCH)).alias("watermark")
    )


AUDIT_COLUMNS = [
    "logged_at",
    "request_id",
    "account_locator",
    "lower_bound",
    "upper_bound",
    "rows_loaded",
    "rows_dropped",
    "status",
    "message",
]


def load_run_summary(requests: DataFrame, audit: DataFrame) -> DataFrame:
    """One line per load request: accounts loaded and failed, rows loaded and dropped."""
    per_request = audit.groupBy("request_id").agg(
        F.count(F.when(F.col("status") == "loaded", 1)).alias("_loaded"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("_failed"),
        F.sum("rows_loaded").alias("_rows_loaded"),
        F.sum("rows_dropped").alias("_rows_dropped"),
    )
    zero = F.lit(0).cast("bigint")
    return requests.join(per_request, "request_id", "left").select(
        "request_id",
        "requested_at",
        "as_of",
        F.coalesce(F.col("_loaded"), zero).alias("accounts_loaded"),
        F.coalesce(F.col("_failed"), zero).alias("accounts_failed"),
        F.coalesce(F.col("_rows_loaded"), zero).alias("rows_loaded"),
        F.coalesce(F.col("_rows_dropped"), zero).alias("rows_dropped"),
    )
