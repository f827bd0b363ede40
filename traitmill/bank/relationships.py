"""Customer-level account rollups and household resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    struct,
    trim,
)

from traitmill.bank.definitions import EMAIL_PATTERN, INCOME
from traitmill.functions.money import sum_money
from traitmill.functions.text import matches_fully
from traitmill.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from traitmill.operators.skew import join_skewed, with_group_aggregate

# Minimum 90-day income, in CZK, for an account to count as funded.
FUNDED_INCOME_THRESHOLD = 150_000


def account_rollup(accounts: DataFrame) -> DataFrame:
    """Aggregate accounts by owner. The main account has the highest income, with ties broken by lowest ID."""
    income = col(INCOME)
    sort_key = struct(income.isNull(), -income, "account_id", "currency")
    per_owner = accounts.groupBy("customer_id").agg(
        count("*").alias("accounts"),
        count_if(income >= FUNDED_INCOME_THRESHOLD).alias("funded_accounts"),
        sum_money(income).alias("income_total"),
        count_distinct("currency").alias("currencies"),
        F.min(sort_key).alias("main"),
    )
    main_account_columns = {
        "main_account_id": col("main.account_id"),
        "main_currency": col("main.currency"),
    }
    return per_owner.withColumns(main_account_columns).drop("main")


def resolve_households(
    customers: DataFrame, accounts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Group customers into households: connected components linked by shared valid emails or shared accounts.

    An account links its owner and everyone who paid from it. The household ID is its smallest customer ID.
    """
    customer_ids = customers.select("customer_id").distinct()
    emails = customers.select(
        "customer_id", lower(trim("customer_email")).alias("email")
    ).distinct()
    emails = emails.filter(matches_fully(col("email"), EMAIL_PATTERN))
    account_users = accounts.select("customer_id", "account_id").unionByName(
        payments.select("customer_id", "account_id")
    )
    account_users = join_skewed(
        account_users.dropna().distinct(), customer_ids, "customer_id", "inner"
    )

    edges = build_edges_by_shared_key(emails, "customer_id", ["email"]).unionByName(
        build_edges_by_shared_key(account_users, "customer_id", ["account_id"])
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    members = customer_ids.join(components, "customer_id", "left").withColumn(
        "household_id", coalesce("root", "customer_id")
    )
    with_size = with_group_aggregate(
        members,
        ["household_id"],
        F.sum,
        lit(1),
        "household_size",
        spread_by="customer_id",
    )
    return with_size.select("customer_id", "household_id", "household_size")
