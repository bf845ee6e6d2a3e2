"""Reconciliation audits that explain balance discrepancies with other systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from streamtables.plans.banking.balances import changelog
from streamtables.plans.banking.transactions import parse_valid_records

_INT_LIMIT = 2**31


def audit_duplicate_impact(log: DataFrame) -> DataFrame:
    """Report accounts with duplicate transactions and the balance error from counting them."""
    amount = col("amount")
    duplicate_count = col("count") - 1
    record_counts = parse_valid_records(log).groupBy("seq", "account", "amount").count()
    accounts = record_counts.groupBy("account").agg(
        F.sum(duplicate_count).alias("extra_copies"),
        F.sum(amount).alias("balance"),
        F.sum(amount * duplicate_count).alias("overcount"),
    )
    return accounts.filter(col("extra_copies") > 0)


def find_balance_overflows(log: DataFrame) -> DataFrame:
    """Find accounts whose balance has ever overflowed a 32-bit integer.

    Returns the `seq` of the first overflow, the final `balance`, and the `wrapped_balance` that a
    consumer using a 32-bit field would see.
    """
    balance = col("balance")
    by_account = changelog(log).groupBy("account")
    accounts = by_account.agg(
        F.min(when(_wrap_to_int32(balance) != balance, col("seq"))).alias(
            "first_overflow_seq"
        ),
        F.sum("amount").alias("balance"),
    )
    overflowed = accounts.dropna(subset="first_overflow_seq")
    return overflowed.withColumn("wrapped_balance", _wrap_to_int32(balance))


def _wrap_to_int32(value: Column) -> Column:
    return (pmod(value + _INT_LIMIT, 2 * _INT_LIMIT) - _INT_LIMIT).cast("int")
