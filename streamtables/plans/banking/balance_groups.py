"""Incremental totals per account group, where updates can move accounts between groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, pmod

from streamtables.operators.records import latest_per_key
from streamtables.operators.regroup import DELTA
from streamtables.plans.banking.transactions import valid_transactions
from streamtables.plans.colours.choices import COLOURS, read_choices
from streamtables.plans.colours.movements import NO_COLOUR
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun
from streamtables.streaming.tables import UpsertTable

_TOTALS_SCHEMA = "account_count bigint, balance_total bigint"


def band_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the `stream_bands` table. Emptied bands are written as zeros and skipped on read."""
    schema = f"band_start bigint, {_TOTALS_SCHEMA}"
    is_empty = col("account_count") == 0
    return UpsertTable(spark, path, schema, ["band_start"], removed=is_empty)


def stream_bands(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    width: int = 1000,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the account count and total balance per balance band as balances change."""
    run = StreamRun(spark, state, pace)
    bands = band_table(spark, output)
    balances = run.table("balances", "account string, balance bigint", ["account"])
    band_start = (col("balance") - pmod("balance", width)).alias("band_start")

    def update_bands(batch_id: int) -> None:
        bands.add(
            batch_id, _signed_totals(balances.before_and_after(batch_id), band_start)
        )

    with run:
        transactions = valid_transactions(run.read(source))
        updates = transactions.groupBy("account").agg(F.sum("amount").alias("balance"))
        run.upsert(
            "balances", updates, balances, then=update_bands, writes=[bands.changes]
        )
    return bands.read()


def colour_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the `stream_by_colour` table. Emptied colours are written but skipped on read."""
    schema = f"colour string, {_TOTALS_SCHEMA}"
    is_empty = col("account_count") == 0
    return UpsertTable(spark, path, schema, ["colour"], removed=is_empty)


def stream_by_colour(
    spark: SparkSession,
    transactions: str,
    colour_lines: str,
    output: str,
    state: str,
    *,
    colours: Sequence[str] = COLOURS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join streaming balances to favourite colours and maintain the total balance per colour.

    The join key is the user name, which is the lowercased account key. For each user updated on
    either side in a batch, the previous join result is retracted and the new one is added.
    """
    run = StreamRun(spark, state, pace)
    totals = colour_table(spark, output)
    balances = run.table(
        "balances",
        "user_name string, account string, balance bigint",
        ["user_name", "account"],
    )
    favourites = run.table(
        "favourites",
        "user_name string, colour string, seq bigint",
        ["user_name"],
        version_by="seq",
    )

    def update_totals(changes: DataFrame, batch_id: int) -> None:
        is_colour_update = col("colour").isNotNull()
        balances.upsert(batch_id, changes.filter(~is_colour_update))
        favourites.upsert(
            batch_id, latest_per_key(changes.filter(is_colour_update), ["user_name"])
        )
        affected_users = changes.select("user_name")
        joined = balances.before_and_after(batch_id, affected_users).join(
            favourites.before_and_after(batch_id, affected_users),
            ["user_name", DELTA],
            "left",
        )
        colour = coalesce("colour", lit(NO_COLOUR)).alias("colour")
        totals.add(batch_id, _signed_totals(joined, colour))

    with run:
        amounts = valid_transactions(run.read(transactions))
        events = amounts.withColumn("user_name", lower("account")).unionByName(
            read_choices(run.read(colour_lines), colours), allowMissingColumns=True
        )
        updates = events.groupBy("user_name", "account", "colour").agg(
            F.sum("amount").alias("balance"), F.max("seq").alias("seq")
        )
        changelogs = [table.changes for table in (balances, favourites, totals)]
        run.each_batch("join", updates, update_totals, changelogs)
    return totals.read()


def _signed_totals(accounts: DataFrame, group_key: Column) -> DataFrame:
    """Return each retracted or added account's signed contribution to its group's totals."""
    return accounts.select(
        group_key,
        col(DELTA).alias("account_count"),
        (col(DELTA) * col("balance")).alias("balance_total"),
    )
