"""Transitions, daily user counts and share forecasts for favourite colours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    element_at,
    explode,
    inline,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    zip_with,
)

from streamtables.functions.instants import to_utc_date
from streamtables.operators.regroup import DELTA, retract_and_add
from streamtables.plans.colours.choices import COLOURS, read_choices
from streamtables.plans.colours.tallies import choices_with_previous

NO_COLOUR = "none"


def transitions(lines: DataFrame, colours: Sequence[str] = COLOURS) -> DataFrame:
    """Return the transition count, distinct users and transition rate per (from, to) colour pair."""
    user_transitions = choices_with_previous(lines, colours).select(
        coalesce("previous_colour", lit(NO_COLOUR)).alias("from_colour"),
        col("colour").alias("to_colour"),
        "user_name",
    )
    pair_counts = user_transitions.groupBy("from_colour", "to_colour").agg(
        count("*").alias("move_count"), count_distinct("user_name").alias("user_count")
    )
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_colour"))
    return pair_counts.withColumn("move_share", col("move_count") / outgoing_total)


def daily_standings(lines: DataFrame, colours: Sequence[str] = COLOURS) -> DataFrame:
    """Return end-of-day user counts per colour for every day from the first choice to the last.

    A user's colour on a given day is the choice with the highest `seq` dated on or before that day.
    Choices are first reduced to one per user and day, so the number of days bounds window size.
    """
    by_user_day = read_choices(lines, colours).groupBy(
        "user_name", to_utc_date("ts").alias("utc_day")
    )
    daily_choices = by_user_day.agg(F.max(struct("seq", "colour")).alias("choice"))
    user_window = Window.partitionBy("user_name").orderBy("utc_day")
    prior_days_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    effective_colours = daily_choices.select(
        "utc_day",
        F.max("choice").over(prior_days_window)["colour"].alias("previous_colour"),
        F.max("choice").over(user_window)["colour"].alias("colour"),
    )

    def sum_deltas(colour: str) -> Column:
        net_change = F.sum(when(col("colour") == colour, col(DELTA)).otherwise(0))
        return struct(lit(colour).alias("colour"), net_change.alias("change"))

    daily_changes = (
        retract_and_add(effective_colours, "previous_colour", "colour")
        .groupBy("utc_day")
        .agg(array(*map(sum_deltas, colours)).alias("changes"))
        .select("utc_day", inline("changes"))
    )
    colour_window = Window.partitionBy("colour").orderBy("utc_day")
    valid_until = coalesce(date_sub(lead("utc_day").over(colour_window), 1), "utc_day")
    running_counts = daily_changes.withColumns(
        {"user_count": F.sum("change").over(colour_window), "until": valid_until}
    )
    epoch_days = explode(sequence(unix_date("utc_day"), unix_date("until")))
    return running_counts.withColumn("day_no", epoch_days).select(
        date_from_unix_date("day_no").alias("utc_day"), "colour", "user_count"
    )


def forecast_shares(
    lines: DataFrame, colours: Sequence[str] = COLOURS, horizon: int = 10
) -> DataFrame:
    """Return each colour's current user share and a forecast for `horizon` more choices per user.

    The observed transition rates define a Markov chain; a colour with no outgoing transitions is an
    absorbing state. Transitions are counted in one pass, and a colour's current user count is its
    incoming minus its outgoing transitions.
    """
    from_colour = col("previous_colour")
    to_colour = col("colour")

    def compute_current_share(colour: str) -> Column:
        user_count = count_if(to_colour == colour) - count_if(from_colour == colour)
        return try_divide(user_count, count_if(from_colour.isNull()))

    def estimate_rate(source: str, target: str) -> Column:
        transition_count = count_if((from_colour == source) & (to_colour == target))
        observed_rate = try_divide(transition_count, count_if(from_colour == source))
        return coalesce(observed_rate, lit(float(source == target)))

    def compute_next_shares(shares: Column) -> Column:
        def sum_inflows(rates: Column) -> Column:
            inflows = zip_with(shares, rates, lambda share, rate: share * rate)
            return aggregate(inflows, lit(0.0), lambda acc, inflow: acc + inflow)

        return transform("rates_into", sum_inflows)

    incoming_rates = [
        array(*(estimate_rate(source, target) for source in colours))
        for target in colours
    ]
    markov_chain = choices_with_previous(lines, colours).agg(
        count("*").alias("choices"),
        array(*map(compute_current_share, colours)).alias("shares"),
        array(*incoming_rates).alias("rates_into"),
    )
    forecast = aggregate(
        array_repeat(lit(0), horizon),
        array("shares"),
        lambda acc, _: array_append(acc, compute_next_shares(element_at(acc, -1))),
    )
    steps = markov_chain.filter(col("choices") > 0).select(
        posexplode(forecast).alias("round_no", "now")
    )
    shares_by_colour = map_from_arrays(lit(list(colours)), "now")
    return steps.select(
        "round_no", explode(shares_by_colour).alias("colour", "user_share")
    )
