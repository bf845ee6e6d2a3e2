"""Word frequency trends in the text log. Empty tokens are excluded from all counts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from streamtables.functions.instants import (
    DAY_SECONDS,
    HOUR_SECONDS,
    period_start,
    to_utc_date,
)
from streamtables.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_sketches,
)
from streamtables.functions.text import words
from streamtables.operators.frequent import shrink_counts
from streamtables.operators.ranking import top_per_group
from streamtables.operators.running import RunningAggregate, with_running
from streamtables.operators.slices import plan_slices
from streamtables.session import materialize
from streamtables.sources.outputs import BatchLog
from streamtables.sources.readers import spread
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun
from streamtables.streaming.tables import UpsertTable

_PANE_SECONDS = 6 * HOUR_SECONDS
_PANES_PER_WINDOW = DAY_SECONDS // _PANE_SECONDS
_SKETCHES_PER_SLICE = 16


def top_words_by_day(lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top words per UTC day, ranked in `place`. Ties are broken by code point order."""
    counts = (
        _daily_words(lines)
        .groupBy("utc_day", "word")
        .agg(F.count("*").alias("occurrences"))
    )
    ranked = top_per_group(
        counts, ["utc_day"], [desc("occurrences"), asc("word")], top_n
    )
    return ranked.select("utc_day", "place", "word", "occurrences")


def vocabulary_by_day(lines: DataFrame) -> DataFrame:
    """Estimate distinct words per day and cumulatively (the size of the word count table).

    Only one sketch per day and task is shuffled, never the words themselves.
    """
    words_by_day = _daily_words(lines).groupBy("utc_day")
    daily_sketches = materialize(
        words_by_day.agg(
            F.count("*").alias("token_count"), distinct_sketch("word").alias("words")
        ),
        "daily-vocabulary",
    )
    running_sketch = RunningAggregate(
        col("words"), merge_sketches, lambda sketch, _: merge_sketches(sketch)
    )
    slices = plan_slices(daily_sketches, [], ["utc_day"], min_rows=_SKETCHES_PER_SLICE)
    return with_running(daily_sketches, slices, {"so_far": running_sketch}).select(
        "utc_day",
        "token_count",
        distinct_estimate("words").alias("day_words"),
        distinct_estimate("so_far").alias("total_words"),
    )


def window_count_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the `stream_trends` output table: word counts per window and its preceding day."""
    schema = "window_start timestamp, word string, occurrences bigint, previous_occurrences bigint"
    return UpsertTable(spark, location, schema, ["window_start", "word"])


def window_counts(lines: DataFrame) -> DataFrame:
    """Compute count deltas for the four 24-hour windows containing each line and the next four.

    Words are pre-aggregated per six-hour pane, so the 8x fan-out applies to counts, not tokens.
    """
    pane_words = lines.select(
        period_start("ts", _PANE_SECONDS).alias("pane_start"),
        explode(words("rec_value")).alias("word"),
    )
    pane_offset = explode(sequence(lit(-_PANES_PER_WINDOW), lit(_PANES_PER_WINDOW - 1)))
    window_start = timestamp_seconds(
        unix_seconds("pane_start") - col("back") * _PANE_SECONDS
    )
    in_window = col("back") >= 0
    count = col("count")
    pane_counts = pane_words.groupBy("pane_start", "word").count()
    return pane_counts.withColumn("back", pane_offset).select(
        window_start.alias("window_start"),
        "word",
        when(in_window, count).otherwise(0).alias("occurrences"),
        when(in_window, 0).otherwise(count).alias("previous_occurrences"),
    )


def trending_words(
    windows: DataFrame, min_occurrences: int = 5, growth_factor: int = 3
) -> DataFrame:
    """Return words whose 24-hour count is at least `growth_factor` times the previous day's."""
    count = col("occurrences")
    previous_count = col("previous_occurrences")
    return windows.filter(
        (count >= min_occurrences) & (count >= growth_factor * previous_count)
    )


def stream_trends(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and publish sliding-window word counts, and return words whose count has tripled.

    There is no watermark, so late data updates its windows regardless of their age. This can
    create a trend in those windows and invalidate one in later windows.
    """
    window_table = window_count_table(spark, output)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        window_table.add(batch_id, window_counts(lines))

    with StreamRun(spark, state, pace) as run:
        line_stream = run.read(source).select("ts", "rec_value")
        run.each_batch("windows", line_stream, process_batch, [window_table.changes])
    return trending_words(window_table.read())


def frequent_word_lists(spark: SparkSession, location: str) -> BatchLog:
    """Return the `stream_frequent_words` output log, which holds the full list per micro-batch."""
    return BatchLog(spark, location, "word string, estimate bigint, token_count bigint")


def stream_frequent_words(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    min_share: float = 0.001,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track the most frequent words in an unbounded stream using a fixed number of counters.

    Every reported word accounts for at least `min_share` of all occurrences, and every word with
    twice that share is reported. Estimates undercount by less than half that share.
    """
    num_counters = math.ceil(2 / min_share)
    summary_log = BatchLog(spark, f"{state}/summaries", "word string, estimate bigint")
    output_log = frequent_word_lists(spark, output)

    def count_words(lines: DataFrame) -> DataFrame:
        tokens = lines.select(explode(words("rec_value")).alias("word"))
        return tokens.groupBy("word").agg(F.count("*").alias("estimate"))

    def process_batch(counts: DataFrame, batch_id: int) -> None:
        (token_count,) = counts.agg(zeroifnull(F.sum("estimate"))).first()
        if batch_id > 0:
            token_count += summary_log.notes(batch_id - 1)["token_count"]
            counts = counts.unionByName(summary_log.batch(batch_id - 1))
        summary = shrink_counts(counts, "word", "estimate", num_counters)
        summary_log.append(batch_id, summary, token_count=token_count)
        frequent_words = summary_log.batch(batch_id).filter(
            col("estimate") >= min_share * token_count
        )
        output_log.append(
            batch_id, frequent_words.withColumn("token_count", lit(token_count))
        )

    with StreamRun(spark, state, pace) as run:
        line_stream = run.read(source).select("rec_value")
        run.each_batch(
            "summary",
            line_stream,
            process_batch,
            [summary_log, output_log],
            reduce=count_words,
        )
    return output_log.last_batch()


def _daily_words(lines: DataFrame) -> DataFrame:
    dated_lines = spread(lines.select(to_utc_date("ts").alias("utc_day"), "rec_value"))
    return dated_lines.select("utc_day", explode(words("rec_value")).alias("word"))
