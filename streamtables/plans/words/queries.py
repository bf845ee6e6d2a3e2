"""Word queries over the `text_lines` and `documents` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from streamtables.operators.records import sent_before, get_lookback_start
from streamtables.plans.words import counts, trends
from streamtables.session import work_folder
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_table, table_path

LINES = "text_lines"


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lines and return the latest published count for each word."""
    work_dir = work_folder(spark, "word-count-stream")
    return counts.stream_counts(
        spark,
        table_path(data_dir, LINES),
        f"{work_dir}/counts",
        f"{work_dir}/quarantine",
        f"{work_dir}/state",
    )


def word_count_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the word count table from all documents."""
    work_dir = work_folder(spark, "word-count-backfill")
    source = table_path(data_dir, "documents")
    output_paths = (f"{work_dir}/counts", f"{work_dir}/quarantine")
    schema = "doc_id bigint, text string"
    return counts.backfill_counts(
        spark, source, *output_paths, schema=schema, text_column="text"
    )


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its position in the line."""
    return counts.tokenize(read_table(spark, data_dir, LINES))


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running count after every occurrence."""
    return counts.count_changelog(read_table(spark, data_dir, LINES))


def merge_word_count_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical word counts, then merge in the last week as an incremental load."""
    lines = read_table(spark, data_dir, LINES)
    is_historical = sent_before(get_lookback_start(lines, 7))
    table = Snapshot(spark, work_folder(spark, "merged-word-counts"))
    counts.add_load(table, lines.filter(is_historical), "history")
    return counts.add_load(table, lines.filter(~is_historical), "last-week")


def encode_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts as binary records, then read them back and decode them."""
    output = work_folder(spark, "encoded-word-counts")
    records = counts.write_encoded_counts(spark, table_path(data_dir, LINES), output)
    return counts.decode_counts(records)


def daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words for each day."""
    return trends.top_words_by_day(read_table(spark, data_dir, LINES))


def approx_daily_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct word counts."""
    return trends.vocabulary_by_day(read_table(spark, data_dir, LINES))


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose count in a sliding 24-hour window is at least 3x the previous day's."""
    work_dir = work_folder(spark, "trending-words")
    source = table_path(data_dir, LINES)
    return trends.stream_trends(
        spark, source, f"{work_dir}/windows", f"{work_dir}/state"
    )


def stream_approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in the stream using bounded state."""
    work_dir = work_folder(spark, "frequent-words")
    source = table_path(data_dir, LINES)
    return trends.stream_frequent_words(
        spark, source, f"{work_dir}/lists", f"{work_dir}/state"
    )
