"""Jobs that run the corpus operators on stored data. One job's output can be the next's input."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, make_valid_utf8, try_parse_url

from streamtables.llm import (
    contamination,
    near_duplicates,
    packing,
    postings,
    pseudonyms,
)
from streamtables.llm.main_text import extract_main_text
from streamtables.llm.quality import filter_by_quality
from streamtables.llm.repeats import remove_duplicate_substrings
from streamtables.llm.tables import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    PAGES_SCHEMA,
)
from streamtables.llm.token_files import TokenStore
from streamtables.llm.tokens import Vocabulary
from streamtables.llm.toxicity import MAX_TRAINING_ROWS, fit_toxicity_model
from streamtables.llm.warc import WarcArchive
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log, spread


def archive_pages(spark: SparkSession, source: str, archive: str) -> DataFrame:
    """Write web pages to indexed WARC files, deduplicating payloads."""
    return WarcArchive(spark, archive).write(_read(spark, source, PAGES_SCHEMA))


def fetch_pages(
    spark: SparkSession, archive: str, output: str, *, where: Column | None = None
) -> DataFrame:
    """Read pages from a WARC archive, optionally filtered by a predicate on its index."""
    warc_archive = WarcArchive(spark, archive)
    entries = (
        warc_archive.index() if where is None else warc_archive.index().filter(where)
    )
    return Snapshot(spark, output).publish(warc_archive.read_pages(entries))


def extract_articles(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Extract each web page's main text as a document, using the URL host as its source."""
    documents = extract_main_text(_read(spark, source, PAGES_SCHEMA)).select(
        col("page_id").alias("doc_id"),
        "text",
        try_parse_url("url", lit("HOST")).alias("source"),
    )
    return Snapshot(spark, output).publish(_with_char_count(documents))


def filter_quality(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Keep the documents that pass the weighted quality rules."""
    return Snapshot(spark, output).publish(filter_by_quality(_read(spark, source)))


def score_toxicity(
    spark: SparkSession,
    source: str,
    labels: str,
    output: str,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a toxicity model on the labelled documents, then score every document."""
    documents = _read(spark, source)
    labels_df = read_log(spark, labels, LABELS_SCHEMA)
    model = fit_toxicity_model(documents, labels_df, max_training_rows)
    return Snapshot(spark, output).publish(model.score(documents))


def drop_near_duplicates(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each group of near duplicates."""
    similarity = near_duplicates.Similarity(shingle_words, percent)
    deduplicated = near_duplicates.drop_near_duplicates(
        _read(spark, source), similarity
    )
    return Snapshot(spark, output).publish(deduplicated)


def cut_repeats(
    spark: SparkSession, source: str, output: str, *, min_bytes: int = 50
) -> DataFrame:
    """Remove substrings seen in an earlier document. Split UTF-8 characters become U+FFFD."""
    documents = read_log(spark, source, DOCUMENTS_SCHEMA)
    metadata = documents.select("doc_id", "lang", "source").dropDuplicates(["doc_id"])
    text = make_valid_utf8(col("kept").cast("string")).alias("text")
    deduped = remove_duplicate_substrings(documents, min_bytes).select(
        "doc_id", text, "removed"
    )
    return Snapshot(spark, output).publish(
        _with_char_count(deduped.join(metadata, "doc_id", "left"))
    )


def index_words(spark: SparkSession, source: str, index: str) -> DataFrame:
    """Build a positional index of a corpus that can be reused across searches."""
    return postings.indexed_documents(postings.build_index(_read(spark, source), index))


def search_index(
    spark: SparkSession,
    index: str,
    benchmark: str,
    output: str,
    *,
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Find the positions of benchmark passages in an indexed corpus."""
    segments = Snapshot(spark, index).read()
    items = read_log(spark, benchmark, BENCHMARK_SCHEMA)
    matches = postings.find_matches(segments, items, window, slop)
    match_spans = matches.select("document.doc_id", "item_id", "start", "end")
    return Snapshot(spark, output).publish(match_spans)


def decontaminate(
    spark: SparkSession, source: str, benchmark: str, output: str, *, window: int = 10
) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    items = read_log(spark, benchmark, BENCHMARK_SCHEMA)
    decontaminated = contamination.drop_contaminated(
        _read(spark, source), items, window
    )
    return Snapshot(spark, output).publish(decontaminated)


def pseudonymize(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Replace PII with pseudonyms, keyed by spark.streamtables.surrogateSecret."""
    pseudonymized = pseudonyms.pseudonymize(
        _read(spark, source), pseudonyms.get_secret_key(spark)
    )
    return Snapshot(spark, output).publish(_with_char_count(pseudonymized))


def write_tokens(
    spark: SparkSession, source: str, output: str, tokenizer: str, end_id: int
) -> DataFrame:
    """Store a corpus as Huffman-coded token ids."""
    return TokenStore(spark, output).write(
        _read(spark, source), Vocabulary(tokenizer, end_id)
    )


def pack_sequences(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: str,
    end_id: int,
    *,
    sequence_tokens: int = packing.SEQUENCE_TOKENS,
    mixture: str = "null",
) -> DataFrame:
    """Pack a corpus into training sequences. `mixture` is a JSON object of weights by source."""
    vocabulary = Vocabulary(tokenizer, end_id)
    weights = json.loads(mixture)
    chunks = packing.pack_documents(
        _read(spark, source), vocabulary, weights, sequence_tokens
    )
    sequences = packing.assemble_sequences(chunks, end_id, sequence_tokens)
    return Snapshot(spark, output).publish(sequences)


def _read(
    spark: SparkSession, location: str, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spread(read_log(spark, location, schema))


def _with_char_count(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", length("text").cast("bigint"))


JOBS = {
    "archive-pages": archive_pages,
    "fetch-pages": fetch_pages,
    "extract-articles": extract_articles,
    "filter-quality": filter_quality,
    "score-toxicity": score_toxicity,
    "drop-near-duplicates": drop_near_duplicates,
    "cut-repeats": cut_repeats,
    "index-words": index_words,
    "search-index": search_index,
    "decontaminate": decontaminate,
    "pseudonymize": pseudonymize,
    "write-tokens": write_tokens,
    "pack-sequences": pack_sequences,
}
