"""Queries that run each corpus operator on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from streamtables.llm import tables
from streamtables.llm.contamination import contamination_report
from streamtables.llm.frames import select_id_and_text
from streamtables.llm.main_text import extract_main_text
from streamtables.llm.near_duplicates import Similarity, group_near_duplicates
from streamtables.llm.packing import pack_documents
from streamtables.llm.postings import build_index
from streamtables.llm.pseudonyms import pseudonymize, get_secret_key
from streamtables.llm.quality import fit_quality_model, with_signals
from streamtables.llm.repeats import remove_duplicate_substrings
from streamtables.llm.token_files import TokenStore
from streamtables.llm.tokens import Vocabulary, get_tokenizer_path
from streamtables.llm.toxicity import fit_toxicity_model
from streamtables.llm.warc import WarcArchive
from streamtables.session import materialize, work_folder
from streamtables.sources.readers import spread


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    return remove_duplicate_substrings(
        tables.read_documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality signals and whether it passes the quality filter."""
    signals = materialize(
        with_signals(_read_texts(spark, data_dir)).drop("text"), "signals"
    )
    scored = fit_quality_model(signals).judge(signals)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    index = build_index(_read_texts(spark, data_dir), work_folder(spark, "postings"))
    return contamination_report(
        index, tables.read_benchmark(spark, data_dir), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(spread(tables.read_pages(spark, data_dir)))
    n_chars = length("text").cast("bigint")
    return articles.select("page_id", "url", "text", n_chars.alias("n_chars"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking at 80% word-bigram similarity."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), Similarity(shingle_words=2, percent=80)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    train_labels = tables.read_labels(spark, data_dir).filter(~held_out)
    model = fit_toxicity_model(tables.read_documents(spark, data_dir), train_labels)
    predicted = (col("score") >= 0.3).cast("int")
    return model.score(_read_texts(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back through the index, and return record metadata."""
    archive = WarcArchive(spark, work_folder(spark, "warc"))
    index = archive.write(
        spread(tables.read_pages(spark, data_dir)), min_revisit_bytes=0
    )
    return archive.read(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and its number of PII replacements."""
    pseudonymized = pseudonymize(
        _read_texts(spark, data_dir), get_secret_key(spark), "replacements"
    )
    n_replaced = size("replacements").cast("bigint")
    return pseudonymized.select("doc_id", "text", n_replaced.alias("n_replaced"))


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as Huffman-coded token ids, read them back, and return their metadata."""
    store = TokenStore(spark, work_folder(spark, "token-files"))
    store.write(
        _read_texts(spark, data_dir),
        Vocabulary(get_tokenizer_path("word_bpe_49k.json"), end_id=2),
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack 1024-token sequences that match the corpus's source mixture and return their pieces."""
    vocabulary = Vocabulary(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    pieces = pack_documents(spread(tables.read_documents(spark, data_dir)), vocabulary)
    return piece_checksums(pieces).drop("ids")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of each piece's token ids so that a data loader can verify them."""
    checksum = crc32("ids").alias("ids_crc32")
    document_columns = "doc_id", "start", "length", checksum, "doc_tokens"
    return pieces.select(*document_columns, "sequence_id", "offset", "source", "ids")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(select_id_and_text(tables.read_documents(spark, data_dir)))
