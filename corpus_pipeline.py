"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output and is materialized before the next one runs.
All stages except the last preserve their input columns, whatever their names, and every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from streamtables.llm.contamination import drop_contaminated
from streamtables.llm.near_duplicates import Similarity, drop_near_duplicates
from streamtables.llm.packing import pack_documents
from streamtables.llm.pseudonyms import pseudonymize, get_secret_key
from streamtables.llm.quality import filter_by_quality
from streamtables.llm.queries import piece_checksums
from streamtables.llm.tables import read_benchmark, read_documents
from streamtables.llm.tokens import Vocabulary, get_tokenizer_path
from streamtables.session import materialize
from streamtables.sources.readers import spread


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts. Duplicate rows are kept or dropped together."""
    return filter_by_quality(spread(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group (80% similarity on five-word shingles).

    Rows with no words or a null id are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(spread(docs), Similarity(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a ten-word n-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(spread(docs), read_benchmark(spark, sf_dir), window=10)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and update `n_chars`. No rows are dropped, and null texts stay null."""
    masked_df = pseudonymize(spread(docs), get_secret_key(spark))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows into pieces of packed sequences. Null text yields one end-of-document id."""
    vocabulary = Vocabulary(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return piece_checksums(pack_documents(spread(docs), vocabulary))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
