"""Pseudonymize a corpus by replacing PII with consistent, unique surrogates."""

import functools
import itertools
import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    get,
    inline,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    zeroifnull,
)

from streamtables.llm.arrays import to_python_strings
from streamtables.llm.entities import find_mentions
from streamtables.llm.frames import (
    select_id_and_text,
    join_on_row_key,
    row_key,
    with_computed_columns,
)
from streamtables.llm.surrogates import POOL_BY_NAME, propose_surrogate, render
from streamtables.session import materialize

SECRET_KEY_SETTING = "spark.streamtables.surrogateSecret"

_INSECURE_DEFAULT_KEY = "streamtables"
_MENTION_SPAN_COLUMNS = ["document", "start", "end", "kind"]
_LOG = logging.getLogger(__name__)
_MENTIONS_SCHEMA = (
    "mentions array<struct<start: int, end: int, kind: string, value: string, role: string, "
    "written: string>>"
)


def get_secret_key(spark: SparkSession) -> bytes:
    """Return the key in `SECRET_KEY_SETTING`, or warn and fall back to a public default."""
    key = spark.conf.get(SECRET_KEY_SETTING, None)
    if not key:
        _LOG.warning(
            "%s is not set, so anyone can test guesses against stand-ins.",
            SECRET_KEY_SETTING,
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def pseudonymize(
    documents: DataFrame, key: bytes, spans_column: str | None = None
) -> DataFrame:
    """Replace every entity that `find_mentions` detects in the full `text` with a surrogate.

    Each entity maps to one surrogate across the corpus regardless of spelling, and no two entities
    share one. The result is deterministic for a given `key` and corpus. `spans_column` adds or
    replaces a column listing each replacement's `start` and `end` (UTF-8 byte offsets into the
    input), `kind` and `text`.

    Texts without PII, including null and empty ones, are unchanged. All rows are preserved, even
    with null or duplicate ids. Other columns pass through, and empty input produces empty output.
    Intermediate tables contain the original PII, so secure `spark.checkpoint.dir` like the corpus.
    """
    if not key:
        raise ValueError("Stand-ins need a secret key.")
    texts = select_id_and_text(documents).select(row_key().alias("document"), "text")
    detected = with_computed_columns(
        texts, "text", _detect_mentions, _MENTIONS_SCHEMA, keep_input=False
    )
    mentions = materialize(detected.select("document", inline("mentions")), "mentions")
    edits = materialize(
        _build_edits(mentions, assign_surrogates(mentions, key)), "edits"
    )

    joined = join_on_row_key(documents, edits, "left", octet_length(to_json("edits")))
    text = documents["text"].cast("string")
    columns = {name: documents[f"`{name}`"] for name in documents.columns}
    columns["text"] = when(edits["edits"].isNull(), text).otherwise(
        _apply_edits(text, edits["edits"])
    )
    if spans_column:
        columns[spans_column] = coalesce(edits["edits"], array())
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign each (`kind`, `value`) a unique `surrogate` that is not another entity's real value.

    Collisions are retried with a new candidate. Given names in `POOL_BY_NAME` and birth dates have
    such small domains that they are permuted instead, so their surrogates may match the real values
    of someone else in the corpus.
    """
    entities = mentions.groupBy("kind", "value").agg(F.min("role").alias("role"))
    pending = materialize(entities, "entities")
    reserved = pending.select("kind", col("value").alias("surrogate"))
    is_pool_name = (col("kind") == "name") & col("value").isin(*POOL_BY_NAME)
    is_permuted = is_pool_name | (col("kind") == "birth_date")
    is_first = (
        row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value")) == 1
    )

    assigned = []
    for attempt in itertools.count():
        in_use = reserved.distinct().withColumn("in_use", lit(True))
        candidates = _propose_surrogates(pending, key, attempt).join(
            in_use, ["kind", "surrogate"], "left"
        )
        is_available = is_permuted | (col("in_use").isNull() & is_first)
        candidates = materialize(
            candidates.withColumn("is_free", is_available), "surrogates"
        )
        assigned.append(
            candidates.filter("is_free").select("kind", "value", "surrogate")
        )
        reserved = reserved.union(assigned[-1].drop("value"))
        pending = candidates.filter(~col("is_free")).select("kind", "value", "role")
        if pending.isEmpty():
            return functools.reduce(lambda a, b: a.union(b), assigned)


def _detect_mentions(texts: pa.Array) -> dict[str, list[list[tuple]]]:
    """Return each text's mentions with their byte offsets and matched text."""
    mentions_by_row = [[] for _ in range(len(texts))]
    for row, mentions in enumerate(find_mentions(texts)):
        if mentions:
            (text,) = to_python_strings(texts[row : row + 1], errors="surrogateescape")
            char_end = byte_end = 0
            for start, end, *entity in mentions:
                byte_start = byte_end + len(
                    text[char_end:start].encode(errors="surrogateescape")
                )
                char_end = end
                byte_end = byte_start + len(text[start:end].encode())
                mentions_by_row[row].append(
                    (byte_start, byte_end, *entity, text[start:end])
                )
    return {"mentions": mentions_by_row}


def _propose_surrogates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    def add_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [
                propose_surrogate(key, attempt=attempt, **entity)
                for entity in batch.to_pylist()
            ]
            yield batch.append_column("surrogate", pa.array(candidates, pa.string()))

    return entities.mapInArrow(
        add_candidates, "kind string, value string, role string, surrogate string"
    )


def _build_edits(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Collect the replacements for each `document`, sorted by offset."""

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = (
                batch[name].to_pylist() for name in ("kind", "written", "surrogate")
            )
            edits = batch.select(_MENTION_SPAN_COLUMNS)
            yield edits.append_column(
                "text", pa.array(map(render, *inputs), pa.string())
            )

    schema = mentions.select(
        *_MENTION_SPAN_COLUMNS, col("written").alias("text")
    ).schema
    rendered = mentions.join(surrogates, ["kind", "value"]).mapInArrow(
        render_batches, schema
    )
    edit = struct("start", "end", "kind", "text")
    return rendered.groupBy("document").agg(
        sort_array(collect_set(edit)).alias("edits")
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply `edits` to `text`.

    Casting to binary once and slicing bytes keeps the cost linear in text length and edit count.
    """

    def splice(text_bytes: Column) -> Column:
        def with_preceding_text(edit: Column, index: Column) -> Column:
            start = zeroifnull(get(edits, index - 1)["end"])
            unchanged = substring(text_bytes, start + 1, edit["start"] - start)
            return concat(unchanged.cast("string"), edit["text"])

        tail = substr(text_bytes, element_at(edits, -1)["end"] + 1).cast("string")
        return concat(array_join(transform(edits, with_preceding_text), ""), tail)

    return transform(array(text.cast("binary")), splice)[0]
