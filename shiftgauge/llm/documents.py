"""Helpers for reading document columns and joining annotations back to the source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.operators.lookup import Lookup

DOC_ID = "bigint(doc_id)"
TEXT = "coalesce(string(text), '')"
TEXT_BYTES = f"binary({TEXT})"

# Ids may be null or duplicated, so the join key combines the id with a hash of the text. Unlike
# plain columns, struct fields are compared null-safely in a join.
DOCUMENT_KEY = f"named_struct('doc_id', {DOC_ID}, 'text_hash', xxhash64({TEXT}))"
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select each row's ``document`` key and its ``text`` as UTF-8 bytes."""
    return docs.selectExpr(f"{DOCUMENT_KEY} AS document", f"{TEXT_BYTES} AS text")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest the input columns in an ``original`` struct and add the ``document`` key and ``text``."""
    return docs.selectExpr(
        "struct(*) AS original", f"{DOCUMENT_KEY} AS document", f"{TEXT} AS text"
    )


def join_annotations(
    docs: DataFrame, doc_annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply ``wrap_documents`` and join to a materialized table with one row per ``document``.

    The annotations are broadcast if their measured size allows it, which avoids shuffling the text.
    """
    return Lookup(doc_annotations, "document").attach(wrap_documents(docs), how)


def unwrap_with_text(wrapped_docs: DataFrame, text_expr: str) -> DataFrame:
    """Unwrap documents, replacing non-null ``text`` and recomputing ``n_chars`` if present."""
    updated_docs = wrapped_docs.selectExpr(
        "original", f"if(original.text IS NULL, NULL, {text_expr}) AS text"
    )
    row_struct = F.col("original").withField("text", F.col("text"))
    original_schema = wrapped_docs.schema["original"].dataType
    if "n_chars" in original_schema.names:
        row_struct = row_struct.withField(
            "n_chars", F.length("text").cast(original_schema["n_chars"].dataType)
        )
    return updated_docs.select(row_struct.alias("original")).select("original.*")
