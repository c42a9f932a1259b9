"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including any extra ones. Every stage handles text of
any length without truncation, passes null ids through, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.llm import (
    decontamination,
    jaccard,
    line_quality,
    packing,
    personal_data,
)
from shiftgauge.llm.jaccard_tiles import Similarity
from shiftgauge.llm.queries import default_encoder
from shiftgauge.llm.tables import store_result
from shiftgauge.sources.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and documents that are too short, repetitive or mostly low quality.

    Rows with null or empty text are dropped. Duplicate rows are either all kept or all dropped.
    """
    return line_quality.clean_documents(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of near-duplicates.

    Clustering uses a Jaccard similarity threshold of 0.8 on five-word shingles. Exact duplicates
    are reduced to one row. Rows with null or empty text never match and are all kept.
    """
    return jaccard.drop_near_duplicates(docs, Similarity(words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Rows with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII, and any identifiers discovered from it, with a placeholder.

    No rows are dropped, and null text remains null.
    """
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, one row per segment with its position and ids.

    Null or empty text is encoded as just the end token. Each duplicate row is packed separately.
    """
    return packing.explode_pieces(packing.pack(docs, default_encoder(spark), 1024))


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is written to the shared directory as Parquet and deleted once the next
    stage completes, so no intermediate copy with unmasked PII is left behind.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return store_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
