"""Ingestion job: append uploads, then publish raw and cleaned feeds and per-record outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.plans.preprocess import write_cleaned
from shiftgauge.quality.rejects import get_rejection_reasons
from shiftgauge.schema import FEEDS, ROW_NO
from shiftgauge.sources.journal import Entry, Journal
from shiftgauge.sources.scratch import materialize, releases_scratch
from shiftgauge.sources.tables import load_feeds
from shiftgauge.uploads.intake import VALIDATION_TABLE, validate_uploads
from shiftgauge.uploads.loading import append_records, number_records

RECORD_TABLE = "uploaded_records"

_PROVENANCE_COLUMNS = ["upload_id", "record_no", "table_name", ROW_NO]


@releases_scratch
def run_ingest(
    spark: SparkSession, feeds_dir: str, uploads: DataFrame, output_dir: str
) -> Entry:
    """Append accepted uploads to copies of the feeds, clean them, and publish atomically.

    Each feed is written raw as ``raw_<name>`` and cleaned under its own name, so the output can be
    scored like the preprocessing output. The output also includes the validation results, the
    rejected files, and the provenance and ``outcome`` of every loaded record.

    Subsequent loads into the same directory build on its tables instead of ``feeds_dir`` and skip
    previously submitted upload IDs. Loads are therefore idempotent, and an interrupted load
    publishes nothing and can be retried.
    """
    journal = Journal(spark, output_dir)
    previous_entry = journal.latest if RECORD_TABLE in journal.tables else None
    if previous_entry:
        raw_feeds = {name: previous_entry.table(f"raw_{name}") for name in FEEDS}
        uploads = uploads.join(
            previous_entry.table(VALIDATION_TABLE), "upload_id", "left_anti"
        )
        if uploads.isEmpty():
            return previous_entry
    else:
        raw_feeds = load_feeds(spark, feeds_dir)

    def union_with_previous(name: str, df: DataFrame) -> DataFrame:
        return (
            previous_entry.table(name).select(df.columns).union(df)
            if previous_entry
            else df
        )

    validation_tables = validate_uploads(uploads, "feed", "uploaded_at")
    records_df = materialize(
        number_records(uploads, validation_tables[VALIDATION_TABLE], raw_feeds),
        "upload-records",
    )
    tables = {
        f"raw_{name}": append_records(raw_feeds[name], feed, records_df)
        for name, feed in FEEDS.items()
    }
    tables |= {
        name: union_with_previous(name, df) for name, df in validation_tables.items()
    }
    with journal.publish() as entry:
        written_tables = entry.write_tables(tables)
        clean_feeds = write_cleaned(
            entry,
            {name: written_tables[f"raw_{name}"] for name in FEEDS},
            str(feeds_dir),
        )
        loaded_df = union_with_previous(
            RECORD_TABLE, records_df.select(_PROVENANCE_COLUMNS)
        )
        min_row_numbers = dict(loaded_df.groupBy("table_name").min(ROW_NO).collect())
        outcomes_df = loaded_df.join(
            get_rejection_reasons(clean_feeds, min_row_numbers),
            ["table_name", ROW_NO],
            "left",
        )
        entry.write_table(
            RECORD_TABLE,
            outcomes_df.selectExpr(
                *_PROVENANCE_COLUMNS, "nvl(reason, 'kept') AS outcome"
            ),
        )
    return entry
