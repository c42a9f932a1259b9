"""Data access, erasure and retention jobs. Each writes a copy and never modifies its sources."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from shiftgauge.errors import DataError, validate_non_negative
from shiftgauge.functions.dates import utc_date
from shiftgauge.functions.sql import constant, identifier
from shiftgauge.operators.frames import (
    aggregate,
    union_table_reports,
    with_columns,
    create_small_df,
)
from shiftgauge.operators.lookup import Lookup
from shiftgauge.schema import CALL_PAIR, FEEDS, RECEIVED_AT
from shiftgauge.session import map_concurrently
from shiftgauge.sources.journal import Entry, Journal
from shiftgauge.sources.scratch import materialize
from shiftgauge.sources.tables import Feeds

PERSONAL_TABLES = (*FEEDS, "call_corrections", "past_predictions", "past_scores")

_PAIR = f"struct({', '.join(CALL_PAIR)})"

_AUDIT_SCHEMA = "table_name string, rows_before long, rows_removed long, rows_after long, rows_blocked long"


def agent_standing(requests: DataFrame) -> DataFrame:
    """Return the privacy status of each agent with an active legal hold or an erasure request.

    The flags are ``_held`` (on hold), ``_erased`` (to be erased) and ``_blocked`` (erasure
    requested but blocked by the hold).
    """
    latest_hold_or_release = (
        "max_by(request_type, struct(requested_at, request_id))"
        " FILTER (WHERE request_type IN ('hold', 'release'))"
    )
    request_flags = aggregate(
        requests.filter("agent_id IS NOT NULL"),
        ["agent_id"],
        _held=f"{latest_hold_or_release} <=> 'hold'",
        asked="bool_or(request_type <=> 'erase')",
    )
    return request_flags.filter("_held OR asked").selectExpr(
        "agent_id",
        "_held",
        "asked AND NOT _held AS _erased",
        "asked AND _held AS _blocked",
    )


def _build_owner_lookups(
    status_df: DataFrame, calls: DataFrame
) -> tuple[Lookup, Lookup]:
    """Build status lookups by agent id and, for transcripts (which have none), by call id."""
    by_agent = Lookup(materialize(status_df, "agent-standing"), "agent_id")
    flagged_calls = by_agent.attach(calls.filter("call_id >= 1"))
    flags = {
        name: f"bool_or({name})" for name in status_df.columns if name != "agent_id"
    }
    by_call = materialize(
        aggregate(flagged_calls, ["call_id"], **flags), "call-standing"
    )
    return by_agent, Lookup(by_call, "call_id")


def _write_erased_copy(
    entry: Entry, name: str, df: DataFrame, status_lookup: Lookup
) -> tuple:
    """Write a copy of a table without the erased agents, verify it, and return its audit row."""

    def count_rows(flagged_df: DataFrame) -> tuple[int, int, int]:
        return flagged_df.selectExpr(
            "count(*)", "count_if(_erased)", "count_if(_blocked)"
        ).collect()[0]

    source_df = status_lookup.attach(df, "left")
    retained_df = source_df.filter("_erased IS NOT TRUE").selectExpr(
        *map(identifier, df.columns)
    )
    written_df = entry.write_table(name, retained_df)
    before, removed, _ = count_rows(source_df)
    after, unerased, blocked = count_rows(status_lookup.attach(written_df, "left"))
    if unerased or after != before - removed:
        raise DataError(f"the copy of {name} is not the source without the erased rows")
    return name, before, removed, after, blocked


def erase_agents(tables: Feeds, requests: DataFrame, output_dir: str) -> DataFrame:
    """Publish copies of the ``PERSONAL_TABLES`` without the erased agents, and return the audit.

    Each copy is read back and checked for erased agents before the output is committed.
    """
    spark = requests.sparkSession
    by_agent, by_call = _build_owner_lookups(agent_standing(requests), tables["calls"])
    with Journal(spark, output_dir).publish() as entry:

        def erase_from_table(name: str) -> tuple:
            status_lookup = by_call if name == "transcripts" else by_agent
            return _write_erased_copy(entry, name, tables[name], status_lookup)

        audit_rows = map_concurrently(spark, erase_from_table, PERSONAL_TABLES).values()
        audit_df = create_small_df(spark, audit_rows, _AUDIT_SCHEMA)
        return entry.write_table("erasure_audit", audit_df.coalesce(1))


def expire_texts(
    transcripts: DataFrame,
    calls: DataFrame,
    requests: DataFrame,
    output_dir: str,
    retention_days: float = 14,
) -> DataFrame:
    """Publish the transcripts with expired text redacted, and return daily audit counts.

    Age is measured from the latest arrival time in the table. All rows and their sentiment
    metrics are retained, as is the text of agents on legal hold.
    """
    validate_non_negative("retention_days", retention_days)
    held_agents = agent_standing(requests).filter("_held").select("agent_id", "_held")
    _, held_calls = _build_owner_lookups(held_agents, calls)
    arrival_expr = f"unix_micros(timestamp({RECEIVED_AT}))"
    latest_micros = transcripts.selectExpr(f"nvl(max({arrival_expr}), 0)").collect()[0][
        0
    ]
    ttl_micros = datetime.timedelta(days=retention_days) // datetime.timedelta(
        microseconds=1
    )
    action_expr = f"""CASE WHEN transcript_text IS NOT NULL AND {arrival_expr} < {latest_micros - ttl_micros}L
        THEN if(_held, 'held', 'removed') END"""
    flagged_df = with_columns(
        held_calls.attach(transcripts, "left"), _action=action_expr
    )
    redacted_df = with_columns(
        flagged_df, transcript_text="if(_action = 'removed', NULL, transcript_text)"
    )

    date_expr = f"{utc_date(RECEIVED_AT)} AS received_date"
    with Journal(transcripts.sparkSession, output_dir).publish() as entry:
        written_df = entry.write_table(
            "transcripts", redacted_df.selectExpr(*map(identifier, transcripts.columns))
        )
        action_counts = aggregate(
            flagged_df,
            [date_expr],
            row_count="count(*)",
            texts_removed="count_if(_action = 'removed')",
            texts_held="count_if(_action = 'held')",
        )
        text_counts = aggregate(
            written_df, [date_expr], texts_left="count(transcript_text)"
        )
        return entry.write_table(
            "retention_audit", action_counts.join(text_counts, "received_date")
        )


def _find_exclusive_pairs(
    requester_calls: DataFrame, calls: DataFrame, id_lookups: dict[str, Lookup]
) -> DataFrame:
    """Return the requesters' id pairs where neither id appears on another agent's call."""
    exclusive_df = requester_calls.filter("call_id >= 1 AND transcript_id >= 1")
    for key, lookup in id_lookups.items():
        matched_df = lookup.attach(calls.select(key, "agent_id"), "left_semi")
        conflict_flags = aggregate(
            matched_df, [key], is_disputed="min(agent_id) != max(agent_id)"
        )
        exclusive_df = exclusive_df.join(
            conflict_flags.filter("is_disputed"), key, "left_anti"
        )
    return exclusive_df.selectExpr("requester", f"{_PAIR} AS _pair")


def export_records(tables: Feeds, requests: DataFrame, output_dir: str) -> DataFrame:
    """Publish all rows of the agents who requested access, and return counts per agent and table.

    Each row is tagged with its ``requester``. A legal hold does not restrict access. A transcript
    has no agent id, and either of its ids may be wrong, so it is exported only if one of the
    requester's calls matches both ids and no other agent's call matches either. Any other
    transcript with one of the requester's call ids may be someone else's conversation, so it is
    only counted, in ``transcripts_withheld``.
    """
    spark = requests.sparkSession
    calls = tables["calls"]
    transcripts = tables["transcripts"]
    access_requests = requests.filter(
        "request_type = 'access' AND agent_id IS NOT NULL"
    )
    requesters = access_requests.selectExpr(
        "agent_id", "agent_id AS requester"
    ).distinct()
    by_agent = Lookup(materialize(requesters, "requesters"), "agent_id")
    requester_calls = materialize(
        by_agent.attach(calls).select("requester", *CALL_PAIR).distinct(), "own-calls"
    )
    id_lookups = map_concurrently(
        spark,
        lambda key: Lookup(
            requester_calls.filter(f"{key} >= 1").select(key).distinct(), key
        ),
        CALL_PAIR,
    )
    by_pair = Lookup(
        materialize(
            _find_exclusive_pairs(requester_calls, calls, id_lookups), "own-pairs"
        ),
        "_pair",
    )

    def get_requester_records(name: str) -> DataFrame:
        df = tables[name]
        if name == "transcripts":
            matched_df = by_pair.attach(with_columns(df, _pair=_PAIR))
        else:
            matched_df = by_agent.attach(df)
        return matched_df.select("requester", *map(identifier, df.columns))

    candidate_transcripts = id_lookups["call_id"].attach(
        transcripts.select("call_id"), "left_semi"
    )
    counts_per_call = aggregate(candidate_transcripts, ["call_id"], amount="count(*)")
    candidate_counts = (
        requester_calls.select("requester", "call_id")
        .distinct()
        .join(counts_per_call, "call_id")
        .drop("call_id")
    )
    with Journal(spark, output_dir).publish() as entry:
        exports = entry.write_tables(
            {name: get_requester_records(name) for name in PERSONAL_TABLES}
        )
        tables_to_count = exports | {"requests": by_agent.rows}
        count_inputs = {
            name: df.selectExpr("requester", "1L AS amount")
            for name, df in tables_to_count.items()
        }
        count_exprs = {
            name: f"sum(if(table_name = {constant(name)}, amount, 0))"
            for name in (*exports, "named")
        }
        inventory_df = aggregate(
            union_table_reports(count_inputs | {"named": candidate_counts}),
            ["requester AS agent_id"],
            **{f"{name}_rows": count_exprs[name] for name in exports},
            transcripts_withheld=f"{count_exprs['named']} - {count_exprs['transcripts']}",
        )
        return entry.write_table("access_inventory", inventory_df)
