"""Validate the raw feeds against their data contract without modifying the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.errors import raise_if_any
from shiftgauge.functions.hashing import content_hash
from shiftgauge.functions.sql import constant, all_not_null, string_at
from shiftgauge.operators.frames import (
    aggregate,
    materialize_report,
    explode_variants,
    union_all,
)
from shiftgauge.operators.lookup import Lookup
from shiftgauge.quality.cleaning import get_valid_agent_ids
from shiftgauge.quality.reading import read_values
from shiftgauge.schema import (
    AGENTS,
    CALL_PAIR,
    CALLS,
    DAILY_LABELS,
    FEEDS,
    ROW_NO,
    TIMEOFF,
    TRANSCRIPTS,
)
from shiftgauge.session import map_concurrently
from shiftgauge.sources.scratch import materialize
from shiftgauge.sources.tables import Feeds

_KEYS = [(feed.name, key) for feed in FEEDS.values() for key in feed.keys]
_KEY_TABLE = string_at((table for table, _ in _KEYS), "key_no")
_KEY_NAME = string_at(("+".join(key) for _, key in _KEYS), "key_no")


def _extract_key_values(raw_feeds: Feeds) -> DataFrame:
    """Return one narrow row per raw row and non-null key. A key is an id or an (id, date) pair."""

    def extract_feed_keys(name: str) -> DataFrame:
        feed = FEEDS[name]
        variants = [
            {
                "key_no": str(_KEYS.index((name, key))),
                "key_id": f"if({all_not_null(key)}, {key[0]}, NULL)",
                "key_day": key[1] if len(key) > 1 else "date(NULL)",
            }
            for key in feed.keys
        ]
        common_exprs = [ROW_NO, f"{content_hash(feed.columns)} AS version"]
        return explode_variants(
            read_values(raw_feeds[name], feed), common_exprs, variants
        )

    return union_all(map(extract_feed_keys, raw_feeds)).filter("key_id IS NOT NULL")


def find_duplicate_keys(raw_feeds: Feeds) -> DataFrame:
    """Return duplicated key values. A ``version_count`` of 1 indicates exact duplicates."""
    key_columns = ["key_no", "key_id", "key_day"]
    key_counts = aggregate(
        _extract_key_values(raw_feeds),
        key_columns,
        row_count="count(*)",
        version_count="count(DISTINCT version)",
        first_row_no=f"min({ROW_NO})",
        last_row_no=f"max({ROW_NO})",
    )
    return key_counts.filter("row_count > 1").selectExpr(
        f"{_KEY_TABLE} AS table_name",
        f"{_KEY_NAME} AS key_name",
        "concat_ws('+', string(key_id), string(key_day)) AS key_value",
        *key_counts.columns[len(key_columns) :],
    )


def _extract_id_pairs(raw_feeds: Feeds) -> DataFrame:
    """Return the valid id pairs of raw calls and transcripts, flagged by source feed."""
    return union_all(
        read_values(raw_feeds[feed.name], feed).selectExpr(
            *CALL_PAIR, f"{feed is CALLS} AS is_call"
        )
        for feed in (CALLS, TRANSCRIPTS)
    ).filter(all_not_null(CALL_PAIR))


def _find_one_sided_pairs(pairs: DataFrame) -> DataFrame:
    pair_counts = aggregate(
        pairs, CALL_PAIR, row_count="count(*)", calls="count_if(is_call)"
    )
    side_expr = f"if(calls > 0, '{CALLS.name}', '{TRANSCRIPTS.name}') AS side"
    return pair_counts.filter("calls IN (0, row_count)").selectExpr(
        *CALL_PAIR, side_expr, "row_count"
    )


def find_unmatched_id_pairs(raw_feeds: Feeds) -> DataFrame:
    """Return id pairs found in only one feed, flagging whether each id appears in the other."""
    pairs = _extract_id_pairs(raw_feeds)
    unmatched_df = materialize(_find_one_sided_pairs(pairs), "one-sided-pairs")

    def build_shared_id_lookup(id_column: str) -> Lookup:
        id_flags = aggregate(
            pairs,
            [id_column],
            **{f"{id_column}_elsewhere": "min(is_call) != max(is_call)"},
        )
        unmatched_id_flags = id_flags.join(
            unmatched_df.select(id_column).distinct(), id_column, "left_semi"
        )
        return Lookup(materialize(unmatched_id_flags, "shared-ids"), id_column)

    result = unmatched_df
    for lookup in map_concurrently(
        unmatched_df.sparkSession, build_shared_id_lookup, CALL_PAIR
    ).values():
        result = lookup.attach(result, skewed_like=unmatched_df)
    return result.select(
        *unmatched_df.columns, *(f"{name}_elsewhere" for name in CALL_PAIR)
    )


def _violation_row(
    rule: str, table: str, subject: str, count_expr: str
) -> dict[str, str]:
    return {
        "rule": constant(rule),
        "table_name": constant(table),
        "subject": constant(subject),
        "violations": f"bigint(coalesce({count_expr}, 0))",
    }


def _count_cell_violations(parsed_df: DataFrame, table: str) -> DataFrame:
    checks = [
        _violation_row("bad_cell", table, column, f"count_if({column} IS NULL)")
        for column in FEEDS[table].columns
    ]
    return explode_variants(
        parsed_df,
        [],
        [_violation_row("empty", table, "rows", "int(count(*) = 0)"), *checks],
    )


def _count_key_violations(raw_feeds: Feeds) -> DataFrame:
    duplicate_counts = aggregate(
        _extract_key_values(raw_feeds),
        ["key_no", "key_id", "key_day"],
        copies="count(*) - 1",
    )
    checks = [
        _violation_row(
            "repeated_key",
            table,
            "+".join(key),
            f"sum(if(key_no = {key_index}, copies, 0))",
        )
        for key_index, (table, key) in enumerate(_KEYS)
    ]
    return explode_variants(duplicate_counts.filter("copies > 0"), [], checks)


def _count_agent_violations(parsed_feeds: Feeds) -> DataFrame:
    """Count orphan rows and agents without a time-off record, using a union to avoid joins."""
    child_tables = (TIMEOFF.name, CALLS.name, DAILY_LABELS.name)
    tables = (AGENTS.name, *child_tables)
    agent_refs = union_all(
        parsed_feeds[name].selectExpr("agent_id", f"{feed_index} AS feed")
        for feed_index, name in enumerate(tables)
    )
    counts_per_agent = aggregate(
        agent_refs.filter("agent_id IS NOT NULL"),
        ["agent_id"],
        **{
            name: f"count_if(feed = {feed_index})"
            for feed_index, name in enumerate(tables)
        },
    )
    checks = [
        _violation_row(
            "unknown_agent", name, "agent_id", f"sum(if(agents = 0, {name}, 0))"
        )
        for name in child_tables
    ]
    missing_timeoff_expr = "count_if(agents > 0 AND timeoff = 0)"
    checks.append(
        _violation_row("no_timeoff", AGENTS.name, "agent_id", missing_timeoff_expr)
    )
    return explode_variants(counts_per_agent, [], checks)


def _count_pair_violations(raw_feeds: Feeds) -> DataFrame:
    checks = [
        _violation_row(
            "unmatched_pair", name, "+".join(CALL_PAIR), f"count_if(side = '{name}')"
        )
        for name in (CALLS.name, TRANSCRIPTS.name)
    ]
    return explode_variants(
        _find_one_sided_pairs(_extract_id_pairs(raw_feeds)), [], checks
    )


def _count_grid_violations(labels: DataFrame, agents: DataFrame) -> DataFrame:
    agent_days = (
        labels.filter("label_date IS NOT NULL")
        .select("agent_id", "label_date")
        .distinct()
    )
    flagged_df = agent_days.join(
        agents.withColumn("_known", F.lit(True)), "agent_id", "left"
    )
    daily_counts = aggregate(flagged_df, ["label_date"], labelled="count(_known)")
    daily_counts = daily_counts.withColumn(
        "agent_count", agents.groupBy().count().scalar()
    )
    subject = "+".join(DAILY_LABELS.keys[0])
    check = _violation_row(
        "grid_gap", DAILY_LABELS.name, subject, "sum(agent_count - labelled)"
    )
    return explode_variants(daily_counts, [], [check])


def count_contract_violations(raw_feeds: Feeds, *, strict: bool = False) -> DataFrame:
    """Count violations per rule, table and subject, including zero counts.

    With ``strict``, raise a single error listing all violations if there are any.
    """
    parsed_feeds = {
        name: read_values(raw_feeds[name], feed) for name, feed in FEEDS.items()
    }
    violation_counts = union_all(
        [
            *(_count_cell_violations(df, name) for name, df in parsed_feeds.items()),
            _count_key_violations(raw_feeds),
            _count_agent_violations(parsed_feeds),
            _count_pair_violations(raw_feeds),
            _count_grid_violations(
                parsed_feeds[DAILY_LABELS.name],
                get_valid_agent_ids(raw_feeds[AGENTS.name]),
            ),
        ]
    )
    if strict:
        violation_counts = materialize_report(violation_counts)
        raise_if_any(
            f"{table}.{subject} breaks {rule} {violations} times"
            for rule, table, subject, violations in sorted(violation_counts.collect())
            if violations
        )
    return violation_counts


def check_target_readiness(raw_feeds: Feeds) -> DataFrame:
    """Check per day that known agents' target is unique, complete, binary and has both classes."""
    agents = get_valid_agent_ids(raw_feeds[AGENTS.name])
    labels = read_values(raw_feeds[DAILY_LABELS.name], DAILY_LABELS).filter(
        "label_date IS NOT NULL"
    )
    agent_days = aggregate(
        labels,
        ["agent_id", "label_date"],
        copies="count(*)",
        positives="count_if(synthetic_stress_label = 1)",
        negatives="count_if(synthetic_stress_label = 0)",
    )
    daily_counts = aggregate(
        agent_days.join(agents, "agent_id"),
        ["label_date"],
        row_count="sum(copies)",
        bad_label_rows="sum(copies - positives - negatives)",
        positive_rows="sum(positives)",
        negative_rows="sum(negatives)",
        repeated_agents="count_if(copies > 1)",
        conflicting_agents="count_if(positives > 0 AND negatives > 0)",
        labelled_agents="count_if(positives + negatives > 0)",
    )
    unlabelled_count = agents.groupBy().count().scalar() - F.col("labelled_agents")
    ready_expr = (
        "bad_label_rows + repeated_agents + unlabelled_agents = 0"
        " AND positive_rows > 0 AND negative_rows > 0"
    )
    daily_counts = daily_counts.withColumn("unlabelled_agents", unlabelled_count).drop(
        "labelled_agents"
    )
    return daily_counts.withColumn("ready", F.expr(ready_expr))
