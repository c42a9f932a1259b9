"""Feed cleaning and referential integrity enforcement.

The parsed values of every feed go through the same steps:

1. Drop rows that are missing a required value.
2. Deduplicate on each key in turn, keeping the earliest row. This also removes exact duplicates.
3. Impute missing values from the deduplicated rows, and round integer columns half to even.
4. Drop rows of unknown agents, then unmatched calls and transcripts.

Rows dropped in the last step still contribute to the fill values. Outliers are never removed.

Long text is replaced by a hash during these steps. The text itself is re-read from the raw feed on
demand, excluding dropped rows by row number.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shiftgauge.functions.sql import (
    array_of,
    case_when,
    constant,
    all_not_null,
    identifier,
    string_array,
)
from shiftgauge.operators.dedupe import first_per_key
from shiftgauge.operators.frames import (
    aggregate,
    with_columns,
    create_small_df,
    union_all,
)
from shiftgauge.operators.lookup import Lookup
from shiftgauge.operators.modes import compute_text_mode, text_hash
from shiftgauge.quality.imputation import (
    FillValue,
    impute_missing_values,
    compute_fill_values,
)
from shiftgauge.quality.reading import filter_complete_rows, read_values
from shiftgauge.schema import (
    AGENTS,
    CALL_PAIR,
    CALLS,
    FEEDS,
    ROW_NO,
    TRANSCRIPTS,
    ColumnRule,
    Feed,
    ColumnType,
)
from shiftgauge.session import run_concurrently
from shiftgauge.sources.scratch import materialize
from shiftgauge.sources.tables import Feeds, load_feeds

# The column recording why the last step drops a deduplicated row, and its non-null values.
DROP_REASON = "_fate"
ORPHAN_AGENT = "orphan_agent"
UNMATCHED_PAIR = "unmatched_pair"

# The hash column that replaces a feed's single long text column in the deduplicated rows.
TEXT_HASH = "_text_hash"

# Dropped row numbers are grouped into pages of 1,024. Each takes only a few bytes, so many
# millions can be broadcast, which avoids shuffling the text.
_PAGE = f"shiftright({ROW_NO}, 10)"
_LINE = f"smallint({ROW_NO} & 1023)"

# The two feeds that are cleaned together, and all the feeds required to clean either of them.
PAIRED_FEEDS = ("calls", "transcripts")
CALL_FEEDS = ("agents", *PAIRED_FEEDS)


def paired_name(feed: Feed, column: str) -> str:
    """Return a column's name in the join of calls and transcripts.

    Undeclared columns are prefixed with the feed name to avoid collisions with the other side.
    """
    return column if column in feed.columns else f"{feed.name}__{column}"


# After the full outer join, each flag is null if the row has no record from that side.
_PRESENCE_FLAGS = {CALLS: "_has_call", TRANSCRIPTS: "_has_transcript"}

# A transcript inherits _known from its call, so it is null if the call is missing or orphaned.
_IF_ORPHAN = {"_known IS NULL": constant(ORPHAN_AGENT)}
_PAIRED_DROP_REASONS = {
    CALLS: case_when(
        _IF_ORPHAN | {"_has_transcript IS NULL": constant(UNMATCHED_PAIR)}
    ),
    TRANSCRIPTS: case_when({"_known IS NULL": constant(UNMATCHED_PAIR)}),
}


def get_valid_agent_ids(raw_agents: DataFrame) -> DataFrame:
    """Return the distinct valid ids in the agents feed, which are the ids that cleaning keeps."""
    return filter_complete_rows(raw_agents.select("agent_id"), AGENTS).distinct()


def _select_needed_columns(
    raw: DataFrame, feed: Feed, columns: Collection[str] | None
) -> DataFrame:
    df = filter_complete_rows(raw, feed)
    selected_columns = [
        name
        for name in df.columns
        if columns is None or name in (*feed.required, *columns)
    ]
    return df.selectExpr(
        *map(identifier, dict.fromkeys([*feed.keys[0], ROW_NO, *selected_columns]))
    )


def _stored_column_name(rule: ColumnRule) -> str:
    return TEXT_HASH if rule.long_text else rule.name


def surviving_rows(
    raw: DataFrame, feed: Feed, columns: Collection[str] | None = None
) -> DataFrame:
    """Deduplicate the complete rows on each key in turn, keeping the earliest.

    Long text is replaced by its hash, and missing values are not yet imputed.
    """
    df = _select_needed_columns(raw, feed, columns)
    for rule in feed.rules:
        if rule.long_text and rule.name in df.columns:
            df = with_columns(df, **{TEXT_HASH: text_hash(rule.name)}).drop(rule.name)
        if rule.kind is ColumnType.WHOLE and rule.name in feed.required:
            df = with_columns(df, **{rule.name: f"bigint(rint({rule.name}))"})
    for key in feed.keys:
        df = first_per_key(df, key, [ROW_NO])
    return df


def _join_calls_and_transcripts(calls: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return the full outer join of the deduplicated calls and transcripts on both ids."""
    key_aliases = {name: f"_partner_{name}" for name in CALL_PAIR}
    # The last deduplication leaves transcripts partitioned and sorted by call_id. Comparing
    # transcript_id by subtraction keeps it out of the join key and avoids reshuffling them.
    join_condition = F.expr(
        "call_id = _partner_call_id AND transcript_id - _partner_transcript_id = 0"
    )
    joined_df = calls.join(
        transcripts.withColumnsRenamed(key_aliases), join_condition, "full"
    )
    coalesced_keys = {
        name: F.coalesce(name, alias) for name, alias in key_aliases.items()
    }
    return joined_df.withColumns(coalesced_keys).drop(*key_aliases.values())


class CleanFeeds:
    """Cleaned versions of the given raw feeds. Calls and transcripts must be passed together.

    The constructor does all the expensive work: it materializes the deduplicated rows
    (``survivors``) with their ``DROP_REASON`` to the shared directory and computes the fill values
    (``fills``). Calls and transcripts are stored pre-joined, without their text.

    ``columns`` limits which optional columns are read and retained. ``keep_orphans`` retains rows
    of unknown agents, for jobs that aggregate by agent and can drop them far more cheaply in a
    later join.
    """

    def __init__(
        self,
        raw: Feeds,
        columns: Collection[str] | None = None,
        *,
        keep_orphans: bool = False,
    ) -> None:
        self.spark = next(iter(raw.values())).sparkSession
        self.raw = raw
        self.survivors: dict[str, DataFrame] = {}
        self.fills: dict[str, list[FillValue]] = {}
        self._tallies: list[Row] = []
        self._columns = columns
        self._keep_orphans = keep_orphans
        tasks = [self._store_calls_with_transcripts] if CALLS.name in raw else []
        tasks += [
            partial(self._store, FEEDS[name])
            for name in raw
            if name not in PAIRED_FEEDS
        ]
        run_concurrently(self.spark, *tasks)

    def _mark_known_agents(self, rows: DataFrame, feed: Feed) -> DataFrame:
        if self._keep_orphans or feed is AGENTS:
            return with_columns(rows, _known="true")
        known_agents = with_columns(
            get_valid_agent_ids(self.raw[AGENTS.name]), _known="true"
        )
        if feed is not CALLS:
            return rows.join(known_agents, "agent_id", "left")
        # Only calls can be skewed: after deduplication, their rows per agent are still unbounded.
        call_agent_ids = read_values(self.raw[feed.name].select("agent_id"), feed)
        return Lookup(known_agents, "agent_id").attach(
            rows, "left", skewed_like=call_agent_ids
        )

    def _store(self, feed: Feed) -> None:
        deduped_df = surviving_rows(self.raw[feed.name], feed, self._columns)
        flagged_df = self._mark_known_agents(deduped_df, feed).selectExpr(
            *map(identifier, deduped_df.columns),
            f"{case_when(_IF_ORPHAN)} AS {DROP_REASON}",
        )
        self.survivors[feed.name] = materialize(flagged_df, feed.name)
        self._find_fills(self.survivors[feed.name], [feed])

    def _store_calls_with_transcripts(self) -> None:
        deduped_by_feed = {
            feed: surviving_rows(self.raw[feed.name], feed, self._columns)
            for feed in _PAIRED_DROP_REASONS
        }
        calls, transcripts = (
            with_columns(
                df.toDF(*map(partial(paired_name, feed), df.columns)),
                **{_PRESENCE_FLAGS[feed]: "true"},
            )
            for feed, df in deduped_by_feed.items()
        )
        joined_df = _join_calls_and_transcripts(
            self._mark_known_agents(calls, CALLS), transcripts
        )
        self._joined = materialize(joined_df, "calls")
        for feed, df in deduped_by_feed.items():
            select_exprs = [
                f"{identifier(paired_name(feed, c))} AS {identifier(c)}"
                for c in df.columns
            ]
            feed_df = self._joined.filter(_PRESENCE_FLAGS[feed])
            self.survivors[feed.name] = feed_df.selectExpr(
                *select_exprs, f"{_PAIRED_DROP_REASONS[feed]} AS {DROP_REASON}"
            )
        self._find_fills(self._joined, list(deduped_by_feed))

    def _fillable(self, feed: Feed) -> list[ColumnRule]:
        stored_columns = self.survivors[feed.name].columns
        return [
            rule
            for rule in feed.fillable
            if _stored_column_name(rule) in stored_columns
        ]

    def _tally(self, feed: Feed) -> DataFrame:
        rules = self._fillable(feed)
        null_counts = array_of(
            f"count_if({_stored_column_name(rule)} IS NULL)" for rule in rules
        )
        return aggregate(
            self.survivors[feed.name].withColumnRenamed(DROP_REASON, "fate"),
            ["fate"],
            survivors="count(*)",
            gaps=f"map_from_arrays({string_array(rule.name for rule in rules)}, {null_counts})",
        ).selectExpr(f"{constant(feed.name)} AS table_name", "*")

    def _find_fills(self, stored_df: DataFrame, feeds: list[Feed]) -> None:
        """Count nulls in a stored table's feeds, and compute fill values for columns with nulls."""
        stats = union_all(map(self._tally, feeds)).collect()
        self._tallies += stats
        columns_with_nulls = {
            name for row in stats for name, count in row.gaps.items() if count
        }
        to_impute = {
            rule: feed
            for feed in feeds
            for rule in feed.fillable
            if rule.name in columns_with_nulls
        }
        regular_fills, *long_text_fills = run_concurrently(
            self.spark,
            lambda: compute_fill_values(
                stored_df, [rule for rule in to_impute if not rule.long_text]
            ),
            *(
                partial(self._text_fill, to_impute[rule], rule)
                for rule in to_impute
                if rule.long_text
            ),
        )
        fills_by_rule = {fill.rule: fill for fill in regular_fills + long_text_fills}
        for feed in feeds:
            self.fills[feed.name] = [
                fills_by_rule.get(rule, FillValue(rule))
                for rule in self._fillable(feed)
            ]

    def _text_fill(self, feed: Feed, rule: ColumnRule) -> FillValue:
        deduped_df = self.survivors[feed.name]
        mode = compute_text_mode(
            _select_needed_columns(self.raw[feed.name], feed, self._columns).select(
                rule.name
            ),
            deduped_df.select(TEXT_HASH),
            lambda: self._read_again(feed, deduped_df).select(rule.name),
        )
        return FillValue.from_statistic(rule, mode)

    def _read_again(self, feed: Feed, selected_df: DataFrame) -> DataFrame:
        """Re-read the selected rows with their text, filtering the raw feed by row number."""
        df = _select_needed_columns(self.raw[feed.name], feed, self._columns)
        dropped_df = df.select(ROW_NO).join(selected_df, ROW_NO, "left_anti")
        dropped_by_page = aggregate(
            dropped_df, [f"{_PAGE} AS _page"], _lost=f"collect_set({_LINE})"
        )
        dropped_lookup = Lookup(materialize(dropped_by_page, "losers"), "_page")
        joined_df = dropped_lookup.attach(with_columns(df, _page=_PAGE), "left")
        retained_df = joined_df.filter(f"array_contains(_lost, {_LINE}) IS NOT TRUE")
        return retained_df.select(*map(identifier, df.columns))

    def kept(self, name: str) -> DataFrame:
        """Return a feed's deduplicated rows that have no drop reason, before imputation."""
        return self.survivors[name].filter(f"{DROP_REASON} IS NULL").drop(DROP_REASON)

    def table(self, name: str) -> DataFrame:
        """Return one cleaned feed."""
        df = self.kept(name)
        if TEXT_HASH in df.columns:
            df = self._read_again(FEEDS[name], df)
        return impute_missing_values(df, self.fills[name])

    def _filled_without_text(self, rows: DataFrame, *names: str) -> DataFrame:
        fills = [fill for name in names for fill in self.fills[name]]
        pruned_df = rows.drop(TEXT_HASH, paired_name(TRANSCRIPTS, TEXT_HASH))
        return impute_missing_values(
            pruned_df, [fill for fill in fills if not fill.rule.long_text]
        )

    def tables_without_text(self) -> dict[str, DataFrame]:
        """Return every cleaned feed without its long text, which avoids re-reading the raw data."""
        return {
            name: self._filled_without_text(self.kept(name), name) for name in self.raw
        }

    @property
    def kept_pairs(self) -> DataFrame:
        """The retained calls joined to their transcripts, before imputation."""
        flag_columns = ["_known", *_PRESENCE_FLAGS.values()]
        return self._joined.filter(all_not_null(flag_columns)).drop(*flag_columns)

    @cached_property
    def paired_calls(self) -> DataFrame:
        """The cleaned calls joined to their cleaned transcripts, without the text."""
        return self._filled_without_text(self.kept_pairs, *PAIRED_FEEDS)

    @cached_property
    def tallies(self) -> DataFrame:
        """Row counts (``survivors``) and null counts (``gaps``) after deduplication.

        There is one row per ``table_name`` and drop reason (``fate``), ten at most. All cleaning
        reports use these counts.
        """
        schema = (
            "table_name string, fate string, survivors long, gaps map<string, long>"
        )
        return create_small_df(self.spark, self._tallies, schema)

    @property
    def row_counts(self) -> dict[str, int]:
        """The number of cleaned rows in each feed."""
        counts = {
            row.table_name: row.survivors for row in self._tallies if row.fate is None
        }
        return {name: counts.get(name, 0) for name in self.raw}


def clean_folder(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = FEEDS,
    columns: Collection[str] | None = None,
    *,
    keep_orphans: bool = False,
) -> CleanFeeds:
    """Load and clean the named feeds, keeping only the given optional columns (default: all)."""
    return CleanFeeds(
        load_feeds(spark, data_dir, names), columns, keep_orphans=keep_orphans
    )
