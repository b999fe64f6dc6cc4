"""Lifetime post statistics and snapshots of active posts.

All functions take rows from :func:`threadmill.operators.activity.activity`. They pre-aggregate to
one row per post and window before applying window functions, so at that stage a viral post costs no
more than any other continuously active post.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.time import (
    HALF_HOUR,
    HOUR,
    timestamp_from_micros,
    require_multiple,
    shift_timestamp,
    window_bounds,
    window_end,
)
from threadmill.operators.activity import (
    COUNT_COLUMNS,
    count_by_kind,
    kind_flag_exprs,
    sum_columns,
)
from threadmill.operators.bloom import BloomFilter
from threadmill.operators.joins import semi_join, salted_join, union_all
from threadmill.operators.ranking import running_sums
from threadmill.operators.windows import (
    get_nonempty_windows,
    explode_windows_until,
    explode_sliding_windows,
)
from threadmill.sources.scratch import materialize_for_size_estimate

EXPIRY = timedelta(hours=12)
TOTAL_COLUMNS = (*COUNT_COLUMNS, "unique_users")

POST_TOTALS_SCHEMA = "post_id long, " + ", ".join(
    f"{name} long" for name in TOTAL_COLUMNS
)
WINDOW_TOTALS_SCHEMA = (
    f"window_end timestamp, {POST_TOTALS_SCHEMA}, last_activity_ts timestamp"
)
SNAPSHOT_SCHEMA = (
    f"window_start timestamp, window_end timestamp, {POST_TOTALS_SCHEMA}, "
    "unique_users_hourly long, last_activity_ts timestamp"
)
SNAPSHOT_KEY = ("window_end", "post_id")
# The same key reordered for joins, which sort fastest when the leading column has high cardinality.
POST_WINDOW_KEY = ("post_id", "window_end")


@dataclass(frozen=True)
class SnapshotSchedule:
    """Schedule for snapshots, taken at interval ``every``, of the posts active within ``expiry``.

    ``refresh`` is the update interval of ``unique_users_hourly``.
    """

    every: timedelta = HALF_HOUR
    expiry: timedelta = EXPIRY
    refresh: timedelta = HOUR

    def __post_init__(self) -> None:
        require_multiple("expiry", self.expiry, self.every)
        require_multiple("refresh", self.refresh, self.every)


def post_totals(activity: DataFrame) -> DataFrame:
    """Compute lifetime counts, exact unique users and the last activity time for each post."""
    return (
        activity.groupBy("post_id", "person_id")
        .agg(*count_by_kind(), F.max("event_ts").alias("last_activity_ts"))
        .groupBy("post_id")
        .agg(
            *sum_columns(*COUNT_COLUMNS),
            F.count("*").alias("unique_users"),
            F.max("last_activity_ts").alias("last_activity_ts"),
        )
    )


def compute_window_deltas(counts: DataFrame, first_visits: DataFrame) -> DataFrame:
    """Compute the increase in ``TOTAL_COLUMNS`` per post and window.

    ``counts`` has ``COUNT_COLUMNS`` and ``last_activity_ts``. ``first_visits`` has one row per post
    and person, in the window of their first activity, which makes the unique-user count additive.
    """
    return (
        union_all(
            [
                counts,
                first_visits.selectExpr("post_id", "window_end", "1 AS unique_users"),
            ]
        )
        .groupBy("post_id", "window_end")
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            F.max("last_activity_ts").alias("last_activity_ts"),
        )
    )


def to_visits(
    activity: DataFrame, interval: timedelta = HALF_HOUR, *extra_cols: str
) -> DataFrame:
    """Convert each activity row to a *visit*: a person's ``COUNT_COLUMNS`` for a post and window."""
    windowed = activity.withColumn("window_end", window_end("event_ts", interval))
    return windowed.selectExpr(
        "post_id",
        "person_id",
        "window_end",
        *kind_flag_exprs(),
        "event_ts AS last_activity_ts",
        *extra_cols,
    )


def accumulate_visit_totals(visits: DataFrame) -> DataFrame:
    """Compute each post's cumulative ``TOTAL_COLUMNS`` for every window in which it has visits."""
    first_visits = visits.groupBy("post_id", "person_id").agg(
        F.min("window_end").alias("window_end")
    )
    post_window = Window.partitionBy("post_id").orderBy("window_end")
    return compute_window_deltas(visits, first_visits).withColumns(
        {name: F.sum(name).over(post_window) for name in TOTAL_COLUMNS}
    )


def compute_window_totals(
    activity: DataFrame, interval: timedelta = HALF_HOUR
) -> DataFrame:
    """Compute each post's cumulative ``TOTAL_COLUMNS`` for every window in which it has activity."""
    return accumulate_visit_totals(to_visits(activity, interval))


def with_superseded_ts(totals: DataFrame) -> DataFrame:
    """Add ``superseded_ts``, the end of the post's next window with activity."""
    post_window = Window.partitionBy("post_id").orderBy("window_end")
    return totals.withColumn("superseded_ts", F.lead("window_end").over(post_window))


def snapshots(
    totals: DataFrame, windows: DataFrame, cadence: SnapshotSchedule, *extra_cols: str
) -> DataFrame:
    """Forward-fill :func:`compute_window_totals` rows into ``windows`` until superseded or expired.

    ``unique_users_hourly`` is the unique-user count as of the last refresh. Between refreshes it
    is 0 for a post that is new or reactivated after expiry. ``extra_cols`` are passed through.
    """
    before_refresh = (
        Window.partitionBy("post_id")
        .orderBy(F.unix_micros("refresh_ts"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    validity_ranges = (
        with_superseded_ts(totals)
        .withColumn("refresh_ts", window_end("last_activity_ts", cadence.refresh))
        .withColumns(
            {
                "held_users": F.max("unique_users").over(before_refresh),
                "held_until": shift_timestamp(
                    F.max("last_activity_ts").over(before_refresh), cadence.expiry
                ),
            }
        )
    )
    valid_until = F.least(
        shift_timestamp("superseded_ts", -cadence.every),
        shift_timestamp("last_activity_ts", cadence.expiry),
    )
    snapshot_rows = semi_join(
        explode_windows_until(validity_ranges, valid_until, cadence.every),
        windows,
        costly=True,
    )
    return snapshot_rows.select(
        *window_bounds(cadence.every),
        "post_id",
        *TOTAL_COLUMNS,
        F.expr("""CASE WHEN window_end >= refresh_ts THEN unique_users
                    WHEN window_end <= held_until THEN held_users
                    ELSE 0 END AS unique_users_hourly"""),
        "last_activity_ts",
        *extra_cols,
    )


def active_post_stats(
    activity: DataFrame, cadence: SnapshotSchedule = SnapshotSchedule()
) -> DataFrame:
    """Return the lifetime totals of each active post for every non-empty window."""
    totals = compute_window_totals(activity, cadence.every)
    return snapshots(totals, get_nonempty_windows(activity, cadence.every), cadence)


def get_visit_windows(visits: DataFrame) -> DataFrame:
    """Return the distinct ``window_end`` values in ``visits``."""
    return materialize_for_size_estimate(visits.select("window_end").distinct())


def find_active_posts(
    visits: DataFrame, windows: DataFrame, cadence: SnapshotSchedule
) -> DataFrame:
    """Return the ``post_id`` of each visit that makes its post active in one of ``windows``."""
    earliest_window_end = shift_timestamp(
        "window_end", cadence.every - cadence.expiry
    ).alias("window_end")
    lookback_windows = materialize_for_size_estimate(
        explode_sliding_windows(
            windows.select(earliest_window_end), cadence.expiry, cadence.every
        ).distinct()
    )
    return semi_join(visits.select("post_id", "window_end"), lookback_windows).select(
        "post_id"
    )


def split_by_posts(df: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``posts`` and definite non-matches.

    Uses a Bloom filter to avoid a shuffle, so the first result may contain false positives.
    ``posts`` must be materialized and distinct.
    """
    hash_key = {"_post_hash": F.xxhash64("post_id")}
    bloom_filter = BloomFilter.of(posts.withColumns(hash_key), *hash_key, posts.count())
    hashed = df.withColumns(hash_key)
    return bloom_filter.sift(hashed, *hash_key).drop(*hash_key), bloom_filter.rule_out(
        hashed, *hash_key
    ).drop(*hash_key)


def _diff_snapshots(
    stored: DataFrame,
    visits: DataFrame,
    windows: DataFrame,
    affected_posts: DataFrame,
    cadence: SnapshotSchedule,
) -> DataFrame:
    """Recompute snapshots for ``affected_posts`` and return each changed row with its ``action``."""
    affected_posts = materialize_for_size_estimate(affected_posts.distinct())
    recomputed = snapshots(
        accumulate_visit_totals(semi_join(visits, affected_posts)), windows, cadence
    )
    values = F.struct(*TOTAL_COLUMNS, "unique_users_hourly", "last_activity_ts")
    new_rows = recomputed.select(*SNAPSHOT_KEY, values.alias("new"))
    prefiltered, _ = split_by_posts(stored, affected_posts)
    old_rows = prefiltered.join(affected_posts, "post_id", "left_semi").select(
        *SNAPSHOT_KEY, values.alias("old")
    )
    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    mismatches = new_rows.join(old_rows, list(POST_WINDOW_KEY), "full").filter(
        "old IS DISTINCT FROM new"
    )
    changes = mismatches.withColumns({"shown": F.nvl("new", "old"), "action": action})
    return changes.select(*window_bounds(cadence.every), "post_id", "shown.*", "action")


def corrections(
    stored: DataFrame,
    visits: DataFrame,
    late_visits: DataFrame,
    cadence: SnapshotSchedule = SnapshotSchedule(),
) -> DataFrame:
    """Return the upserts that correct ``stored`` snapshots computed without ``late_visits``.

    Only posts that can differ are recomputed: those with late rows, and those active in a window
    that contains only late rows. ``action`` is ``insert`` or ``update``.
    """
    windows = get_visit_windows(visits)
    new_windows = windows.join(
        stored.select("window_end").distinct(), "window_end", "left_anti"
    )
    affected_posts = late_visits.select("post_id").union(
        find_active_posts(visits, new_windows, cadence)
    )
    return _diff_snapshots(stored, visits, windows, affected_posts, cadence)


def compute_retractions(
    stored: DataFrame,
    remaining: DataFrame,
    removed: DataFrame,
    cadence: SnapshotSchedule = SnapshotSchedule(),
) -> DataFrame:
    """Return the rows to ``update`` or ``delete`` so ``stored`` reflects only ``remaining`` visits.

    Only posts that can differ are recomputed: those in ``removed``, and those with a snapshot in a
    window that has no activity left.
    """
    windows = get_visit_windows(remaining)
    empty_window_rows = salted_join(
        stored.select(*SNAPSHOT_KEY), windows, ["window_end"], "left_anti"
    )
    affected_posts = removed.select("post_id").union(
        empty_window_rows.select("post_id")
    )
    return _diff_snapshots(stored, remaining, windows, affected_posts, cadence)


def active_post_counts(
    activity: DataFrame, cadence: SnapshotSchedule = SnapshotSchedule()
) -> DataFrame:
    """Count the posts that are active, have activity, are new or are reactivated per non-empty window."""
    post_window = Window.partitionBy("post_id").orderBy("window_end")
    windowed = activity.select(
        "post_id", window_end("event_ts", cadence.every).alias("window_end")
    )
    previous_expiry = shift_timestamp(
        F.lag("window_end").over(post_window), cadence.expiry
    )
    hidden_from = F.least(
        F.lead("window_end").over(post_window),
        shift_timestamp("window_end", cadence.expiry),
    )
    validity_ranges = (
        windowed.distinct()
        .withColumns({"previous_expiry": previous_expiry, "hidden_from": hidden_from})
        .groupBy("window_end", "hidden_from")
        .agg(
            F.count("*").alias("touched_posts"),
            F.expr("count_if(previous_expiry IS NULL)").alias("new_posts"),
            F.expr("count_if(previous_expiry <= window_end)").alias("revived_posts"),
        )
        .withColumn("touched_at", F.col("window_end"))
    )
    per_window_cols = ("touched_posts", "new_posts", "revived_posts")
    return (
        explode_windows_until(
            validity_ranges,
            shift_timestamp("hidden_from", -cadence.every),
            cadence.every,
        )
        .groupBy("window_end")
        .agg(
            F.sum("touched_posts").alias("active_posts"),
            *(
                F.expr(f"sum(if(touched_at = window_end, {name}, 0)) AS {name}")
                for name in per_window_cols
            ),
        )
        .filter("touched_posts > 0")
        .select(*window_bounds(cadence.every), "active_posts", *per_window_cols)
    )


def get_current_active_posts(
    activity: DataFrame,
    authors: DataFrame,
    cadence: SnapshotSchedule = SnapshotSchedule(),
) -> DataFrame:
    """Return the posts active at the end of the latest window, with their author and totals."""
    latest_end_micros = F.unix_micros(window_end(F.max("event_ts"), cadence.every))
    as_of = timestamp_from_micros(activity.select(latest_end_micros).first()[0])
    recent_activity = activity.filter(
        F.col("event_ts") >= shift_timestamp(as_of, -cadence.expiry)
    )
    active_posts = materialize_for_size_estimate(
        recent_activity.select("post_id").distinct()
    )
    history = semi_join(
        activity.select("post_id", "person_id", "kind", "event_ts"), active_posts
    )
    return (
        post_totals(history)
        .join(authors.join(active_posts, "post_id", "left_semi"), "post_id", "left")
        .select(
            as_of.alias("as_of_ts"),
            "post_id",
            "author_id",
            *TOTAL_COLUMNS,
            "last_activity_ts",
        )
    )


def compute_running_totals(activity: DataFrame) -> DataFrame:
    """Compute a post's ``TOTAL_COLUMNS`` up to and including each activity row, in event order."""
    order_cols = ["event_ts", "delivery_id"]
    first_events = (
        activity.groupBy("post_id", "person_id")
        .agg(F.min(F.struct(*order_cols)).alias("first"))
        .selectExpr("first.delivery_id", "1 AS unique_users")
    )
    deltas = (
        activity.selectExpr("delivery_id", "post_id", "event_ts", *kind_flag_exprs())
        .join(first_events, "delivery_id", "left")
        .fillna({"unique_users": 0})
    )
    return running_sums(
        deltas, ["post_id"], order_cols, **{name: F.col(name) for name in TOTAL_COLUMNS}
    )
