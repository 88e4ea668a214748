"""Backfills of the reports and the leaderboard for past dates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsteward.functions.clock import (
    DAY_MS,
    WEEK_MS,
    first_report_date,
    start_of_day_ms,
)
from chatsteward.functions.predicates import (
    counts_toward_badges,
    is_one_of,
    is_reportable,
)
from chatsteward.operators.activity import public_channels
from chatsteward.operators.joins import ids, union_all
from chatsteward.sources.scratch import create_literal_df, saved

# Maps each window name to a function from a post's report date to the first date on which the window excludes it.
WindowExits = Mapping[str, Callable[[Column], Column]]

_DAY_AND_WEEK_EXITS: WindowExits = {
    "day": lambda day: F.date_add(day, 1),
    "week": lambda day: F.date_add(day, 7),
}


def _month_window_exit_date(day: Column) -> Column:
    """Return the same day of the next month, or the first of the month after if that day does not exist."""
    next_month = F.add_months(day, 1)
    return F.when(F.add_months(next_month, -1) >= day, next_month).otherwise(
        F.date_add(next_month, 1)
    )


def _compute_window_deltas(
    posts: DataFrame, keys: Sequence[str], window_exits: WindowExits
) -> DataFrame:
    """Compute the change in each window's post count and distinct author count per report date.

    An author enters a window with their first post after a long enough gap, and exits when their last post
    before such a gap expires. This turns the distinct count into a running sum and avoids exploding each row
    to every date whose window includes it. Each author partition sorts at most one row per date.
    """
    day = F.col("report_date")
    author_window = Window.partitionBy(*keys, "userid").orderBy(day)
    author_days = (
        posts.groupBy(
            *keys, "userid", first_report_date(F.col("createat")).alias("report_date")
        )
        .agg(F.count("*").alias("posts"))
        .withColumns(
            {
                "previous": F.lag(day).over(author_window),
                "next": F.lead(day).over(author_window),
            }
        )
    )
    author_aggs, deltas = [], []
    for name, get_exit_date in window_exits.items():
        enters_window = F.col("previous").isNull() | (
            get_exit_date(F.col("previous")) <= day
        )
        leaves_window = F.col("next").isNull() | (F.col("next") >= get_exit_date(day))
        author_aggs.append(
            F.count(F.when(enters_window, F.col("userid"))).alias(f"{name}_in")
        )
        author_aggs.append(
            F.count(F.when(leaves_window, F.col("userid"))).alias(f"{name}_out")
        )
        deltas.append(
            _build_delta_struct(name, day, F.col("posts"), F.col(f"{name}_in"))
        )
        deltas.append(
            _build_delta_struct(
                name, get_exit_date(day), -F.col("posts"), -F.col(f"{name}_out")
            )
        )
    daily_counts = author_days.groupBy(*keys, day).agg(
        F.sum("posts").alias("posts"), *author_aggs
    )
    return daily_counts.select(*keys, F.inline(F.array(*deltas)))


def _build_delta_struct(
    window_name: str, day: Column, post_delta: Column, author_delta: Column
) -> Column:
    fields = {
        "window": F.lit(window_name),
        "report_date": day,
        "posts": post_delta,
        "authors": author_delta,
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _compute_running_metrics(
    deltas: DataFrame, keys: Sequence[str], window_exits: WindowExits
) -> DataFrame:
    """Compute each window's metrics, valid from `report_date` (inclusive) to `next_change` (exclusive).

    The running sums process at most one row per date and key, regardless of the number of posts.
    """
    delta_sums = {
        f"{name}_{metric}": F.sum(
            F.when(F.col("window") == name, F.col(metric)).otherwise(0)
        )
        for name in window_exits
        for metric in ("posts", "authors")
    }
    date_window = Window.partitionBy(*keys).orderBy("report_date")
    return (
        deltas.groupBy(*keys, "report_date")
        .agg(*[total.alias(name) for name, total in delta_sums.items()])
        .withColumns(
            {name: F.sum(name).over(date_window) for name in delta_sums}
            | {"next_change": F.lead("report_date").over(date_window)}
        )
    )


def _forward_fill_dates(
    metrics: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    fill_start = F.greatest("report_date", F.lit(start_date))
    fill_end = F.least(F.date_sub("next_change", 1), F.lit(end_date))
    filled = metrics.filter(fill_start <= fill_end).withColumn(
        "report_date", F.explode(F.sequence(fill_start, fill_end))
    )
    return filled.drop("next_change")


def channel_history(
    posts: DataFrame,
    channels: DataFrame,
    teams: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute day, week and month metrics as of midnight on each date, for public channels with a post that week."""
    window_exits = {**_DAY_AND_WEEK_EXITS, "month": _month_window_exit_date}
    in_range = F.col("createat").between(
        start_of_day_ms(start_date) - 31 * DAY_MS, start_of_day_ms(end_date)
    )
    deltas = _compute_window_deltas(
        posts.filter(is_reportable() & in_range), ["channelid"], window_exits
    )
    public_deltas = deltas.join(
        public_channels(channels, teams), "channelid", "left_semi"
    )
    metrics = _compute_running_metrics(
        public_deltas, ["channelid"], window_exits
    ).filter(F.col("week_posts") > 0)
    history = _forward_fill_dates(metrics, start_date, end_date)
    return history.select("report_date", *history.drop("report_date").columns)


def compute_workspace_history(
    posts: DataFrame, cutoff: date, end_date: date
) -> DataFrame:
    """Compute day, week and since-cutoff workspace metrics as of midnight on each date after the cutoff."""
    start_date = cutoff + timedelta(days=1)
    end_exclusive = end_date + timedelta(days=1)
    window_exits = {
        **_DAY_AND_WEEK_EXITS,
        "cutoff": lambda day: F.when(day < start_date, day).otherwise(
            F.lit(end_exclusive)
        ),
    }
    in_range = F.col("createat").between(
        start_of_day_ms(start_date) - WEEK_MS, start_of_day_ms(end_date)
    )
    deltas = _compute_window_deltas(
        posts.filter(is_reportable() & in_range), [], window_exits
    )
    seed_row = create_literal_df(
        posts.sparkSession, [(start_date,)], "report_date date"
    )
    history = _forward_fill_dates(
        _compute_running_metrics(union_all([deltas, seed_row]), [], window_exits),
        start_date,
        end_date,
    )
    metric_columns = [
        f"{name}_{metric}" for name in window_exits for metric in ("authors", "posts")
    ]
    return history.select("report_date", *metric_columns)


def compute_weekly_standings(
    posts: DataFrame,
    users: DataFrame,
    start_date: date,
    end_date: date,
    excluded_users: Sequence[str],
    k: int = 10,
) -> DataFrame:
    """Return the top `k` users by cumulative badge-eligible posts for each Monday from `start_date` to `end_date`.

    Totals never decrease, so a user in the top `k` on any Monday was also in the top `k` among the posters
    of their latest active week. Only those candidates are forward-filled through inactive weeks.
    """
    start_date += timedelta(days=-start_date.weekday() % 7)
    end_date -= timedelta(days=end_date.weekday())
    created = F.col("createat")
    week = F.ceil(
        (
            F.greatest(created, F.lit(start_of_day_ms(start_date)))
            - start_of_day_ms(start_date)
        )
        / WEEK_MS
    ).cast("int")
    user_window = Window.partitionBy("userid").orderBy("week")
    final_week = F.lit((end_date - start_date).days // 7)
    active_weeks = (
        posts.filter(
            counts_toward_badges()
            & (created <= start_of_day_ms(end_date))
            & ~is_one_of("userid", excluded_users)
        )
        .groupBy("userid", week.alias("week"))
        .agg(
            F.count("*").alias("posts"),
            F.count_if(created > start_of_day_ms(start_date) - WEEK_MS).alias(
                "week_posts"
            ),
        )
        .join(ids(users, "userid"), "userid")
        .withColumns(
            {
                "posts": F.sum("posts").over(user_window),
                "next": F.lead("week").over(user_window),
            }
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("week").orderBy(F.desc("posts"), "userid")
    )
    candidates = active_weeks.withColumn("rank", rank).filter(F.col("rank") <= k)
    weeks_to_fill = F.sequence("week", F.coalesce(F.col("next") - 1, final_week))
    return (
        candidates.filter(F.col("week") <= final_week)
        .select(
            "userid",
            "posts",
            "week_posts",
            F.posexplode(weeks_to_fill).alias("silent_weeks", "week"),
        )
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select(
            F.date_add(F.lit(start_date), F.col("week") * 7).alias("monday"),
            "rank",
            "userid",
            "posts",
            F.when(F.col("silent_weeks") == 0, F.col("week_posts"))
            .otherwise(0)
            .alias("week_posts"),
        )
    )


def find_tier_milestones(
    posts: DataFrame, users: DataFrame, tiers: Sequence[int]
) -> DataFrame:
    """Find the post with which each user reached each tier.

    A running sum of daily post counts identifies the days on which a user crosses a tier. Only the posts
    from those days, at most one day per user and tier, are sorted.
    """
    day = F.floor(F.col("createat") / DAY_MS).alias("day")
    eligible_posts = posts.filter(
        counts_toward_badges() & F.col("createat").isNotNull()
    ).select("userid", day, "createat", "id")
    running_total = F.sum("count").over(Window.partitionBy("userid").orderBy("day"))
    crosses_tier = F.exists(
        F.lit(list(tiers)),
        lambda tier: (tier - F.col("earlier")).between(1, F.col("count")),
    )
    milestone_days = (
        eligible_posts.groupBy("userid", "day")
        .count()
        .withColumn("earlier", running_total - F.col("count"))
        .filter(crosses_tier)
        .join(ids(users, "userid"), "userid", "left_semi")
    )
    post_number = F.col("earlier") + F.row_number().over(
        Window.partitionBy("userid", "day").orderBy("createat", "id")
    )
    return (
        eligible_posts.join(saved(milestone_days), ["userid", "day"])
        .withColumn("tier", post_number)
        .filter(F.col("tier").isin(*tiers))
        .selectExpr(
            "userid", "int(tier) AS tier", "id AS postid", "createat AS reached_at"
        )
    )
