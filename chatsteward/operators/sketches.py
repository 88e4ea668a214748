"""Estimates from mergeable, bounded-size sketches, for workspaces where exact computation is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsteward.functions.clock import utc_date
from chatsteward.functions.predicates import counts_toward_badges, is_reportable
from chatsteward.operators.activity import Windows, public_channels
from chatsteward.operators.files import get_joinable_attachments
from chatsteward.operators.joins import ids, skew_join, union_all
from chatsteward.sources.scratch import saved

# 2^14 registers: a standard error of 0.8%, at most 16 KB per sketch and far less at low cardinality.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# A Bloom filter with 32 bits per record and three probes per ID has a false positive rate below 0.1%. It is rebuilt
# at a larger size if the fill ratio exceeds 15%, where that rate reaches 0.3%. Each block is one Spark bitmap.
FILTER_BITS_PER_RECORD = 32
_MAX_FILL_RATIO = 0.15
_BLOCK_BITS_LOG, _PROBES = 15, 3


def _author_sketch(condition: Column | None = None) -> Column:
    is_counted = (
        F.col("userid").isNotNull()
        if condition is None
        else F.col("userid").isNotNull() & condition
    )
    return F.hll_sketch_agg(F.when(is_counted, F.xxhash64("userid")), HLL_PRECISION)


def estimate_channel_authors(
    posts: DataFrame, channels: DataFrame, teams: DataFrame, windows: Windows
) -> DataFrame:
    """Estimate distinct authors per public channel and window without shuffling author IDs."""
    in_window = {name: F.col("createat") > start for name, start in windows.items()}
    return (
        posts.filter(is_reportable() & (F.col("createat") > min(windows.values())))
        .groupBy("channelid")
        .agg(
            F.count_if(in_window["cutoff"]).alias("cutoff_posts"),
            *[
                F.hll_sketch_estimate(_author_sketch(in_window[name])).alias(
                    f"{name}_authors"
                )
                for name in windows
            ],
        )
        .filter(F.col("cutoff_posts") > 0)
        .join(public_channels(channels, teams).select("channelid"), "channelid")
    )


def build_daily_team_summaries(
    posts: DataFrame, channels: DataFrame, teams: DataFrame
) -> DataFrame:
    """Aggregate a post count (`posts`) and a HyperLogLog sketch (`authors`) per team and date."""
    team_channels = skew_join(
        ids(channels, "channelid", "teamid"), ids(teams, "teamid"), "teamid"
    )
    dated_posts = posts.filter(
        is_reportable() & F.col("userid").isNotNull() & F.col("createat").isNotNull()
    ).select("channelid", "userid", utc_date(F.col("createat")).alias("post_date"))
    return (
        skew_join(dated_posts, team_channels, "channelid")
        .groupBy("teamid", "post_date")
        .agg(F.count("*").alias("posts"), _author_sketch().alias("authors"))
    )


def estimate_rolling_authors(summaries: DataFrame) -> DataFrame:
    """Estimate distinct authors over trailing 7-day and 31-day windows by merging the daily sketches."""
    team_window = Window.partitionBy("teamid").orderBy("day_no")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("authors").over(team_window.rangeBetween(1 - days, 0))
        ).alias(name)
        for name, days in (("week_authors", 7), ("month_authors", 31))
    ]
    with_day_number = summaries.withColumn("day_no", F.unix_date("post_date"))
    return with_day_number.select("teamid", "post_date", "posts", *estimates)


def estimate_post_quantiles(
    posts: DataFrame, users: DataFrame, permilles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of posts per user and characters per post, over posts that count toward badges."""
    post_lengths = posts.filter(counts_toward_badges()).select(
        "userid", F.length("message").cast("bigint").alias("value")
    )
    user_ids = ids(users, "userid")
    measures = {
        "posts_per_user": post_lengths.groupBy("userid")
        .agg(F.count("*").alias("value"))
        .join(user_ids, "userid"),
        "chars_per_post": skew_join(post_lengths, user_ids, "userid"),
    }
    quantiles = F.percentile_approx(
        "value", [permille / 1000 for permille in permilles], QUANTILE_ACCURACY
    )
    summaries = union_all(
        df.agg(
            F.lit(name).alias("measure"),
            F.count("value").alias("n"),
            quantiles.alias("quantiles"),
        )
        for name, df in measures.items()
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(permilles)), "quantiles")
    ).alias("permille", "value")
    return summaries.select("*", exploded_quantiles).select(
        "measure", "permille", "n", "value"
    )


def find_heavy_posters(posts: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return every author with at least `min_share` of a month's posts, and none with less than half that share.

    A frequent-items sketch tracking m authors has an error below 3.5 / m of the post count. It is sized to keep
    the error below a tenth of `min_share`, and the filter threshold is the midpoint of the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(35 / min_share)
    return (
        posts.filter(
            is_reportable()
            & F.col("userid").isNotNull()
            & F.col("createat").isNotNull()
        )
        .groupBy(F.trunc(utc_date(F.col("createat")), "month").alias("month_start"))
        .agg(
            F.count("*").alias("month_posts"),
            F.expr(f"approx_top_k(userid, {top_k}, {max_items_tracked})").alias("top"),
        )
        .select(
            "month_start",
            "month_posts",
            F.inline("top").alias("userid", "posts_estimate"),
        )
        .filter(F.col("posts_estimate") >= F.col("month_posts") * min_share * 0.75)
        .select("month_start", "userid", "month_posts", "posts_estimate")
    )


def find_definite_orphan_uploads(fileinfo: DataFrame, posts: DataFrame) -> DataFrame:
    """Find upload records that no post references. May miss a few orphans, but never returns a record in use.

    Referenced IDs are added to a blocked Bloom filter, where all bits for an ID fall in one 4 KB bitmap. Only their
    hashes are shuffled. The filter is materialized as a table of about four bytes per record, so Spark can usually
    broadcast it and avoid shuffling the records, but it has no size limit.
    """
    block_bits = 1 << _BLOCK_BITS_LOG
    hash_col = F.col("hash")
    bit_positions = [
        F.shiftright(hash_col, _BLOCK_BITS_LOG * i).bitwiseAND(block_bits - 1)
        for i in range(_PROBES)
    ]
    referenced_hashes = get_joinable_attachments(posts, fileinfo).select(
        F.xxhash64("fileid").alias("hash")
    )
    n_blocks = fileinfo.count() * FILTER_BITS_PER_RECORD // block_bits + 1
    while True:
        block_id = F.pmod(F.hash(hash_col), F.lit(n_blocks)).alias("block")
        bloom_filter = saved(
            referenced_hashes.groupBy(block_id)
            .agg(F.explode(F.collect_set(hash_col)).alias("hash"))
            .select("block", F.explode(F.array(*bit_positions)).alias("place"))
            .groupBy("block")
            .agg(F.bitmap_construct_agg("place").alias("bits"))
        )
        if (
            bloom_filter.agg(F.sum(F.bitmap_count("bits"))).first()[0] or 0
        ) <= _MAX_FILL_RATIO * n_blocks * block_bits:
            break
        n_blocks *= 8

    def is_bit_set(position: Column) -> Column:
        byte = F.conv(
            F.hex(F.substr(F.col("bits"), F.shiftright(position, 3) + 1, F.lit(1))),
            16,
            10,
        ).cast("int")
        return F.bit_get(byte, position.bitwiseAND(7)).eqNullSafe(1)

    uploads = fileinfo.select("id", "path", F.xxhash64("id").alias("hash")).select(
        "*", block_id
    )
    return (
        uploads.join(bloom_filter, "block", "left")
        .filter(~reduce(and_, map(is_bit_set, bit_positions)))
        .select("id", "path")
    )
