"""Validate the approximate reports against exact counts."""

from bisect import bisect_left, bisect_right

import pytest

from chatsteward.definitions import expand_sql_includes, load_sql_definition
from chatsteward.plans import estimates
from tests.support import NOW, accounts, days_ago, to_multiset, query, write_export


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Build a single-channel export whose author and file cardinalities are too high for any sketch to be exact."""
    authors = [
        f"heavy{n % 20 * n % 23}" if n % 3 == 0 else f"u{n % 50_000}"
        for n in range(90_000)
    ]
    posts = [
        dict(
            id=f"p{n}",
            userid=author,
            createat=days_ago(n % 9 - 0.5),
            message="x" * (n % 701),
            fileids=f'["f{n}"]',
        )
        for n, author in enumerate(authors)
    ]
    return write_export(
        tmp_path_factory.mktemp("crowded"),
        posts=[*posts, dict(id="late", createat=NOW + 1)],
        users=accounts(*set(authors)),
        channels=[dict(id="town")],
        teams=[dict(id="team")],
        fileinfo=[dict(id=f"f{n}") for n in range(80_000, 110_000)],
    )


@pytest.fixture(params=["large", "crowded", "messy", "bare"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close(estimates_and_counts: list[tuple[int, int]]) -> None:
    errors = [
        (abs(estimate - exact), exact) for estimate, exact in estimates_and_counts
    ]
    assert all(
        error <= max(3, 0.15 * exact) and (exact > 0 or error == 0)
        for error, exact in errors
    )
    assert sum(error > max(1, 0.05 * exact) for error, exact in errors) <= 0.01 * len(
        errors
    )


def test_channel_authors(spark, source):
    actual = estimates.approx_channel_authors(spark, source)
    sql = f"SELECT {', '.join(actual.columns)} FROM ({load_sql_definition('channel_activity')})"
    expected = sorted(query(source, sql).fetchall())
    actual = sorted(actual.collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert_close(
        [
            pair
            for actual_row, expected_row in zip(actual, expected)
            for pair in zip(actual_row[2:], expected_row[2:])
        ]
    )


def test_team_history(spark, source):
    sql = """
        WITH seen AS (
            SELECT teamid, epoch_ms(p.createat)::DATE AS day, userid, count(*) AS posts
            FROM posts p JOIN channels c ON c.id = channelid JOIN teams t ON t.id = teamid
            WHERE p.deleteat = 0 AND userid IS NOT NULL AND p.createat IS NOT NULL
            GROUP BY ALL
        )
        SELECT d.teamid, d.day, sum(posts) FILTER (s.day = d.day),
               count(DISTINCT userid) FILTER (s.day > d.day - 7), count(DISTINCT userid)
        FROM (SELECT DISTINCT teamid, day FROM seen) d
        JOIN seen s ON s.teamid = d.teamid AND s.day BETWEEN d.day - 30 AND d.day
        GROUP BY ALL
    """
    actual = sorted(estimates.approx_active_user_history(spark, source).collect())
    expected = sorted(query(source, sql).fetchall())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert_close(
        [
            pair
            for actual_row, expected_row in zip(actual, expected)
            for pair in zip(actual_row[3:], expected_row[3:])
        ]
    )


def test_quantiles(spark, source):
    measures = {
        "posts_per_user": "SELECT count(*) FROM counted_posts GROUP BY userid",
        "chars_per_post": "SELECT chars FROM counted_posts WHERE chars IS NOT NULL",
    }
    values = {
        measure: sorted(
            row[0]
            for row in query(
                source, expand_sql_includes(f"WITH $counted_posts {sql}")
            ).fetchall()
        )
        for measure, sql in measures.items()
    }
    actual = estimates.approx_post_count_quantiles(spark, source).collect()
    assert len(actual) == 5 * sum(map(bool, values.values()))
    for measure, permille, n, value in actual:
        min_rank = bisect_left(values[measure], value) + 1
        max_rank = bisect_right(values[measure], value)
        tolerance = 0.0005 * n + 1
        assert n == len(values[measure]) and min_rank <= max_rank
        assert min_rank - tolerance <= n * permille / 1000 <= max_rank + tolerance


def test_heavy_posters(spark, source):
    sql = """
        SELECT month, userid, count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM (SELECT *, date_trunc('month', epoch_ms(createat))::DATE AS month FROM posts)
        WHERE deleteat = 0 AND userid IS NOT NULL AND createat IS NOT NULL
        GROUP BY month, userid
    """
    actual = {
        (row.month_start, row.userid): row
        for row in estimates.approx_heavy_posters(spark, source).collect()
    }
    for month, user, post_count, month_total in query(source, sql).fetchall():
        if row := actual.pop((month, user), None):
            assert post_count >= 0.01 * month_total and row.month_posts == month_total
            assert abs(row.posts_estimate - post_count) <= 0.01 * month_total
        else:
            assert post_count < 0.02 * month_total
    assert actual == {}


def test_approx_orphan_detection_excludes_referenced_records(spark, source):
    orphans = to_multiset(
        query(
            source,
            f"SELECT id, path FROM ({load_sql_definition('orphan_file_records')})",
        ).fetchall()
    )
    actual = to_multiset(estimates.approx_orphan_file_records(spark, source))
    assert actual <= orphans
    assert len(orphans - actual) <= max(3, 0.005 * len(orphans))


def test_orphan_filter_grows_when_referenced_ids_far_exceed_file_records(spark, export):
    posts = [
        dict(id=f"p{n}", fileids=",".join(f"f{n}-{m}" for m in range(400)))
        for n in range(100)
    ]
    source = export(
        posts=posts,
        fileinfo=[dict(id="f0-0"), *[dict(id=f"orphan{n}") for n in range(200)]],
    )
    orphan_ids = [
        row.id for row in estimates.approx_orphan_file_records(spark, source).collect()
    ]
    assert "f0-0" not in orphan_ids and len(orphan_ids) >= 197
