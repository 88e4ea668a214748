from chatsteward.plans.increments import (
    merge_post_changes,
    merge_user_totals,
    initialize_user_totals,
)
from chatsteward.sources.scratch import create_literal_df
from chatsteward.sources.store import Store
from chatsteward.sources.workspace import scan_tables
from tests.support import NOW, accounts, days_ago, to_multiset, write_export

COLUMNS = "id string, message string, updateat bigint"


def test_merge_upserts_by_id_and_deletes_take_precedence(spark, target):
    store = Store(spark, target)
    store.commit(
        {
            "posts": create_literal_df(
                spark, [(post_id, "old", 1) for post_id in "abc"], COLUMNS
            )
        }
    )
    reader = Store(spark, target)
    change_rows = [
        ("b", "newest", 3),
        ("b", "zstale", 2),
        ("b", "newest", 3),
        ("c", "new", 9),
        ("d", None, 2),
    ]
    changes_df = create_literal_df(spark, change_rows, COLUMNS)
    deletes_df = create_literal_df(spark, [("c",), ("x",)], "id string")

    merged_df = merge_post_changes(store, changes_df, deletes_df)
    assert to_multiset(merged_df) == to_multiset(
        [
            ("a", "old", 1, "kept"),
            ("b", "newest", 3, "updated"),
            ("d", None, 2, "inserted"),
        ]
    )
    assert reader.read("posts").filter("message = 'old'").count() == 3
    assert to_multiset(
        merge_post_changes(store, changes_df, deletes_df).drop("origin")
    ) == to_multiset(merged_df.drop("origin"))


def test_incremental_totals_match_full_recount_with_future_late_and_duplicate_posts(
    spark, tmp_path, target
):
    def make_tables(name, *posts):
        source = write_export(
            tmp_path / name, posts=posts, users=accounts("ann", "bob", "cyd", "dee")
        )
        return scan_tables(spark, source, "posts", "users")

    initial_posts = [
        dict(id=f"old {user}", userid=user, createat=days_ago(9))
        for user in ("ann", "bob", "dee")
    ]
    initialize_user_totals(Store(spark, target), *make_tables("start", *initial_posts))
    future_post = dict(id="stamped ahead", userid="cyd", createat=days_ago(-3))
    first_batch = make_tables(
        "first",
        future_post,
        dict(id="new", createat=days_ago(1)),
        dict(id="new and deleted", createat=days_ago(1), deleteat=NOW),
        dict(id="webhook", userid="cyd", props='{"from_webhook":"true"}'),
        initial_posts[1] | dict(deleteat=NOW),
    )
    for _ in range(2):
        totals_df = merge_user_totals(Store(spark, target), *first_batch)
        assert to_multiset(totals_df) == to_multiset(
            [
                ("ann", 1, 1, 0, 2),
                ("bob", 1, 0, 1, 0),
                ("cyd", 0, 1, 0, 1),
                ("dee", 1, 0, 0, 1),
            ]
        )
    assert Store(spark, target).version == 2

    late_post = dict(id="late", userid="bob", createat=days_ago(99))
    reassigned_post = initial_posts[2] | dict(userid="ann")
    totals_df = merge_user_totals(
        Store(spark, target),
        *make_tables("second", future_post, late_post, reassigned_post),
    )
    assert to_multiset(totals_df) == to_multiset(
        [
            ("ann", 2, 1, 0, 3),
            ("bob", 0, 1, 0, 1),
            ("cyd", 1, 0, 0, 1),
            ("dee", 1, 0, 1, 0),
        ]
    )
