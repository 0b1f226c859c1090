"""Report tests on small synthetic inputs, with expected values computed by hand, not by SQL."""

from datetime import datetime

import pytest

from shoptrail.operators import (
    audience,
    categories,
    funnels,
    keywords,
    paths,
    sessions,
    spelling,
    users,
)
from shoptrail.operators.tasks import Task, TaskBatch
from shoptrail.sources import schemas
from tests.compare import assert_same_rows, rows_of
from tests.shops import make_action, make_arrow_table

HOUR, DAY, WEEK = 3600, 86_400, 7 * 86_400


def make_page_visits(
    session_id: str, pages: list[int], start: int = 0, pace: int = 1
) -> list[dict]:
    return [
        make_action(session_id, start + n * pace, page_id=page)
        for n, page in enumerate(pages)
    ]


def test_category_funnel_requires_click_order_and_payment_in_sequence(actions_of):
    def make_session(session_id, click_ts, order_times, payment_times):
        return [
            make_action(session_id, click_ts, click_category_id=7),
            *(
                make_action(session_id, ts, order_category_ids="7")
                for ts in order_times
            ),
            *(
                make_action(session_id, ts, pay_category_ids="7")
                for ts in payment_times
            ),
        ]

    log = [
        *make_session("in one second", 5, [5], [5]),
        *make_session("ordered too early", 5, [4], [6]),
        *make_session("paid too early", 5, [9], [8]),
        *make_session(
            "paid the order before the click", HOUR + 5, [HOUR, 3 * HOUR], [2 * HOUR]
        ),
        *make_session("over days", 0, [DAY], [2 * DAY]),
        make_action("no click", 0, order_category_ids="7,8", pay_category_ids="7,8"),
    ]
    assert rows_of(categories.compute_funnel(actions_of(log))) == [
        (7, 5, 4, 2, 0.8, 0.5)
    ]


def test_click_is_attributed_to_latest_search_with_ties_broken_by_keyword(actions_of):
    log = [
        make_action("a", 0, click_category_id=9),
        make_action("a", 10, search_keyword="tea"),
        make_action("a", 10, search_keyword="mug"),
        make_action("a", 10, click_category_id=2),
        make_action("a", 5 * HOUR, click_category_id=1),
        make_action("a", 6 * HOUR, search_keyword="tea"),
        make_action("b", 0, search_keyword="tea", click_category_id=3),
        make_action("c", 0, search_keyword="pot"),
    ]
    assert rows_of(keywords.compute_keyword_metrics(actions_of(log))) == [
        ("mug", 1, 1, 2, 1),
        ("pot", 1, 1, 0, None),
        ("tea", 3, 2, 1, 3),
    ]


def test_payment_attribution_uses_inclusive_one_week_lookback(actions_of):
    searches = {
        "too early": 0,
        "first": 1,
        "between": DAY,
        "last": WEEK + 1,
        "too late": WEEK + 2,
    }
    log = [
        make_action("s", ts, user_id=1, search_keyword=keyword)
        for keyword, ts in searches.items()
    ]
    log += [
        make_action("s", 2 * DAY, user_id=1, search_keyword="between"),
        make_action("s", 2 * DAY, user_id=2, search_keyword="another user's"),
        make_action("other", WEEK + 1, user_id=1, pay_category_ids="1"),
    ]
    expected = [
        ("first", 1, 1, 0, 1 / 3),
        ("between", 1, 0, 0, 1 / 3),
        ("last", 1, 0, 1, 1 / 3),
    ]
    assert_same_rows(rows_of(keywords.attribution(actions_of(log))), expected)


def test_ordered_funnel_distinguishes_direct_from_indirect_paths(spark, actions_of):
    log = [
        *make_page_visits("direct across an hour", [9, 1, 2, 3], start=HOUR - 2),
        *make_page_visits("detour", [1, 9, 2, 3], pace=HOUR),
        *make_page_visits("second try", [1, 9, 1, 2, 2, 3]),
        *make_page_visits("tied", [3, 2, 1], pace=0),
        *make_page_visits("backwards", [3, 2, 1]),
        *make_page_visits("skips the start", [2, 3]),
    ]
    batch = TaskBatch(
        spark, [Task(1, "page", "2024-03-04", target_page_flow=[1, 2, 3])]
    )
    funnel_df = funnels.compute_ordered_funnel(actions_of(log), batch)
    assert rows_of(funnel_df) == [(1, 1, 1, 5, 5), (1, 2, 2, 4, 3), (1, 3, 3, 4, 2)]


def test_session_concurrency_includes_start_and_end_seconds(actions_of):
    spans = {
        "a": (0, 10),
        "b": (10, 20),
        "c": (21, 2 * HOUR),
        "d": (2 * HOUR + 1, 2 * HOUR + 1),
    }
    log = [
        make_action(session_id, ts) for session_id, span in spans.items() for ts in span
    ]
    assert rows_of(
        sessions.compute_hourly_concurrency(sessions.summarize(actions_of(log)))
    ) == [
        (datetime(2024, 3, 4, 0), 3, 2, datetime(2024, 3, 4, 0, 0, 10)),
        (datetime(2024, 3, 4, 2), 1, 1, datetime(2024, 3, 4, 2)),
    ]


def test_active_user_windows_span_exactly_7_and_28_days(actions_of):
    visits = [(1, 0), (1, 0), (2, 6), (2, 7), (3, 27), (3, 28)]
    log = [make_action("s", day * DAY, user_id=user) for user, day in visits]
    active_df = (
        users.count_rolling_active_users(actions_of(log))
        .sort("action_date")
        .drop("action_date")
    )
    assert active_df.collect() == [
        (1, 1, 1, 1),
        (1, 1, 2, 2),
        (0, 1, 1, 2),
        (1, 1, 1, 3),
        (0, 1, 1, 2),
    ]


def test_page_engagement_counts_entries_exits_bounces_and_time(actions_of):
    log = [
        *make_page_visits("a", [1, 2, 1], HOUR - 10, pace=10),
        *make_page_visits("b", [2]),
        *make_page_visits("c", [2, 2], pace=0),
    ]
    assert rows_of(paths.compute_engagement(actions_of(log))) == [
        (1, 2, 1, 1, 0, 10),
        (2, 4, 2, 2, 1, 5),
    ]


def test_top_subpaths_skip_reloads_and_rank_by_sessions_then_occurrences_then_pages(
    actions_of,
):
    log = [
        *make_page_visits("a", [5, 6, 6, 7, 8], pace=HOUR),
        *make_page_visits("b", [5, 6, 7, 8, 0]),
        *make_page_visits("c", [2, 1, 2, 1, 2, 1]),
    ]
    assert rows_of(paths.top_subpaths(actions_of(log))) == [
        (1, 5, 6, 7, 8, 2, 2),
        (2, 2, 1, 2, 1, 1, 2),
        (3, 1, 2, 1, 2, 1, 1),
        (4, 6, 7, 8, 0, 1, 1),
    ]


@pytest.fixture
def filtered(spark, actions_of):
    """Build a task with every filter set and, per filter, a session that fails only that one."""
    base_user = {"age": 18, "professional": "cook", "city": "Oslo", "sex": "female"}
    overrides = [{}, {"age": 35}, {"age": 36}]
    overrides += [{"professional": "Cook"}, {"city": None}, {"sex": "male"}]
    user_rows = [
        {"user_id": n, **base_user, **override} for n, override in enumerate(overrides)
    ]
    matching_fields = {"search_keyword": "tea", "click_category_id": 1}
    names = ["young", "old", "age", "professionals", "cities", "sex"]
    log = [
        *(
            make_action(name, 0, user_id=n, **matching_fields)
            for n, name in enumerate(names)
        ),
        make_action(
            "keywords", 0, user_id=0, search_keyword="teapot", click_category_id=1
        ),
        make_action(
            "categories", 0, user_id=0, search_keyword="tea", order_category_ids="1"
        ),
        make_action("signed out", 0, **matching_fields),
        make_action("next day", DAY, user_id=0, **matching_fields),
    ]
    filters = 18, 35, ["cook"], ["Oslo"], "female", ["tea"], [1]
    batch = TaskBatch(spark, [Task(1, "session", "2024-03-04", "2024-03-04", *filters)])
    users_df = spark.createDataFrame(
        make_arrow_table("user_info", user_rows), schemas.USERS
    )
    return actions_of(log), users_df, batch


@pytest.mark.parametrize("name", audience.FILTERS)
def test_each_filter_excludes_only_its_non_matching_session(filtered, name):
    selected = {
        row.session_id for row in audience.select_sessions(*filtered, [name]).collect()
    }
    assert selected == {"young", "old", *audience.FILTERS} - {name}


def test_attrition_counts_each_filter_individually_and_cumulatively(filtered):
    assert [
        row[2:] for row in rows_of(audience.compute_filter_attrition(*filtered))
    ] == [
        ("date_range", 9, 9),
        ("known_user", 8, 8),
        ("age", 7, 7),
        ("professionals", 7, 6),
        ("cities", 7, 5),
        ("sex", 7, 4),
        ("keywords", 8, 3),
        ("categories", 8, 2),
    ]


def test_time_to_first_payment_right_censors_non_paying_users(actions_of):
    first_seen_days = {1: 0, 2: 0, 3: 0, 4: 3}
    payment_days = {1: 0, 2: 4}
    log = [
        make_action("s", day * DAY, user_id=user)
        for user, day in first_seen_days.items()
    ]
    log += [
        make_action("s", day * DAY, user_id=user, pay_category_ids="")
        for user, day in payment_days.items()
    ]
    expected = [(0, 4, 1, 0, 1 / 4), (1, 3, 0, 1, 1 / 4), (4, 2, 1, 1, 5 / 8)]
    assert rows_of(users.compute_time_to_first_payment(actions_of(log))) == expected


def test_spelling_suggestion_has_edit_distance_one_and_higher_frequency(actions_of):
    long_word = "ab" * 5000
    counts = {"tea": 2, " TEA\u3000": 1, "sea": 3, "ea": 1, "te😀": 1, "teas": 2}
    counts |= {
        "teasy": 1,
        "eta": 1,
        " ": 9,
        "x": 1,
        long_word: 2,
        long_word[:6001] + long_word[6002:]: 1,
    }
    log = [
        make_action("s", 0, search_keyword=word)
        for word, n in counts.items()
        for _ in range(n)
    ]
    suggestions_df = spelling.suggest_corrections(actions_of(log)).filter(
        "suggestion IS NOT NULL"
    )
    assert dict(suggestions_df.select("search_keyword", "suggestion").collect()) == {
        "ea": "sea",
        "te😀": "tea",
        "teas": "tea",
        "teasy": "teas",
        long_word[:6001] + long_word[6002:]: long_word,
    }
