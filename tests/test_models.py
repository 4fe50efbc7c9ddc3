"""Tests for model quality on the holdout set (the last week) and for data leakage from it."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import desc

from shoptrail.operators import joins
from shoptrail.plans.models import (
    forecast,
    next_product,
    payment,
    recommender,
    returns,
    search_intent,
    session_types,
)
from shoptrail.schemas import LOG
from shoptrail.sources.tables import read_log, create_small_df
from tests.support.compare import get_reference_rows, rows
from tests.support.odd_shop import make_edge_case_tables
from tests.support.plans import physical_plan
from tests.support.shop import DAY, action, at, make_input_df


def area_under_curve(predictions):
    """Return the ROC AUC: the probability that a positive example scores higher than a negative one."""
    positives, negatives = (
        np.array([score for _, label, score in predictions if label == target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_payment_model_exceeds_min_auc(spark, medium_shop, output):
    predictions = rows(payment.predict_session_payment(spark, medium_shop, output))
    assert [row[:2] for row in predictions] == get_reference_rows(
        medium_shop, "held_out_payments"
    )
    assert area_under_curve(predictions) > 0.65


def test_user_return_model_exceeds_min_auc(spark, medium_shop, output):
    predictions = rows(returns.predict_user_return(spark, medium_shop, output))
    assert [row[:2] for row in predictions] == get_reference_rows(
        medium_shop, "held_out_returns"
    )
    assert area_under_curve(predictions) > 0.75


@pytest.mark.parametrize(
    ("tables", "accuracy"), [("medium_shop", 0.6), ("odd_shop", 0)]
)
def test_search_category_model_meets_min_accuracy(
    spark, request, output, tables, accuracy
):
    source = request.getfixturevalue(tables)
    predictions = rows(search_intent.predict_search_category(spark, source, output))
    assert [row[:4] for row in predictions] == get_reference_rows(
        source, "held_out_searches"
    )
    assert None not in {row[4] for row in predictions}
    assert (
        np.mean([actual == predicted for *_, actual, predicted in predictions])
        >= accuracy
    )


def test_recommender_outperforms_popularity_baseline(spark, medium_shop, output):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for user_id, category, is_train in get_reference_rows(
        medium_shop, "clicked_categories"
    ):
        (train if is_train else holdout)[user_id].add(category)
    for user_id, _, category, _ in rows(
        recommender.recommend_categories(spark, medium_shop, output)
    ):
        recommended[user_id].add(category)
    assert {
        user_id: len(categories - train[user_id])
        for user_id, categories in recommended.items()
    } == dict.fromkeys(train, 10)

    by_popularity = [
        category
        for category, _ in Counter(
            c for seen in train.values() for c in seen
        ).most_common()
    ]
    baseline = {
        user_id: [c for c in by_popularity if c not in seen][:10]
        for user_id, seen in train.items()
    }
    hits, baseline_hits = (
        sum(not holdout[u].isdisjoint(recs[u]) for u in train)
        for recs in (recommended, baseline)
    )
    assert hits > 1.2 * baseline_hits


@pytest.mark.parametrize(
    ("tables", "least_share"), [("medium_shop", 0.18), ("odd_shop", 0)]
)
def test_next_product_model_predicts_ten_known_products_per_holdout_click(
    spark, request, output, tables, least_share
):
    source = request.getfixturevalue(tables)
    predictions = rows(next_product.predict_next_product(spark, source, output))
    assert [row[:4] for row in predictions] == get_reference_rows(
        source, "held_out_next_products"
    )
    known_products = {
        product
        for (product,) in rows(
            read_log(spark, source).where("action_time < '2024-03-11'"),
            "click_product_id",
        )
    }
    assert all(
        len(top_k) == len(known_products.intersection(top_k) - {product}) == 10
        for _, _, product, _, top_k in predictions
    )
    hit_rate = np.mean([actual in top_k for *_, actual, top_k in predictions])
    assert rows(spark.read.parquet(f"{output}/next_product_model/hit_share")) == [
        (len(predictions), pytest.approx(hit_rate))
    ]
    assert hit_rate >= least_share


def test_next_product_model_falls_back_from_product_to_category_without_leakage(
    spark, shop, output
):
    def make_clicks(session, start, products):
        timed_products = enumerate(products, start)
        return [
            action(session, second, click_product_id=item, click_category_id=item // 10)
            for second, item in timed_products
        ]

    train = [
        *make_clicks("a", 0, [11, 31]),
        *make_clicks("b", 0, [21]),
        *make_clicks("c", 0, [41] * 3),
    ]
    holdout = [
        *make_clicks("b", 3 * DAY, [22, 11, 99]),
        *make_clicks("d", 3 * DAY, [99, 11, 99]),
    ]
    predictions_df = next_product.predict_next_product(
        spark, shop(log=train + holdout), output
    )
    assert rows(
        predictions_df.select("product_id", "predicted_product_ids").distinct()
    ) == [
        (11, [31, 41, 21]),
        (22, [21, 41, 11, 31]),
        (99, [41, 11, 21, 31]),
    ]


def test_recommender_finds_rare_cooccurrence_among_many_categories(spark, shop, output):
    histories = {user_id: [user_id % 1200] for user_id in range(3600)} | {
        -1: [5000, 5001],
        -2: [5000],
    }
    log = [
        action("a", user_id=user_id, click_category_id=c)
        for user_id, seen in histories.items()
        for c in seen
    ]
    result = rows(
        recommender.recommend_categories(spark, shop(log=log), output, size=3)
    )
    assert [row[:3] for row in result[:3]] == [(-2, 1, 5001), (-2, 2, 0), (-2, 3, 1)]
    assert len(result) == 3 * len(histories)


def test_recommender_fills_top_k_until_candidates_are_exhausted(spark, shop, output):
    histories = {1: range(8), 2: [0, 1, 2, 4], 3: [0, 1], 4: [7]}
    log = [
        action("a", user_id=user_id, click_category_id=c)
        for user_id, seen in histories.items()
        for c in seen
    ]
    result = rows(
        recommender.recommend_categories(spark, shop(log=log), output, size=5)
    )
    assert [(user_id, category) for user_id, _, category, _ in result] == [
        *((2, category) for category in (7, 3, 5, 6)),
        *((3, category) for category in (2, 4, 7, 3, 5)),
        *((4, category) for category in (0, 1, 2, 4, 3)),
    ]


def test_scores_are_not_shuffled_unless_model_exceeds_broadcast_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history_rows = [(1, 0, 1.0), (1, 1, 2.0), (2, 3, 1.0)]
    history_df = create_small_df(
        spark, history_rows, "user_id long, category_id long, interest double"
    )
    weight_rows = [(0, 1, 0.5), (0, 3, 0.5), (1, 3, 0.25)]
    weights_df = create_small_df(
        spark, weight_rows, "category_id long, other_id long, weight double"
    )
    popularity_df = create_small_df(
        spark,
        [(category, category + 1) for category in range(5)],
        "category_id long, place int",
    )
    expected = [(1, 1, 3, 1.0), (1, 2, 2, 0.0), (2, 1, 0, 0.0), (2, 2, 1, 0.0)]

    top_k_df = recommender.recommend_unseen_categories(
        history_df, weights_df, popularity_df, 2
    )
    shuffles = [
        block
        for block in physical_plan(top_k_df).split("\n\n")
        if "hashpartitioning" in block
    ]
    assert len(shuffles) == 2 and not any(
        "sum#" in block or "score#" in block for block in shuffles
    )
    assert rows(top_k_df) == expected
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert (
        rows(
            recommender.recommend_unseen_categories(
                history_df, weights_df, popularity_df, 2
            )
        )
        == expected
    )


def test_forecast_ignores_recent_spike_given_enough_history(spark):
    def get_peak_forecast(history_days):
        noon_counts = [
            (at((1 - days_ago) * DAY), 900 if days_ago < 14 else 100)
            for days_ago in range(history_days)
        ]
        counts_df = create_small_df(
            spark, noon_counts, "hour_start timestamp_ntz, sessions long"
        )
        return max(
            rows(
                forecast.weekly_forecast(counts_df, date(2024, 3, 11)),
                "forecast_sessions",
            )
        )

    assert get_peak_forecast(21) == (900,) and get_peak_forecast(70) == (100,)


def test_forecast_outperforms_mean_baseline(spark, medium_shop):
    hourly_counts = dict(get_reference_rows(medium_shop, "hourly_session_starts"))
    predictions = rows(forecast.forecast_hourly_sessions(spark, medium_shop))
    assert [actual for _, actual, _ in predictions] == [
        hourly_counts.get(hour, 0) for hour, _, _ in predictions
    ]
    baseline = sum(
        count for hour, count in hourly_counts.items() if hour < predictions[0][0]
    ) / (21 * 24)
    assert sum(
        abs(actual - predicted) for _, actual, predicted in predictions
    ) < 0.6 * sum(abs(row[1] - baseline) for row in predictions)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (payment.predict_session_payment, ["session_id", "pay_probability"]),
        (returns.predict_user_return, ["user_id", "return_probability"]),
        (
            recommender.recommend_categories,
            ["user_id", "rec_rank", "category_id", "score"],
        ),
        (forecast.forecast_hourly_sessions, ["hour_start", "forecast_sessions"]),
    ],
)
def test_future_rows_do_not_leak_into_predictions(spark, shop, odd_shop, job, columns):
    tables = make_edge_case_tables()
    sessions = [
        session for session, *_ in get_reference_rows(odd_shop, "session_measures")
    ]
    future_actions = [
        action(
            session,
            8 * DAY + 40_000,
            user_id=i % 9 - 3,
            click_category_id=i % 20,
            pay_category_ids="1",
        )
        for i, session in enumerate([*sessions, "newcomer"])
    ]
    extended_source = shop(log=tables["log"] + future_actions, users=tables["users"])
    expected = rows(job(spark, odd_shop), *columns)
    assert rows(job(spark, extended_source), *columns) == [
        (*row[:-1], pytest.approx(row[-1], abs=1e-9)) for row in expected
    ]


def test_clustering_assigns_nearest_centroid_with_low_within_cluster_variance(
    spark, medium_shop, output
):
    assignments = rows(session_types.cluster_sessions(spark, medium_shop, output))
    metrics = get_reference_rows(medium_shop, "session_measures")
    features = np.log1p([row[1:] for row in metrics])
    centroids = rows(spark.read.parquet(f"{output}/session_cluster_centre"))
    distances = np.linalg.norm(
        features[:, None] - np.array([centroid[1:-1] for centroid in centroids]), axis=2
    )

    assert [row[3] for row in assignments] == distances.argmin(axis=1).tolist()
    assert [row[4] for row in assignments] == pytest.approx(distances.min(axis=1))
    assert [centroid[-1] for centroid in centroids] == np.bincount(
        distances.argmin(axis=1)
    ).tolist()
    assert (distances.min(axis=1) ** 2).mean() < 0.2 * features.var(axis=0).sum()


def test_two_distinct_feature_vectors_produce_two_clusters(spark, shop, output):
    log = [action("a"), action("b"), action("c"), action("c", 90)]
    assignments_df = session_types.cluster_sessions(spark, shop(log=log), output)
    assert rows(assignments_df, "session_id", "cluster_id") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_injected_anomalies_rank_in_top_five(spark, medium_shop):
    anomalies = [
        action("too fast", second % 3, click_category_id=1) for second in range(300)
    ]
    anomalies += [
        action("only pays", second * 20, pay_category_ids="1") for second in range(15)
    ]
    log_df = read_log(spark, medium_shop).union(make_input_df(spark, LOG, anomalies))
    top_anomalies_df = (
        session_types.score_session_anomalies(log_df)
        .orderBy(desc("anomaly_score"))
        .limit(5)
    )
    assert {("too fast", "visit_length"), ("only pays", "payments")} <= set(
        rows(top_anomalies_df, "session_id", "main_reason")
    )
