"""Tests for model performance on held-out outcomes and for handling of degenerate training data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.odd_bank import generate_edge_case_tables
from tests.support import (
    NOW,
    data_dir,
    days_ago,
    collect_sorted,
    run_duckdb,
    write_tables,
)
from traitmill.models.clusters import cluster_entities
from traitmill.models.logistic import LogisticScore, fit_logistic
from traitmill.models.next_product import recommend_next_products
from traitmill.plans import models
from traitmill.plans.common import HALF_YEAR_LATER, MORTGAGE_TARGET
from traitmill.plans.common_sql import feature_ctes, build_query
from traitmill.plans.streams import stream_learned_scoring
from traitmill.plans.streams_sql import KNOWN_VISITOR_DAYS
from traitmill.sources.small_tables import literal_frame

ALL_TIME_DAYS = 36_500
# Synthetic customer profiles: (frequently visited page, page visited once, target event).
BROWSING_PATTERNS = [
    ("/hypoteky", "/stavebni-sporeni", MORTGAGE_TARGET),
    ("/investice", "/e.konto+", "first_fund_purchase"),
    ("/pujcky", "/kid's-account", None),
]


def make_predictive_bank_tables():
    """Return the edge-case tables with extra customers whose web visits predict their target events."""
    rng = random.Random(5)
    tables = generate_edge_case_tables()

    def random_timestamp():
        return days_ago(rng.uniform(-365, 190))

    for customer in range(1_000, 1_600):
        frequent_page, rare_page, target = rng.choice(BROWSING_PATTERNS)
        tables["bank_customers"].append((customer, None))
        tables["web_visits"] += [
            (customer, random_timestamp(), url)
            for url in [rare_page, *[frequent_page] * 15]
        ]
        tables["web_visits_stream"].append(
            (customer, customer, days_ago(-1), frequent_page, rng.randint(1, 8))
        )
        tables["customer_targets"].append((customer, target, random_timestamp()))
    return tables


@pytest.fixture(scope="module", params=["built", "sf0.1"])
def folder(request, spark, tmp_path_factory):
    if request.param == "built":
        return write_tables(
            tmp_path_factory.mktemp("habits"), make_predictive_bank_tables()
        )
    return data_dir(request.param)


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet", dtype_backend="numpy_nullable")


def reached(folder, target, start, days):
    """Return the IDs of customers with a ``target`` event within ``days`` of ``start``; negative values look back."""
    lower_bound, upper_bound = sorted([start, start + timedelta(days=days)])
    events = table(folder, "customer_targets").dropna()
    return set(
        events.customer_id[
            (events.target_name == target)
            & events.target_ts.between(lower_bound, upper_bound, "left")
        ]
    )


def area_under_curve(scores, positives):
    ranks = pd.Series(scores).rank()
    positive_ranks = ranks[ranks.index.isin(positives)]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(ranks) - len(positive_ranks)
    )


def products_visited(folder, start, days):
    lower_bound, upper_bound = sorted([start, start + timedelta(days=days)])
    visits = table(folder, "web_visits").dropna()
    visits = visits[visits.visit_timestamp.between(lower_bound, upper_bound, "left")]
    urls = visits.url.str.lower()
    products_by_customer = defaultdict(set)
    for product in table(folder, "bank_products")["product"]:
        for customer in visits.customer_id[
            urls.str.contains(product, regex=False)
        ].unique():
            products_by_customer[customer].add(product)
    return products_by_customer


def test_mortgage_propensity_predicts_next_six_months(spark, folder):
    scores = dict(collect_sorted(models.mortgage_propensity_model(spark, folder)))
    customers = set(table(folder, "bank_customers").customer_id)
    assert set(scores) == customers - reached(
        folder, MORTGAGE_TARGET, HALF_YEAR_LATER, -ALL_TIME_DAYS
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        area_under_curve(scores, reached(folder, MORTGAGE_TARGET, HALF_YEAR_LATER, 180))
        >= 0.65
    )


def test_streaming_scores_cover_every_visitor_day_and_predict_next_quarter(
    spark, folder
):
    scored = collect_sorted(stream_learned_scoring(spark, folder))
    assert [row[:2] for row in scored] == collect_sorted(
        run_duckdb(folder, KNOWN_VISITOR_DAYS)
    )
    scores = {customer: score for customer, _, score in scored}
    assert all(scores[customer] == score for customer, _, score in scored)
    assert area_under_curve(scores, reached(folder, MORTGAGE_TARGET, NOW, 90)) >= 0.65


def test_lookalike_audience_is_top_decile_and_shows_conversion_lift(spark, folder):
    ranked = sorted(
        collect_sorted(models.lookalike_audience(spark, folder)),
        key=lambda row: (-row[1], row[0]),
    )
    audience_size = math.ceil(len(ranked) / 10)
    assert [in_audience for *_, in_audience in ranked] == [True] * audience_size + [
        False
    ] * (len(ranked) - audience_size)
    future_buyers = reached(folder, "first_fund_purchase", NOW, ALL_TIME_DAYS)
    converted = np.array([customer in future_buyers for customer, *_ in ranked])
    assert converted[:audience_size].mean() >= 1.5 * converted.mean()


def test_lookalike_model_has_no_future_data_leakage(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    for name, ts_index in {
        "web_visits": 1,
        "card_transactions": 2,
        "customer_targets": 2,
    }.items():
        tables[name] = [
            row for row in tables[name] if row[ts_index] and row[ts_index] < NOW
        ]
    full_scores, past_only_scores = (
        dict(
            collect_sorted(models.lookalike_audience(spark, folder).drop("in_audience"))
        )
        for folder in (odd_dir, write_tables(tmp_path, tables))
    )
    assert len(set(full_scores.values())) > 1
    assert full_scores == pytest.approx(past_only_scores)


def test_recommendations_outperform_popularity_baseline(spark, folder):
    customers = set(table(folder, "bank_customers").customer_id)
    products = table(folder, "bank_products")["product"]
    past_views = {
        key: visited
        for key, visited in products_visited(folder, NOW, -ALL_TIME_DAYS).items()
        if key in customers
    }
    future_views = products_visited(folder, NOW, 180)
    visitor_counts = Counter(
        product for visited in past_views.values() for product in visited
    )
    popular = sorted(products, key=lambda product: (-visitor_counts[product], product))
    baseline = [
        (customer, rank, product)
        for customer in sorted(past_views)
        for rank, product in enumerate(
            [product for product in popular if product not in past_views[customer]][:3],
            1,
        )
    ]

    def count_hits(recommendations):
        return sum(
            product in future_views[customer]
            for customer, _, product in recommendations
        )

    recommendations = collect_sorted(models.next_product_ranking(spark, folder))
    assert [row[:2] for row in recommendations] == [row[:2] for row in baseline]
    assert not any(
        product in past_views[customer] for customer, _, product in recommendations
    )
    assert count_hits(recommendations) >= 1.05 * count_hits(baseline)


def test_recommendations_use_similar_histories_and_handle_no_candidates(spark):
    histories = ["ab"] * 30 + ["cd"] * 60 + ["a", "abc", "abcd", ""]
    views = [
        (entity, product)
        for entity, history in enumerate(histories)
        for product in history
    ]
    views_df = literal_frame(
        spark, [*views, (None, "a"), (999, "a")], "id bigint, product string"
    )
    recommendations_df = recommend_next_products(
        views_df, spark.range(len(histories)), list("abcd"), offers=1
    )
    assert collect_sorted(recommendations_df.where("id >= 90")) == [
        (90, 1, "b"),
        (91, 1, "d"),
    ]


def test_clusters_have_low_inertia_and_exact_centroid_distances(spark, folder):
    clustered = np.array(collect_sorted(models.behaviour_clusters(spark, folder)))
    sql = build_query(
        "SELECT customer_id, COLUMNS('_90d') FROM features", **feature_ctes()
    )
    points = np.log1p(
        np.array(collect_sorted(run_duckdb(folder, sql)))[:, 1:].clip(min=0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = clustered[:, 1].astype(int)
    assert set(labels) == set(range(5))

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        clustered[:, 2], distances[np.arange(len(points)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (clustered[:, 2] ** 2).sum() <= 0.55 * (points**2).sum()


def test_equivalent_entities_form_one_cluster(spark):
    features_df = literal_frame(
        spark, [(1, -5.0, 2), (2, 0.0, 2)], "id int, spend double, visits int"
    )
    assert collect_sorted(
        cluster_entities(features_df, "id", ["spend", "visits"], 5)
    ) == [(1, 0, 0), (2, 0, 0)]


def test_fitted_model_generalises_after_save_and_load(spark, tmp_path):
    rng = random.Random(1)
    visits = rng.choices(range(9), k=600)
    rows = [
        (i, count, rng.choice([None, -3.0, 1e9]), count > rng.randrange(9))
        for i, count in enumerate(visits)
    ]
    labeled_df = literal_frame(
        spark, rows, "id int, visits int, noise double, label boolean"
    )
    fit_logistic(labeled_df.where("id < 400"), ["visits", "noise"], "label").save(
        str(tmp_path / "model")
    )
    holdout_df = LogisticScore.load(str(tmp_path / "model")).transform(
        labeled_df.where("id >= 400")
    )
    positives = {row_id for row_id, *_, label in rows if label}
    assert (
        area_under_curve(
            dict(collect_sorted(holdout_df.select("id", "score"))), positives
        )
        > 0.75
    )


def test_scores_are_constant_without_positive_labels(spark):
    labeled_df = literal_frame(
        spark, [(0, False), (7, False)], "visits int, label boolean"
    )
    scored_df = fit_logistic(labeled_df, ["visits"], "label").transform(labeled_df)
    assert [row.score for row in scored_df.collect()] == pytest.approx([0.25, 0.25])
