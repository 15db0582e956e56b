"""Tests for model invariants and quality. Predictive models are evaluated on held-out data."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.builders import article, create_data_dir, sale, store
from tests.comparing import run_reference_sql, column, records, collect_tuples
from tillbook.audits.injected_batches import injected_batch_detection
from tillbook.models.categories import fill_missing_category
from tillbook.models.discounts import discount_response
from tillbook.models.forecast import daily_units_forecast
from tillbook.models.return_risk import return_likelihood
from tillbook.models.segments import store_segments
from tillbook.models.store_days import expected_store_days, with_expected_transactions


def load_reference_pdf(data_dir, query_name):
    return pd.DataFrame(run_reference_sql(data_dir, query_name))


def assert_multiplicative_fit_matches_totals(fitted_pdf):
    for group_col in ("store_id", "day"):
        totals = fitted_pdf.groupby(group_col)[["expected", "transactions"]].sum()
        np.testing.assert_allclose(totals.expected, totals.transactions, rtol=1e-9)
    design_matrix = pd.get_dummies(
        fitted_pdf[["store_id", "day"]].astype(str)
    ).to_numpy(float)
    log_factors = np.linalg.lstsq(
        design_matrix, np.log(fitted_pdf.expected), rcond=None
    )[0]
    np.testing.assert_allclose(
        np.exp(design_matrix @ log_factors), fitted_pdf.expected, rtol=1e-8
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_expected_store_days(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fitted_pdf = expected_store_days(spark, data_dir).toPandas()
    observed = (
        load_reference_pdf(data_dir, "enrich_sales").groupby(["store_id", "day"]).size()
    )
    assert (
        fitted_pdf.set_index(["store_id", "day"]).transactions.to_dict()
        == observed.to_dict()
    )
    assert_multiplicative_fit_matches_totals(fitted_pdf)


def test_store_day_factors_converge_when_stores_barely_overlap(spark):
    rng = random.Random(7)
    store_day_pairs = [
        (f"S{i}", i + offset) for i in range(25) for offset in range(3)
    ] + [("apart", 90)]
    rows = [
        (store_id, date(2024, 1, 1) + timedelta(day), rng.choice([1, 5, 400]))
        for store_id, day in store_day_pairs
    ]
    store_days_df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["store_id", "day", "transactions"])
    )
    assert_multiplicative_fit_matches_totals(
        with_expected_transactions(store_days_df).toPandas()
    )


@pytest.mark.parametrize(
    ("tables", "unexplained"), [("sample_dir", 0.2), ("awkward_dir", 1)]
)
def test_segments_converge_with_low_within_cluster_variance(
    spark, request, tmp_path, tables, unexplained
):
    data_dir = request.getfixturevalue(tables)
    sales_pdf = load_reference_pdf(data_dir, "enrich_sales")
    profiles = pd.crosstab(sales_pdf.store_id, sales_pdf.category, normalize="index")

    result_pdf = store_segments(spark, data_dir, output_dir=tmp_path).toPandas()
    result_pdf = result_pdf.set_index("store_id").sort_index()

    assert (
        result_pdf.transactions.to_dict()
        == sales_pdf.groupby("store_id").size().to_dict()
    )
    assert list(result_pdf.segment.unique()) == [1, 2, 3, 4]
    centroids = profiles.groupby(result_pdf.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        result_pdf.distance,
        distances[range(len(result_pdf)), result_pdf.segment - 1],
        atol=1e-9,
    )
    np.testing.assert_allclose(result_pdf.distance, distances.min(axis=1), atol=1e-9)
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (result_pdf.distance**2).sum() <= unexplained * total_sum_of_squares
    saved_centroids = pd.read_parquet(tmp_path / "segment_centres").pivot(
        index="segment", columns="category", values="share"
    )
    np.testing.assert_allclose(saved_centroids, centroids, atol=1e-9)


def test_segment_count_is_capped_at_distinct_profile_count(spark, tmp_path):
    purchases = [("S1", "A2"), ("S2", "A1"), ("S3", "A2"), ("S3", "A2")]
    data_dir = create_data_dir(
        tmp_path,
        stores=map(store, ["S1", "S2", "S3"]),
        articles=[article(), article("A2", category="Toys")],
        pos_transactions=[
            sale(f"T{i}", store_id=store_id, article_id=article_id)
            for i, (store_id, article_id) in enumerate(purchases)
        ],
    )
    assert collect_tuples(store_segments(spark, data_dir)) == [
        ("S1", 1, 1, 0),
        ("S2", 1, 2, 0),
        ("S3", 2, 1, 0),
    ]


def test_forecast_outperforms_daily_mean_baseline(spark, large_sample_dir):
    result_pdf = daily_units_forecast(spark, large_sample_dir).toPandas()

    sales_pdf = load_reference_pdf(large_sample_dir, "enrich_sales")
    test_start = sales_pdf.day.max() - timedelta(27)
    train_by_store = sales_pdf[sales_pdf.day < test_start].groupby("store_id")
    baseline = train_by_store.quantity.sum() / train_by_store.day.min().map(
        lambda first_day: (test_start - first_day).days
    )
    actual = sales_pdf.groupby(["store_id", "day"]).quantity.sum()
    assert len(result_pdf) == 28 * len(baseline)
    np.testing.assert_allclose(result_pdf.baseline_units, baseline[result_pdf.store_id])
    assert list(result_pdf.actual_units) == [
        actual.get(key, 0) for key in zip(result_pdf.store_id, result_pdf.day)
    ]
    residuals = result_pdf[["forecast_units", "baseline_units"]].sub(
        result_pdf.actual_units, axis=0
    )
    sum_squared_errors = residuals.pow(2).sum()
    assert result_pdf.forecast_units.ge(0).all()
    assert sum_squared_errors.forecast_units <= 0.9 * sum_squared_errors.baseline_units


def test_forecast_has_no_leakage_from_test_period(spark, tmp_path):
    def run_forecast(last_quantity):
        rows = [
            sale("T1", "2024-01-01"),
            sale("T2", "2024-01-10"),
            sale("T3", "2024-03-01", quantity=last_quantity),
        ]
        data_dir = create_data_dir(tmp_path / last_quantity, pos_transactions=rows)
        return collect_tuples(
            daily_units_forecast(spark, data_dir), "day", "forecast_units"
        )

    low_volume_forecast = run_forecast("1")
    assert low_volume_forecast == run_forecast("900")
    assert all(0 <= units < 1 for _, units in low_volume_forecast)


def test_return_model_meets_held_out_auc_threshold_and_is_calibrated(
    spark, large_sample_dir, tmp_path
):
    result_pdf = return_likelihood(
        spark, large_sample_dir, output_dir=tmp_path
    ).toPandas()

    returned_sale_ids = set(
        load_reference_pdf(
            large_sample_dir, "returns_matched_to_sales"
        ).sale_id.dropna()
    )
    assert set(result_pdf.transaction_id[result_pdf.returned]) == returned_sale_ids
    assert list(result_pdf.held_out) == list(
        result_pdf.transaction_id.str.endswith(("0", "5"))
    )
    test_pdf = result_pdf[result_pdf.held_out]
    train_pdf = result_pdf[~result_pdf.held_out]
    mean_rank = test_pdf.probability.rank()[test_pdf.returned].mean()
    roc_auc = (mean_rank - (test_pdf.returned.sum() + 1) / 2) / (
        ~test_pdf.returned
    ).sum()
    assert roc_auc >= 0.7
    assert train_pdf.probability.mean() == pytest.approx(
        train_pdf.returned.mean(), rel=0.1
    )
    assert PipelineModel.load(f"{tmp_path}/attempt-000001/return_model").stages


def test_return_model_has_no_leakage_from_held_out_labels(spark, tmp_path):
    def predict_probabilities(dir_name, extra_rows):
        rows = [sale(f"T{i}", customer_id=f"C{i}") for i in range(1, 7)] + extra_rows
        return column(
            return_likelihood(
                spark, create_data_dir(tmp_path / dir_name, pos_transactions=rows)
            ),
            "probability",
        )

    baseline_probabilities = predict_probabilities("without", [])
    assert baseline_probabilities == pytest.approx(
        predict_probabilities("with", [sale("T9", customer_id="C5", quantity="-1")])
    )
    assert all(0 <= probability < 0.5 for probability in baseline_probabilities)


def test_categories_are_predicted_for_held_out_articles(spark, sample_dir, tmp_path):
    result_pdf = fill_missing_category(
        spark, sample_dir, output_dir=tmp_path
    ).toPandas()
    test_pdf = result_pdf[result_pdf.role == "test"]
    assert (test_pdf.category == test_pdf.predicted_category).mean() >= 0.8
    assert set(result_pdf.predicted_category) <= set(
        result_pdf.category[result_pdf.role == "train"]
    )
    suggestions_pdf = pd.read_parquet(tmp_path / "category_suggestions")
    assert set(suggestions_pdf.article_id) == set(
        result_pdf.article_id[result_pdf.category == ""]
    )


def test_category_model_is_fit_only_on_training_articles(spark, tmp_path):
    outlier_fields = {
        "brand": "?",
        "purchase_price": "1e-9",
        "recommended_selling_price": "1e9",
    }
    non_training_articles = [
        article("A5", category="Secret"),
        article("A6", category=None, article_name="", **outlier_fields),
    ]

    untrained_df = fill_missing_category(
        spark, create_data_dir(tmp_path / "alone", articles=non_training_articles)
    )
    trained_df = fill_missing_category(
        spark,
        create_data_dir(
            tmp_path / "taught", articles=[article(), *non_training_articles]
        ),
    )

    assert collect_tuples(untrained_df, "role", "predicted_category") == [
        ("missing", None),
        ("test", None),
    ]
    assert column(trained_df, "predicted_category") == ["Drinks"] * 3


def test_discount_response_handles_degenerate_regressions(spark, tmp_path):
    observations = [
        ("A1", "0", "1"),
        ("A1", "10", "3"),
        ("A2", "0.1", "1"),
        ("A2", "0.1", "2"),
        ("A3", "0", "2"),
        ("A3", "5", "2"),
    ]
    data_dir = create_data_dir(
        tmp_path,
        articles=[
            article(article_id, category=article_id)
            for article_id in ("A1", "A2", "A3")
        ],
        pos_transactions=[
            sale(
                f"T{i}", article_id=article_id, discount_pct=discount, quantity=quantity
            )
            for i, (article_id, discount, quantity) in enumerate(observations)
        ],
    )
    expected = [
        ("A1", 2, 1, 0.2, 1),
        ("A2", 2, None, None, None),
        ("A3", 2, 2, 0, None),
    ]
    assert collect_tuples(discount_response(spark, data_dir)) == expected


@pytest.mark.parametrize("dates", [4, 400])
def test_detects_long_injected_batch_regardless_of_date_count(spark, tmp_path, dates):
    # A synthetic injected batch among transactions with varied discounts.
    rng = random.Random(9)

    def make_sale(id_number):
        if 1000 <= id_number < 1400:
            return sale(
                f"T{id_number}", str(date(2027, 1, 1) + timedelta(id_number % dates))
            )
        return sale(f"T{id_number}", discount_pct=rng.choice("12345"))

    data_dir = create_data_dir(tmp_path, pos_transactions=map(make_sale, range(3000)))
    result_df = injected_batch_detection(spark, data_dir)
    assert collect_tuples(result_df, "first_number", "last_number", "dates") == [
        (1000, 1399, dates)
    ]


def test_detects_injected_batches_without_flagging_low_variance_day(spark, tmp_path):
    # Two synthetic injected batches: one future-dated, one embedded in a normal trading day.
    rng = random.Random(8)

    def make_sale(id_number):
        day = str(date(2024, 3, 1) + timedelta(id_number // 500))
        if 700 <= id_number < 715:
            return sale(f"T{id_number}", "2027-01-09")
        if 1200 <= id_number < 1220:
            return sale(
                f"T{id_number}", day, weather_condition="Snow", discount_pct="40"
            )
        if id_number >= 2000:
            return sale(
                f"T{id_number}",
                day,
                weather_condition="Fog",
                discount_pct=rng.choice("0" * 19 + "5"),
            )
        weather = rng.choice(["Clear", "Rain", "Gale"])
        return sale(
            f"T{id_number}",
            day,
            weather_condition=weather,
            discount_pct=rng.choice("005"),
        )

    result_df = injected_batch_detection(
        spark, create_data_dir(tmp_path, pos_transactions=map(make_sale, range(2500)))
    )

    assert collect_tuples(result_df, "first_number", "last_number", "in_future") == [
        (700, 714, True),
        (1200, 1219, False),
    ]


@pytest.mark.parametrize(
    "job",
    [
        expected_store_days,
        store_segments,
        daily_units_forecast,
        return_likelihood,
        fill_missing_category,
        injected_batch_detection,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert records(job(spark, empty_dir)) == []
