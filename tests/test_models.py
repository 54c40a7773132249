"""Test exact models against NumPy and trained models by their accuracy on held-out products."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from hemline.jobs.layers import import_bronze
from hemline.lake import create_lake_with_external_bronze
from hemline.models import queries
from hemline.models.baseline import price_baselines
from hemline.models.features import held_out
from hemline.models.premium import brand_premiums
from hemline.models.selling_price import SELLING_PRICE
from hemline.models.stock_out import STOCK_OUT
from hemline.models.sub_category import SUB_CATEGORY
from hemline.plans.silver import enrich
from hemline.sources.tables import bronze_listings
from tests.compare import assert_same_rows, read_table
from tests.handmade import bronze_frame, loaded
from tests.plain_python import current_rows, norm


def priced(rows):
    return [row for row in rows if (row["selling_price_num"] or 0) > 0]


def compute_sigma_clipped_baselines(rows):
    groups = defaultdict(list)
    for row in priced(rows):
        groups[norm(row["sub_category"])].append(row["selling_price_num"])
    for name, prices in groups.items():
        inliers = np.array(prices)
        while inliers.min() < inliers.max():
            log_prices = np.log(inliers)
            inlier_mask = abs(log_prices - log_prices.mean()) <= 3 * log_prices.std(
                ddof=1
            )
            if inlier_mask.all():
                break
            inliers = inliers[inlier_mask]
        bounds = float(inliers.min()), float(inliers.max())
        yield name, len(prices), len(inliers), math.exp(np.log(inliers).mean()), *bounds


def test_robust_price_baseline(spark, data_dir):
    expected = compute_sigma_clipped_baselines(current_rows(data_dir))
    assert_same_rows(queries.robust_price_baseline(spark, data_dir), expected)


def test_sigma_clipping_iterates_until_convergence(spark):
    rng = random.Random(8)
    groups = {
        "ladder": [100.0] * 14 + [100 * math.exp(0.01 * 3**step) for step in range(10)],
        "heavy tails": [
            math.exp(rng.gauss(0, 1) / (0.02 + rng.random())) for _ in range(3000)
        ],
        "single": [5.0],
    }
    rows = [
        loaded(f"{name}{i}", 1, sub_category=name, selling_price_num=price)
        for name, prices in groups.items()
        for i, price in enumerate(prices)
    ]
    assert_same_rows(
        price_baselines(bronze_frame(spark, rows)),
        compute_sigma_clipped_baselines(rows),
    )


def compute_ridge_brand_premiums(data_dir):
    rows = priced(current_rows(data_dir))
    brands = Counter(norm(row["brand"]) for row in rows)
    sub_categories = {norm(row["sub_category"]) for row in rows}
    design_matrix = [
        [norm(row["brand"]) == brand for brand in brands]
        + [norm(row["sub_category"]) == sub_category for sub_category in sub_categories]
        for row in rows
    ]
    if not rows:
        return []
    penalty = math.sqrt(5) * np.eye(len(brands), len(brands) + len(sub_categories))
    target = [math.log(row["selling_price_num"]) for row in rows] + [0] * len(brands)
    effects = np.linalg.lstsq(np.vstack([design_matrix, penalty]), target)[0]
    return [
        (*brand, math.exp(effect)) for brand, effect in zip(brands.items(), effects)
    ]


def test_brand_price_premium(spark, data_dir):
    assert_same_rows(
        queries.brand_price_premium(spark, data_dir),
        compute_ridge_brand_premiums(data_dir),
    )


def test_distributed_premium_solver_matches_numpy(spark, odd_dir):
    premiums = brand_premiums(
        enrich(bronze_listings(spark, odd_dir)), direct_solve_limit=1
    )
    assert_same_rows(premiums, compute_ridge_brand_premiums(odd_dir))


def test_brand_segments(spark, data_dir):
    features = defaultdict(list)
    for row in priced(current_rows(data_dir)):
        selling = row["selling_price_num"]
        actual = row["actual_price_num"]
        brand, rating = norm(row["brand"]), row["average_rating_num"]
        if (
            brand
            and selling <= (actual or 0)
            and rating is not None
            and 0 <= rating <= 5
        ):
            features[brand].append(
                (math.log(selling), rating, (actual - selling) / actual)
            )
    segments = queries.brand_segments(spark, data_dir)
    expected = [
        (brand, *np.mean(values, axis=0).tolist()) for brand, values in features.items()
    ]
    assert_same_rows(segments.drop("segment"), expected)
    brands = segments.toPandas()
    assert brands.segment.between(0, 3).all()
    if len(brands) >= 50:
        points = (brands.iloc[:, 1:4] / brands.iloc[:, 1:4].std()).to_numpy()
        centroids = np.array(
            [points[brands.segment == segment].mean(axis=0) for segment in range(4)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == brands.segment).mean() >= 0.95
        inertia = distances[np.arange(len(points)), brands.segment].sum()
        assert inertia <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_predict_selling_price(spark, data_dir):
    predictions = queries.predict_selling_price(spark, data_dir)
    expected = [
        (row["pid"], row["pid"][-1:].isdigit(), row["selling_price_num"])
        for row in current_rows(data_dir)
    ]
    assert_same_rows(predictions.drop("predicted_price"), expected)
    products = predictions.toPandas()
    assert (
        np.isfinite(products.predicted_price) & (products.predicted_price > 0)
    ).all()
    labeled = products[products.selling_price_num > 0]
    training = labeled[~labeled.held_out]
    holdout = labeled[labeled.held_out]
    if len(training) >= 400:
        error = np.log(holdout.predicted_price / holdout.selling_price_num).abs().mean()
        median = training.selling_price_num.median()
        baseline = np.log(median / holdout.selling_price_num).abs().mean()
        assert error <= 0.8 * baseline


def test_predict_sub_category(spark, data_dir):
    predictions = queries.predict_sub_category(spark, data_dir)
    expected = [
        (row["pid"], row["pid"][-1:].isdigit(), norm(row["sub_category"]) or None)
        for row in current_rows(data_dir)
    ]
    assert_same_rows(predictions.drop("predicted_sub_category"), expected)
    products = predictions.toPandas()
    labeled = products.dropna(subset="sub_category_norm")
    train_labels = labeled[~labeled.held_out].sub_category_norm
    holdout = labeled[labeled.held_out]
    assert set(products.predicted_sub_category) <= set(train_labels)
    if len(train_labels) >= 400:
        accuracy = (holdout.predicted_sub_category == holdout.sub_category_norm).mean()
        assert (
            accuracy
            >= (holdout.sub_category_norm == train_labels.mode()[0]).mean() + 0.25
        )


def test_price_model_fits_rare_expensive_sub_category_despite_outliers(spark):
    def make_product(i):
        pid = f"P{i}" + "x" * (i < 1200)
        if i % 7 == 0:
            return loaded(pid, 1, sub_category="Watches", selling_price_num=30_000.0)
        return loaded(pid, 1, selling_price_num=500.0 if i % 50 else 0.5)

    predictions = SELLING_PRICE.fit_and_predict(
        bronze_frame(spark, map(make_product, range(1400)))
    )
    for row in predictions.where("held_out AND selling_price_num > 1").collect():
        assert row.predicted_price == pytest.approx(row.selling_price_num, rel=0.05)


def test_sub_category_model_handles_thousands_of_classes(spark):
    rows = [
        loaded(pid, 1, title=f"w{i}", brand=f"b{i // 10}", sub_category=f"s{i}")
        for i in range(5000)
        for pid in (f"{i}x", f"{i}")
    ]
    predictions = SUB_CATEGORY.fit_and_predict(bronze_frame(spark, rows))
    assert predictions.where(
        "predicted_sub_category = sub_category_norm"
    ).count() == len(rows)


def test_predict_stock_out(spark, data_dir):
    expected, next_flag = [], {}
    rows = sorted(
        read_table(data_dir, "bronze_listings"), key=lambda row: row["ingestion_date"]
    )
    for row in reversed(rows):
        pid, flag = row["pid"], row["out_of_stock_bool"]
        if pid is not None and flag is not None:
            expected.append(
                (pid, row["ingestion_date"], pid[-1:].isdigit(), next_flag.get(pid))
            )
            next_flag[pid] = flag
    predictions = queries.predict_stock_out(spark, data_dir)
    assert_same_rows(predictions.drop("risk"), expected)
    observations = predictions.toPandas()
    assert observations.risk.between(0, 1).all()
    labeled = observations.dropna().astype({"next_out_of_stock": float})
    training = labeled[~labeled.held_out]
    holdout = labeled[labeled.held_out]
    if len(training) >= 1000:
        baseline = (
            (training.next_out_of_stock.mean() - holdout.next_out_of_stock) ** 2
        ).mean()
        assert (
            (holdout.risk - holdout.next_out_of_stock) ** 2
        ).mean() <= 0.85 * baseline


@pytest.mark.parametrize(
    ("model", "target", "falsified"),
    [
        (SELLING_PRICE, "selling_price_num", 7.0),
        (SUB_CATEGORY, "sub_category", "wrong"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, model, target, falsified
):
    bronze_df = bronze_listings(spark, sample_dir)
    perturbed_df = bronze_df.withColumn(
        target, when(held_out(), falsified).otherwise(col(target))
    )
    expected, actual = (
        model.fit_and_predict(df).select("pid", model.prediction)
        for df in (bronze_df, perturbed_df)
    )
    assert_same_rows(actual, expected)


def test_stock_out_risk_ignores_future_held_out_labels(spark, sample_dir):
    bronze_df = bronze_listings(spark, sample_dir)
    is_future_holdout = held_out() & expr("ingestion_date > DATE '2024-02-27'")
    perturbed_df = bronze_df.withColumn(
        "out_of_stock_bool", col("out_of_stock_bool") != is_future_holdout
    )
    expected, actual = (
        STOCK_OUT.fit_and_predict(df)
        .where(~is_future_holdout)
        .select("pid", "ingestion_date", "risk")
        for df in (bronze_df, perturbed_df)
    )
    assert_same_rows(actual, expected)


def test_models_handle_single_training_row(spark):
    rows = [loaded("A", 1), loaded("A", 2), loaded("B1", 1, sub_category="Hats")]
    prices, sub_categories, risks = (
        model.fit_and_predict(bronze_frame(spark, rows)).select(model.prediction)
        for model in (SELLING_PRICE, SUB_CATEGORY, STOCK_OUT)
    )
    assert_same_rows(prices, [(800.0,)] * 2)
    assert_same_rows(sub_categories, [("tees",)] * 2)
    assert all(0 < row.risk < 0.5 for row in risks.collect())


def test_models_return_defaults_without_training_data(spark):
    bronze_df = bronze_frame(
        spark, [loaded("A", 1, sub_category=" ", selling_price_num=None)]
    )
    for model, expected in [
        (SELLING_PRICE, 1.0),
        (SUB_CATEGORY, None),
        (STOCK_OUT, 0.5),
    ]:
        assert model.fit_and_predict(bronze_df).select(model.prediction).collect() == [
            (expected,)
        ]


@pytest.mark.parametrize(
    "model", [SELLING_PRICE, SUB_CATEGORY, STOCK_OUT], ids=lambda m: m.name
)
def test_saved_model_matches_freshly_fitted_model(spark, odd_dir, model):
    lake = create_lake_with_external_bronze(spark, odd_dir)
    model.train(lake)
    assert_same_rows(model.apply(lake), model.fit_and_predict(lake.read_bronze()))


def test_latest_complete_model_version_scores_new_loads(lake):
    for load_day, name in {1: "tees", 2: "hats"}.items():
        import_bronze(
            lake, bronze_frame(lake.spark, [loaded("A", load_day, sub_category=name)])
        )
        SUB_CATEGORY.train(lake)
    Path(lake.path("models", "sub_category", "stages", "9999-unfinished")).mkdir()
    import_bronze(
        lake, bronze_frame(lake.spark, [loaded("B", 3, sub_category="totes")])
    )
    predictions = SUB_CATEGORY.apply(lake).select("pid", "predicted_sub_category")
    assert_same_rows(predictions, [("A", "hats"), ("B", "hats")])


def test_model_is_evaluated_only_on_held_out_products(lake):
    prices = {"A": 100.0, "B": 100.0, "C1": 200.0, "C2": 50.0, "C3": None}
    rows = [loaded(pid, 1, selling_price_num=price) for pid, price in prices.items()]
    import_bronze(lake, bronze_frame(lake.spark, rows))
    metrics = SELLING_PRICE.train(lake).drop("metric")
    assert_same_rows(metrics, [("selling_price", 2, 2, math.log(2), math.log(2))])


def test_model_error_report(spark, data_dir):
    errors = queries.model_error_report(spark, data_dir).collect()
    assert sorted(row.model for row in errors) == [
        "selling_price",
        "stock_out",
        "sub_category",
    ]
    for row in errors:
        assert (row.model_error is None) == (row.held_out_rows == 0)
        assert row.training_rows < 400 or row.model_error <= 0.8 * row.naive_error
