"""Test estimates and models against brute force, their defining equations or held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from starmart.equivalent_sql import load_statements
from starmart.functions.kdtree import find_k_nearest
from starmart.jobs import all_jobs
from starmart.functions.logistic import fit_logistic
from starmart.operators.clustering import assign_clusters
from starmart.operators.effects import two_way_effects
from starmart.operators.neighbors import nearest_neighbors
from starmart.plans.energy import INCOME_BANDS
from starmart.plans.inputs import read_star
from starmart.plans.models import income, mixes, shares
from starmart.plans.reports import standings
from starmart.plans.reports.dashboard import mean_shares
from tests.comparing import assert_same_rows, run_sql, tuples
from tests.samples import make_df

STATEMENTS = load_statements()
POINTS_SCHEMA = "name STRING, vector ARRAY<DOUBLE>"
SHARES_SCHEMA = "country_name STRING, year INT, electricity_share_pct DOUBLE"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(name, data_dir):
    return run_sql(STATEMENTS[name], data_dir).to_pandas()


def compute_expected_mixes(data_dir):
    fractions = run_reference_sql("country_mixes", data_dir)
    return fractions.pivot(
        index="country_name", columns="source_code", values="fraction"
    ).fillna(0)


def pairwise_distances(left, right):
    return np.linalg.norm(np.asarray(left)[:, None] - np.asarray(right), axis=2)


def assert_exact_neighbors(neighbors_df, vectors, k):
    """Assert that ``neighbors_df`` matches a brute-force k-nearest-neighbor search.

    ``neighbors_df`` has (name, rank, neighbor, distance) rows. ``vectors`` must be indexed by
    name in sorted order.
    """
    names, ranks, neighbors, distances = map(
        list, zip(*tuples(neighbors_df), strict=True)
    )
    k = min(k, len(vectors) - 1)
    assert names == list(vectors.index.repeat(k))
    assert ranks == list(range(1, k + 1)) * len(vectors)
    pairs = {
        (name, other)
        for name, other in zip(names, neighbors, strict=True)
        if name != other
    }
    assert len(pairs) == len(names)
    recomputed = np.linalg.norm(
        vectors.loc[names].values - vectors.loc[neighbors].values, axis=1
    )
    np.testing.assert_allclose(distances, recomputed, atol=1e-12)
    expected = np.sort(pairwise_distances(vectors, vectors))[:, 1 : k + 1]
    np.testing.assert_allclose(distances, expected.ravel(), atol=1e-12)


@pytest.mark.parametrize(
    "name",
    [
        "approx_country_counts",
        "approx_share_quantiles",
        "country_year_effects",
        "energy_mix_clusters",
        "income_band_classifier",
        "similar_mix_countries",
        "solar_adoption_curves",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert all_jobs()[name](spark, empty_dir).collect() == []


def test_country_counts_are_within_five_percent(spark, data_dir):
    producers = run_reference_sql("matched_facts", data_dir).query(
        "electricity_twh > 0"
    )
    exact = {
        (source, period, start): names.nunique()
        for period in ("year", "decade")
        for (source, start), names in producers.groupby(
            ["source_code", period]
        ).country_name
    }
    estimates = tuples(standings.approx_country_counts(spark, data_dir))
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(exact, rel=0.05)


def test_share_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = (
        run_reference_sql("mean_shares", data_dir)
        .groupby(["year", "source_code"])
        .mean_share
    )
    estimates = tuples(standings.approx_share_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (*key, len(values)) for key, values in groups
    ]
    for row, (_, values) in zip(estimates, groups, strict=True):
        ranks = np.arange(1, len(values) + 1)
        n = len(values)
        for p, estimate in zip((0.1, 0.5, 0.9), row[3:], strict=True):
            allowed = np.sort(values)[abs(ranks - p * n) <= 0.01 * n + 1]
            assert np.isclose(allowed, estimate, rtol=1e-9).any()


def test_kdtree_search_matches_brute_force():
    rng = np.random.default_rng(1)
    points = rng.random((1000, 3)).round(1)
    queries = rng.normal(0.5, 1, (5000, 3))
    distances, _ = find_k_nearest(points, queries, k=4)
    np.testing.assert_array_equal(
        distances, np.sort(pairwise_distances(queries, points))[:, :4]
    )


def test_neighbors_are_exact_across_cells_with_ties_and_duplicates(spark):
    rng = np.random.default_rng(2)
    samples = rng.dirichlet(np.full(9, 0.3), 1400)
    vectors = pd.DataFrame(
        np.r_[samples, samples[:300].round(1), samples[:1].repeat(800, axis=0)]
    )
    vectors.index = [f"{i:04}" for i in range(len(vectors))]
    points_df = make_df(
        spark, list(zip(vectors.index, vectors.values, strict=True)), POINTS_SCHEMA
    )
    assert_exact_neighbors(
        nearest_neighbors(points_df, "name", "vector", 5), vectors, 5
    )


def test_neighbors_include_all_other_rows_when_k_exceeds_row_count(spark):
    points_df = make_df(spark, [("a", [0.0, 0.0]), ("b", [3.0, 4.0])], POINTS_SCHEMA)
    neighbors_df = nearest_neighbors(points_df, "name", "vector", 5)
    assert tuples(neighbors_df) == [("a", 1, "b", 5), ("b", 1, "a", 5)]


def test_similar_mix_countries_are_exact_nearest_neighbors(spark, data_dir):
    assert_exact_neighbors(
        mixes.similar_mix_countries(spark, data_dir),
        compute_expected_mixes(data_dir),
        5,
    )


def test_mix_clusters_converge_with_low_inertia(spark, warehouse, data_dir):
    vectors = compute_expected_mixes(data_dir)
    result_df = mixes.energy_mix_clusters(spark, data_dir, warehouse.location)
    names, labels, distances = map(np.array, zip(*tuples(result_df), strict=True))
    assert list(names) == list(vectors.index)
    assert set(labels) == set(range(6))

    center_dists = pairwise_distances(vectors, vectors.groupby(labels).mean())
    np.testing.assert_allclose(
        distances, center_dists[np.arange(len(names)), labels], atol=1e-12
    )
    assert (center_dists.argmin(axis=1) == labels).mean() >= 0.98
    assert (distances**2).sum() <= 0.4 * ((vectors - vectors.mean()) ** 2).values.sum()
    centers_df = warehouse.read(mixes.MIX_CENTERS).select("cluster_id", "members")
    assert tuples(centers_df) == list(enumerate(np.bincount(labels)))


def test_clusters_are_independent_of_row_order_and_partitioning(spark):
    rows = [
        (str(n), vector)
        for n, vector in enumerate(np.random.default_rng(3).random((90, 4)))
    ]
    baseline, reordered = (
        tuples(assign_clusters(df, "name", "vector", k=6))
        for df in (
            make_df(spark, rows, POINTS_SCHEMA),
            make_df(spark, rows[::-1], POINTS_SCHEMA).repartition(3),
        )
    )
    assert baseline == reordered


@pytest.mark.parametrize("distinct", [1, 2, 6])
def test_rare_vectors_get_their_own_clusters_in_skewed_data(spark, distinct):
    vectors = [np.eye(9)[0] * 0.1**n for n in [0] * 2000 + list(range(distinct))]
    points_df = make_df(
        spark, [(str(n), vector) for n, vector in enumerate(vectors)], POINTS_SCHEMA
    )
    clustered_df = assign_clusters(points_df, "name", "vector", k=6)
    assert tuples(clustered_df.select("cluster_id").distinct()) == [
        (n,) for n in range(distinct)
    ]


def test_effects_are_recovered_from_sparse_disconnected_panel(spark):
    cells = [(name, year) for name in range(40) for year in (name, name + 1)] + [
        (50, 60)
    ]
    rows = [(name, year, 3.0 * name + year**2) for name, year in cells]
    panel_df = make_df(spark, rows, "name INT, year INT, value DOUBLE")
    fit = two_way_effects(panel_df, "name", "year", "value").toPandas()
    connected = fit[fit.name < 50]
    np.testing.assert_allclose(fit.residual, 0, atol=1e-8)
    assert np.ptp(connected.period_effect - connected.year**2) < 1e-8


def test_country_and_year_effects_solve_the_least_squares_problem(spark, data_dir):
    keys = ["country_name", "year"]
    fit = (
        shares.country_year_effects(spark, data_dir)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    totals = (
        run_reference_sql("renewable_share_kpi", data_dir).set_index(keys).sort_index()
    )
    assert fit.index.equals(totals.index)
    np.testing.assert_allclose(
        fit.share_pct, 100 * totals.renewable_twh / totals.total_modeled_twh
    )
    reconstructed = fit.country_effect + fit.year_effect + fit.residual
    np.testing.assert_allclose(reconstructed, fit.share_pct, atol=1e-9)
    assert abs(fit.year_effect.mean()) < 1e-9
    for key, effect_col in (
        ("country_name", "country_effect"),
        ("year", "year_effect"),
    ):
        assert (fit.groupby(key)[effect_col].nunique() == 1).all()
        np.testing.assert_allclose(fit.groupby(key).residual.mean(), 0, atol=1e-9)


def test_adoption_curves_recover_known_parameters_and_skip_insufficient_data(spark):
    curves = {
        "Mature": (20, 0.5, 2012),
        "Young": (30, 0.4, 2030),
        "Stalled": (0.6, 1.2, 2008),
    }
    rows = [
        (name, year, saturation / (1 + np.exp(-rate * (year - midpoint))))
        for name, (saturation, rate, midpoint) in curves.items()
        for year in range(1995, 2021)
        if year != 2010
    ]
    rows += [("Dark", 2019, -1.0), ("Dark", 2020, 0.0), ("New", 2020, 250.0)]
    fit = (
        shares.fit_adoption_curves(make_df(spark, rows, SHARES_SCHEMA))
        .toPandas()
        .set_index("country_name")
    )

    fitted_params = fit.loc[
        list(curves), ["saturation_pct", "growth_rate", "midpoint_year"]
    ]
    np.testing.assert_allclose(fitted_params, list(curves.values()), atol=0.01)
    assert fit.stage.to_dict() == {
        "Mature": "saturating",
        "Young": "growing",
        "Stalled": "saturating",
        "Dark": "not_started",
        "New": "too_early",
    }
    crossing_years = {
        "Mature": 2012 - np.log(19) / 0.5,
        "Young": 2030 - np.log(29) / 0.4,
    }
    assert fit.crossing_year.dropna().to_dict() == pytest.approx(
        crossing_years, abs=0.01
    )


def test_fit_at_parameter_bound_is_flagged_and_omits_clamped_estimates(spark):
    curves = {
        "Doubling": lambda n: 0.01 * 2**n,
        "Falling": lambda n: 9.0 - n / 2,
        "Early": lambda n: 20 / (1 + np.exp(-0.5 * (n - 2))),
    }
    rows = [
        (name, 2010 + n, float(curve(n)))
        for name, curve in curves.items()
        for n in range(9)
    ]
    fit = {
        row.country_name: row
        for row in shares.fit_adoption_curves(
            make_df(spark, rows, SHARES_SCHEMA)
        ).collect()
    }
    assert {
        name: (row.stage, row.converged, row.at_bound) for name, row in fit.items()
    } == {
        "Doubling": ("growing", True, True),
        "Falling": ("no_fit", True, True),
        "Early": ("saturating", True, False),
    }
    assert (fit["Doubling"].saturation_pct, fit["Doubling"].midpoint_year) == (
        None,
        None,
    )
    assert fit["Doubling"].growth_rate == pytest.approx(np.log(2), abs=0.02)
    assert (fit["Falling"].growth_rate, fit["Early"].crossing_year) == (None, None)


def test_logistic_fit_reports_non_convergence_at_max_iterations(spark):
    series = lit([1, 2, 3, 4, 5]), lit([0.1, 1.0, 5.0, 8.0, 9.0])
    df = spark.range(1).select(
        *(fit_logistic(*series, steps)["converged"] for steps in (2, 200))
    )
    assert tuple(df.first()) == (False, True)


def test_adoption_curves_stay_within_bounds_for_edge_case_shares(spark, odd_dir):
    solar = run_reference_sql("mean_shares", odd_dir).query("source_code == 'solar'")
    fit = (
        shares.solar_adoption_curves(spark, odd_dir)
        .toPandas()
        .set_index("country_name")
    )
    assert fit.points.to_dict() == solar.groupby("country_name").size().to_dict()
    fit = fit[fit.stage.isin(["growing", "saturating"])]
    assert (fit.growth_rate > 0).all() and (
        fit.saturation_pct.isna() == fit.at_bound
    ).all()
    fit = fit[fit.saturation_pct.notna()]
    assert fit.saturation_pct.between(0, 100).all()

    points = solar.join(fit, on="country_name", how="inner")
    denominator = 1 + np.exp(-points.growth_rate * (points.year - points.midpoint_year))
    squared_errors = (
        points.mean_share.clip(0, 100) - points.saturation_pct / denominator
    ) ** 2
    rmse = squared_errors.groupby(points.country_name).mean() ** 0.5
    assert fit.rmse_pct.to_dict() == pytest.approx(rmse.to_dict())


def test_adoption_curves_predict_crossings_in_held_out_years(spark, medium_dir):
    solar_df = mean_shares(read_star(spark, medium_dir).slice(source_code="solar"))
    predicted = shares.fit_adoption_curves(
        solar_df.where(col("year") <= 2018)
    ).toPandas()
    actual = shares.solar_adoption_curves(spark, medium_dir).toPandas()
    joined = predicted.merge(actual, on="country_name", suffixes=("", "_actual"))
    held_out = joined[
        (joined.first_year_above_actual > 2018) & joined.growth_rate.notna()
    ]
    assert len(held_out) >= 20
    assert (
        (held_out.crossing_year - held_out.first_year_above_actual).abs() <= 2
    ).mean() >= 0.6


def test_income_bands_are_predicted_for_held_out_years(spark, warehouse, medium_dir):
    predictions_df = income.income_band_classifier(
        spark, medium_dir, warehouse.location
    )
    held_out = predictions_df.where("split = 'test'").toPandas()
    accuracy = (held_out.predicted_band == held_out.stored_band).mean()
    assert len(held_out) >= 300
    assert accuracy >= 0.65
    metrics_df = warehouse.read(income.ACCURACY).where("split = 'test'")
    assert tuples(metrics_df) == [("test", len(held_out), pytest.approx(accuracy))]

    model = PipelineModel.load(warehouse.path(income.MODEL_NAME))
    rescored_df = model.transform(
        income.build_income_examples(read_star(spark, medium_dir))
    )
    assert_same_rows(rescored_df.select(*predictions_df.columns), predictions_df)


def test_classifier_scores_every_example_without_label_leakage(spark, odd_dir):
    facts = run_reference_sql("matched_facts", odd_dir).query(
        "electricity_twh > 0 and population > 0"
    )
    examples_df = income.build_income_examples(read_star(spark, odd_dir)).checkpoint()
    masked_label = when(col("split") == "train", col("stored_band")).otherwise("Baixo")
    predictions, masked_predictions = (
        tuples(
            income.train_classifier(df)
            .transform(df)
            .select("country_key", "year", "split", "predicted_band")
        )
        for df in (
            examples_df,
            examples_df.withColumn("stored_band", masked_label).repartition(3),
        )
    )
    splits = np.where(facts.year >= 2021, "test", "train")
    splits = np.where(facts.gdp_per_capita_band == "Unknown", "unlabeled", splits)
    expected = set(zip(facts.country_key, facts.year, splits, strict=True))
    assert [row[:3] for row in predictions] == sorted(expected)
    assert {row[3] for row in predictions} <= set(INCOME_BANDS.labels)
    assert predictions == masked_predictions


@pytest.mark.parametrize(
    ("kept_band", "expected"), [("Baixo", "Baixo"), ("Alto", "Alto"), ("", "Médio")]
)
def test_classifier_handles_single_class_or_empty_training_set(
    spark, odd_dir, kept_band, expected
):
    examples_df = income.build_income_examples(read_star(spark, odd_dir)).checkpoint()
    model = income.train_classifier(examples_df.where(col("stored_band") == kept_band))
    assert tuples(model.transform(examples_df).select("predicted_band").distinct()) == [
        (expected,)
    ]
