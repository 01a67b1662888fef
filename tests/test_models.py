"""Tests that evaluate models against held-out data, simple baselines and synthetic data with known structure."""

import json
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import avg, col, lit

from erario.models import category, disallowance, evaluation, profiles
from erario.queries import audits, models
from erario.schema import CATEGORY, MEMBER_ID, NET_AMOUNT, SUPPLIER_ID
from erario.sources import exports
from tests.made_up_tables import write_tables
from tests.support import collect_sorted_rows


def read_expenses(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(
        f"{data_dir}/despesas.parquet", dtype_backend="numpy_nullable"
    )


def write_expense_tables(output_dir, rows: list[tuple]) -> str:
    """Write test tables with expenses built from (member, supplier, category, amount) tuples."""
    period_fields = {"ano_referencia": 2025, "mes_referencia": 1}
    expenses = [
        {
            MEMBER_ID: member,
            SUPPLIER_ID: supplier,
            CATEGORY: category_name,
            NET_AMOUNT: Decimal(amount),
            "cod_documento": document_id,
            **period_fields,
        }
        for document_id, (member, supplier, category_name, amount) in enumerate(rows)
    ]
    return write_tables(output_dir, {"despesas": expenses})


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_category_model_outperforms_tax_id_lookup_baseline(spark, realistic):
    train_pdf = read_expenses(realistic).query(
        "ano_referencia < 2026 and tipo_despesa != ''"
    )
    mode_by_supplier = train_pdf.groupby(SUPPLIER_ID)[CATEGORY].agg(
        lambda labels: labels.mode()[0]
    )
    test_pdf = (
        models.predict_expense_category(spark, realistic)
        .where(col(CATEGORY) != "")
        .toPandas()
    )
    baseline = (
        test_pdf[SUPPLIER_ID]
        .map(mode_by_supplier)
        .fillna(train_pdf[CATEGORY].mode()[0])
    )
    assert (test_pdf[category.PREDICTION] == test_pdf[CATEGORY]).mean() > (
        baseline == test_pdf[CATEGORY]
    ).mean() + 0.05


def test_predicts_known_category_for_every_expense_without_label_leakage(
    spark, awkward, tmp_path
):
    expenses_df = exports.expenses(spark, awkward)
    category.train(expenses_df.where("ano_referencia < 2026"), str(tmp_path / "model"))
    model = category.load(spark, str(tmp_path / "model"))
    predictions = collect_sorted_rows(
        category.predict(model, expenses_df).drop(CATEGORY)
    )
    assert len(predictions) == expenses_df.count()
    assert {row[-1] for row in predictions} <= {"TÁXI", "táxi", "HOTEL"}
    assert (
        collect_sorted_rows(category.predict(model, expenses_df.drop(CATEGORY)))
        == predictions
    )


def test_training_saves_report_and_does_not_overwrite_existing_model(
    spark, awkward, tmp_path
):
    expenses_df = exports.expenses(spark, awkward)
    model_path = tmp_path / "model"
    predictions_df = category.train_and_test(
        expenses_df, str(model_path), held_out_from=2026
    )
    assert json.loads((model_path / evaluation.REPORT_FILE).read_text()) == {
        "accuracy": category.accuracy(predictions_df)
    }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        category.train(expenses_df, str(model_path))


def test_risk_model_outperforms_category_rate_baseline(spark, realistic):
    train_df = disallowance.build_labelled_examples(
        exports.expenses(spark, realistic)
    ).where("ano_referencia < 2026")
    rate_by_category = dict(
        train_df.groupBy(CATEGORY).agg(avg(col("disallowed").cast("int"))).collect()
    )
    predictions_df = models.predict_disallowance(spark, realistic)
    test_pdf = predictions_df.toPandas()
    auc = compute_roc_auc(test_pdf.disallowed, test_pdf.risk)
    assert auc > max(
        0.7,
        compute_roc_auc(
            test_pdf.disallowed, test_pdf[CATEGORY].map(rate_by_category).fillna(0)
        )
        + 0.02,
    )
    assert disallowance.area_under_roc(predictions_df) == pytest.approx(auc)


def test_risk_model_scores_edge_cases_without_outcome_columns(spark, awkward, tmp_path):
    claims_df = disallowance.build_labelled_examples(exports.expenses(spark, awkward))
    disallowance.train(
        claims_df.where("tipo_despesa = 'HOTEL' AND disallowed"),
        str(tmp_path / "model"),
    )
    model = disallowance.load(str(tmp_path / "model"))
    scored_df = disallowance.predict(
        model, claims_df.drop("disallowed", "valor_glosa", NET_AMOUNT)
    )
    assert scored_df.where("risk BETWEEN 0 AND 1").count() == claims_df.count()


def test_profile_clustering_inertia_is_close_to_best_k_means_restart(
    spark, realistic, tmp_path
):
    expenses_pdf = read_expenses(realistic)
    counts = pd.crosstab(expenses_pdf[MEMBER_ID], expenses_pdf[CATEGORY]).loc[
        lambda pdf: pdf.sum(axis=1) >= 20
    ]
    features = counts.div(counts.sum(axis=1), axis=0)

    def compute_k_means_inertia(seed: int) -> float:
        centroids = features.sample(5, random_state=seed).to_numpy()
        for _ in range(20):
            squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(
                axis=2
            )
            centroids = (
                features.groupby(squared_distances.argmin(axis=1)).mean().to_numpy()
            )
        return squared_distances.min(axis=1).sum()

    centroids_path = str(tmp_path / "means")
    clusters_pdf = (
        profiles.cluster_members(exports.expenses(spark, realistic), centroids_path)
        .orderBy(MEMBER_ID)
        .toPandas()
    )
    assert list(clusters_pdf[MEMBER_ID]) == list(features.index) and list(
        clusters_pdf.quantidade_despesas
    ) == list(counts.sum(axis=1))
    assigned_centroids = features.groupby(clusters_pdf.cluster_id.to_numpy()).transform(
        "mean"
    )
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        np.linalg.norm(features - assigned_centroids, axis=1), abs=1e-7
    )
    assert (clusters_pdf.distance**2).sum() <= 1.05 * min(
        map(compute_k_means_inertia, range(30))
    )
    share_totals_df = (
        spark.read.parquet(centroids_path).groupBy("cluster_id").sum("mean_share")
    )
    assert dict(share_totals_df.collect()) == pytest.approx(
        dict.fromkeys(range(5), 1.0)
    )


def test_clustering_uses_all_categories_at_high_cardinality(spark, tmp_path):
    """The five clusters share the 600 most frequent categories and differ only in their 300 rare ones."""
    rows = [
        (member, "1", f"common {category_id}", 1)
        for member in range(15)
        for category_id in range(600)
    ]
    rows += [
        (member, "1", f"rare {member % 5} {category_id}", 1)
        for member in range(15)
        for category_id in range(300)
    ]
    clusters_pdf = models.cluster_member_profiles(
        spark, write_expense_tables(tmp_path, rows)
    ).toPandas()
    assert sorted(clusters_pdf.groupby("cluster_id")[MEMBER_ID].agg(sorted)) == [
        [n, n + 5, n + 10] for n in range(5)
    ]
    assert clusters_pdf.distance.max() < 1e-6


def test_unrelated_categories_are_not_scored(spark, tmp_path):
    rows = (
        [(1, "7", "taxi", 10)] * 3
        + [(1, "8", "hotel", 10)]
        + [(1, f"9{n}", f"other {n}", 10) for n in range(200)]
    )
    expenses_df = exports.expenses(spark, write_expense_tables(tmp_path, rows))
    category.train(expenses_df, str(tmp_path / "model"))
    cases_df = expenses_df.where(col(SUPPLIER_ID) == "8").select(
        lit(0).alias("case"), category._model_inputs().alias("inputs")
    )
    scores_df = category.score_candidates(
        category.load(spark, str(tmp_path / "model")), cases_df
    )
    assert collect_sorted_rows(scores_df, "label") == [("hotel",), ("taxi",)]


@pytest.mark.parametrize("members", [1, 9])
def test_distance_is_zero_with_fewer_distinct_profiles_than_clusters(
    spark, tmp_path, members
):
    data_dir = write_expense_tables(
        tmp_path,
        [(member, "1", ["", "A", "B"][member % 3], 1) for member in range(members)]
        * 20,
    )
    clusters_df = models.cluster_member_profiles(spark, data_dir)
    assert collect_sorted_rows(clusters_df, MEMBER_ID, "distance") == [
        (member, 0.0) for member in range(members)
    ]


def test_injected_anomalies_rank_first(spark, tmp_path):
    rng = random.Random(0)
    amount_outliers = [(1, "taxi 0", "taxi", 900), (2, "hotel 1", "hotel", 9000)]
    normal_rows = [
        (
            rng.randrange(10),
            f"{category_name} {rng.randrange(3)}",
            category_name,
            rng.randint(price, 2 * price),
        )
        for category_name, price in [("taxi", 30), ("hotel", 600)] * 300
    ]
    ranked_df = models.expense_anomaly_scores(
        spark,
        write_expense_tables(
            tmp_path, [*amount_outliers, (3, "hotel 2", "taxi", 40), *normal_rows]
        ),
    )
    top_anomalies = ranked_df.orderBy("anomaly_rank").take(3)
    assert [row.cod_documento for row in top_anomalies] == [0, 1, 2]
    assert (
        top_anomalies[0].reason.startswith("high_for")
        and top_anomalies[2].reason == "rare_for_supplier"
    )


def test_every_expense_is_ranked_once(spark, awkward):
    ranked_rows = collect_sorted_rows(
        models.expense_anomaly_scores(spark, awkward), "anomaly_rank", "score"
    )
    ranks, scores = zip(*ranked_rows)
    assert list(ranks) == list(range(1, exports.expenses(spark, awkward).count() + 1))
    assert list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()


def test_detects_known_communities_despite_supplier_and_member_hubs(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (member, f"{member // 6}-{supplier}", "A", 100)
        for member in range(48)
        for supplier in rng.sample(range(10), 7)
    ]
    rows += [(member, "airline", "A", 50) for member in range(48)]
    rows += [(99, f"{community}-0", "A", 1) for community in range(8)]
    nodes_pdf = audits.member_communities(
        spark, write_expense_tables(tmp_path, rows)
    ).toPandas()

    members_pdf = nodes_pdf[nodes_pdf[MEMBER_ID] < 99]
    communities = sorted(members_pdf.groupby("community_id")[MEMBER_ID].agg(sorted))
    assert communities == [list(range(start, start + 6)) for start in range(0, 48, 6)]
    assert (
        members_pdf.inside_share.min() == pytest.approx(700 / 750)
        and members_pdf.cohesion.min() > 0.75
    )
    assert len(nodes_pdf) == 49 + len({row[1] for row in rows})


def test_exclusive_suppliers_do_not_affect_community_assignment(spark, tmp_path):
    rows = [
        (member, f"{member // 4}-{supplier}", "A", 1)
        for member in range(40)
        for supplier in range(4)
    ]
    rows += [
        (member, f"only {member}-{supplier}", "A", 1)
        for member in range(40)
        for supplier in range(6)
    ]
    members_pdf = (
        audits.member_communities(spark, write_expense_tables(tmp_path, rows))
        .where("node_type = 'member'")
        .toPandas()
    )
    assert sorted(members_pdf.groupby("community_id")[MEMBER_ID].agg(sorted)) == [
        [*range(n, n + 4)] for n in range(0, 40, 4)
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.predict_expense_category,
        models.predict_disallowance,
        models.cluster_member_profiles,
        models.expense_anomaly_scores,
        audits.member_communities,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
