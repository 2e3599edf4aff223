"""Every job with reference SQL returns the same rows as the SQL, on several inputs."""

import pytest

from parcelstat.operators.trees import ModelError
from parcelstat.plans import analysis, frozen, quality, requests
from parcelstat.plans.reference_sql import reference_sql
from tests.helpers import duckdb_over, rows_of

# Jobs that evaluate the stored tree model; the odd copy of the tables holds a
# broken node table (missing children, leaves without values), which must be refused.
MODEL_JOBS = {
    "predict_proba_frozen", "roc_auc_frozen", "roc_curve_frozen", "confusion_at_threshold",
    "calibration_by_decile", "score_orders_from_tables", "high_risk_orders_top_k", "risk_by_state",
    "risk_drift_by_month",
}

JOBS = {
    "cleaned_orders": analysis.cleaned_orders,
    "cleaned_products": analysis.cleaned_products,
    "review_delay_pairs": analysis.review_delay_pairs,
    "cohort_score_means": analysis.cohort_score_means,
    "order_rollup": analysis.order_rollup,
    "training_table": analysis.training_table,
    "dataset_shape": analysis.dataset_shape,
    "score_distribution_by_cohort": analysis.score_distribution_by_cohort,
    "low_rating_rate_by_deviation": analysis.low_rating_rate_by_deviation,
    "delay_impact_by_month": analysis.delay_impact_by_month,
    "delay_effect_size": analysis.delay_effect_size,
    "late_rate_by_seller": analysis.late_rate_by_seller,
    "late_rate_by_category": analysis.late_rate_by_category,
    "repeat_purchase_after_delay": analysis.repeat_purchase_after_delay,
    "repeat_rate_by_state": analysis.repeat_rate_by_state,
    "low_rating_rate_by_freight_share": analysis.low_rating_rate_by_freight_share,
    "holdout_split": frozen.holdout_split,
    "ordered_holdout_split": frozen.ordered_holdout_split,
    "label_balance_by_split": frozen.label_balance_by_split,
    "feature_profile": analysis.feature_profile,
    "predict_proba_frozen": frozen.predict_proba_frozen,
    "roc_auc_frozen": frozen.roc_auc_frozen,
    "roc_curve_frozen": frozen.roc_curve_frozen,
    "confusion_at_threshold": frozen.confusion_at_threshold,
    "calibration_by_decile": frozen.calibration_by_decile,
    "score_orders_from_tables": frozen.score_orders_from_tables,
    "high_risk_orders_top_k": frozen.high_risk_orders_top_k,
    "risk_by_state": frozen.risk_by_state,
    "risk_drift_by_month": frozen.risk_drift_by_month,
    "category_translation_gaps": quality.category_translation_gaps,
    "product_attribute_nulls": quality.product_attribute_nulls,
    "order_status_profile": quality.order_status_profile,
    "multi_review_orders": quality.multi_review_orders,
    "reused_review_ids": quality.reused_review_ids,
    "orphan_order_lines": quality.orphan_order_lines,
    "delivery_anomalies": quality.delivery_anomalies,
    "late_request_report": requests.late_request_report,
}


def test_every_reference_sql_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    if folder == "odd" and name in MODEL_JOBS:
        with pytest.raises(ModelError):
            JOBS[name](spark, data_dir)
        return
    con = duckdb_over(data_dir)
    cursor = con.execute(reference_sql()[name])
    expected_cols = [c[0] for c in cursor.description]
    expected = rows_of(cursor.fetchall())
    df = JOBS[name](spark, data_dir)
    assert df.columns == expected_cols
    assert rows_of(df.collect()) == expected
