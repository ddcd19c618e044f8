import math

import pytest
from siftline.plans import subscribers


def test_feature_screening_detects_known_churn_drivers(spark, sample_dir):
    results = subscribers.churn_feature_screening(spark, sample_dir).collect()
    significant_features = {
        row.feature for row in results if row.significant and row.p_value < 1e-3
    }
    assert significant_features >= {"contract", "monthly_charges", "tenure_months"}
    assert "gender" not in significant_features
