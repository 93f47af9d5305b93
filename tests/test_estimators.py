"""Both models as pipeline stages: fitted, saved, loaded, and fitted for several penalties at once."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from patronage.operators import bgnbd, gamma_gamma
from patronage.operators.estimators import BgNbd, BgNbdModel, GammaGamma
from patronage.operators.features import cltv_features
from patronage.plans.predictive import calibration_holdout_features, tune_purchase_penalty
from patronage.sources.tables import read_channel_orders, read_customer_channels


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return cltv_features(read_customer_channels(spark, f"{data_dir}/sf0.001")).persist()


def test_pipeline_scores_the_same_after_loading(features, scratch):
    pipeline = Pipeline(stages=[BgNbd(weeks=[1.0, 12.0]), GammaGamma(expectedSpendCol="spend")])
    pipeline.write().save(f"{scratch}/pipeline")
    model = Pipeline.load(f"{scratch}/pipeline").fit(features)
    model.write().save(f"{scratch}/model")
    scored = [m.transform(features).orderBy("customer_id", "frequency").collect() for m in (model, PipelineModel.load(f"{scratch}/model"))]
    assert scored[0] == scored[1]
    purchases, spend = model.stages
    (bg, outcome), (gg, _) = bgnbd.fit(features), gamma_gamma.fit(features)
    assert np.allclose([purchases.params_.r, purchases.params_.alpha], [bg.r, bg.alpha]) and np.isclose(spend.params_.v, gg.v)
    assert purchases.getOrDefault("rows") == outcome.rows and purchases.getOrDefault("converged")
    new = ["expected_purchases_1", "expected_purchases_12", "probability_alive", "spend"]
    assert model.transform(features).columns == features.columns + new


def test_several_penalties_in_the_same_passes(features):
    stage = BgNbd(frequencyCol="frequency")
    models = stage.fit(features, [{stage.penalty: p} for p in (0.0001, 0.1)])
    for penalty, model in zip((0.0001, 0.1), models):
        alone, _ = bgnbd.fit(features, penalizer=penalty)
        assert isinstance(model, BgNbdModel) and np.allclose([model.params_.r, model.params_.b], [alone.r, alone.b], rtol=1e-6)
    assert models[0].params_.b > models[1].params_.b


def test_no_usable_customer(features, scratch):
    model = BgNbd().fit(features.where("false"))
    model.write().save(f"{scratch}/empty")
    assert np.isnan(BgNbdModel.load(f"{scratch}/empty").params_.r) and not model.getOrDefault("converged")


def test_tuned_penalty(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    calibration, _ = calibration_holdout_features(read_customer_channels(spark, tables), read_channel_orders(spark, tables))
    rows = {r.penalty: r for r in tune_purchase_penalty(calibration.persist(), f"{scratch}/model", [0.1, 0.001]).collect()}
    (best,) = [r for r in rows.values() if r.best]
    assert best.rmse == min(r.rmse for r in rows.values()) and len({r.actual_mean for r in rows.values()}) == 1
    assert np.isclose(rows[0.001].alpha, bgnbd.fit(calibration)[0].alpha, rtol=1e-6)
    scored = BgNbdModel.load(f"{scratch}/model").transform(calibration).where("predicted_12 IS NOT NULL").collect()
    assert np.isclose(np.mean([r.predicted_12 for r in scored]), best.predicted_mean)
    assert np.isclose(np.sqrt(np.mean([(r.predicted_12 - r.holdout_orders) ** 2 for r in scored])), best.rmse)


def test_tuning_without_customers(spark, scratch):
    schema = "frequency double, recency_cltv_week double, T_weekly double, monetary_cltv_avg double, holdout_orders long"
    rows = tune_purchase_penalty(spark.createDataFrame([], schema), f"{scratch}/model").collect()
    assert len(rows) == 4 and not any(r.best for r in rows)
