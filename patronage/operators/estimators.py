"""The purchase and spend models as stages of a ``pyspark.ml`` pipeline.

``BgNbd`` and ``GammaGamma`` are fitted with ``fit`` and give models that add forecast columns with
``transform``. Stages and models are saved and loaded like any other, alone
or within a ``Pipeline``. Several penalties are fitted together: ``fit(df, [{stage.penalty: p} for
p in ...])``, and so a ``CrossValidator``, reads the customers once per iteration for all of them.

    from pyspark.ml import Pipeline
    model = Pipeline(stages=[BgNbd(weeks=[12.0]), GammaGamma()]).fit(features)
    model.write().save("/models/customers")
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators import bgnbd, fitting, gamma_gamma

_NUMBER, _TEXT = TypeConverters.toFloat, TypeConverters.toString


def _param(name: str, doc: str, kind: Any) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=kind)


class _Fitted(Params):
    """How a fit went."""

    rows = _param("rows", "customers used in the fit", TypeConverters.toInt)
    objective = _param("objective", "penalised mean negative log-likelihood at the optimum", _NUMBER)
    iterations = _param("iterations", "iterations of the search", TypeConverters.toInt)
    converged = _param("converged", "whether the search ended at an optimum", TypeConverters.toBoolean)

    def _take(self, source: Params, outcome: fitting.FitOutcome, values: dict[str, float]) -> Any:
        """This model with the columns of the stage that it was fitted by, and what the fit found."""
        source._copyValues(self)
        return self._set(
            **values, rows=outcome.rows, objective=outcome.objective, iterations=outcome.iterations, converged=outcome.converged
        )


class _PurchaseColumns(Params):
    frequencyCol = _param("frequencyCol", "column with the number of purchases", _TEXT)
    recencyCol = _param("recencyCol", "column with the weeks from first to last purchase", _TEXT)
    ageCol = _param("ageCol", "column with the weeks since the first purchase", _TEXT)
    weeks = _param("weeks", "horizons of the forecasts, in weeks", TypeConverters.toListFloat)
    forecastPrefix = _param("forecastPrefix", "start of the forecast columns' names; the weeks follow", _TEXT)
    aliveCol = _param("aliveCol", "output column with the probability of still being a customer", _TEXT)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            frequencyCol="frequency", recencyCol="recency_cltv_week", ageCol="T_weekly",
            weeks=[12.0, 24.0], forecastPrefix="expected_purchases_", aliveCol="probability_alive",
        )

    def _inputs(self) -> list[str]:
        return [self.getOrDefault(p) for p in (self.frequencyCol, self.recencyCol, self.ageCol)]


class _SpendColumns(Params):
    frequencyCol = _param("frequencyCol", "column with the number of orders", _TEXT)
    spendCol = _param("spendCol", "column with the average spend per order", _TEXT)
    expectedSpendCol = _param("expectedSpendCol", "output column with the expected spend of a future order", _TEXT)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(frequencyCol="frequency", spendCol="monetary_cltv_avg", expectedSpendCol="expected_order_value")

    def _inputs(self) -> list[str]:
        return [self.getOrDefault(p) for p in (self.frequencyCol, self.spendCol)]


class _LikelihoodEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """An estimator whose variants share every pass over the data."""

    penalty = _param("penalty", "weight of the squared parameters in the objective", _NUMBER)

    def _fit_variants(self, dataset: DataFrame, variants: Sequence[Any]) -> list[Model]:
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> Model:
        return self._fit_variants(dataset, [self])[0]

    def fitMultiple(self, dataset: DataFrame, paramMaps: Sequence[dict[Param, Any]]) -> Iterator[tuple[int, Model]]:
        variants = [self.copy(extra) for extra in paramMaps]
        if len({tuple(v._inputs()) for v in variants}) > 1:
            return enumerate(v.fit(dataset) for v in variants)
        return enumerate(self._fit_variants(dataset, variants))


class BgNbdModel(_PurchaseColumns, _Fitted, Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted BG/NBD model; adds a forecast for each horizon and the probability of still being a customer."""

    r = _param("r", "shape of the purchase rates", _NUMBER)
    alpha = _param("alpha", "rate of the purchase rates, in weeks", _NUMBER)
    a = _param("a", "first shape of the dropout probabilities", _NUMBER)
    b = _param("b", "second shape of the dropout probabilities", _NUMBER)

    @property
    def params_(self) -> bgnbd.BgNbdParams:
        return bgnbd.BgNbdParams(*(self.getOrDefault(p) for p in (self.r, self.alpha, self.a, self.b)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = self._inputs()
        horizons = {f"{self.getOrDefault(self.forecastPrefix)}{w:g}": w for w in self.getOrDefault(self.weeks)}
        alive = bgnbd.probability_alive(self.params_, *map(F.col, inputs))
        return bgnbd.purchase_forecasts(dataset, self.params_, horizons, *inputs).withColumn(self.getOrDefault(self.aliveCol), alive)


class BgNbd(_PurchaseColumns, _LikelihoodEstimator):
    """Fits the BG/NBD purchase model; rows outside its domain are left out."""

    @keyword_only
    def __init__(self, *, penalty: float = bgnbd.DEFAULT_PENALIZER, weeks: list[float] | None = None, **columns: str) -> None:
        super().__init__()
        self._setDefault(penalty=bgnbd.DEFAULT_PENALIZER)
        self._set(**self._input_kwargs)

    def _fit_variants(self, dataset: DataFrame, variants: Sequence[BgNbd]) -> list[BgNbdModel]:
        found = bgnbd.fit_many(dataset, [v.getOrDefault(v.penalty) for v in variants], *variants[0]._inputs())
        return [
            BgNbdModel()._take(v, outcome, {"r": at.r, "alpha": at.alpha, "a": at.a, "b": at.b}) for v, (at, outcome) in zip(variants, found)
        ]


class GammaGammaModel(_SpendColumns, _Fitted, Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted Gamma-Gamma model; adds the expected spend of a future order."""

    p = _param("p", "shape of the spend of single orders", _NUMBER)
    q = _param("q", "shape of the customers' scales", _NUMBER)
    v = _param("v", "rate of the customers' scales", _NUMBER)

    @property
    def params_(self) -> gamma_gamma.GammaGammaParams:
        return gamma_gamma.GammaGammaParams(*(self.getOrDefault(p) for p in (self.p, self.q, self.v)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = gamma_gamma.expected_average_value(self.params_, *map(F.col, self._inputs()))
        return dataset.withColumn(self.getOrDefault(self.expectedSpendCol), value)


class GammaGamma(_SpendColumns, _LikelihoodEstimator):
    """Fits the Gamma-Gamma spend model; rows without orders or spend are left out."""

    @keyword_only
    def __init__(self, *, penalty: float = gamma_gamma.DEFAULT_PENALIZER, **columns: str) -> None:
        super().__init__()
        self._setDefault(penalty=gamma_gamma.DEFAULT_PENALIZER)
        self._set(**self._input_kwargs)

    def _fit_variants(self, dataset: DataFrame, variants: Sequence[GammaGamma]) -> list[GammaGammaModel]:
        found = gamma_gamma.fit_many(dataset, [v.getOrDefault(v.penalty) for v in variants], *variants[0]._inputs())
        return [GammaGammaModel()._take(v, outcome, {"p": at.p, "q": at.q, "v": at.v}) for v, (at, outcome) in zip(variants, found)]
