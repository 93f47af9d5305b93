"""Penalised maximum likelihood on Spark.

The objective is ``-mean(log-likelihood) + penalty`` over the logs of the
parameters (so every parameter stays positive). A model states its log-likelihood
and the first and second derivatives in two parts. What depends on a customer's dates and
spend is a column expression; each iteration is one Spark job that sums it, with partial
sums in every task, and the driver gets one short row per model. The gamma
functions depend on the purchase count alone, so they are evaluated once for each different
count. Of n purchases in total there are fewer than sqrt(2 n) different counts. The driver then takes a
damped Newton (Levenberg-Marquardt) step. Rows carry a weight, so equal inputs may be given as one row.
"""

from __future__ import annotations

import itertools
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_BOUND = 30.0


@dataclass(frozen=True)
class FitOutcome:
    params: tuple[float, ...]
    objective: float
    rows: int
    iterations: int
    converged: bool


def weighted_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct input tuples with their row counts."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("_w"))


@dataclass
class Problem:
    """One penalised likelihood to minimise over the rows of a shared table with purchase counts ``x``.

    The log-likelihood is called ``value``, its derivatives ``d_<name>``, and second derivatives
    ``d_<name>_<name>``, in the order of ``names``, the parameters; those that are left out are 0.
    ``terms`` lists columns in groups, each made from the ones before; the last group has the part of
    all these that depends on the row. ``by_count`` gives the other part for an array of counts and the parameters.
    ``penalizer`` weighs the sum of the squared parameters. Rows of ``weight`` 0 are left out.
    """

    names: Sequence[str]
    terms: Sequence[dict[str, Column]]
    by_count: Callable[..., dict[str, np.ndarray]]
    penalizer: float
    theta0: Sequence[float]
    weight: str = "_w"

    def sums(self) -> list[str]:
        """Names of the value, the derivatives and the second derivatives."""
        pairs = itertools.combinations_with_replacement(self.names, 2)
        return ["value", *(f"d_{n}" for n in self.names), *(f"d_{a}_{b}" for a, b in pairs)]


def likelihood_sums(rows: DataFrame, problems: Sequence[Problem], params: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Weighted sums of every problem's row terms at its parameters, in one Spark job."""
    branches = []
    for k, (problem, at) in enumerate(zip(problems, params)):
        # Parameters come as a column, so that Spark compiles the same expressions once for all iterations.
        point = F.struct(*[F.lit(float(v)).alias(n) for n, v in zip(problem.names, at)])
        made = rows.where(F.col(problem.weight) > 0).withColumn("_at", F.explode(F.array(point))).select("*", "_at.*")
        for group in problem.terms:
            made = made.withColumns(group)
        sums = [F.sum(F.col(problem.weight) * F.col(n)) if n in group else F.lit(0.0) for n in problem.sums()]
        branches.append(made.agg(F.array(*sums).alias("sums")).select(F.lit(k).alias("k"), "sums"))
    found = {row["k"]: row["sums"] for row in reduce(DataFrame.union, branches).collect()}
    return [np.array([np.nan if v is None else v for v in found[k]], dtype=float) for k in range(len(problems))]


def count_sums(problem: Problem, counts: np.ndarray, weights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Weighted sums of what depends on the purchase count alone."""
    found = problem.by_count(counts, *at)
    return np.array([np.sum(weights * found.get(n, 0.0)) for n in problem.sums()])


class _Search:
    """Levenberg-Marquardt state of one problem between passes."""

    def __init__(self, problem: Problem, counts: np.ndarray, weights: np.ndarray, max_iter: int, tol: float):
        self.problem, self.counts, self.weights, self.max_iter, self.tol = problem, counts, weights, max_iter, tol
        self.total = float(weights.sum())
        self.theta = np.asarray(problem.theta0, dtype=float)
        self.trial = self.theta
        self.f0 = self.g = self.H = None
        self.lam, self.it, self.done, self.converged = 1e-4, 0, self.total == 0, False

    def params(self) -> np.ndarray:
        return np.exp(self.trial)

    def _derive(self, sums: np.ndarray):
        """Objective, gradient and Hessian over the logs of the parameters."""
        at, k = self.params(), len(self.trial)
        mean = (sums + count_sums(self.problem, self.counts, self.weights, at)) / self.total
        slope = -mean[1 : k + 1] * at
        second = np.zeros((k, k))
        second[np.triu_indices(k)] = -mean[k + 1 :]
        second = (second + np.triu(second, 1).T) * np.outer(at, at)
        square = self.problem.penalizer * at**2
        f = -mean[0] + square.sum()
        return (f if np.isfinite(f) else np.inf), slope + 2 * square, second + np.diag(slope + 4 * square)

    def update(self, sums: np.ndarray) -> None:
        f1, g1, H1 = self._derive(sums)
        if self.f0 is None:
            self.theta, self.f0, self.g, self.H = self.trial, f1, g1, H1
        else:
            self.it += 1
            if np.isfinite(f1) and f1 <= self.f0:
                small = np.max(np.abs(self.trial - self.theta)) < 1e-9 or (self.f0 - f1) <= self.tol * max(1.0, abs(self.f0))
                self.theta, self.f0, self.g, self.H = self.trial, f1, g1, H1
                self.lam = max(self.lam / 10, 1e-12)
                if small and np.max(np.abs(self.g)) < 1e-6:
                    self.done = self.converged = True
                    return
            else:
                self.lam *= 10
        if self.it >= self.max_iter or self.lam >= 1e12:
            self.done = True
            self.converged = bool(np.max(np.abs(self.g)) < 1e-7)
            return
        if self._newton_gain() <= self.tol * max(1.0, abs(self.f0)):
            self.done = self.converged = True
            return
        self._propose()

    def _newton_gain(self) -> float:
        """Objective decrease the undamped Newton step predicts (inf where H is not positive definite).

        Once it is below the tolerance no step can improve the fit by more than
        rounding, so the search stops without spending another pass on it.
        """
        try:
            L = np.linalg.cholesky(self.H)
        except np.linalg.LinAlgError:
            return float("inf")
        z = np.linalg.solve(L, self.g)
        gain = 0.5 * float(z @ z)
        return gain if np.isfinite(gain) else float("inf")

    def _propose(self) -> None:
        step = None
        while self.lam < 1e12:
            A = self.H + self.lam * np.eye(len(self.theta)) * max(1.0, float(np.max(np.abs(np.diag(self.H)))))
            try:
                np.linalg.cholesky(A)
                step = -np.linalg.solve(A, self.g)
                break
            except np.linalg.LinAlgError:
                self.lam *= 10
        if step is None or not np.all(np.isfinite(step)):
            self.done = True
            self.converged = bool(np.max(np.abs(self.g)) < 1e-7)
            return
        norm = float(np.max(np.abs(step)))
        if norm > 3.0:
            step *= 3.0 / norm
        self.trial = np.clip(self.theta + step, -LOG_BOUND, LOG_BOUND)

    def outcome(self) -> FitOutcome:
        if self.total == 0:
            return FitOutcome(tuple(float("nan") for _ in self.theta), float("nan"), 0, 0, False)
        return FitOutcome(tuple(np.exp(self.theta).tolist()), float(self.f0), int(round(self.total)), self.it, self.converged)


def minimize_many(
    rows: DataFrame, problems: Sequence[Problem], *, max_iter: int = 200, tol: float = 1e-12
) -> list[FitOutcome]:
    """Minimise ``-sum(w * ll) / sum(w) + penalizer * sum(exp(theta) ** 2)`` for each problem.

    All problems share each pass over ``rows``, so fitting several models
    costs as many Spark jobs as the slowest of them needs.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seen = rows.groupBy("x").agg(*[F.sum(p.weight).alias(f"w{i}") for i, p in enumerate(problems)]).collect()
        searches = []
        for i, p in enumerate(problems):
            used = [(r["x"], r[f"w{i}"]) for r in seen if r[f"w{i}"]]
            counts, weights = np.array(used, dtype=float).reshape(-1, 2).T
            searches.append(_Search(p, counts, weights, max_iter, tol))
        while True:
            active = [s for s in searches if not s.done]
            if not active:
                break
            sums = likelihood_sums(rows, [s.problem for s in active], [s.params() for s in active])
            for s, total in zip(active, sums):
                s.update(total)
        outcomes = [s.outcome() for s in searches]
        for outcome in outcomes:
            if outcome.rows and not outcome.converged:
                warnings.warn(f"a fit stopped after {outcome.iterations} passes without converging; its parameters may be off")
        return outcomes
    finally:
        rows.unpersist()
