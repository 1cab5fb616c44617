"""A sparse ensemble of interpretable rules, based on RuleFit (Friedman and Popescu, 2008).

Decision paths from shallow boosted trees become conjunctive rules. Lasso logistic regression
selects a small subset, which compiles to a single Spark column expression.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from linemill.llm.boosting import BoostedTrees, Condition, prior_log_odds, sigmoid

_NEWTON_STEPS = 30
_COORDINATE_DESCENT_SWEEPS = 10
_MIN_HESSIAN = 0.01


@dataclass(frozen=True)
class Rule:
    """A rule that adds ``weight`` to the log odds when all ``conditions`` hold."""

    conditions: tuple[Condition, ...]
    weight: float


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose inputs are rules over the named ``features``."""

    features: tuple[str, ...]
    bias: float
    rules: tuple[Rule, ...]

    @classmethod
    def fit(
        cls,
        feature_names: Sequence[str],
        features: np.ndarray,
        labels: np.ndarray,
        *,
        trees: int = 40,
        depth: int = 3,
        penalty: float = 0.001,
    ) -> RuleEnsemble:
        """Fit on a matrix with one column per feature. A larger ``penalty`` keeps fewer rules."""
        forest = BoostedTrees.fit(features, labels, trees=trees, depth=depth, rate=0.15)
        paths = {
            _simplify_conditions(path) for tree in forest.trees for path in tree.paths()
        }
        # Deduplicate rules that match the same rows, keeping the shortest.
        path_by_mask = {}
        for path in sorted(paths, key=lambda path: (len(path), path)):
            mask = np.all([condition.holds(features) for condition in path], axis=0)
            path_by_mask.setdefault(mask.tobytes(), path)
        if not path_by_mask:
            return cls(tuple(feature_names), prior_log_odds(labels), ())
        rule_matrix = np.column_stack(
            [np.frombuffer(mask, bool) for mask in path_by_mask]
        )
        bias, *weights = fit_lasso_logistic(rule_matrix, labels, penalty).tolist()
        rules = [
            Rule(*pair)
            for pair in zip(path_by_mask.values(), weights, strict=True)
            if pair[1]
        ]
        return cls(
            tuple(feature_names),
            bias,
            tuple(sorted(rules, key=lambda rule: -abs(rule.weight))),
        )

    def probability(self, values: Column) -> Column:
        """Return the probability of class 1, given a struct column with one field per feature."""
        log_odds = lit(self.bias)
        for rule in self.rules:
            predicates = (
                self._test(values, condition) for condition in rule.conditions
            )
            log_odds += when(reduce(operator.and_, predicates), rule.weight).otherwise(
                0.0
            )
        return 1 / (1 + exp(-log_odds))

    def describe(self) -> list[str]:
        """Return one line per rule, in descending order of absolute weight."""
        return [
            f"{rule.weight:+.2f} if "
            + " and ".join(map(self._wording, rule.conditions))
            for rule in self.rules
        ]

    def to_json(self) -> str:
        """Serialize the model to JSON so it can be stored alongside the data it filtered."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        """Deserialize a model produced by :meth:`to_json`."""
        payload = json.loads(text)
        rules = (
            Rule(
                tuple(Condition(**condition) for condition in rule["conditions"]),
                rule["weight"],
            )
            for rule in payload["rules"]
        )
        return cls(tuple(payload["features"]), payload["bias"], tuple(rules))

    def _test(self, values: Column, condition: Condition) -> Column:
        value = values[self.features[condition.feature]]
        return (
            value > condition.threshold
            if condition.above
            else value <= condition.threshold
        )

    def _wording(self, condition: Condition) -> str:
        op = ">" if condition.above else "<="
        return f"{self.features[condition.feature]} {op} {condition.threshold:.4g}"


def fit_lasso_logistic(
    inputs: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a lasso logistic regression and return the bias followed by the weights.

    Minimises the mean log loss plus ``penalty`` times the L1 norm of the weights. Each Newton
    step is solved by coordinate descent with soft thresholding.
    """
    design = np.column_stack([np.ones(len(inputs), inputs.dtype), inputs]).astype(
        np.float32
    )
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights.astype(np.float32))
        scaled = (
            design * np.sqrt(np.maximum(probs * (1 - probs), _MIN_HESSIAN))[:, None]
        )
        hessian = scaled.T @ scaled / len(design)
        neg_gradient = (
            design.T @ (labels - probs).astype(np.float32) / len(design)
        ).astype(float)
        for j in np.tile(
            np.flatnonzero(hessian.diagonal()), _COORDINATE_DESCENT_SWEEPS
        ):
            rho = neg_gradient[j] + hessian[j, j] * weights[j]
            new_weight = (
                np.sign(rho) * max(abs(rho) - (penalty if j else 0), 0) / hessian[j, j]
            )
            if new_weight != weights[j]:
                neg_gradient -= hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
    return weights


def _simplify_conditions(path: Sequence[Condition]) -> tuple[Condition, ...]:
    """Keep the last condition per feature and direction, since it implies the earlier ones."""
    return tuple(sorted({(cond.feature, cond.above): cond for cond in path}.values()))
