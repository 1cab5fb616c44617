"""Pay statistics and predictions for job adverts, in thousands per month."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, get, lit, ln, split

from linemill.functions.numbers import digits_to_int
from linemill.operators.joins import skew_aware_join
from linemill.operators.ordering import exact_quantile, cumulative_value_counts
from linemill.runtime.scratch import Snapshot
from linemill.sources.layouts import Field, SplitLayout
from linemill.sources.lines import read_table

HOLDOUT_MODULUS = 5
_MAX_PLAUSIBLE_PAY = 1000
_FEATURE_GROUPS = (("experience",), ("job_role",), ("job_role", "experience"))


def _pay_bound_parser(index: int) -> Callable[[Column], Column]:
    return lambda pay_range: digits_to_int(get(split(pay_range, "-"), index))


ADVERT_LAYOUT = SplitLayout(
    [
        Field("job_role", 1),
        Field("experience", 2),
        Field("low", 3, _pay_bound_parser(0)),
        Field("high", 3, _pay_bound_parser(1)),
    ]
)


def parse_adverts(lines: DataFrame) -> DataFrame:
    """Parse well-formed adverts and add ``pay``, the midpoint of the advertised range."""
    pay = (col("low").cast("double") + col("high")) / 2
    return ADVERT_LAYOUT.records(lines).withColumn("pay", pay)


def compute_pay_quartiles(adverts: DataFrame) -> DataFrame:
    """Compute the exact quartiles of ``pay`` per experience level."""
    per_level = cumulative_value_counts(adverts, "pay", ["experience"]).groupBy(
        "experience"
    )
    return per_level.agg(
        F.sum("copies").alias("advert_count"),
        *(exact_quantile("pay", p / 100).alias(f"pay_p{p}") for p in (25, 50, 75)),
    )


@dataclass(frozen=True)
class PayModel:
    """Multiplicative model: base pay times factors for experience, role and their interaction.

    Each factor is fitted to the residuals of the previous ones and shrunk toward 1 for small
    samples. Values not seen in training get a factor of 1. Factors are stored as tables, so the
    model scales to any number of roles.
    """

    log_base: float
    log_factors: Sequence[tuple[Sequence[str], Snapshot]] = ()

    @classmethod
    def train(cls, adverts: DataFrame, prior_weight: float = 3.0) -> "PayModel":
        """Fit the model; ``prior_weight`` is the advert pseudocount that shrinks factors toward 1."""
        group_stats = Snapshot(
            adverts.groupBy("job_role", "experience").agg(
                count("*").alias("adverts"), F.sum(ln("pay")).alias("log_sum")
            ),
            log_base=expr("sum(log_sum) / sum(adverts)"),
        )
        residual_sum = F.sum(col("log_sum") - col("adverts") * ln("estimate"))
        log_factor = (residual_sum / (F.sum("adverts") + prior_weight)).alias(
            "log_factor"
        )
        model = cls(group_stats.metrics["log_base"] or 0.0)
        for keys in _FEATURE_GROUPS:
            factor_table = Snapshot(
                model.predict(group_stats.rows).groupBy(*keys).agg(log_factor)
            )
            model = cls(model.log_base, [*model.log_factors, (keys, factor_table)])
        return model

    def predict(self, adverts: DataFrame) -> DataFrame:
        """Add predicted pay as ``estimate``, using only ``job_role`` and ``experience``."""
        predictions = adverts.withColumn("estimate", exp(lit(self.log_base)))
        for keys, factor_table in self.log_factors:
            predictions = (
                skew_aware_join(predictions, factor_table, keys, "left")
                .withColumn("estimate", expr("estimate * exp(coalesce(log_factor, 0))"))
                .drop("log_factor")
            )
        return predictions


def predict_held_out_pay(adverts: DataFrame) -> DataFrame:
    """Predict pay for plausible adverts whose ``line_id`` is divisible by 5, training on the rest."""
    plausible = adverts.filter(
        col("low").between(1, col("high")) & (col("high") <= _MAX_PLAUSIBLE_PAY)
    ).select("line_id", "job_role", "experience", "pay")
    is_held_out = col("line_id") % HOLDOUT_MODULUS == 0
    model = PayModel.train(plausible.filter(~is_held_out))
    return model.predict(plausible.filter(is_held_out)).select(
        *plausible.columns, "estimate"
    )


def salary_quartiles_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact quartiles of advertised pay per experience level."""
    return compute_pay_quartiles(
        parse_adverts(read_table(spark, data_dir, "salary_lines"))
    )


def salary_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pay model on role and experience level, and predict pay for held-out adverts."""
    return predict_held_out_pay(
        parse_adverts(read_table(spark, data_dir, "salary_lines"))
    )
