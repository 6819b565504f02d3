"""Salary analytics by location, job type and technology."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    expr,
    floor,
    percentile_approx,
    struct,
    when,
)

from offerlake.functions.measures import n_offers, total
from offerlake.functions.salary import is_plausible_salary
from offerlake.operators.current import (
    explode_technologies,
    explode_technologies_with_total,
)
from offerlake.operators.ranking import with_running_total
from offerlake.operators.skew import lookup_join
from offerlake.sources.scratch import materialize

BENCHMARK_GROUPS = ("specialization_general", "position_level", "contract_type")
QUARTILES = {"salary_p25": 0.25, "salary_median": 0.5, "salary_p75": 0.75}
DECILES = {"salary_p10": 0.1, "salary_p50": 0.5, "salary_p90": 0.9}


def salary_by_city_technology(offers: DataFrame) -> DataFrame:
    """Compute the mean monthly salary per city and required technology, excluding offers without a city."""
    valid_offers = offers.where(
        "salary_equiv_monthly IS NOT NULL AND location_city != ''"
    )
    grouped = explode_technologies(valid_offers).groupBy("location_city", "technology")
    return grouped.agg(n_offers(), avg("salary_equiv_monthly").alias("avg_salary"))


def salary_benchmarks(
    offers: DataFrame,
    group_cols: Sequence[str] = BENCHMARK_GROUPS,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact, linearly interpolated salary quantiles and the number of disclosed salaries per group.

    Spark's ``percentile`` collects all of a group's values in one task. To avoid that, each distinct salary is
    assigned a rank range, and each quantile is interpolated from the ranges containing its two adjacent ranks.
    """
    salary = col("salary_equiv_monthly")
    counts = offers.groupBy(struct(*group_cols).alias("group"), salary).agg(
        n_offers(), count(salary).alias("n_equal")
    )
    rank_ranges = with_running_total(
        counts, ["group"], [salary], col("n_equal")
    ).withColumnsRenamed({"weight_before": "n_lower", "total_weight": "n_salaries"})

    def get_salary_at_rank(rank: Column) -> Column:
        return F.max(
            when((rank - col("n_lower")).between(0, col("n_equal") - 1), salary)
        )

    def interpolate_quantile(probability: float) -> Column:
        rank = (col("n_salaries") - 1) * probability
        lower = get_salary_at_rank(floor(rank))
        upper = get_salary_at_rank(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    quantile_cols = (
        interpolate_quantile(probability).alias(name)
        for name, probability in quantiles.items()
    )
    benchmarks = rank_ranges.groupBy("group", "n_salaries").agg(
        total("n_offers"), *quantile_cols
    )
    return benchmarks.select("group.*", "n_offers", "n_salaries", *quantiles)


def approx_salary_quantiles(
    offers: DataFrame, quantiles: Mapping[str, float] = DECILES, accuracy: int = 1_000
) -> DataFrame:
    """Estimate salary quantiles per required technology using mergeable sketches, with rank error 1/accuracy."""
    estimates = percentile_approx(
        "salary_equiv_monthly", list(quantiles.values()), accuracy
    )
    tags = explode_technologies(offers.where("salary_equiv_monthly IS NOT NULL"))
    summary = tags.groupBy("technology").agg(
        count("*").alias("n_salaries"), estimates.alias("estimates")
    )
    quantile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return summary.select("technology", "n_salaries", *quantile_cols)


def technology_premium(offers: DataFrame) -> DataFrame:
    """Compute each technology's mean salary and ``pay_index`` versus offers of the same level and contract type."""
    salary = col("salary_equiv_monthly")
    salary_totals = materialize(
        explode_technologies_with_total(offers.where(is_plausible_salary(salary)))
        .groupBy(struct("position_level", "contract_type").alias("peers"), "technology")
        .agg(n_offers(), F.sum(salary).alias("salary_sum"))
    )
    peer_means = salary_totals.where("technology IS NULL").selectExpr(
        "peers", "salary_sum / n_offers AS peer_salary"
    )
    return (
        lookup_join(
            salary_totals.where("technology IS NOT NULL"),
            peer_means,
            ["peers"],
            spread_by=["technology"],
        )
        .groupBy("technology")
        .agg(
            total("n_offers"),
            expr("sum(salary_sum) / sum(n_offers) AS avg_salary"),
            expr("sum(salary_sum / peer_salary) / sum(n_offers) AS pay_index"),
        )
    )
