"""Backtest a proposed ranking against the current one on historical data.

Both rankings produce lists for the same people and hourly windows. A recommendation is a *hit* if
the two people interact within the following horizon, which neither ranking can see. Horizons
overlap and behavior is correlated over time, so one person's lists are not independent: the
standard error of the gain is clustered by person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.time import DAY, window_start
from threadmill.operators.activity import sum_columns
from threadmill.operators.group_search import PAIR_KEY
from threadmill.operators.joins import union_all
from threadmill.operators.recommend import Audience, RecentInteractions

VARIANTS = ("current", "proposed")
HIT_COLUMNS = tuple(f"{variant}_hits" for variant in VARIANTS)

_HIT_RATE_EXPRS = tuple(
    f"try_divide(sum({variant}_hits), sum(shown)) AS {variant}_hit_rate"
    for variant in VARIANTS
)


def list_outcomes(
    current: DataFrame,
    proposed: DataFrame,
    audience: Audience,
    interactions: RecentInteractions,
) -> DataFrame:
    """Count the hits in two equal-length candidate lists per window and target person.

    ``shown`` is the list length, and ``replaced`` counts the current entries that are missing from
    the ``proposed`` list. Order within a list is ignored.
    """
    entry_keys = ["window_end", *PAIR_KEY]
    future_contacts = interactions.contacts_afterwards(
        audience.seekers, audience.candidates
    )
    sources = {"current": current, "proposed": proposed, "met": future_contacts}
    flagged_dfs = (
        df.select(*entry_keys, F.lit(True).alias(f"is_{name}"))
        for name, df in sources.items()
    )
    flags = (F.expr(f"count(is_{name}) > 0 AS is_{name}") for name in sources)
    entries = (
        union_all(flagged_dfs)
        .groupBy(entry_keys)
        .agg(*flags)
        .filter("is_current OR is_proposed")
    )
    return entries.groupBy("window_end", "person_id").agg(
        F.count_if("is_current").alias("shown"),
        F.expr("count_if(NOT is_proposed) AS replaced"),
        *(
            F.expr(f"count_if(is_{variant} AND is_met) AS {variant}_hits")
            for variant in VARIANTS
        ),
    )


def summarize_by_day(outcomes: DataFrame) -> DataFrame:
    """Return both hit rates and the proposed ranking's wins and losses per UTC day."""
    return outcomes.groupBy(window_start("window_end", DAY).alias("day_start")).agg(
        F.count("*").alias("lists"),
        *sum_columns("shown", "replaced", *HIT_COLUMNS),
        F.expr("count_if(proposed_hits > current_hits) AS wins"),
        F.expr("count_if(proposed_hits < current_hits) AS losses"),
        *map(F.expr, _HIT_RATE_EXPRS),
    )


def summarize_overall(outcomes: DataFrame) -> dict[str, float | None]:
    """Return both hit rates over all ``people``, and the ``gain`` with its ``standard_error``.

    The rates are None if there are no lists. The standard error is None with fewer than two people.
    """
    per_person = outcomes.groupBy("person_id").agg(*sum_columns("shown", *HIT_COLUMNS))
    gain = "try_divide(sum(more), sum(shown))"
    # Variance of the per-person residual (more - gain * shown), expanded to compute it in one pass.
    variance = f"var_samp(more) - 2 * {gain} * covar_samp(more, shown) + pow({gain}, 2) * var_samp(shown)"
    totals = per_person.selectExpr(
        "*", "proposed_hits - current_hits AS more"
    ).selectExpr(
        "count(*) AS people",
        *_HIT_RATE_EXPRS,
        f"{gain} AS gain",
        f"try_divide(sqrt(count(*) * abs({variance})), sum(shown)) AS standard_error",
    )
    return totals.first().asDict()
