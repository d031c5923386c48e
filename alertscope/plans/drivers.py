"""Which groups of transactions moved the weekly adjusted alert rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.config import ReportConfig
from alertscope.functions import tiers
from alertscope.plans import relations as R
from alertscope.plans import reports as RP
from alertscope.sources.tables import MonitoringInputs

CELL = ("tier", "txn_type", "band")
PLACES = 6


def _percent(num: int, den: int) -> float:
    """100 * num / den, half away from zero; whole numbers of any size keep it exact."""
    rounded = (2 * abs(num) * 10 ** (PLACES + 2) + abs(den)) // (2 * abs(den))
    return (-1 if (num < 0) != (den < 0) and rounded else 1) * rounded / 10 ** PLACES


def rate_effects(n: int, adj: int, n0: int, adj0: int, all_n: int, all_n0: int, all_adj0: int) -> tuple[float, float]:
    """How much a cell moved the overall rate by its changed share of transactions, and by its changed rate.

    ``n`` and ``adj`` are the cell's transactions and adjusted alerts, 0 marks the
    week before, and ``all`` the sums over all cells.  A cell that is new has the
    overall rate of the week before as its earlier rate.

    This is the definition for single cells; ``effect_columns`` has the same for tables.
    """
    before, of = (adj0, n0) if n0 else (all_adj0, all_n0)
    mix = _percent((n * all_n0 - n0 * all_n) * (before * all_n0 - all_adj0 * of), all_n * all_n0 * of * all_n0)
    return mix, _percent(adj * of - n * before, all_n * of)


def _percent_sql(a: str, b: str, c: str = "1", d: str = "1") -> str:
    """100 * a * c / (b * d) as ``_percent`` rounds it.

    Divided by one factor after the other, so that no product is longer than 4 * b * d.
    Decimals hold that for weeks of up to a billion transactions.
    """
    x, y, scale = f"abs({a})", f"abs({c})", f"{10 ** (PLACES + 2)}BD"
    first, rest = f"({x} * {scale} div {b})", f"({x} * {scale} % {b})"
    second, left = f"({first} * {y} div {d})", f"({first} * {y} % {d})"
    twice, whole = f"(2BD * ({left} * {b} + {rest} * {y}))", f"({b} * {d})"
    rounded = f"({second} + if({twice} >= {whole}, 1, 0) + if({twice} >= 3BD * {whole}, 1, 0))"
    return f"cast(if(({a} < 0) != ({c} < 0), -1, 1) * {rounded} as double) / {10 ** PLACES}D"


def effect_columns(cells: DataFrame) -> DataFrame:
    """``cells`` with mix_effect and rate_effect."""
    names = {"n": "txns", "adj": "adj_alerts", "n0": "prev_txns", "adj0": "prev_adj_alerts",
             "all_n": "all_txns", "all_n0": "all_prev_txns", "all_adj0": "all_prev_adj_alerts"}
    v = {k: f"cast({c} as decimal(19, 0))" for k, c in names.items()}
    before, of = (f"if(prev_txns > 0, {v[k]}, {v['all_' + k]})" for k in ("adj0", "n0"))
    parts = {"_share": f"{v['n']} * {v['all_n0']} - {v['n0']} * {v['all_n']}", "_shares": f"{v['all_n']} * {v['all_n0']}",
             "_rate": f"{before} * {v['all_n0']} - {v['all_adj0']} * {of}", "_rates": f"{of} * {v['all_n0']}",
             "_change": f"{v['adj']} * {of} - {v['n']} * {before}", "_changes": f"{v['all_n']} * {of}"}
    return (cells.withColumns({k: F.expr(f"cast({e} as decimal(38, 0))") for k, e in parts.items()})
            .withColumns({"mix_effect": F.expr(_percent_sql("_share", "_shares", "_rate", "_rates")),
                          "rate_effect": F.expr(_percent_sql("_change", "_changes"))})
            .drop(*parts))


def alert_rate_drivers(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The change of the weekly adjusted alert rate, split into effects of mix and rate.

    One row per week and cell (tier, transaction type and amount band) with rows in
    the week or the one before.  A week's effects add up to its change in rate.
    """
    base = R.eligible_base(inputs.txns, inputs.test_accounts, cfg.trailing_start, cfg.as_of)
    cells = RP.tiered_partials(base.withColumn("band", tiers.amount_band(RP.amount(), cfg.band_edges)), inputs.segments,
                               ["week_start", "txn_type", "band"], [F.count("*").alias("n"), F.count_if(RP.adjusted_alert()).alias("adj")])
    cells = cells.groupBy("week_start", *CELL).agg(F.sum("n").alias("txns"), F.sum("adj").alias("adj_alerts"))
    earlier = cells.select(F.date_add("week_start", 7).alias("week_start"), *CELL, F.col("txns").alias("prev_txns"),
                           F.col("adj_alerts").alias("prev_adj_alerts"))
    counts = ("txns", "adj_alerts", "prev_txns", "prev_adj_alerts")
    both = cells.join(earlier, ["week_start", *CELL], "full").na.fill(0, list(counts))
    weeks = both.groupBy("week_start").agg(*[F.sum(c).alias(f"all_{c}") for c in counts]).where("all_txns > 0 and all_prev_txns > 0")
    return effect_columns(both.join(weeks, "week_start")).select("week_start", *CELL, *counts, "mix_effect", "rate_effect")
