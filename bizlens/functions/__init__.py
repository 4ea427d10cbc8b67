"""Column-level helpers: rounding, ratios, labels, dates and statistics."""

from bizlens.functions.columns import (cents, count_when, half_up_div,
                                       label_when, mean_money, month_start,
                                       norm_lower, norm_upper, pct,
                                       pct_or_zero, ratio, ratio_round, rnd, sum_money,
                                       sum_when)

__all__ = ["cents", "half_up_div", "mean_money", "sum_money", "count_when", "label_when", "month_start", "norm_lower",
           "norm_upper", "pct", "pct_or_zero", "ratio", "ratio_round", "rnd", "sum_when"]
