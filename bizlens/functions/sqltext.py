"""SQL text fragments that state, for DuckDB, the same exact arithmetic as
the Column helpers: money in whole cents and integer ratios rounded half
away from zero."""


def cents(c: str) -> str:
    return f"CAST(round({c} * 100) AS BIGINT)"


def half_up_div(a: str, b: str) -> str:
    a, b = f"CAST({a} AS HUGEINT)", f"CAST({b} AS HUGEINT)"
    return (f"(CASE WHEN {b} = 0 THEN NULL WHEN {a} >= 0 THEN (2 * {a} + {b}) // (2 * {b}) "
            f"ELSE -((-2 * {a} + {b}) // (2 * {b})) END)")


def pct(num: str, den: str, digits: int) -> str:
    """round(100 * num / den, digits) for non-negative integers, exact."""
    return f"({half_up_div(f'{num} * {100 * 10 ** digits}', den)} / {float(10 ** digits)})"


def mean_money(c: str, digits: int = 2, cond: str | None = None) -> str:
    v = cents(c) if cond is None else f"CASE WHEN {cond} THEN {cents(c)} END"
    if digits >= 2:
        q = half_up_div(f"sum({v}) * {10 ** (digits - 2)}", f"count({v})")
    else:
        q = half_up_div(f"sum({v})", f"count({v}) * {10 ** (2 - digits)}")
    return f"({q} / {float(10 ** digits)})"


def ratio_round(num: str, den: str, digits: int, scale: int = 1) -> str:
    """round(scale * num / den, digits) for integers, exact."""
    return f"({half_up_div(f'({num}) * {scale * 10 ** digits}', den)} / {float(10 ** digits)})"


def sum_money(c: str, cond: str | None = None) -> str:
    v = cents(c) if cond is None else f"CASE WHEN {cond} THEN {cents(c)} END"
    return f"(sum({v}) / 100.0)"
