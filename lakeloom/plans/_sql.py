"""DuckDB SQL fragments shared by the SQL statements that restate the jobs' results."""

from __future__ import annotations


def dmy_date(x: str) -> str:
    """dd.MM.yyyy text to a date, NULL for any other form or an impossible date."""
    return f"(CASE WHEN regexp_matches({x}, '^\\d{{2}}\\.\\d{{2}}\\.\\d{{4}}$') THEN CAST(try_strptime({x}, '%d.%m.%Y') AS DATE) END)"


def iso_date(x: str) -> str:
    """yyyy, yyyy-MM or yyyy-MM-dd (surrounding spaces ignored) to a date, else NULL."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_matches({t}, '^\\d{{4}}$') THEN make_date(CAST({t} AS INT), 1, 1) "
        f"WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}$') THEN CAST(try_strptime({t} || '-01', '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    )


def mixed_date(x: str) -> str:
    return f"coalesce({dmy_date(x)}, {iso_date(x)})"


def whole_years(start: str, as_of: str) -> str:
    """Spark's months_between(as_of, start) / 12, truncated toward zero."""
    a, b = as_of, start
    months = (
        f"((year({a}) - year({b})) * 12 + (month({a}) - month({b})) + "
        f"CASE WHEN day({a}) = day({b}) OR ({a} = last_day({a}) AND {b} = last_day({b})) THEN 0 "
        f"ELSE (day({a}) - day({b})) / 31.0 END)"
    )
    return f"CAST(trunc({months} / 12.0) AS INTEGER)"


def money(x: str) -> str:
    t = f"trim(regexp_replace({x}, '[$A-Za-z]', '', 'g'))"
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"
