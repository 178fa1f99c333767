"""Reference SQL (DuckDB) for queries whose result plain SQL states exactly.

Each ``<query>.sql`` file beside this module computes one query over the raw
tables registered as views under their table names.  Snapshot queries start
from ``cleaned_lines.sql``, which spells out the extract's cleaning rules; a
file that begins with a comma continues its common table expressions.
"""

from __future__ import annotations

from pathlib import Path

from nextoffer.spec import DEFAULT_SPEC

HERE = Path(__file__).parent
SNAPSHOT_QUERIES = (
    "dataset_overview",
    "monthly_coverage",
    "customer_history",
    "consistency_checks",
    "signup_cohorts",
    "popularity_prior",
    "monthly_prevalence",
    "portfolio_sizes",
    "split_summary",
    "target_prevalence",
    "pair_summary",
    "monthly_missing_rates",
    "date_summary",
    "monthly_transitions",
    "monthly_addition_rates",
)
LOG_QUERIES = ()
WHITE_SPACE_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _text(col: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in DEFAULT_SPEC.null_tokens)
    t = f"trim({col}, {WHITE_SPACE_SQL})"
    return f"CASE WHEN {t} IN ({tokens}) THEN NULL ELSE {t} END AS {col}"


def _number(col: str) -> str:
    x = f"CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({col} AS DOUBLE) END"
    return f"CASE WHEN isfinite({x}) THEN {x} END"


def cleaned_lines_sql() -> str:
    spec = DEFAULT_SPEC
    cols = [c for c in spec.raw_columns]
    text = (HERE / "cleaned_lines.sql").read_text()
    codes = []
    for c in spec.categorical:
        codes.append(f"regexp_replace({c}, '\\.0$', '') AS {c}" if c in spec.point_zero_codes else c)
    flags = [f"CAST(CASE {_number(c)} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS TINYINT) AS {c}" for c in spec.items]
    return (
        text.replace("{TRIMMED}", ",\n    ".join(_text(c) for c in cols))
        .replace("{NUMBERS}", ",\n    ".join(f"{_number(c)} AS {c}" for c in spec.numeric))
        .replace("{TEXTS}", ",\n    ".join(codes))
        .replace("{FLAGS}", ",\n    ".join(flags))
    )


def query_sql(name: str) -> str:
    body = (HERE / f"{name}.sql").read_text()
    if name in LOG_QUERIES:
        return body
    spec = DEFAULT_SPEC
    body = body.replace("{FLAG_LIST}", ", ".join(spec.items)).replace("{ALL_KNOWN}", " AND ".join(f"{c} IS NOT NULL" for c in spec.items))
    profile = spec.numeric + spec.categorical + spec.extra_dates + spec.extra_text
    body = body.replace("{PROFILE_NULLS}", ", ".join(f"count(*) - count({c}) AS {c}" for c in profile)).replace("{PROFILE_COLUMNS}", ", ".join(profile))
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    body = "\n".join(lines)
    head = cleaned_lines_sql()
    return head + ("\n" if body.lstrip().startswith(",") else "\n") + body


def oracle_queries() -> dict[str, str]:
    return {name: query_sql(name) for name in SNAPSHOT_QUERIES + LOG_QUERIES}
