"""DuckDB reference queries that the tests use to verify the output of each Spark job.

The queries are deliberately unoptimized: they generate every pair and sort every group. Each file is named
after its job and may select from source tables and other files. `@name(column, ...)` expands to
one of the macros below, where `$0` is the run date. DuckDB sorts nulls last in both sort directions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date, timedelta
from importlib.resources import files

from parcelspec.settings import DEFAULTS

_WHITESPACE_PATTERN = r"[\s\pZ\x0B\x85]"

SQL_MACROS = {
    "run_date": "DATE '$0'",
    "months_back": "(DATE '$0' - INTERVAL $1 MONTH)::DATE",
    "blank": "(coalesce(trim($1, ' '), '') = '')",
    "folded": "lower(rtrim($1, ' '))",
    "number": r"""(CASE WHEN regexp_full_match(trim($1, ' '), '-?[0-9]{1,7}(\.[0-9]+)?')
        THEN TRY_CAST(trim($1, ' ') AS DECIMAL(18, 2)) END)""",
    "date": r"""(CASE
        WHEN regexp_matches($1, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2}( |$)')
            THEN try_strptime(split_part(trim($1, ' '), ' ', 1), '%Y-%m-%d')
        WHEN regexp_matches($1, '^ *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( |$)')
            THEN try_strptime(split_part(trim($1, ' '), ' ', 1), '%m/%d/%Y') END)::DATE""",
    "side_text": "regexp_extract($1, '(?s)^([^xX]*)[xX]([^xX]*)[xX](.*)$', $2)",
    "uom": rf"""regexp_replace(replace(regexp_replace(regexp_replace(replace(array_to_string(list_transform(
        regexp_extract_all(
            regexp_replace(upper(regexp_replace($1, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')),
                '^CASE(_|{_WHITESPACE_PATTERN})?(\p{{Nd}})', 'CS/\2'),
            '[\pL\pN_]+|[^\pL\pN_]+'),
        lambda word: CASE word WHEN 'EACH' THEN 'EA' WHEN 'CASE' THEN 'CS' WHEN 'PACK' THEN 'PK' ELSE word END),
        ''), '_', '/'), '^(PACK|PA)/', 'PK/'), '^(CS|PK) OF (\p{{Nd}})', '\1/\2'), '/', '_'), '(?s)^ACE.*', 'EA')""",
    "gaps": """{'row_count': count(*), 'null_count': count(*) - count(COLUMNS($1)),
        'blank_count': count(if(trim(COLUMNS($1)::VARCHAR, ' ') = '', 1, NULL)),
        'zero_count': count(if(typeof(COLUMNS($1)) <> 'VARCHAR'
            AND COLUMNS($1)::VARCHAR IN ('0', '0.00'), 1, NULL))}""",
    # $1 / $2 rounded half to even to $3 decimals. Uses integer arithmetic because DuckDB divides in floating point.
    "quotient": """list_transform(
        [{'a': ($1::DECIMAL(30, 6) * 1000000)::HUGEINT * (10 ** $3)::HUGEINT,
          'b': nullif(($2::DECIMAL(30, 6) * 1000000)::HUGEINT, 0)}],
        lambda f: sign(f.a) * sign(f.b) * (abs(f.a) // abs(f.b)
            + (2 * (abs(f.a) % abs(f.b)) + (abs(f.a) // abs(f.b)) % 2 > abs(f.b))::INT)
        )[1]::DECIMAL(30, 0) * (0.1 ** $3)::DECIMAL(3, 2)""",
}

STATEMENTS = {
    file.name.removesuffix(".sql"): file.read_text("utf-8")
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}


def _steps(statement: str, statements: Mapping[str, str]) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement)
        if name in statements
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_steps(statements[name], statements), name)
        )
    )


def render_query(
    statement: str, run_date: date = DEFAULTS.run_date, **overrides: str
) -> str:
    """Render a self-contained query. Each entry in `overrides` replaces the file or table of the same name."""
    statements = STATEMENTS | overrides
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statements[name]})"
        for name in _steps(statement, statements)
    )

    def expand_macro(macro_call: re.Match) -> str:
        arguments = [str(run_date), *macro_call[2].split(", ")]
        return re.sub(
            r"\$(\d)",
            lambda placeholder: arguments[int(placeholder[1])],
            SQL_MACROS[macro_call[1]],
        )

    query = f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
    return re.sub(r"@(\w+)\(([^()]*)\)", expand_macro, query)


# Point-in-time views of the invoice tables as of the run date.
INVOICES_AS_OF_RUN_DATE = {
    "fedex_invoices": "SELECT * FROM main.fedex_invoices WHERE invoice_date <= @run_date()",
    "ups_invoices": "SELECT * FROM main.ups_invoices WHERE invoice_date <= @run_date()",
    "usps_monthly": "SELECT * FROM main.usps_monthly WHERE @date(transaction_date) <= @run_date()",
    "usps_weekly": "SELECT * FROM main.usps_weekly WHERE @date(transaction_date) <= @run_date()",
}

DATED_MODAL_BOXES = "SELECT @run_date() AS run_date, * FROM modal_boxes"

PAST_RUNS_REPLAY = "\nUNION ALL\n".join(
    f"({render_query(DATED_MODAL_BOXES, DEFAULTS.run_date - timedelta(weeks=weeks_ago), **INVOICES_AS_OF_RUN_DATE)})"
    for weeks_ago in range(3)
)

ARCHIVE_MODAL_BOXES = render_query(
    STATEMENTS["modal_boxes"], shipment_weights_extract=STATEMENTS["archived_invoices"]
)

STATEMENT_REQUEST = render_query(
    STATEMENTS["statement_request_weeks"], run_days="SELECT @run_date() AS day"
)

# Rendered queries for every job and intermediate step, using default parameters.
EXPECTED_SQL = {
    name: render_query(statement) for name, statement in STATEMENTS.items()
} | {
    "past_runs_replay": PAST_RUNS_REPLAY,
    "archive_modal_boxes": ARCHIVE_MODAL_BOXES,
    "statement_request": STATEMENT_REQUEST,
}
