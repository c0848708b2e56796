"""Render the DuckDB `.sql` specs that define each job's expected output.

The specs are reference implementations written for clarity rather than scale, and the tests
validate each job against its spec. Within a spec, `{{name}}` refers to the result of `name.sql`,
and the macros below parse dirty string values.
"""

import re
from functools import cache
from pathlib import Path

_WHITESPACE = "[[:space:]]*"
_TIME = r"([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)?"
_ZONED_TIME = r"([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)?"

# In a macro, `@` is a placeholder for the input column.
_MACROS = {
    "as_int": rf"try_cast(regexp_extract(@, '^{_WHITESPACE}([+-]?\d+)(\.\d*)?{_WHITESPACE}$', 1) AS INTEGER)",
    "as_double": (
        rf"try_cast(regexp_extract(@, '^{_WHITESPACE}([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){_WHITESPACE}$', 1)"
        " AS DOUBLE)"
    ),
    "as_timestamp": (
        rf"(CASE WHEN regexp_full_match(@, '{_WHITESPACE}\d{{4}}-\d\d-\d\d{_ZONED_TIME}{_WHITESPACE}')"
        rf" THEN try_cast(regexp_extract(@, '\d{{4}}-\d\d-\d\d{_TIME}') AS TIMESTAMP) END)"
    ),
    "title_case": (
        "array_to_string(list_transform(string_split(lower(@), ' '),"
        " lambda word: upper(word[1]) || word[2:]), ' ')"
    ),
    "three_decimals": (
        "coalesce(round(try_cast(@::VARCHAR AS DECIMAL(38, 20)), 3)::VARCHAR::DOUBLE, @)"
    ),
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def render_spec_sql(name: str) -> str:
    """Render `name.sql` as a single query over views named after the raw tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            sql = _INCLUDE.sub(
                lambda match: add_cte(match[1]),
                _find_sql_files()[cte_name].read_text("utf-8"),
            )
            ctes[cte_name] = _MACRO_CALL.sub(
                lambda call: _MACROS[call[1]].replace("@", call[2]), sql
            )
        return cte_name

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
