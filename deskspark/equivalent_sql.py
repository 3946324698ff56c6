"""Reference DuckDB queries equivalent to each job, stored in ``.sql`` files next to the job's code.

Each input table must be registered as a view with the same name. A ``{{name}}`` placeholder expands to
another file's query or to a ticket schema fragment from :func:`_build_schema_fragments`.
"""

import re
from functools import cache
from pathlib import Path

from deskspark.schema import ALL_FEATURES, FIELDS, SUBCATEGORIES_BY_CATEGORY, TARGETS

_FIELDS_BY_ROLE = {
    "text": (*ALL_FEATURES.texts, *ALL_FEATURES.text_lists),
    "boolean": ALL_FEATURES.booleans,
    "numeric": ALL_FEATURES.numerics,
    "categorical": ALL_FEATURES.categoricals,
    "target": TARGETS,
}


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_equivalent_sql(name: str) -> str:
    """Return the named query with all placeholders expanded recursively."""
    template = (
        _build_schema_fragments().get(name)
        or sql_files()[name].read_text(encoding="utf-8").strip()
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_equivalent_sql(match[1])}\n)",
        template,
    )


@cache
def _build_schema_fragments() -> dict[str, str]:
    """Build SQL for ``ticket_fields``, ``subcategories`` and a ``valid_<field>`` list per categorical field."""
    roles = {name: role for role, names in _FIELDS_BY_ROLE.items() for name in names}
    field_rows = [
        (
            f.name,
            f.type,
            f.required,
            list(map(str, f.domain)) or None,
            f.minimum,
            f.maximum,
            roles.get(f.name),
        )
        for f in FIELDS.values()
    ]
    subcategory_rows = [
        (name, category)
        for category, names in SUBCATEGORIES_BY_CATEGORY.items()
        for name in names
    ]
    return {
        "ticket_fields": _build_values_query(
            field_rows, "field, type, required, domain, minimum, maximum, role"
        ),
        "subcategories": _build_values_query(
            subcategory_rows, "subcategory, expected_category"
        ),
        **{
            f"valid_{name}": _format_sql_list(field.domain)
            for name, field in FIELDS.items()
            if field.domain
        },
    }


def _format_sql_list(values: tuple) -> str:
    return ", ".join("NULL" if value is None else repr(value) for value in values)


def _build_values_query(rows: list[tuple], columns: str) -> str:
    values = ",\n".join(f"({_format_sql_list(row)})" for row in rows)
    return f"SELECT * FROM (VALUES\n{values}\n) AS listed({columns})"
