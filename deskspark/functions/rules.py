"""Row checks generated from the ticket schema. Every flag is true or false, never null."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskspark.functions.literals import literal, literal_list
from deskspark.schema import (
    FIELD_NAMES,
    FIELDS,
    SUBCATEGORIES_BY_CATEGORY,
    TEXT_LIST,
    Field,
)

# Pairs of a fault's name and the SQL condition under which it applies.
ViolationChecks = list[tuple[str, str]]

# Each timing rule names a time and the time it must not precede.
TIMING_RULES = {
    "resolved_before_created": ("resolved_at", "created_at"),
    "updated_before_created": ("updated_at", "created_at"),
    "resolved_before_updated": ("resolved_at", "updated_at"),
}


def is_valid(name: str) -> Column:
    """Whether a coded field holds a value of its domain."""
    return F.expr(
        f"{name} IS NOT NULL AND {name} IN ({literal_list(FIELDS[name].domain)})"
    )


def null_if_invalid(name: str) -> Column:
    """A coded field's value if it is valid, else null."""
    return F.when(is_valid(name), F.col(name))


def is_required(field: Field) -> bool:
    """Null times break no field rule: an open case has no resolution time yet."""
    return field.required and field.type != "timestamp"


def get_value_checks(field: Field) -> ViolationChecks:
    """The ways in which a non-null value can break its field's rule."""
    name, faults = field.name, []
    if field.domain:
        faults.append(("domain", f"{name} NOT IN ({literal_list(field.domain)})"))
    if field.minimum is not None:
        faults.append(("bound", f"{name} < {field.minimum}"))
    if field.maximum is not None:
        faults.append(("bound", f"{name} > {field.maximum}"))
    if field.type == "double":
        faults.append(("bound", f"isnan({name})"))
    if field.type == TEXT_LIST:
        faults.append(("null_element", f"exists({name}, element -> element IS NULL)"))
    return faults


def build_violations_sql(faults_by_field: Mapping[str, ViolationChecks]) -> str:
    """SQL for an array of (field, fault) that names, for each faulty field, the first of its faults to apply."""

    def entry(name: str, faults: ViolationChecks) -> str:
        branches = (
            f"WHEN {test} THEN named_struct('field', '{name}', 'fault', '{fault}')"
            for fault, test in faults
        )
        return f"CASE {' '.join(branches)} END"

    return f"array_compact(array({', '.join(entry(*item) for item in faults_by_field.items() if item[1])}))"


def _get_field_checks(name: str) -> ViolationChecks:
    field = FIELDS[name]
    return (
        [("null", f"{name} IS NULL")] if is_required(field) else []
    ) + get_value_checks(field)


def get_field_violations(names: Iterable[str] = FIELD_NAMES) -> Column:
    """The row's faulty fields, as an array of (field, fault)."""
    return F.expr(
        build_violations_sql({name: _get_field_checks(name) for name in names})
    )


def violates_schema() -> Column:
    """Whether any of the 60 fields breaks its rule."""
    branches = (
        f"WHEN {test} THEN 1"
        for name in FIELD_NAMES
        for _, test in _get_field_checks(name)
    )
    return F.expr(f"coalesce(CASE {' '.join(branches)} END, 0) = 1")


def violates_timing_rule(rule: str) -> Column:
    time, floor = TIMING_RULES[rule]
    return F.expr(f"coalesce({time} < {floor}, false)")


def violates_any_timing_rule() -> Column:
    """Whether the row's times are out of order. A comparison with a null time passes."""
    broken = " OR ".join(f"{time} < {floor}" for time, floor in TIMING_RULES.values())
    return F.expr(f"coalesce({broken}, false)")


def missing_sql(name: str) -> str:
    """SQL for whether a field is null or NaN. Empty texts and the contents of lists do not count."""
    return (
        f"({name} IS NULL OR isnan({name}))"
        if FIELDS[name].type == "double"
        else f"({name} IS NULL)"
    )


def has_missing(names: Iterable[str] = FIELD_NAMES) -> Column:
    return F.expr(" OR ".join(map(missing_sql, names)) or "false")


def get_parent_category() -> Column:
    """The category under which the row's subcategory is listed; null for an invalid subcategory."""
    branches = " ".join(
        f"WHEN subcategory IN ({literal_list(names)}) THEN {literal(category)}"
        for category, names in SUBCATEGORIES_BY_CATEGORY.items()
    )
    return F.expr(f"CASE {branches} END")


def breaks_category_pairing() -> Column:
    """Category and subcategory are both valid, but the subcategory belongs to another category."""
    return F.coalesce(
        null_if_invalid("category") != get_parent_category(), F.lit(False)
    )
