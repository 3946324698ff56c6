"""Schema of the 60 ticket fields: data types, validation constraints, and model features and targets."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Allowed values for the categorical fields. Matching is case- and whitespace-sensitive.
SUBCATEGORIES_BY_CATEGORY = {
    "Account Management": (
        "Access Control",
        "Billing",
        "License",
        "Subscription",
        "Upgrade",
    ),
    "Data Issue": (
        "Corruption",
        "Data Loss",
        "Import/Export",
        "Sync Error",
        "Validation",
    ),
    "Feature Request": ("API", "Documentation", "Enhancement", "New Feature", "UI/UX"),
    "Security": (
        "Authentication",
        "Authorization",
        "Compliance",
        "Encryption",
        "Vulnerability",
    ),
    "Technical Issue": (
        "Bug",
        "Compatibility",
        "Configuration",
        "Integration",
        "Performance",
    ),
}
CATEGORIES = tuple(SUBCATEGORIES_BY_CATEGORY)
SUBCATEGORIES = tuple(
    name for names in SUBCATEGORIES_BY_CATEGORY.values() for name in names
)
SENTIMENTS = ("angry", "confused", "frustrated", "grateful", "neutral", "satisfied")
NEGATIVE_SENTIMENTS = ("angry", "frustrated")
TIERS = ("enterprise", "free", "premium", "professional", "starter")
REGIONS = ("APAC", "EU", "LATAM", "MEA", "NA")
LANGUAGES = ("de", "en", "es", "fr", "it", "ja", "pt", "zh")
PRODUCTS = (
    "API Gateway",
    "Analytics Dashboard",
    "CloudBackup Enterprise",
    "DataSync Pro",
    "StreamProcessor",
)
MODULES = (
    "api_connector",
    "auth_service",
    "backup_service",
    "batch_processor",
    "cache_layer",
    "compression_engine",
    "data_aggregator",
    "data_validator",
    "encryption_layer",
    "error_handler",
    "event_handler",
    "export_module",
    "monitoring",
    "rate_limiter",
    "report_builder",
    "request_router",
    "restore_module",
    "scheduler",
    "sync_engine",
    "visualization",
)
LEVELS = ("critical", "high", "low", "medium")
SEVERITIES = ("P0", "P1", "P2", "P3", "P4")
CHANNELS = ("api", "chat", "email", "phone", "portal", "slack")
ENVIRONMENTS = ("development", "production", "sandbox", "staging", "test")
SPECIALIZATIONS = (
    "api",
    "database",
    "enterprise",
    "general",
    "performance",
    "security",
)
RESOLUTION_CODES = (
    "BUG_FIX",
    "CONFIG_CHANGE",
    "DATA_REPAIR",
    "DUPLICATE",
    "ENVIRONMENT_ISSUE",
    "ESCALATED",
    "FEATURE_ADDED",
    "PATCH_APPLIED",
    "RESTART_REQUIRED",
    "USER_EDUCATION",
    "WONT_FIX",
    "WORKAROUND",
)
ESCALATION_REASONS = (
    "Complex technical issue requiring specialist",
    "Customer requested escalation",
    "High priority customer",
    "Multiple failed resolution attempts",
    "SLA breach risk",
)

TEXT_LIST = "array<string>"


@dataclass(frozen=True)
class Field:
    """A ticket field with its Spark SQL type and validation constraints."""

    name: str
    type: str = "string"
    domain: tuple = ()
    minimum: int | None = None
    maximum: int | None = None
    required: bool = True


_TICKET_FIELDS = (
    Field("ticket_id"),
    Field("created_at", "timestamp"),
    Field("updated_at", "timestamp"),
    Field("resolved_at", "timestamp"),
    Field("customer_id"),
    Field("organization_id"),
    Field("customer_tier", domain=TIERS),
    Field("product", domain=PRODUCTS),
    Field("product_version"),
    Field("product_module", domain=MODULES),
    Field("category", domain=CATEGORIES),
    Field("subcategory", domain=SUBCATEGORIES),
    Field("priority", domain=LEVELS),
    Field("severity", domain=SEVERITIES),
    Field("channel", domain=CHANNELS),
    Field("subject"),
    Field("description"),
    Field("error_logs"),
    Field("stack_trace"),
    Field("customer_sentiment", domain=SENTIMENTS),
    Field("previous_cases", "bigint", minimum=0),
    Field("resolution"),
    Field("resolution_code", domain=RESOLUTION_CODES),
    Field("resolution_time_hours", "double", minimum=0),
    Field("resolution_attempts", "bigint", minimum=1),
    Field("agent_id"),
    Field("agent_experience_months", "bigint", minimum=0),
    Field("agent_specialization", domain=SPECIALIZATIONS),
    Field("agent_actions", TEXT_LIST),
    Field("escalated", "boolean"),
    Field("escalation_reason", domain=ESCALATION_REASONS, required=False),
    Field("transferred_count", "bigint", minimum=0, maximum=10),
    Field("satisfaction_score", "int", domain=(1, 2, 3, 4, 5)),
    Field("feedback_text"),
    Field("resolution_helpful", "boolean"),
    Field("tags", TEXT_LIST),
    Field("related_cases", TEXT_LIST),
    Field("kb_articles_viewed", TEXT_LIST),
    Field("kb_articles_helpful", TEXT_LIST),
    Field("environment", domain=ENVIRONMENTS),
    Field("account_age_days", "bigint", minimum=0),
    Field("account_monthly_value", "bigint", minimum=0),
    Field("similar_issues_last_30_days", "bigint", minimum=0),
    Field("product_version_age_days", "bigint", minimum=0),
    Field("known_issue", "boolean"),
    Field("bug_report_filed", "boolean"),
    Field("resolution_template_used", required=False),
    Field("auto_suggested_solutions", TEXT_LIST),
    Field("auto_suggestion_accepted", "boolean"),
    Field("ticket_text_length", "bigint", minimum=0),
    Field("response_count", "bigint", minimum=1),
    Field("attachments_count", "int", domain=(0, 1, 2, 3, 4, 5)),
    Field("contains_error_code", "boolean"),
    Field("contains_stack_trace", "boolean"),
    Field("business_impact", domain=LEVELS),
    Field("affected_users", "bigint", minimum=0),
    Field("weekend_ticket", "boolean"),
    Field("after_hours", "boolean"),
    Field("language", domain=LANGUAGES),
    Field("region", domain=REGIONS),
)

FIELDS = {field.name: field for field in _TICKET_FIELDS}
FIELD_NAMES = tuple(FIELDS)
REQUIRED_FIELDS = tuple(field.name for field in _TICKET_FIELDS if field.required)
TIME_FIELDS = ("created_at", "updated_at", "resolved_at")
TICKET_DDL = ", ".join(f"{field.name} {field.type}" for field in _TICKET_FIELDS)
METRIC_FIELDS = (
    "created_at",
    "resolved_at",
    "satisfaction_score",
    "customer_sentiment",
)
TARGETS = ("category", "subcategory", "customer_sentiment")


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature columns, grouped by encoding."""

    texts: tuple[str, ...] = ()
    text_lists: tuple[str, ...] = ()
    booleans: tuple[str, ...] = ()
    numerics: tuple[str, ...] = ()
    categoricals: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            *self.texts,
            *self.text_lists,
            *self.booleans,
            *self.numerics,
            *self.categoricals,
        )


ALL_FEATURES = FeatureSet(
    texts=(
        "subject",
        "description",
        "error_logs",
        "stack_trace",
        "resolution",
        "feedback_text",
    ),
    text_lists=("agent_actions", "tags"),
    booleans=(
        "escalated",
        "resolution_helpful",
        "known_issue",
        "bug_report_filed",
        "contains_error_code",
        "contains_stack_trace",
        "weekend_ticket",
        "after_hours",
    ),
    numerics=(
        "previous_cases",
        "resolution_time_hours",
        "resolution_attempts",
        "agent_experience_months",
        "transferred_count",
        "account_age_days",
        "account_monthly_value",
        "similar_issues_last_30_days",
        "product_version_age_days",
        "response_count",
        "affected_users",
    ),
    categoricals=(
        "agent_specialization",
        "attachments_count",
        "business_impact",
        "channel",
        "customer_tier",
        "environment",
        "language",
        "priority",
        "product",
        "product_module",
        "region",
        "satisfaction_score",
        "severity",
    ),
)

# Use only fields known when a case is opened, to avoid data leakage from the resolution, feedback or score.
TRIAGE_FEATURES = FeatureSet(
    texts=("subject", "description", "error_logs", "stack_trace"),
    categoricals=("channel", "customer_tier", "priority", "product", "product_module"),
)

CODED_FIELDS = (*ALL_FEATURES.categoricals, *TARGETS)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"Required columns are absent: {', '.join(self.columns)}")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` with the sorted names of any ``columns`` missing from ``df``."""
    if missing := set(columns) - set(df.columns):
        raise MissingColumnsError(missing)


def position_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the loader's metadata columns that identify each row and define the write order.

    These are not ticket fields. Jobs use them as tiebreakers so that results do not depend on partitioning.
    """
    for candidate in (
        ("row_no",),
        ("file_id", "record_no"),
        ("change_id", "received_at"),
    ):
        if set(candidate) <= set(df.columns):
            return candidate
    return ()
