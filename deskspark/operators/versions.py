"""Which version of a ticket counts, when a table or a feed holds several."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.operators.ranking import get_latest_records
from deskspark.operators.staging import broadcast_if_small, materialize
from deskspark.schema import FIELD_NAMES

# The version that is greatest in these columns wins; a null time is lowest.
PRECEDENCE_COLUMNS = ("updated_at", "from_change", "source_id")


def deduplicate_snapshot(rows: DataFrame) -> DataFrame:
    """Per non-null ticket id, the snapshot row that was written last."""
    return get_latest_records(
        rows.filter(F.col("ticket_id").isNotNull()), ["ticket_id"], ["row_no"]
    )


def drop_superseded(rows: DataFrame) -> DataFrame:
    """:func:`last_written` for wide rows that are read more than once.

    The contest is decided on the keys alone. While its losers fit a broadcast, the rows are filtered and not shuffled.
    """
    keyed = rows.filter(F.col("ticket_id").isNotNull())
    versions = keyed.groupBy("ticket_id").agg(
        F.max("row_no").alias("last"), F.count("*").alias("versions")
    )
    losers = (
        keyed.join(versions.filter("versions > 1"), "ticket_id")
        .filter("row_no < last")
        .select("row_no")
    )
    return keyed.join(broadcast_if_small(losers), "row_no", "left_anti")


def snapshot_to_versions(rows: DataFrame) -> DataFrame:
    """Snapshot rows as versions: the ticket fields, ``from_change`` and the ``source_id`` of the row."""
    return rows.selectExpr("false AS from_change", "row_no AS source_id", *FIELD_NAMES)


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Rows of the change feed as versions."""
    return changes.selectExpr(
        "true AS from_change", "change_id AS source_id", *FIELD_NAMES
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Per non-null ticket id, the version updated last; on ties a change, then the higher source id."""
    return get_latest_records(
        versions.filter(F.col("ticket_id").isNotNull()),
        ["ticket_id"],
        PRECEDENCE_COLUMNS,
    )


def apply_changes(
    current: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The ``incoming`` versions that beat the ``current`` winners, and the winners after that.

    Only the cases that a change names are contested again; the others are not shuffled.
    """
    contested = current.join(
        incoming.select("ticket_id").distinct(), "ticket_id", "left_semi"
    )
    won = materialize(
        get_latest_versions(
            contested.unionByName(incoming.select(*current.columns))
        ).filter("from_change")
    )
    return won, current.join(won, "ticket_id", "left_anti").unionByName(won)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Each change once. The feed delivers at least once, and a repeat is a copy of the first delivery."""
    if changes.isStreaming:
        return changes.dropDuplicates(["change_id"])
    return get_latest_records(changes, ["change_id"], ["received_at"])
