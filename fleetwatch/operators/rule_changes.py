"""Replay the change log of the remediation rules.

Whether a change is accepted depends on what came before it: a rule must exist to be
changed, and must not to be created.  Both follow from the last create or delete of the
rule's id, so the log is replayed by windows over each id, without a loop over changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.operators.registry import iso_utc

ISSUE_TYPES = (
    "slow_query", "missing_index", "deadlock", "table_bloat", "idle_connections", "lock_contention", "long_transaction", "unused_index",
)
MODES = ("auto", "suggest", "off")
TEXTS = ["name", "issue_type", "trigger_condition", "action_sql_template", "action_description"]


def _fault() -> Column:
    """Why a change can't be accepted whatever the rules are; null if it may be."""

    def empty(name: str) -> Column:
        return F.coalesce(F.length(name), F.lit(0)) == 0

    creates = F.col("operation") == "create"
    return (
        F.when(~F.coalesce(F.col("operation").isin("create", "update", "delete"), F.lit(False)), "unknown operation")
        .when(F.col("rule_id").isNull(), "no rule id")
        .when((F.col("operation") != "delete") & F.col("mode").isNotNull() & ~F.col("mode").isin(*MODES), "unknown mode")
        .when(creates & ~F.coalesce(F.length("name").between(1, 255), F.lit(False)), "name not of 1 to 255 characters")
        .when(creates & (empty("trigger_condition") | empty("action_description")), "condition or description missing")
        .when(creates & ~F.coalesce(F.col("issue_type").isin(*ISSUE_TYPES), F.lit(False)), "unknown issue type")
    )


def replay(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """Each rule as it was and each change to it in order, with the rule before and after.

    Columns ``id``, ``request_id`` (null for the rule as it was), ``requested_at``, ``requested_by``,
    ``operation``, ``reason`` (why a change was refused, null if accepted), ``before`` and ``after``
    (the rule's columns, null while there is none) and ``final`` for the last line of a rule.
    Changes count by ``requested_at`` and ``request_id``, whatever order they arrive in.
    """
    changes = requests.where(~F.col("operation").eqNullSafe("fix")).withColumn("reason", _fault())
    start = rules.select(F.col("id").alias("rule_id"), *TEXTS, "mode", "is_active", "created_at", F.lit("start").alias("operation"))
    # Changes that are refused anyway don't take part, so those without an id never meet in one task.
    log = changes.where("reason IS NULL").withColumn("created_at", F.col("requested_at")).unionByName(start, allowMissingColumns=True)

    order = Window.partitionBy("rule_id").orderBy(F.col("operation") != "start", "requested_at", "request_id")
    until, ahead = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    makes, drops = F.col("operation").isin("start", "create"), F.col("operation") == "delete"
    # After a create the rule exists, accepted or not; after a delete it doesn't.
    exists = F.when(makes, True).when(drops, False)
    log = log.withColumn("existed", F.coalesce(F.last(exists, ignorenulls=True).over(ahead), F.lit(False)))
    log = log.withColumn("exists", F.coalesce(F.last(exists, ignorenulls=True).over(until), F.lit(False)))
    accepted = F.when(makes, ~F.col("existed")).otherwise(F.col("existed"))
    log = log.withColumn("accepted", accepted)

    def latest(value: Column, when: Column) -> Column:
        return F.last(F.when(F.col("accepted") & when, value), ignorenulls=True).over(until)

    mode = F.when(F.col("operation") == "create", F.coalesce("mode", F.lit("suggest"))).otherwise(F.col("mode"))
    active = F.when(F.col("operation") == "create", True).otherwise(F.col("is_active"))
    log = log.withColumn("made", latest(F.struct(*TEXTS, "created_at"), makes))
    rule = F.struct(
        F.col("rule_id").alias("id"), *[F.col(f"made.{c}").alias(c) for c in TEXTS],
        latest(mode, ~drops).alias("mode"), latest(active, ~drops).alias("is_active"), F.col("made.created_at").alias("created_at"),
    )
    log = log.withColumn("after", F.when(F.col("exists"), rule))
    done = log.select(
        F.col("rule_id").alias("id"), "request_id", "requested_at", "requested_by", "operation",
        F.when(~F.col("accepted"), F.when(makes, "rule exists").otherwise("rule doesn't exist")).alias("reason"),
        F.lag("after").over(order).alias("before"), "after", F.lead("operation").over(order).isNull().alias("final"),
    )
    refused = changes.where("reason IS NOT NULL").select(F.col("rule_id").alias("id"), "request_id", "requested_at", "requested_by", "operation", "reason")
    return done.unionByName(refused, allowMissingColumns=True)


def outcomes(rules: DataFrame, actions: DataFrame, replayed: DataFrame) -> dict[str, DataFrame]:
    """What a replayed log leads to.

    ``remediation_rules``: the rules left at the end.  ``remediation_actions``: the action log, where
    actions of a deleted rule no longer name it; those logged after its id was created
    again belong to the new rule.  ``audit_log``: a row with the rule before and after for each
    accepted change.  ``refused_changes``: the others, with the reason.
    """
    changed = replayed.where(F.col("request_id").isNotNull())
    deleted = changed.where("operation = 'delete' AND reason IS NULL").groupBy("id").agg(F.max("requested_at").alias("deleted_at"))
    left = replayed.where("final AND after IS NOT NULL").select("after.*")
    gone = deleted.join(left.select("id", F.lit(True).alias("again")), "id", "left").withColumnRenamed("id", "rule_id")
    detached = F.col("deleted_at").isNotNull() & (F.col("again").isNull() | (F.col("applied_at") <= F.col("deleted_at")))
    log = actions.join(gone, "rule_id", "left").withColumn("rule_id", F.when(~detached, F.col("rule_id")))

    def image(side: str) -> Column:
        fields = [iso_utc(F.col(f"{side}.created_at")).alias(c) if c == "created_at" else F.col(f"{side}.{c}") for c in rules.columns]
        return F.when(F.col(side).isNotNull(), F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))

    operation = F.when(F.col("operation") == "create", "INSERT").when(F.col("operation") == "delete", "DELETE").otherwise("UPDATE")
    audit = changed.where("reason IS NULL").select(
        F.md5(F.concat(F.lit("rule change "), "request_id")).alias("id"),
        F.lit("remediation_rules").alias("table_name"),
        operation.alias("operation"),
        F.col("id").alias("record_id"),
        image("before").alias("old_data"),
        image("after").alias("new_data"),
        F.col("requested_by").alias("changed_by"),
        F.col("requested_at").alias("changed_at"),
    )
    return {
        "remediation_rules": left.select(*rules.columns),
        "remediation_actions": log.select(*actions.columns),
        "audit_log": audit,
        "refused_changes": changed.where("reason IS NOT NULL").select("request_id", F.col("id").alias("rule_id"), "operation", "reason"),
    }
