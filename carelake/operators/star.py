"""Star schema: staging types, insert-only dimensions, the claim fact and its assertions.

Surrogate keys of new dimension rows continue after the largest existing key
and are dense: new natural keys are range-partitioned and sorted, numbered
within each partition, and offset by the counts of the partitions before
them (a table with one row per partition). No window spans the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import date_key
from carelake.operators.adjudication import OPEN_STATUSES, OPERATIONS_COLUMNS

MONEY = "decimal(18,2)"

# Staging type of each operations column; everything not listed is text.
STAGING_TYPES = {
    **{c: "date" for c in ("CLAIM_FROM_DATE", "CLAIM_THRU_DATE", "SUBMISSION_DATE", "DECISION_DATE",
                           "PAYMENT_DATE", "ANALYSIS_DATE")},
    **{c: "boolean" for c in ("DOCUMENTS_COMPLETE_FLAG", "POLICY_ACTIVE_FLAG", "TREATMENT_COVERED_FLAG",
                              "WAITING_PERIOD_FLAG", "PREAUTH_REQUIRED_FLAG", "SLA_BREACH_FLAG",
                              "MANUAL_REVIEW_FLAG", "DUPLICATE_INDICATOR", "HIGH_COST_FLAG", "FRAUD_ALERT_FLAG")},
    **{c: MONEY for c in ("BILLED_AMOUNT", "ELIGIBLE_AMOUNT", "DEDUCTIBLE_AMOUNT", "COPAY_AMOUNT",
                          "NON_PAYABLE_AMOUNT", "ADJUSTMENT_AMOUNT", "APPROVED_AMOUNT", "PAID_AMOUNT",
                          "SOURCE_CMS_PAYMENT_AMOUNT", "ESTIMATED_LEAKAGE_AMOUNT")},
    "PROVIDER_RISK_SCORE": "decimal(8,4)",
    "TURNAROUND_DAYS": "int",
    "SLA_TARGET_DAYS": "int",
}
STAGING_REQUIRED = ("CLAIM_KEY", "CLAIM_TYPE", "BENE_ID", "CLAIM_STATUS", "BILLED_AMOUNT", "APPROVED_AMOUNT",
                    "PAID_AMOUNT")
DATE_ROLES = {
    "ClaimFromDateKey": ("CLAIM_FROM_DATE", True),
    "ClaimThruDateKey": ("CLAIM_THRU_DATE", True),
    "SubmissionDateKey": ("SUBMISSION_DATE", True),
    "DecisionDateKey": ("DECISION_DATE", False),
    "PaymentDateKey": ("PAYMENT_DATE", False),
    "AnalysisDateKey": ("ANALYSIS_DATE", True),
}
# Sort order of claim statuses in the status dimension; others sort last.
STATUS_SORT_ORDER = {"APPROVED": 1, "PARTIALLY_APPROVED": 2, "PENDING": 3, "MANUAL_REVIEW": 4, "REJECTED": 5}
STATUS_SORT_OTHER = 99

# Insert-only dimensions: name -> (staging natural key, dimension key column, natural column, key type).
INSERT_DIMENSIONS = {
    "Beneficiary": ("BENE_ID", "BeneficiaryKey", "BeneID", "bigint"),
    "Plan": ("PLAN_ID", "PlanKey", "PlanID", "int"),
    "Provider": ("PRIMARY_PROVIDER_ID", "ProviderKey", "ProviderID", "bigint"),
    "DenialReason": ("DENIAL_REASON", "DenialReasonKey", "DenialReason", "int"),
}

STAR_TABLES = ("Date", "Beneficiary", "Plan", "Provider", "DenialReason", "ClaimStatus", "Policy", "Claim")


class LoadError(RuntimeError):
    """A warehouse load step found a problem and did not commit."""


def to_staging(ops: DataFrame, loaded_at) -> DataFrame:
    """The 44 operations columns cast to their staging types, plus one load time."""
    missing = [c for c in OPERATIONS_COLUMNS if c not in ops.columns]
    if missing:
        raise LoadError("staging input lacks " + ", ".join(missing))
    return ops.select(*[F.col(c).cast(STAGING_TYPES.get(c, "string")).alias(c) for c in OPERATIONS_COLUMNS],
                      F.lit(loaded_at).cast("timestamp").alias("LoadedAt"))


def reconcile_staging(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows, distinct keys, missing keys and amount totals of source against target."""
    def measures(df: DataFrame, side: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).cast("decimal(38,2)").alias(f"{side}_rows"),
            F.count_distinct("CLAIM_KEY").cast("decimal(38,2)").alias(f"{side}_distinct_keys"),
            F.count_if(F.col("CLAIM_KEY").isNull() | (F.trim(F.col("CLAIM_KEY")) == "")).cast("decimal(38,2)")
            .alias(f"{side}_null_or_empty_keys"),
            F.sum("BILLED_AMOUNT").cast("decimal(38,2)").alias(f"{side}_billed_total"),
            F.sum("APPROVED_AMOUNT").cast("decimal(38,2)").alias(f"{side}_approved_total"),
            F.sum("PAID_AMOUNT").cast("decimal(38,2)").alias(f"{side}_paid_total"))
    names = ["rows", "distinct_keys", "null_or_empty_keys", "billed_total", "approved_total", "paid_total"]
    both = measures(source, "s").crossJoin(measures(target, "t"))
    return both.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"s_{m}").alias("source_value"), F.col(f"t_{m}").alias("target_value"),
                 F.col(f"s_{m}").eqNullSafe(F.col(f"t_{m}")).alias("matched")) for m in names])))


def dense_surrogates(keys: DataFrame, natural: str, key_name: str, start: int, key_type: str = "bigint",
                     partitions: int | None = None) -> DataFrame:
    """Number distinct natural keys ``start + 1, start + 2, ...`` in key order.

    The keys are range-partitioned and sorted, the position inside each
    partition comes from ``monotonically_increasing_id`` and the offset of a
    partition from the counts of the partitions before it. The numbered frame
    is checkpointed so that the numbers cannot change on recomputation.
    """
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (keys.repartitionByRange(n, natural).sortWithinPartitions(natural)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_pid", "_first", "_before")), "_pid")
    return numbered.select(
        *[c for c in keys.columns],
        (F.lit(start) + F.col("_before") + (F.col("_mono") - F.col("_first")) + 1).cast(key_type).alias(key_name))


def max_key(dim: DataFrame | None, key_name: str) -> int:
    if dim is None:
        return 0
    row = dim.agg(F.max(key_name).alias("m")).first()
    return int(row["m"] or 0)


def insert_dimension(staging: DataFrame, existing: DataFrame | None, name: str) -> DataFrame:
    """Existing rows unchanged plus new natural keys with new surrogate keys."""
    source_col, key_name, natural, key_type = INSERT_DIMENSIONS[name]
    seen = staging.select(F.col(source_col).alias(natural)).filter(F.col(natural).isNotNull()).distinct()
    if existing is not None:
        seen = seen.join(existing.select(natural), natural, "left_anti")
    new = dense_surrogates(seen, natural, key_name, max_key(existing, key_name), key_type)
    extra = {
        "Plan": [F.lit(None).cast("string").alias("PlanName"), F.lit(None).cast("decimal(8,4)").alias("DeductibleRate"),
                 F.lit(None).cast("decimal(8,4)").alias("CopayRate"), F.lit(None).cast("string").alias("CoverageTier")],
        "DenialReason": [F.lit(None).cast("string").alias("DenialDescription"),
                         F.lit(None).cast("string").alias("BusinessOwner")],
    }.get(name, [])
    shaped = new.select(key_name, natural, *extra)
    return shaped if existing is None else existing.unionByName(shaped)


def status_dimension(staging: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Insert-only claim statuses with group, sort order and open flag."""
    seen = staging.select(F.col("CLAIM_STATUS").alias("ClaimStatus")).filter(F.col("ClaimStatus").isNotNull()).distinct()
    if existing is not None:
        seen = seen.join(existing.select("ClaimStatus"), "ClaimStatus", "left_anti")
    new = dense_surrogates(seen, "ClaimStatus", "ClaimStatusKey", max_key(existing, "ClaimStatusKey"), "int")
    group = F.when(F.col("ClaimStatus").isin(*OPEN_STATUSES), "OPEN").otherwise("CLOSED")
    order = None
    for status, rank in STATUS_SORT_ORDER.items():
        cond = F.col("ClaimStatus") == status
        order = F.when(cond, F.lit(rank)) if order is None else order.when(cond, F.lit(rank))
    shaped = new.select("ClaimStatusKey", "ClaimStatus", group.alias("StatusGroup"),
                        order.otherwise(F.lit(STATUS_SORT_OTHER)).cast("int").alias("StatusSortOrder"),
                        (group == "OPEN").alias("IsOpen"))
    return shaped if existing is None else existing.unionByName(shaped)


MONTH_NAMES = "MMMM"
DAY_NAMES = "EEEE"


def date_dimension(staging: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Insert-only calendar rows for every date observed in the six date columns."""
    dates = staging.select(F.explode(F.array(*[F.col(c) for c, _ in DATE_ROLES.values()])).alias("FullDate")
                           ).filter(F.col("FullDate").isNotNull()).distinct()
    if existing is not None:
        dates = dates.join(existing.select("FullDate"), "FullDate", "left_anti")
    d = F.col("FullDate")
    shaped = dates.select(
        date_key(d).alias("DateKey"), d.alias("FullDate"), F.year(d).alias("CalendarYear"),
        F.quarter(d).alias("CalendarQuarter"), F.month(d).alias("MonthNumber"),
        F.date_format(d, MONTH_NAMES).alias("MonthName"), F.date_format(d, "yyyy-MM").alias("YearMonth"),
        F.date_format(d, DAY_NAMES).alias("DayOfWeekName"), (F.weekday(d) >= 5).alias("IsWeekend"))
    return shaped if existing is None else existing.unionByName(shaped)


def policy_dimension(staging: DataFrame, existing: DataFrame | None, members: DataFrame, plans: DataFrame) -> DataFrame:
    """Insert-only policies with their member's and plan's surrogate keys.

    A policy seen with two members or plans breaks the unique policy id and
    raises before anything is returned.
    """
    seen = staging.select("POLICY_ID", "BENE_ID", "PLAN_ID").filter(F.col("POLICY_ID").isNotNull()).distinct()
    if existing is not None:
        seen = seen.join(existing.select(F.col("PolicyID").alias("POLICY_ID")), "POLICY_ID", "left_anti")
    keyed = (seen.join(members.select(F.col("BeneID").alias("BENE_ID"), "BeneficiaryKey"), "BENE_ID")
             .join(F.broadcast(plans.select(F.col("PlanID").alias("PLAN_ID"), "PlanKey")), "PLAN_ID"))
    clash = keyed.groupBy("POLICY_ID").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(5).collect()
    if clash:
        raise LoadError("policies with more than one member or plan: " + ", ".join(r["POLICY_ID"] for r in clash))
    new = dense_surrogates(keyed.withColumnRenamed("POLICY_ID", "PolicyID"), "PolicyID", "PolicyKey",
                           max_key(existing, "PolicyKey"))
    shaped = new.select("PolicyKey", "PolicyID", "BeneficiaryKey", "PlanKey")
    return shaped if existing is None else existing.unionByName(shaped)


def fact_claim(staging: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Resolve the twelve dimension keys of every staging row and give it a key of its own.

    Member and policy keys are looked up once per pair of both, so that the wide staging rows are shuffled once for them.
    What needs no lookup passes through the joins as one column, which each of them copies at once.
    The new keys are unique but leave gaps; they are settled when the fact is written.
    """
    holders = (staging.select("BENE_ID", "POLICY_ID").distinct()
               .join(dims["Beneficiary"].select(F.col("BeneID").alias("BENE_ID"), "BeneficiaryKey"), "BENE_ID")
               .join(dims["Policy"].select(F.col("PolicyID").alias("POLICY_ID"), "PolicyKey"), "POLICY_ID"))
    natural = ["BENE_ID", "POLICY_ID", "PLAN_ID", "PRIMARY_PROVIDER_ID", "CLAIM_STATUS", "DENIAL_REASON",
               *[column for column, _ in DATE_ROLES.values()]]
    packed = staging.select(*natural, F.struct(*[c for c in OPERATIONS_COLUMNS if c not in natural]).alias("_rest"))
    joined = (packed.join(holders, ["BENE_ID", "POLICY_ID"])
              .join(F.broadcast(dims["Plan"].select(F.col("PlanID").alias("PLAN_ID"), "PlanKey")), "PLAN_ID")
              .join(dims["Provider"].select(F.col("ProviderID").alias("PRIMARY_PROVIDER_ID"), "ProviderKey"),
                    "PRIMARY_PROVIDER_ID")
              .join(F.broadcast(dims["ClaimStatus"].select(F.col("ClaimStatus").alias("CLAIM_STATUS"),
                                                           "ClaimStatusKey")), "CLAIM_STATUS")
              .join(F.broadcast(dims["DenialReason"].select(F.col("DenialReason").alias("DENIAL_REASON"),
                                                            "DenialReasonKey")), "DENIAL_REASON", "left"))
    dates = dims["Date"].select("DateKey", "FullDate")
    for role, (column, required) in DATE_ROLES.items():
        lookup = F.broadcast(dates.select(F.col("FullDate").alias(column), F.col("DateKey").alias(role)))
        joined = joined.join(lookup, column, "inner" if required else "left")
    return joined.select(
        (F.monotonically_increasing_id() + 1).alias("ClaimFactKey"),
        F.col("_rest.CLAIM_KEY").alias("ClaimKey"), F.col("_rest.CLAIM_ID").alias("ClaimID"),
        F.col("_rest.CLAIM_TYPE").alias("ClaimType"),
        "BeneficiaryKey", "PolicyKey", "PlanKey", "ProviderKey", "ClaimStatusKey", "DenialReasonKey",
        *DATE_ROLES.keys(),
        F.col("_rest.PAYMENT_STATUS").alias("PaymentStatus"), F.col("_rest.PREAUTH_STATUS").alias("PreauthStatus"),
        F.col("_rest.REVIEW_PRIORITY").alias("ReviewPriority"), F.col("_rest.QUEUE_NAME").alias("QueueName"),
        F.col("_rest.ADJUSTER_ID").alias("AdjusterID"), F.col("_rest.DATA_PROVENANCE").alias("DataProvenance"),
        F.col("_rest.DOCUMENTS_COMPLETE_FLAG").alias("DocumentsCompleteFlag"),
        F.col("_rest.POLICY_ACTIVE_FLAG").alias("PolicyActiveFlag"),
        F.col("_rest.TREATMENT_COVERED_FLAG").alias("TreatmentCoveredFlag"),
        F.col("_rest.WAITING_PERIOD_FLAG").alias("WaitingPeriodFlag"),
        F.col("_rest.PREAUTH_REQUIRED_FLAG").alias("PreauthRequiredFlag"),
        F.col("_rest.SLA_BREACH_FLAG").alias("SLABreachFlag"), F.col("_rest.MANUAL_REVIEW_FLAG").alias("ManualReviewFlag"),
        F.col("_rest.DUPLICATE_INDICATOR").alias("DuplicateIndicator"), F.col("_rest.HIGH_COST_FLAG").alias("HighCostFlag"),
        F.col("_rest.FRAUD_ALERT_FLAG").alias("FraudAlertFlag"),
        F.col("_rest.BILLED_AMOUNT").alias("BilledAmount"), F.col("_rest.ELIGIBLE_AMOUNT").alias("EligibleAmount"),
        F.col("_rest.DEDUCTIBLE_AMOUNT").alias("DeductibleAmount"), F.col("_rest.COPAY_AMOUNT").alias("CopayAmount"),
        F.col("_rest.NON_PAYABLE_AMOUNT").alias("NonPayableAmount"), F.col("_rest.ADJUSTMENT_AMOUNT").alias("AdjustmentAmount"),
        F.col("_rest.APPROVED_AMOUNT").alias("ApprovedAmount"), F.col("_rest.PAID_AMOUNT").alias("PaidAmount"),
        F.col("_rest.SOURCE_CMS_PAYMENT_AMOUNT").alias("SourceCMSPaymentAmount"),
        F.col("_rest.ESTIMATED_LEAKAGE_AMOUNT").alias("EstimatedLeakageAmount"),
        F.col("_rest.TURNAROUND_DAYS").alias("TurnaroundDays"), F.col("_rest.SLA_TARGET_DAYS").alias("SLATargetDays"),
        F.col("_rest.PROVIDER_RISK_SCORE").alias("ProviderRiskScore"),
    )


def reconcile_fact(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per problem between staging and the fact; empty when they reconcile."""
    counts = staging.agg(F.count(F.lit(1)).alias("s")).crossJoin(fact.agg(F.count(F.lit(1)).alias("f")))
    count_problem = counts.filter((F.col("s") != F.col("f")) | (F.col("s") == 0) | (F.col("f") == 0)).select(
        F.lit("COUNT_MISMATCH").alias("kind"), F.lit(None).cast("string").alias("claim_key"))
    s = staging.groupBy(F.col("CLAIM_KEY").alias("k")).agg(
        F.count(F.lit(1)).alias("s_n"), F.first("BILLED_AMOUNT").alias("s_b"), F.first("APPROVED_AMOUNT").alias("s_a"),
        F.first("PAID_AMOUNT").alias("s_p"))
    f = fact.groupBy(F.col("ClaimKey").alias("k")).agg(
        F.count(F.lit(1)).alias("f_n"), F.first("BilledAmount").alias("f_b"), F.first("ApprovedAmount").alias("f_a"),
        F.first("PaidAmount").alias("f_p"))
    both = s.join(f, "k", "full_outer")
    amounts_differ = (~F.col("s_b").eqNullSafe(F.col("f_b")) | ~F.col("s_a").eqNullSafe(F.col("f_a"))
                      | ~F.col("s_p").eqNullSafe(F.col("f_p")))
    per_key = both.select("k", F.inline(F.array(
        F.struct(F.when(F.col("s_n") > 1, "DUPLICATE_STAGING").alias("kind")),
        F.struct(F.when(F.col("f_n") > 1, "DUPLICATE_FACT").alias("kind")),
        F.struct(F.when(F.col("f_n").isNull(), "MISSING_IN_FACT").alias("kind")),
        F.struct(F.when(F.col("s_n").isNull(), "MISSING_IN_STAGING").alias("kind")),
        F.struct(F.when(F.col("s_n").isNotNull() & F.col("f_n").isNotNull() & amounts_differ,
                        "AMOUNT_MISMATCH").alias("kind")))))
    return count_problem.unionByName(per_key.filter(F.col("kind").isNotNull())
                                     .select("kind", F.col("k").alias("claim_key")))


def referential_integrity(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose keys have no dimension row, or whose policy points elsewhere."""
    f = fact.select("ClaimFactKey", "BeneficiaryKey", "PolicyKey", "PlanKey", "ProviderKey", "ClaimStatusKey",
                    "DenialReasonKey", *DATE_ROLES.keys())

    def present(dim: str, key: str, alias: str) -> DataFrame:
        return dims[dim].select(F.col(key), F.lit(True).alias(alias))
    marked = (f.join(present("Beneficiary", "BeneficiaryKey", "_b"), "BeneficiaryKey", "left")
              .join(dims["Policy"].select("PolicyKey", F.col("BeneficiaryKey").alias("_pb"),
                                          F.col("PlanKey").alias("_pp"), F.lit(True).alias("_pol")), "PolicyKey", "left")
              .join(F.broadcast(present("Plan", "PlanKey", "_pl")), "PlanKey", "left")
              .join(present("Provider", "ProviderKey", "_pr"), "ProviderKey", "left")
              .join(F.broadcast(present("ClaimStatus", "ClaimStatusKey", "_cs")), "ClaimStatusKey", "left")
              .join(F.broadcast(present("DenialReason", "DenialReasonKey", "_dr")), "DenialReasonKey", "left"))
    dates = dims["Date"].select("DateKey")
    date_ok = []
    for role in DATE_ROLES:
        marked = marked.join(F.broadcast(dates.select(F.col("DateKey").alias(role), F.lit(True).alias(f"_{role}"))),
                             role, "left")
        date_ok.append(F.col(role).isNull() | F.col(f"_{role}").isNotNull())
    all_dates = date_ok[0]
    for c in date_ok[1:]:
        all_dates = all_dates & c
    rules = [
        ("ORPHAN_BENEFICIARY", F.col("_b").isNull()),
        ("ORPHAN_POLICY", F.col("_pol").isNull()),
        ("ORPHAN_PLAN", F.col("_pl").isNull()),
        ("ORPHAN_PROVIDER", F.col("_pr").isNull()),
        ("ORPHAN_STATUS", F.col("_cs").isNull()),
        ("ORPHAN_DENIAL_REASON", F.col("DenialReasonKey").isNotNull() & F.col("_dr").isNull()),
        ("ORPHAN_DATE", ~all_dates),
        ("POLICY_MEMBER_MISMATCH", F.col("_pol").isNotNull() & (F.col("_pb") != F.col("BeneficiaryKey"))),
        ("POLICY_PLAN_MISMATCH", F.col("_pol").isNotNull() & (F.col("_pp") != F.col("PlanKey"))),
    ]
    stats = marked.agg(*[F.count_if(cond).alias(name) for name, cond in rules])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("violations"),
                 (F.col(name) == 0).alias("passed")) for name, _ in rules])))


def _constraint_rows(table: str, stats: DataFrame, rules: list[str]) -> DataFrame:
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
        for r in rules])))


def _violated(check: Column) -> Column:
    """A check constraint fails only when it is false; null passes."""
    return F.coalesce(~check, F.lit(False))


def table_constraints(gold_fact: DataFrame, star_fact: DataFrame) -> DataFrame:
    """Declared constraints of Gold ``fact_claim`` and the star claim fact, as violation counts."""
    gold = gold_fact.agg(
        F.count_if(F.col("CLAIM_KEY").isNull()).alias("KEY_NOT_NULL"),
        (F.count(F.lit(1)) - F.count_distinct("CLAIM_KEY") - F.when(F.count_if(F.col("CLAIM_KEY").isNull()) > 0, 1)
         .otherwise(0)).alias("KEY_UNIQUE"),
        F.count_if(_violated(F.col("CLAIM_FROM_DATE") <= F.col("CLAIM_THRU_DATE"))).alias("FROM_NOT_AFTER_THRU"),
        F.count_if(_violated(F.col("LINE_COUNT") > 0)).alias("LINE_COUNT_POSITIVE"))
    b, e, a, p = (F.col(c) for c in ("BilledAmount", "EligibleAmount", "ApprovedAmount", "PaidAmount"))
    amounts = ["BilledAmount", "EligibleAmount", "DeductibleAmount", "CopayAmount", "NonPayableAmount",
               "AdjustmentAmount", "ApprovedAmount", "PaidAmount", "EstimatedLeakageAmount"]
    non_negative = None
    for c in amounts:
        cond = _violated(F.col(c) >= 0)
        non_negative = cond if non_negative is None else (non_negative | cond)
    star = star_fact.agg(
        F.count_if(F.col("ClaimKey").isNull()).alias("KEY_NOT_NULL"),
        (F.count(F.lit(1)) - F.count_distinct("ClaimKey") - F.when(F.count_if(F.col("ClaimKey").isNull()) > 0, 1)
         .otherwise(0)).alias("KEY_UNIQUE"),
        F.count_if(_violated(F.col("ClaimFromDateKey") <= F.col("ClaimThruDateKey"))).alias("FROM_NOT_AFTER_THRU"),
        F.count_if(_violated((b >= e) & (e >= a) & (a >= p))).alias("AMOUNT_HIERARCHY"),
        F.count_if(non_negative).alias("NON_NEGATIVE_AMOUNTS"))
    return _constraint_rows("fact_claim", gold, ["KEY_NOT_NULL", "KEY_UNIQUE", "FROM_NOT_AFTER_THRU",
                                                 "LINE_COUNT_POSITIVE"]).unionByName(
        _constraint_rows("Claim", star, ["KEY_NOT_NULL", "KEY_UNIQUE", "FROM_NOT_AFTER_THRU", "AMOUNT_HIERARCHY",
                                         "NON_NEGATIVE_AMOUNTS"]))


OVERVIEW_COLUMNS = (
    "ClaimFactKey", "ClaimKey", "ClaimID", "ClaimType", "BeneID", "PolicyID", "PlanID", "ProviderID",
    "ClaimStatus", "StatusGroup", "IsOpen", "DenialReason", "SubmissionDate", "DecisionDate", "PaymentDate",
    "SubmissionYear", "SubmissionMonth", "PaymentStatus", "PreauthStatus", "ReviewPriority", "QueueName",
    "AdjusterID", "BilledAmount", "EligibleAmount", "ApprovedAmount", "PaidAmount", "EstimatedLeakageAmount",
    "TurnaroundDays", "SLATargetDays", "SLABreachFlag", "ManualReviewFlag", "DuplicateIndicator", "HighCostFlag",
    "FraudAlertFlag", "ProviderRiskScore")


def claim_overview(fact: DataFrame, dims: dict[str, DataFrame], columns: tuple[str, ...] = OVERVIEW_COLUMNS) -> DataFrame:
    """Every fact row with its dimension values, by default in 35 columns.

    Only dimensions that give one of ``columns`` are joined. The load has
    checked that every key has its dimension row, so no join loses a claim.
    """
    def dated(key: str, names: dict[str, str]) -> tuple[DataFrame, str]:
        return F.broadcast(dims["Date"].select(F.col("DateKey").alias(key), *[F.col(c).alias(n) for n, c in names.items()])), key

    lookups = [(dims[name].select(f"{name}Key", value), f"{name}Key") for name, value in
               (("Beneficiary", "BeneID"), ("Policy", "PolicyID"), ("Provider", "ProviderID"))]
    lookups += [(F.broadcast(dims[name].select(f"{name}Key", *values)), f"{name}Key") for name, values in
                (("Plan", ["PlanID"]), ("ClaimStatus", ["ClaimStatus", "StatusGroup", "IsOpen"]), ("DenialReason", ["DenialReason"]))]
    lookups += [dated("SubmissionDateKey", {"SubmissionDate": "FullDate", "SubmissionYear": "CalendarYear", "SubmissionMonth": "YearMonth"}),
                dated("DecisionDateKey", {"DecisionDate": "FullDate"}), dated("PaymentDateKey", {"PaymentDate": "FullDate"})]
    joined = fact
    for values, key in lookups:
        if not set(columns).isdisjoint(values.columns):
            joined = joined.join(values, key, "left")
    return joined.select(*columns)
