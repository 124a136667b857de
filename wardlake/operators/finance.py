"""Hospital billing products: payments, claims, receivables and revenue.

Payments are reduced to one row per bill before any join (partial
aggregation on the map side), so a bill with many payments never fans out a
join. Money is summed as decimals and divided as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import as_of_literal, days_between, month_start_utc
from wardlake.functions.text import DENIED_CLAIM_STATUSES, status_in

MONEY_SUM = "decimal(38,2)"
UNKNOWN_METHOD = "Unknown"

# Receivable aging buckets: (upper bound in days, label), tried in order.
AGING_BUCKETS = [(30, "0-30 days"), (60, "31-60 days"), (90, "61-90 days"), (120, "91-120 days")]
AGING_OVERFLOW = "120+ days"


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per bill: total paid (all statuses), payment rows, first and last date, methods."""
    return payments.groupBy("billing_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("total_paid"),
        F.count(F.lit(1)).alias("payment_count"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
        F.sort_array(F.collect_set("payment_method")).alias("payment_methods"),
    )


def payment_method_breakdown(payments: DataFrame) -> DataFrame:
    """Per bill: map of payment method (NULL as 'Unknown') to the amount paid by it."""
    per_method = payments.groupBy(
        "billing_id", F.coalesce(F.col("payment_method"), F.lit(UNKNOWN_METHOD)).alias("method")
    ).agg(F.sum("amount").cast(MONEY_SUM).alias("paid"))
    return per_method.groupBy("billing_id").agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct(F.col("method"), F.col("paid"))))
        ).alias("payment_method_breakdown")
    )


def _rate(paid: F.Column, total: F.Column) -> F.Column:
    return F.round(paid.cast("double") / total.cast("double"), 4)


def claims_analytics(billing: DataFrame, claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Per bill and claim: paid, balance, collection rate, denial, partial payment and lags."""
    paid = payment_summary(payments)
    claim_cols = claims.select(
        "billing_id", "claim_id", "insurance_provider", "coverage_amount", "claim_status",
        "denial_reason", "submitted_date", "adjudication_date",
    )
    rows = billing.join(claim_cols, "billing_id", "left").join(paid, "billing_id", "left")
    total = F.col("total_amount")
    total_paid = F.coalesce(F.col("total_paid"), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)
    rows = rows.withColumn("total_paid", total_paid)
    tp = F.col("total_paid")
    return rows.select(
        "billing_id", "patient_id", "encounter_id", "claim_id", "billing_date", "service_date",
        "total_amount", "total_paid",
        (total - tp).cast(MONEY_SUM).alias("outstanding_balance"),
        F.when(total > 0, _rate(tp, total)).alias("collection_rate"),
        "insurance_provider", "coverage_amount", "claim_status",
        status_in(F.col("claim_status"), DENIED_CLAIM_STATUSES).alias("is_denied"),
        "denial_reason",
        F.coalesce((tp > 0) & (tp < total), F.lit(False)).alias("is_partially_paid"),
        "submitted_date", "adjudication_date",
        days_between(F.col("submitted_date"), F.col("adjudication_date")).alias("days_to_adjudication"),
        "first_payment_date", "last_payment_date",
        days_between(F.col("billing_date"), F.col("first_payment_date")).alias("days_to_first_payment"),
        F.coalesce(F.col("payment_count"), F.lit(0)).cast("long").alias("payment_count"),
        "payment_methods",
    )


def claims_summary(analytics: DataFrame) -> DataFrame:
    """Totals over all claims-analytics rows: billed, collected, payment lag, denial rate."""
    return analytics.agg(
        F.sum("total_amount").cast(MONEY_SUM).alias("total_billed"),
        F.sum("total_paid").cast(MONEY_SUM).alias("total_collected"),
        F.avg("days_to_first_payment").alias("avg_payment_time_days"),
        F.avg(F.col("is_denied").cast("int")).alias("denial_rate"),
    )


def aging_bucket(rate: F.Column, days_in_ar: F.Column) -> F.Column:
    """Receivable bucket: paid in full, unknown age, or the first bound the age fits under."""
    expr = F.when(rate >= 1, F.lit("Paid in Full")).when(days_in_ar.isNull(), F.lit("Unknown"))
    for bound, label in AGING_BUCKETS:
        expr = expr.when(days_in_ar <= bound, F.lit(label))
    return expr.otherwise(F.lit(AGING_OVERFLOW))


def _receivables(billing: DataFrame, paid: DataFrame, as_of) -> DataFrame:
    rows = billing.join(paid, "billing_id", "left")
    tp = F.coalesce(F.col("total_paid"), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)
    rows = rows.withColumn("total_paid", tp)
    billed, last_paid = F.col("billing_date"), F.col("last_payment_date")
    days_in_ar = (
        F.when(billed.isNotNull() & last_paid.isNotNull(), days_between(billed, last_paid))
        .when(billed.isNotNull() & (F.col("total_paid") == 0), days_between(billed, as_of_literal(as_of)))
    )
    total = F.col("total_amount")
    rate = F.when(total > 0, _rate(F.col("total_paid"), total)).otherwise(F.lit(0.0))
    rows = rows.withColumns({"days_in_ar": days_in_ar.cast("int"), "collection_rate": rate})
    return rows.withColumn("ar_aging_bucket", aging_bucket(F.col("collection_rate"), F.col("days_in_ar")))


def receivable_aging(billing: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Per bill: days in receivables as of ``as_of``, collection rate and aging bucket."""
    paid = payment_summary(payments).select("billing_id", "total_paid", "last_payment_date")
    return _receivables(billing, paid, as_of).select(
        "billing_id", "days_in_ar", "collection_rate", "ar_aging_bucket"
    )


def revenue_cycle(billing: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Per bill: payments, method breakdown, balance floored at zero, receivables age and bucket."""
    paid = payment_summary(payments).drop("payment_methods").join(
        payment_method_breakdown(payments), "billing_id", "left"
    )
    rows = _receivables(billing, paid, as_of)
    total = F.col("total_amount")
    balance = F.when(total.isNull(), F.lit(0)).otherwise(
        F.greatest(total - F.col("total_paid"), F.lit(0))
    )
    return rows.select(
        "billing_id", "patient_id", "encounter_id", "department_id", "billing_date",
        month_start_utc(F.col("billing_date")).alias("billing_month"),
        "service_date", "due_date", "total_amount", "total_paid",
        balance.cast(MONEY_SUM).alias("outstanding_balance"),
        "collection_rate", "days_in_ar", "ar_aging_bucket", "first_payment_date",
        "last_payment_date",
        F.coalesce(F.col("payment_count"), F.lit(0)).cast("long").alias("payment_count"),
        "payment_method_breakdown",
    )


def aging_distribution(cycle: DataFrame) -> DataFrame:
    """Bills and outstanding balance per aging bucket, ordered by bucket label."""
    return (
        cycle.groupBy("ar_aging_bucket")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("outstanding_balance").cast(MONEY_SUM).alias("total_outstanding"),
        )
        .orderBy("ar_aging_bucket")
    )


def denial_rate_by_payer(claims: DataFrame) -> DataFrame:
    """Per insurance provider: claims, denials, denial rate, amounts and adjudication lag."""
    denied = status_in(F.col("claim_status"), DENIED_CLAIM_STATUSES)
    agg = claims.groupBy("insurance_provider").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_if(denied).cast("long").alias("denied_count"),
        F.sum("claim_amount").cast(MONEY_SUM).alias("total_claimed"),
        F.sum("coverage_amount").cast(MONEY_SUM).alias("total_covered"),
        F.avg(days_between(F.col("submitted_date"), F.col("adjudication_date")))
        .alias("avg_days_to_adjudication"),
    )
    return agg.select(
        "insurance_provider", "claim_count", "denied_count",
        F.round(F.col("denied_count") / F.col("claim_count"), 4).alias("denial_rate"),
        "total_claimed", "total_covered", "avg_days_to_adjudication",
    )


def monthly_revenue_by_department(cycle: DataFrame) -> DataFrame:
    """Per department and billing month: bills, billed, collected, outstanding and ratio."""
    agg = cycle.groupBy("department_id", "billing_month").agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_billed"),
        F.sum("total_paid").cast(MONEY_SUM).alias("total_collected"),
        F.sum("outstanding_balance").cast(MONEY_SUM).alias("total_outstanding"),
    )
    billed = F.col("total_billed")
    return agg.withColumn(
        "collection_ratio",
        F.when(billed > 0, F.col("total_collected").cast("double") / billed.cast("double")),
    )
