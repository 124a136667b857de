"""Data-product catalog analytics and batch changes.

The catalog is a set of DataFrames (``products``, ``users``, ``tags``,
``scores``, ``reviews``, ``requests``, ``usage``, ``audit``,
``notifications``, ``slas``). Listings take whole tables and return pages:
newest first, page numbers from 1, a ``limit`` of at most 100, and the
filtered ``total`` and page count on every row. Pages are distributed top-k
(sort with offset and limit), never a collect.

Write operators take a batch of changes with a ``seq`` column (order of
application) and an ``at`` timestamp, and return the next state plus the
rejected changes with a reason. Conflicts inside a batch resolve by ``seq``,
so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import as_of_literal
from wardlake.session import cut_lineage

MAX_PAGE = 100
DEFAULT_PAGE = 20

# Allowed values of the catalog's enumerations.
DOMAINS = ["CLINICAL", "OPERATIONAL", "FINANCIAL", "PROVIDER", "RESEARCH"]
SENSITIVITIES = ["PHI", "NO_PHI", "RESTRICTED"]
PRODUCT_STATUSES = ["DRAFT", "PUBLISHED", "DEPRECATED"]
REQUEST_STATUSES = ["PENDING", "APPROVED", "DENIED", "REVOKED", "EXPIRED"]
ROLES = ["CONSUMER", "STEWARD", "ADMIN", "ENGINEER"]
USAGE_ACTIONS = ["VIEW", "DOWNLOAD", "QUERY", "API_ACCESS"]
SCORE_COLUMNS = ["completeness", "uniqueness", "freshness", "referential_integrity", "value_range",
                 "overall_score"]
SLA_OPERATORS = ["GTE", "LTE"]

# Quality badge by 0-100 score: (lower bound, label), first match wins.
BADGES = [(90, "Excellent"), (70, "Good"), (50, "Fair")]
BADGE_FLOOR = "Poor"


def check_page(page: int, limit: int) -> None:
    """Reject a page that does not exist or is larger than the catalog serves."""
    if page < 1 or not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"page must be 1 or more and limit from 1 to {MAX_PAGE}, not {page} and {limit}")


def page_of(df: DataFrame, order, page: int = 1, limit: int = DEFAULT_PAGE) -> DataFrame:
    """One page of ``df`` in ``order`` with the filtered ``total`` and ``total_pages`` on each row."""
    check_page(page, limit)
    total = df.select(F.count(F.lit(1))).scalar()
    rows = df.orderBy(*order).offset((page - 1) * limit).limit(limit)
    return rows.withColumn("total", total).withColumn(
        "total_pages", F.ceil(F.col("total") / F.lit(limit)).cast("long")
    )


def _needed(rows: DataFrame, key: str, page: DataFrame, by: str | None = None) -> DataFrame:
    """Rows whose ``key`` a page names in ``by``; a page is small enough to be sent to every task."""
    return rows.join(F.broadcast(page.select(F.col(by or key).alias(key)).distinct()), key, "left_semi")


def _details(c: dict, page: DataFrame) -> dict:
    """The catalog with only those tags, scores, reviews and requests that belong to the products of a page."""
    return {**c, **{name: _needed(c[name], "product_id", page, "id") for name in ("tags", "scores", "reviews", "requests")}}


def _as_page(rows: DataFrame, order) -> DataFrame:
    """A page in its order again after joins, its totals last."""
    totals = ["total", "total_pages"]
    return rows.select(*[c for c in rows.columns if c not in totals], *totals).orderBy(*order)


def latest_scores(scores: DataFrame) -> DataFrame:
    """The newest score row of each product."""
    return scores.groupBy("product_id").agg(
        F.max_by(F.struct(*SCORE_COLUMNS, "checked_at"), F.struct("checked_at", "id")).alias("s")
    ).select("product_id", *[F.col(f"s.{c}").alias(c) for c in SCORE_COLUMNS],
             F.col("s.checked_at").alias("checked_at"))


def tag_maps(tags: DataFrame) -> DataFrame:
    """Per product: map of tag key to value, the greatest one where a key is repeated."""
    return tags.where("key is not null").groupBy("product_id", "key").agg(F.max("value").alias("value")).groupBy("product_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("key", "value")))).alias("tags")
    )


def review_stats(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating")
    )


def _people(products: DataFrame, users: DataFrame) -> DataFrame:
    owners = users.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    stewards = users.select(F.col("id").alias("steward_id"), F.col("name").alias("steward_name"))
    return products.join(owners, "owner_id", "left").join(stewards, "steward_id", "left")


def _enrich(products: DataFrame, c: dict) -> DataFrame:
    rows = _people(products, c["users"])
    rows = rows.join(tag_maps(c["tags"]).withColumnRenamed("product_id", "id"), "id", "left")
    latest = latest_scores(c["scores"]).select(
        F.col("product_id").alias("id"), F.col("overall_score").alias("latest_score"))
    rows = rows.join(latest, "id", "left")
    stats = review_stats(c["reviews"]).withColumnRenamed("product_id", "id")
    return rows.join(stats, "id", "left").withColumn(
        "review_count", F.coalesce(F.col("review_count"), F.lit(0)).cast("long"))


def _contains(col: str, text: str) -> F.Column:
    return F.coalesce(F.lower(F.col(col)).contains(text.lower()), F.lit(False))


def newest_first() -> list:
    """Newest rows first, ties by id."""
    return [F.col("created_at").desc_nulls_last(), F.col("id").asc()]


def list_products(c: dict, filters: dict | None = None, page: int = 1, limit: int = DEFAULT_PAGE) -> DataFrame:
    """Filtered page of products with owner, steward, tags, latest score, review and request counts.

    Filters: domain, sensitivity, status, owner_id (equality) and q
    (case-insensitive substring of name or description).
    """
    f = filters or {}
    rows = c["products"]
    for key in ("domain", "sensitivity", "status", "owner_id"):
        if f.get(key) is not None:
            rows = rows.filter(F.col(key) == F.lit(f[key]))
    if f.get("q"):
        rows = rows.filter(_contains("name", f["q"]) | _contains("description", f["q"]))
    rows = cut_lineage(page_of(rows, newest_first(), page, limit))
    c = _details(c, rows)
    requests = c["requests"].groupBy("product_id").agg(F.count(F.lit(1)).alias("request_count")) \
        .withColumnRenamed("product_id", "id")
    enriched = _enrich(rows, c).join(requests, "id", "left").withColumn(
        "request_count", F.coalesce(F.col("request_count"), F.lit(0)).cast("long"))
    return _as_page(enriched.drop("avg_rating"), newest_first())


def search_products(c: dict, q: str | None = None, filters: dict | None = None, page: int = 1,
                    limit: int = DEFAULT_PAGE) -> DataFrame:
    """Published products whose name, description or any tag value contains ``q``.

    ``min_quality`` is met when any past overall score reaches it.
    """
    f = filters or {}
    rows = c["products"].filter(F.col("status") == "PUBLISHED")
    for key in ("domain", "sensitivity"):
        if f.get(key) is not None:
            rows = rows.filter(F.col(key) == F.lit(f[key]))
    if q:
        tag_hit = c["tags"].filter(_contains("value", q)).select(F.col("product_id").alias("id")).distinct() \
            .withColumn("_tag_hit", F.lit(True))
        rows = rows.join(tag_hit, "id", "left").filter(
            _contains("name", q) | _contains("description", q) | F.col("_tag_hit").isNotNull()
        ).drop("_tag_hit")
    if f.get("min_quality") is not None:
        good = c["scores"].filter(F.col("overall_score") >= F.lit(float(f["min_quality"])))
        rows = rows.join(good.select(F.col("product_id").alias("id")), "id", "left_semi")
    rows = cut_lineage(page_of(rows, newest_first(), page, limit))
    return _as_page(_enrich(rows, _details(c, rows)), newest_first())


def product_overview(c: dict, newest_reviews: int = 5) -> DataFrame:
    """Per product: people, tags, latest score, newest reviews, counts and mean rating."""
    w = Window.partitionBy("product_id").orderBy(F.col("created_at").desc(), F.col("id"))
    newest = (
        c["reviews"].withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= newest_reviews)
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(F.struct(
            F.col("_r"), F.col("user_id"), F.col("rating"), F.col("comment"), F.col("created_at")))).alias("_n"))
        .select(F.col("product_id").alias("id"),
                F.transform("_n", lambda e: e.dropFields("_r")).alias("newest_reviews"))
    )
    counts = [
        c["requests"].groupBy("product_id").agg(F.count(F.lit(1)).alias("request_count")),
        c["usage"].groupBy("product_id").agg(F.count(F.lit(1)).alias("usage_count")),
    ]
    rows = _enrich(c["products"], c).join(newest, "id", "left")
    for part in counts:
        rows = rows.join(part.withColumnRenamed("product_id", "id"), "id", "left")
    return rows.select(
        "id", "slug", "name", "domain", "status", "owner_name", "steward_name", "tags", "latest_score",
        "newest_reviews", "review_count",
        F.coalesce(F.col("request_count"), F.lit(0)).cast("long").alias("request_count"),
        F.coalesce(F.col("usage_count"), F.lit(0)).cast("long").alias("usage_count"),
        "avg_rating",
    )


def trending_products(c: dict, as_of, days: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` products with most VIEW events at or after ``as_of`` minus ``days``."""
    since = as_of_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    views = c["usage"].filter((F.col("action") == "VIEW") & (F.col("timestamp") >= since))
    top = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views")) \
        .orderBy(F.col("views").desc(), F.col("product_id")).limit(k)
    w = Window.orderBy(F.col("views").desc(), F.col("id"))
    rows = _enrich(c["products"].join(top.withColumnRenamed("product_id", "id"), "id", "inner"), c)
    return rows.select(F.row_number().over(w).alias("position"), "id", "name", "views", "owner_name",
                       "tags", "latest_score", "review_count")


def review_summary(reviews: DataFrame, users: DataFrame, page: int = 1, limit: int = DEFAULT_PAGE) -> DataFrame:
    """Per product: review count, mean rating and one page of reviews (newest first) with authors.

    The counts are a grouped aggregate; the page is a per-product ``row_number``
    filter, which Spark limits per group on the map side.
    """
    check_page(page, limit)
    order = Window.partitionBy("product_id").orderBy(F.col("created_at").desc(), F.col("id"))
    authors = users.select(F.col("id").alias("user_id"), F.col("name").alias("author_name"))
    lo, hi = (page - 1) * limit, page * limit
    paged = reviews.withColumn("_pos", F.row_number().over(order)).filter(F.col("_pos") <= hi) \
        .filter(F.col("_pos") > lo)
    return paged.join(review_stats(reviews), "product_id").join(authors, "user_id", "left").select(
        "product_id", "review_count", "avg_rating", F.col("_pos").alias("position"), "id", "user_id",
        "author_name", "rating", "comment", "created_at")


def audit_search(audit: DataFrame, users: DataFrame, filters: dict | None = None, page: int = 1,
                 limit: int = 50) -> DataFrame:
    """Audit rows filtered by actor, action, target and inclusive time bounds, newest first."""
    f = filters or {}
    rows = audit
    for key in ("actor_id", "action", "target_type", "target_id"):
        if f.get(key) is not None:
            rows = rows.filter(F.col(key) == F.lit(f[key]))
    if f.get("start") is not None:
        rows = rows.filter(F.col("timestamp") >= as_of_literal(f["start"]))
    if f.get("end") is not None:
        rows = rows.filter(F.col("timestamp") <= as_of_literal(f["end"]))
    actors = users.select(F.col("id").alias("actor_id"), F.col("name").alias("actor_name"),
                          F.col("email").alias("actor_email"))
    order = [F.col("timestamp").desc(), F.col("id")]
    rows = cut_lineage(page_of(rows, order, page, limit))
    return _as_page(rows.join(_needed(actors, "actor_id", rows), "actor_id", "left"), order)


def access_request_queue(requests: DataFrame, users: DataFrame, products: DataFrame,
                         filters: dict | None = None, page: int = 1, limit: int = DEFAULT_PAGE) -> DataFrame:
    """Access requests filtered by id, requester, product or status, with people and product."""
    f = filters or {}
    rows = requests
    for key in ("id", "requester_id", "product_id", "status"):
        if f.get(key) is not None:
            rows = rows.filter(F.col(key) == F.lit(f[key]))
    req = users.select(F.col("id").alias("requester_id"), F.col("name").alias("requester_name"))
    appr = users.select(F.col("id").alias("approved_by_id"), F.col("name").alias("approver_name"))
    prod = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    rows = cut_lineage(page_of(rows, newest_first(), page, limit))
    out = rows
    for people_or_product, key in ((req, "requester_id"), (appr, "approved_by_id"), (prod, "product_id")):
        out = out.join(_needed(people_or_product, key, rows), key, "left")
    return _as_page(out, newest_first())


def notification_inbox(notifications: DataFrame, unread_only: bool = False, page: int = 1,
                       limit: int = DEFAULT_PAGE) -> DataFrame:
    """Per user: one page of notifications (newest first), the filtered total and the unread count.

    The page is a per-user ``row_number`` filter, which Spark limits per group
    on the map side before the shuffle.
    """
    check_page(page, limit)
    unread = notifications.groupBy("user_id").agg(F.count_if(~F.col("is_read")).alias("unread_count"))
    rows = notifications.filter(~F.col("is_read")) if unread_only else notifications
    totals = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    order = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id"))
    lo, hi = (page - 1) * limit, page * limit
    paged = rows.withColumn("_pos", F.row_number().over(order)).filter(
        (F.col("_pos") > lo) & (F.col("_pos") <= hi))
    return paged.join(totals, "user_id").join(unread, "user_id").select(
        "user_id", F.col("_pos").alias("position"), "id", "type", "title", "is_read", "created_at",
        "total", F.col("unread_count").cast("long").alias("unread_count"))


# -- validation ------------------------------------------------------------------------------------

def _rule(cond: F.Column, label: str) -> F.Column:
    return F.when(F.coalesce(cond, F.lit(True)), F.lit(label))


def _slug_ok(col: F.Column) -> F.Column:
    return col.rlike(r"^[a-z0-9-]+$")


def validation_rules(entity: str) -> list:
    """(broken-condition, label) pairs for one catalog entity."""
    c = F.col

    def missing(name):
        return c(name).isNull() | (F.length(c(name)) == 0)

    rules = {
        "product": [
            (missing("id"), "id_missing"),
            (missing("name") | (F.length(c("name")) > 200), "name_length"),
            (~_slug_ok(c("slug")), "slug_shape"),
            (missing("description"), "description_missing"),
            (~c("domain").isin(DOMAINS), "domain_enum"),
            (~c("sensitivity").isin(SENSITIVITIES), "sensitivity_enum"),
            (~c("status").isin(PRODUCT_STATUSES), "status_enum"),
            (c("record_count").isNotNull() & (c("record_count") < 0), "record_count_negative"),
        ],
        "request": [
            (missing("id"), "id_missing"),
            (c("justification").isNull() | (F.length(c("justification")) < 10), "justification_length"),
            (~c("status").isin(REQUEST_STATUSES), "status_enum"),
        ],
        "review": [
            (missing("id"), "id_missing"),
            (~c("rating").between(1, 5), "rating_range"),
            (missing("comment") | (F.length(c("comment")) > 1000), "comment_length"),
        ],
        "score": [(missing("id"), "id_missing")] + [
            (~c(s).between(0, 100), f"{s}_range") for s in SCORE_COLUMNS
        ],
        "user": [
            (missing("id"), "id_missing"),
            (missing("name"), "name_missing"),
            (~c("email").rlike(r"^[^@\s]+@[^@\s]+\.[^@\s]+$"), "email_shape"),
            (~c("role").isin(ROLES), "role_enum"),
        ],
    }
    return rules[entity]


def validate_records(df: DataFrame, entity: str) -> DataFrame:
    """Add ``violations``: the labels of the rules each row breaks (empty when valid)."""
    checks = [_rule(cond, label) for cond, label in validation_rules(entity)]
    return df.withColumn("violations", F.array_compact(F.array(*checks)))


# -- batches of changes ----------------------------------------------------------------------------

PRODUCT_FIELDS = ["name", "description", "domain", "sensitivity", "status", "owner_id", "steward_id"]


def apply_product_changes(products: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply create, patch and delete changes in ``seq`` order; return (next products, rejected).

    A create is rejected when the slug already exists (before the batch or by
    an earlier create); a patch or delete is rejected when it does not. Patches
    set only the fields named in ``set_fields``; delete sets DEPRECATED.
    """
    existing = products.select("slug").withColumn("_existed", F.lit(True))
    w = Window.partitionBy("slug").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ch = changes.join(existing, "slug", "left").withColumn(
        "_existed", F.coalesce(F.col("_existed"), F.lit(False)))
    ch = ch.withColumn("_created_before", F.coalesce(F.max(F.col("op") == "create").over(w), F.lit(False)))
    exists_before = F.col("_existed") | F.col("_created_before")
    ok = F.when(F.col("op") == "create", ~exists_before).when(F.col("op").isin("patch", "delete"), exists_before) \
        .otherwise(F.lit(False))
    reason = (F.when(~F.col("op").isin("create", "patch", "delete"), F.lit("unknown_op"))
              .when(F.col("op") == "create", F.lit("slug_exists")).otherwise(F.lit("unknown_slug")))
    ch = ch.withColumn("_ok", ok)
    rejected = ch.filter(~F.col("_ok")).select("seq", "op", "slug", reason.alias("reason"))
    valid = ch.filter(F.col("_ok")).withColumn(
        "set_fields",
        F.when(F.col("op") == "create", F.array(*[F.lit(x) for x in PRODUCT_FIELDS]))
        .when(F.col("op") == "delete", F.array(F.lit("status")))
        .otherwise(F.col("set_fields")),
    ).withColumn("status", F.when(F.col("op") == "delete", F.lit("DEPRECATED")).otherwise(F.col("status")))
    latest = valid.groupBy("slug").agg(
        *[F.max_by(F.struct(F.col(x).alias("v")), F.when(F.array_contains("set_fields", x), F.col("seq")))
          .alias(f"_{x}") for x in PRODUCT_FIELDS],
        F.min(F.when(F.col("op") == "create", F.col("at"))).alias("_created"),
        F.max("at").alias("_updated"),
        F.min(F.when(F.col("op") == "create", F.col("id"))).alias("_new_id"),
    )
    merged = products.join(latest, "slug", "full")
    out = merged.select(
        F.coalesce(F.col("id"), F.col("_new_id")).alias("id"), "slug",
        *[F.when(F.col(f"_{x}").isNotNull(), F.col(f"_{x}.v")).otherwise(F.col(x)).alias(x) for x in PRODUCT_FIELDS],
        F.coalesce(F.col("created_at"), F.col("_created")).alias("created_at"),
        F.greatest(F.col("updated_at"), F.col("_updated")).alias("updated_at"),
    )
    return out, rejected


def admit_access_requests(requests: DataFrame, incoming: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admit new requests (as PENDING) for existing products when the requester has none pending."""
    known = incoming.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    unknown = incoming.join(products.select(F.col("id").alias("product_id")), "product_id", "left_anti") \
        .withColumn("reason", F.lit("unknown_product"))
    pending = requests.filter(F.col("status") == "PENDING").select("requester_id", "product_id").distinct()
    blocked = known.join(pending, ["requester_id", "product_id"], "left_semi").withColumn("reason", F.lit("already_pending"))
    free = known.join(pending, ["requester_id", "product_id"], "left_anti")
    w = Window.partitionBy("requester_id", "product_id").orderBy("seq")
    ranked = free.withColumn("_r", F.row_number().over(w))
    admitted = ranked.filter(F.col("_r") == 1).select(
        "id", "requester_id", "product_id", "justification", F.lit("PENDING").alias("status"),
        F.lit(None).cast("string").alias("approved_by_id"), F.lit(None).cast("timestamp").alias("granted_at"),
        "expires_at", F.lit(None).cast("string").alias("denial_reason"),
        F.col("at").alias("created_at"), F.col("at").alias("updated_at"))
    dup = ranked.filter(F.col("_r") > 1).drop("_r").withColumn("reason", F.lit("already_pending"))
    cols = ["seq", "id", "requester_id", "product_id", "reason"]
    rejected = unknown.select(*cols).unionByName(blocked.select(*cols)).unionByName(dup.select(*cols))
    return requests.unionByName(admitted, allowMissingColumns=True), rejected


def apply_access_decisions(requests: DataFrame, decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move PENDING requests to APPROVED or DENIED by their first valid decision (by ``seq``)."""
    # The first number is aggregated per request, so that no task holds all decisions on a busy one.
    valid = decisions.filter(F.col("status").isin("APPROVED", "DENIED"))
    d = decisions.join(valid.groupBy("request_id").agg(F.min("seq").alias("_first")), "request_id", "left")
    pend = requests.select(F.col("id").alias("request_id"), (F.col("status") == "PENDING").alias("_pending"))
    d = d.join(pend, "request_id", "left")
    valid_status = F.col("status").isin("APPROVED", "DENIED")
    ok = (F.col("seq") == F.col("_first")) & F.coalesce(F.col("_pending"), F.lit(False)) & valid_status
    reason = (F.when(F.col("_pending").isNull(), F.lit("unknown_request"))
              .when(~valid_status, F.lit("invalid_status"))
              .when(~F.col("_pending"), F.lit("not_pending")).otherwise(F.lit("superseded")))
    rejected = d.filter(~F.coalesce(ok, F.lit(False))).select("seq", "request_id", "reviewer_id", "status", reason.alias("reason"))
    first = d.filter(ok).select(
        F.col("request_id").alias("id"), F.col("status").alias("_status"), F.col("reviewer_id").alias("_rev"),
        F.col("denial_reason").alias("_reason"), F.col("expires_at").alias("_exp"), F.col("at").alias("_at"))
    rows = requests.join(first, "id", "left")
    approved = F.col("_status") == "APPROVED"
    denied = F.col("_status") == "DENIED"
    out = rows.select(
        "id", "requester_id", "product_id", "justification",
        F.coalesce(F.col("_status"), F.col("status")).alias("status"),
        F.coalesce(F.col("_rev"), F.col("approved_by_id")).alias("approved_by_id"),
        F.when(approved, F.col("_at")).otherwise(F.col("granted_at")).alias("granted_at"),
        F.when(approved & F.col("_exp").isNotNull(), F.col("_exp")).otherwise(F.col("expires_at")).alias("expires_at"),
        F.when(denied & F.col("_reason").isNotNull(), F.col("_reason")).otherwise(F.col("denial_reason")).alias("denial_reason"),
        "created_at",
        F.coalesce(F.col("_at"), F.col("updated_at")).alias("updated_at"),
    )
    return out, rejected


def admit_reviews(reviews: DataFrame, incoming: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admit reviews of existing products, one per user and product, the first kept."""
    prods = products.select(F.col("id").alias("product_id"))
    unknown = incoming.join(prods, "product_id", "left_anti").withColumn("reason", F.lit("unknown_product"))
    known = incoming.join(prods, "product_id", "left_semi")
    had = reviews.select("user_id", "product_id").distinct()
    dup_old = known.join(had, ["user_id", "product_id"], "left_semi").withColumn("reason", F.lit("already_reviewed"))
    fresh = known.join(had, ["user_id", "product_id"], "left_anti")
    ranked = fresh.withColumn("_r", F.row_number().over(Window.partitionBy("user_id", "product_id").orderBy("seq")))
    admitted = ranked.filter(F.col("_r") == 1).select(
        "id", "user_id", "product_id", "rating", "comment", F.col("at").alias("created_at"))
    dup_new = ranked.filter(F.col("_r") > 1).withColumn("reason", F.lit("already_reviewed"))
    cols = ["seq", "id", "user_id", "product_id", "reason"]
    rejected = unknown.select(*cols).unionByName(dup_old.select(*cols)).unionByName(dup_new.select(*cols))
    return reviews.unionByName(admitted, allowMissingColumns=True), rejected


def admit_quality_scores(scores: DataFrame, incoming: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admit score rows of existing products whose six scores all lie in 0-100."""
    prods = products.select(F.col("id").alias("product_id")).withColumn("_known", F.lit(True))
    rows = incoming.join(prods, "product_id", "left")
    in_range = F.lit(True)
    for s in SCORE_COLUMNS:
        in_range = in_range & F.coalesce(F.col(s).between(0, 100), F.lit(False))
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_product")).when(~in_range, F.lit("score_out_of_range"))
    flagged = rows.withColumn("reason", reason)
    admitted = flagged.filter(F.col("reason").isNull()).select(
        "id", "product_id", *SCORE_COLUMNS, F.col("at").alias("checked_at"))
    rejected = flagged.filter(F.col("reason").isNotNull()).select("seq", "id", "product_id", "reason")
    return scores.unionByName(admitted, allowMissingColumns=True), rejected


def apply_read_receipts(notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Mark notifications read: one by id for its owner, or all of a user's up to a mark-all time."""
    single = receipts.filter(F.col("notification_id").isNotNull()).select(
        F.col("notification_id").alias("id"), "user_id").distinct().withColumn("_one", F.lit(True))
    mark_all = receipts.filter(F.col("notification_id").isNull()).groupBy("user_id").agg(
        F.max("at").alias("_all_at"))
    rows = notifications.join(single, ["id", "user_id"], "left").join(mark_all, "user_id", "left")
    read = (F.col("is_read") | F.col("_one").isNotNull()
            | (F.col("_all_at").isNotNull() & (F.col("created_at") <= F.col("_all_at"))))
    return rows.withColumn("is_read", read).drop("_one", "_all_at")


def active_entitlements(requests: DataFrame, as_of) -> DataFrame:
    """User and product pairs with approved access granted by ``as_of`` and not yet expired."""
    t = as_of_literal(as_of)
    live = requests.filter(
        (F.col("status") == "APPROVED") & (F.col("granted_at") <= t)
        & (F.col("expires_at").isNull() | (F.col("expires_at") > t))
    )
    return live.groupBy(F.col("requester_id").alias("user_id"), "product_id").agg(
        F.min("granted_at").alias("granted_at"),
        F.when(F.count_if(F.col("expires_at").isNull()) > 0, F.lit(None)).otherwise(F.max("expires_at"))
        .cast("timestamp").alias("expires_at"),
        F.count(F.lit(1)).alias("grants"),
    )


# -- lineage ---------------------------------------------------------------------------------------

def lineage_graph(edges: DataFrame) -> DataFrame:
    """Per node: upstream and downstream reach and least depth from a root.

    ``edges`` has source and target node names. A root has nothing upstream but,
    where it lies in a cycle, the nodes of that cycle, so every node has a depth.
    """
    pairs = _reach(edges)
    nodes = edges.select("source", "target").dropna().select(F.explode(F.array("source", "target")).alias("node")).distinct()
    mutual = pairs.select(F.col("ancestor").alias("node"), F.col("node").alias("ancestor"))
    below = pairs.join(mutual.hint("merge"), ["node", "ancestor"], "left_anti").select("node").distinct()
    roots = cut_lineage(nodes.join(below.hint("merge"), "node", "left_anti"))
    from_roots = pairs.join(roots.select(F.col("node").alias("ancestor")).hint("merge"), "ancestor") \
        .select("node", "steps").unionByName(roots.select("node", F.lit(0).alias("steps")))
    up = pairs.groupBy("node").agg(F.count(F.lit(1)).alias("upstream_count"))
    down = pairs.groupBy(F.col("ancestor").alias("node")).agg(F.count(F.lit(1)).alias("downstream_count"))
    depth = from_roots.groupBy("node").agg(F.min("steps").alias("depth"))
    for part in (up, down, depth):
        nodes = nodes.join(part.hint("merge"), "node", "left")
    return nodes.select(
        "node",
        F.coalesce(F.col("upstream_count"), F.lit(0)).cast("long").alias("upstream_count"),
        F.coalesce(F.col("downstream_count"), F.lit(0)).cast("long").alias("downstream_count"),
        "depth",
    )


def _reach(edges: DataFrame) -> DataFrame:
    """Every (node, ancestor) with the least number of steps between them.

    Each round doubles the length of the paths that are known: a longer one is a
    known path of exactly the greatest length, continued by another known path.
    So rounds follow the logarithm of the longest path, cycles come to an end, and
    the joins shuffle, as a broadcast would bring the pairs to the driver each time.
    """
    newest = cut_lineage(edges.select(F.col("target").alias("node"), F.col("source").alias("ancestor"))
                         .dropna().distinct().withColumn("steps", F.lit(1)))
    pairs, length = newest, 1
    while True:
        onward = pairs.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("further"), F.col("steps").alias("more"))
        longer = newest.where(F.col("steps") == length).join(onward.hint("merge"), "ancestor") \
            .groupBy("node", F.col("further").alias("ancestor")).agg(F.min(F.col("more") + length).alias("steps"))
        newest = cut_lineage(longer.join(pairs.hint("merge"), ["node", "ancestor"], "left_anti"))
        if newest.isEmpty():
            return pairs
        pairs, length = pairs.unionByName(newest), 2 * length


def lineage_edges(edges: DataFrame) -> DataFrame:
    """Distinct lineage edges, each with the reach and least depth of both its nodes."""
    nodes = cut_lineage(lineage_graph(edges))
    out = edges.select("source", "target").dropna().distinct()
    for end in ("source", "target"):
        placed = nodes.select(*[F.col(c).alias(end if c == "node" else f"{end}_{c}") for c in nodes.columns])
        out = out.join(placed.hint("merge"), end)
    return out.select("source", "target", *[c for c in out.columns if c not in ("source", "target")])


# -- runs, SLAs, quality history and KPIs ---------------------------------------------------------

def job_run_stats(runs: DataFrame) -> DataFrame:
    """Per UTC day: runs, failures, mean duration, records and distinct products updated."""
    from wardlake.functions.dates import utc_date

    return runs.groupBy(utc_date(F.col("started_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failures"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.sum("records").cast("long").alias("records"),
        F.count_distinct(F.when(F.col("status") == "success", F.col("product_id"))).alias("products_updated"),
    )


def evaluate_slas(scores: DataFrame, slas: DataFrame) -> DataFrame:
    """Each product's latest 0-100 metric against its SLA threshold; NULL value when unscored."""
    latest = latest_scores(scores)
    long = latest.select("product_id", F.inline(F.array(*[
        F.struct(F.lit(s.upper()).alias("metric"), F.col(s).cast("double").alias("value")) for s in SCORE_COLUMNS
    ])))
    rows = slas.join(long, ["product_id", "metric"], "left")
    ok = F.when(F.col("operator") == "GTE", F.col("value") >= F.col("threshold")) \
        .when(F.col("operator") == "LTE", F.col("value") <= F.col("threshold"))
    return rows.select("product_id", "metric", "operator", "threshold", "value",
                       F.when(F.col("value").isNotNull(), ~ok).alias("is_breached"))


def badge(score: F.Column) -> F.Column:
    expr = None
    for bound, label in BADGES:
        expr = F.when(score >= bound, F.lit(label)) if expr is None else expr.when(score >= bound, F.lit(label))
    return expr.otherwise(F.lit(BADGE_FLOOR))


def quality_history(scores: DataFrame, n: int = 30) -> DataFrame:
    """Newest ``n`` score rows per product, the first marked latest, with a badge."""
    w = Window.partitionBy("product_id").orderBy(F.col("checked_at").desc(), F.col("id"))
    ranked = scores.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return ranked.select("product_id", "position", (F.col("position") == 1).alias("is_latest"), "id",
                         "checked_at", *SCORE_COLUMNS, badge(F.col("overall_score")).alias("badge"))


def quality_trends(scores: DataFrame, products: DataFrame) -> DataFrame:
    """Per domain: products, mean latest score, mean previous score and their difference."""
    w = Window.partitionBy("product_id").orderBy(F.col("checked_at").desc(), F.col("id"))
    two = scores.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2).groupBy("product_id").agg(
        F.max(F.when(F.col("_r") == 1, F.col("overall_score"))).alias("latest"),
        F.max(F.when(F.col("_r") == 2, F.col("overall_score"))).alias("previous"))
    rows = products.select(F.col("id").alias("product_id"), "domain").join(two, "product_id", "left")
    agg = rows.groupBy("domain").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg("latest").alias("avg_latest_score"),
        F.avg("previous").alias("avg_previous_score"))
    return agg.withColumn("score_change", F.col("avg_latest_score") - F.col("avg_previous_score"))


def governance_kpis(c: dict, as_of, active_days: int = 30) -> DataFrame:
    """Platform, steward and consumer indicators in long form: scope, subject_id, metric, value."""
    t = as_of_literal(as_of)
    day = F.to_date(t)
    since = t - F.expr(f"INTERVAL {int(active_days)} DAYS")
    breaches = evaluate_slas(c["scores"], c["slas"]).filter(F.col("is_breached"))
    # Each platform figure is a one-row scalar subquery over its own table.
    platform = c["products"].sparkSession.range(1).select(
        c["products"].select(F.count(F.lit(1))).scalar().alias("products"),
        c["users"].select(F.count(F.lit(1))).scalar().alias("users"),
        c["requests"].select(F.count_if(F.to_date("created_at") == day)).scalar().alias("requests_today"),
        breaches.select(F.count(F.lit(1))).scalar().alias("sla_breaches"),
    )
    platform_long = platform.select(F.lit("platform").alias("scope"), F.lit(None).cast("string").alias("subject_id"),
                                    F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                                       for m in ("products", "users", "requests_today", "sla_breaches")])))
    latest = latest_scores(c["scores"]).select("product_id", "overall_score")
    prods = c["products"].select(F.col("id").alias("product_id"), "steward_id")
    pend = c["requests"].filter(F.col("status") == "PENDING").groupBy("product_id").agg(F.count(F.lit(1)).alias("pending"))
    # A user of several products of one steward counts once.
    active = c["usage"].filter(F.col("timestamp") >= since).select("product_id", "user_id").distinct().join(prods, "product_id").groupBy(
        "steward_id").agg(F.count_distinct("user_id").alias("active_users")).withColumnRenamed("steward_id", "_steward")
    steward = prods.join(latest, "product_id", "left").join(pend, "product_id", "left") \
        .groupBy("steward_id").agg(
            F.count(F.lit(1)).alias("products"),
            F.sum(F.coalesce(F.col("pending"), F.lit(0))).alias("pending_approvals"),
            F.avg("overall_score").alias("mean_quality"))
    steward = steward.join(active, F.col("steward_id").eqNullSafe(F.col("_steward")), "left").drop("_steward").na.fill(0, ["active_users"])
    steward_long = steward.select(F.lit("steward").alias("scope"), F.col("steward_id").alias("subject_id"),
                                  F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                                     for m in ("products", "pending_approvals", "mean_quality", "active_users")])))
    ent = active_entitlements(c["requests"], as_of)
    alerts = ent.join(breaches.select("product_id").distinct(), "product_id", "left_semi")
    consumer = (
        c["requests"].groupBy(F.col("requester_id").alias("user_id")).agg(
            F.count_distinct("product_id").alias("products"),
            F.count_if(F.col("status") == "PENDING").alias("pending_requests"))
        .join(ent.groupBy("user_id").agg(F.count(F.lit(1)).alias("active_access")), "user_id", "left")
        .join(alerts.groupBy("user_id").agg(F.count(F.lit(1)).alias("quality_alerts")), "user_id", "left")
    )
    consumer_long = consumer.select(F.lit("consumer").alias("scope"), F.col("user_id").alias("subject_id"),
                                    F.inline(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                                F.coalesce(F.col(m), F.lit(0)).cast("double").alias("value"))
                                                       for m in ("products", "pending_requests", "active_access", "quality_alerts")])))
    return platform_long.unionByName(steward_long).unionByName(consumer_long)


SLA_METRICS = ["COMPLETENESS", "UNIQUENESS", "FRESHNESS", "REFERENTIAL_INTEGRITY", "VALUE_RANGE"]


def validate_tags_and_slas(entries: DataFrame) -> DataFrame:
    """Rules that each product tag and each service-level threshold of a catalog export breaks.

    Tags are known by their product and their ``position`` in its list. ``repeated`` marks
    every occurrence of a key, or of a product's metric, but the first.
    """
    products = entries.where("entry_type = 'data_products'")

    def broken(**rules: F.Column) -> F.Column:
        return F.array_compact(F.array(*[F.when(F.coalesce(rules[n], F.lit(True)), F.lit(n)) for n in sorted(rules)])).alias("broken_rules")

    keys = F.transform("tags", lambda t: t["key"])
    tags = products.select("entry_id", keys.alias("keys"), F.posexplode("tags").alias("at", "tag"))
    key, value = F.col("tag.key"), F.col("tag.value")
    before = F.array_position("keys", key) <= F.col("at")
    tags = tags.select(
        F.lit("tag").alias("record_type"), F.col("entry_id").alias("record_id"), (F.col("at") + 1).cast("int").alias("position"),
        broken(key=key == "", value=value == "", repeated=F.coalesce((key != "") & before, F.lit(False))))
    slas = entries.where("entry_type = 'quality_slas'")
    first = slas.where("product_id IS NOT NULL AND metric IS NOT NULL").groupBy("product_id", "metric").agg(F.min("entry_id").alias("first_id"))
    known = products.select(F.col("entry_id").alias("product_id"), F.lit(True).alias("known"))
    value = F.col("threshold")
    slas = slas.join(first, ["product_id", "metric"], "left").join(known, "product_id", "left").select(
        F.lit("sla").alias("record_type"), F.col("entry_id").alias("record_id"), F.lit(None).cast("int").alias("position"),
        broken(product=F.col("known").isNull(), metric=~F.col("metric").isin(SLA_METRICS), operator=~F.col("operator").isin("GTE", "LTE"),
               threshold=F.isnan(value) | ~value.between(0, 100), repeated=F.coalesce(F.col("first_id") < F.col("entry_id"), F.lit(False))))
    return tags.unionByName(slas)
