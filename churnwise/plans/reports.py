"""Report jobs over the scored customer base: KPIs, risk distributions, the
filterable risk list and its export, customer profiles and what-if scenarios.

Every report starts from the accounts joined to the account scores; the
scores are computed once per job and all aggregates are global or grouped by
small domains (risk bands, industries, bins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.expressions import request_band, round_half_even, table_band
from churnwise.operators import models
from churnwise.operators.features import feature_rows
from churnwise.operators.running import running_totals
from churnwise.plans.features import feature_table
from churnwise.plans.scoring import serving_model
from churnwise.session import join_path, store_root, unique_suffix
from churnwise.sources import publish
from churnwise.sources.raw import ChurnTables
from churnwise.sources.store import remove_own_folder

BANDS = [("low", 1), ("medium", 2), ("high", 3)]
KEY_FEATURES = ["tenure_days", "avg_mrr", "ticket_count", "total_usage_minutes"]
SHOWN_FEATURES = KEY_FEATURES + ["avg_satisfaction", "escalation_rate"]


def _scored_base(spark: SparkSession, data_dir: str):
    """(accounts, feature table, probabilities with key features), sharing one build."""
    t = ChurnTables(spark, data_dir)
    ft = feature_table(spark, data_dir)
    model = serving_model(spark, data_dir, table=ft)
    # what reports show goes through scoring with the row, apart from the model's inputs
    rows = ft.withColumn("shown", F.struct(*SHOWN_FEATURES))
    probs = models.probabilities(model, rows, ["account_id", "shown"])
    return t.accounts, probs.select("account_id", "p", "shown.*")


def _accounts_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts, scored = _scored_base(spark, data_dir)
    s = scored.select("account_id", "p", *KEY_FEATURES,
                      round_half_even(F.col("p"), 4).alias("churn_probability"),
                      table_band(F.col("p")).alias("risk_level"))
    return accounts.join(s, "account_id", "left")


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, high and medium risk counts, and the actual churn percentage."""
    a = _accounts_scored(spark, data_dir)
    return a.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("risk_level") == "high").alias("high_risk"),
        F.count_if(F.col("risk_level") == "medium").alias("medium_risk"),
        round_half_even(100.0 * F.avg(F.col("churn_flag").cast("int")), 1)
        .alias("actual_churn_pct"))


def _bands(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BANDS, "risk_level string, band_order int")


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per risk band, all three bands present."""
    a = _accounts_scored(spark, data_dir)
    counts = a.where(F.col("risk_level").isNotNull()).groupBy("risk_level").count()
    return _bands(spark).join(counts, "risk_level", "left").select(
        "risk_level", "band_order", F.coalesce("count", F.lit(0)).cast("long").alias("customers"))


def probability_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Rounded probabilities in equal bins over [0, 1]; 1.0 falls in the last bin."""
    _, scored = _scored_base(spark, data_dir)
    p = round_half_even(F.col("p"), 4)
    b = F.least(F.floor(p * bins) + 1, F.lit(bins)).cast("int")
    counts = scored.select(b.alias("bin")).groupBy("bin").count()
    edges = spark.createDataFrame([(i, (i - 1) / bins, i / bins) for i in range(1, bins + 1)],
                                  "bin int, lower double, upper double")
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("customers"))


def risk_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (industry, risk band), empty combinations as zero."""
    a = _accounts_scored(spark, data_dir).where(F.col("industry").isNotNull())
    counts = a.where(F.col("risk_level").isNotNull()).groupBy("industry", "risk_level").count()
    grid = a.select("industry").distinct().crossJoin(_bands(spark).select("risk_level"))
    return grid.join(counts, ["industry", "risk_level"], "left").select(
        "industry", "risk_level", F.coalesce("count", F.lit(0)).cast("long").alias("customers"))


def _in_set(column: str, values) -> F.Column:
    c = F.col(column)
    if values is None:
        return F.lit(True)
    vals = list(values)
    plain = [v for v in vals if v is not None]
    cond = c.isin(*plain) if plain else F.lit(False)
    if any(v is None for v in vals):
        cond = cond | c.isNull()
    return F.coalesce(cond, F.lit(False))


def risk_explorer(spark: SparkSession, data_dir: str, risk_levels=None, industries=None,
                  plan_tiers=None) -> DataFrame:
    """Accounts passing the band, industry and plan filters (each all values by
    default), riskiest first, with shown and total counts on every row."""
    a = _accounts_scored(spark, data_dir)
    total = a.agg(F.count(F.lit(1)).alias("total_count"))
    shown = a.where(_in_set("risk_level", risk_levels) & _in_set("industry", industries)
                    & _in_set("plan_tier", plan_tiers))
    # position: a running count in (probability desc, account id) order,
    # range-partitioned so no task holds the whole list
    keyed = shown.select("*", F.coalesce(-F.col("churn_probability"), F.lit(float("inf")))
                         .alias("_neg_p"), F.lit(1).alias("_one"))
    ranked = running_totals(keyed, [], ["_neg_p", "account_id"], ["_one"]) \
        .withColumn("position", F.col("_one_cum").cast("int"))
    shown_count = shown.agg(F.count(F.lit(1)).alias("shown_count"))
    return ranked.crossJoin(F.broadcast(total)).crossJoin(F.broadcast(shown_count)).select(
        "position", "account_id", "account_name", "industry", "plan_tier", "churn_probability",
        "risk_level", "churn_flag", F.col("tenure_days").cast("int"), "avg_mrr",
        F.col("ticket_count").cast("long"), "total_usage_minutes",
        F.col("shown_count").cast("long"), F.col("total_count").cast("long"))


EXPORT_COLUMNS = [("account_id", "id", "ID"), ("account_name", "name", "Name"),
                  ("industry", "industry", "Industry"), ("plan_tier", "plan", "Plan"),
                  ("churn_probability", "churn_prob", "Churn Prob"), ("risk_level", "risk", "Risk"),
                  ("churn_flag", "churned", "Churned"), ("tenure_days", "tenure", "Tenure"),
                  ("avg_mrr", "avg_mrr", "Avg MRR"), ("ticket_count", "tickets", "Tickets"),
                  ("total_usage_minutes", "usage_mins", "Usage Mins")]


def risk_list_export(spark: SparkSession, data_dir: str, risk_levels=None, industries=None,
                     plan_tiers=None, store: str | None = None) -> DataFrame:
    """Write the filtered risk list as one CSV file with display headers, rows
    in list order, and return the exported rows."""
    store = store or store_root(spark)
    listed = risk_explorer(spark, data_dir, risk_levels, industries, plan_tiers)
    rows = listed.select("position", *[F.col(src).alias(dst) for src, dst, _ in EXPORT_COLUMNS])
    path = join_path(store, "exports", f"risk_list_{unique_suffix()}")
    # Range-sorted parts are joined in order, so no task sorts or holds the list.  Padding is
    # kept and special characters are quoted, so that every text reads back unchanged.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = join_path(store, "exports", f"parts_{unique_suffix()}")
    (rows.repartitionByRange(parts, "position").sortWithinPartitions("position").drop("position")
     .write.option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(join_path(own, "rows")))
    publish.join_files(spark, ",".join(head for *_, head in EXPORT_COLUMNS) + "\n", join_path(own, "rows"), join_path(own, "list", "risk_list.csv"))
    publish.move_folder(spark, join_path(own, "list"), path)
    remove_own_folder(spark, own)
    return rows.drop("position")


def risk_list_path(spark: SparkSession, store: str | None = None) -> str | None:
    """The newest exported risk list folder, if any."""
    from churnwise.sources.reports import _list_dirs

    store = store or store_root(spark)
    dirs = [d for d in _list_dirs(spark, join_path(store, "exports"))
            if d.rstrip("/").rsplit("/", 1)[-1].startswith("risk_list_")]
    return dirs[-1] if dirs else None


def facet_values(spark: SparkSession, data_dir: str, plan: str = "Pro",
                 industry: str = "FinTech") -> DataFrame:
    """Labelled accounts within a plan and industry, with the sorted industries
    found within the plan."""
    acc = ChurnTables(spark, data_dir).accounts
    in_plan = acc.where(F.col("plan_tier") == plan)
    industries = in_plan.where(F.col("industry").isNotNull()).agg(
        F.array_sort(F.collect_set("industry")).alias("industries_in_plan"))
    picked = in_plan.where(F.col("industry") == industry).select(
        "account_id",
        F.when(F.col("account_name").isNotNull(),
               F.concat(F.col("account_name"), F.lit(" ("), F.col("account_id"), F.lit(")")))
        .alias("label"))
    return picked.crossJoin(F.broadcast(industries))


def customer_profile(spark: SparkSession, data_dir: str,
                     account_ids: list[str] | None = None) -> DataFrame:
    """Attributes, key features, prediction (request rule) and true label of the
    chosen accounts (every account by default)."""
    accounts, scored = _scored_base(spark, data_dir)
    if account_ids is not None:
        scored = scored.where(F.col("account_id").isin(*account_ids))
    s = scored.select("account_id", *KEY_FEATURES,
                      round_half_even(F.col("p"), 4).alias("probability"),
                      (F.col("p") >= 0.5).cast("int").alias("prediction"),
                      request_band(F.col("p")).alias("risk"))
    return accounts.join(s, "account_id", "inner").select(
        "account_id", "account_name", "industry", "plan_tier", "country", "seats", "churn_flag",
        F.col("tenure_days").cast("int"), "avg_mrr", "total_usage_minutes",
        F.col("ticket_count").cast("long"), "probability", "prediction", "risk")


def nonzero_features(spark: SparkSession, data_dir: str,
                     account_id: str | None = None) -> DataFrame:
    """An account's non-zero features, largest first (ties by column position).
    By default the account with the highest revenue-at-risk score."""
    ft = feature_table(spark, data_dir)
    if account_id is None:
        account_id = ft.orderBy(F.desc("revenue_risk_score"), F.asc("account_id")) \
            .select("account_id").first()[0]
    one = ft.where(F.col("account_id") == account_id)
    rows = feature_rows(one).where(F.col("value") != 0)
    order = Window.partitionBy("account_id").orderBy(F.desc("value"), F.asc("ordinal"))
    return rows.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "value")


# Usage bands on total minutes (half-open) and ticket bands on counts (closed).
USAGE_BANDS = [(0, 1922), (1922, 3118), (3118, 999999)]
TICKET_BANDS = [(0, 3), (4, 5), (6, 999)]


def scenario_match(spark: SparkSession, data_dir: str, plan: str = "Pro",
                   industry: str = "FinTech", usage_band: int = 0, ticket_band: int = 0,
                   n: int = 3) -> DataFrame:
    """The n riskiest accounts matching a what-if profile, relaxing the filters
    when too few match."""
    return scenario_rows(spark, data_dir, plan, industry, usage_band, ticket_band, n).select(
        "rank", "account_id", "probability", "tier", "plan_tier", "industry", "total_usage_minutes",
        "ticket_count")


def scenario_rows(spark: SparkSession, data_dir: str, plan: str = "Pro",
                  industry: str = "FinTech", usage_band: int = 0, ticket_band: int = 0,
                  n: int = 3) -> DataFrame:
    """Scenario matches with their unrounded probability ``_p_raw``.  Pool
    sizes come from one aggregate of match flags."""
    accounts, scored = _scored_base(spark, data_dir)
    rows = scored.join(accounts.select("account_id", "plan_tier", "industry"), "account_id",
                       "left")
    u_lo, u_hi = USAGE_BANDS[usage_band]
    t_lo, t_hi = TICKET_BANDS[ticket_band]
    in_usage = (F.col("total_usage_minutes") >= u_lo) & (F.col("total_usage_minutes") < u_hi)
    in_tickets = (F.col("ticket_count") >= t_lo) & (F.col("ticket_count") <= t_hi)
    flagged = rows.select(
        "*", F.coalesce(in_usage, F.lit(False)).alias("_u"),
        F.coalesce(in_usage & in_tickets, F.lit(False)).alias("_ut"),
        F.coalesce(F.col("plan_tier") == plan, F.lit(False)).alias("_p"),
        F.coalesce((F.col("plan_tier") == plan) & (F.col("industry") == industry),
                   F.lit(False)).alias("_pi")).cache()
    sizes = flagged.agg(
        F.count_if("_ut").alias("ut"), F.count_if("_u").alias("u"),
        F.count_if(F.col("_ut") & F.col("_pi")).alias("ut_pi"),
        F.count_if(F.col("_ut") & F.col("_p")).alias("ut_p"),
        F.count_if(F.col("_u") & F.col("_pi")).alias("u_pi"),
        F.count_if(F.col("_u") & F.col("_p")).alias("u_p"),
        F.count_if("_pi").alias("all_pi"), F.count_if("_p").alias("all_p")).first()
    if sizes["ut"] >= n:
        pool, pool_key = F.col("_ut"), "ut"
    elif sizes["u"] >= n:
        pool, pool_key = F.col("_u"), "u"
    else:
        pool, pool_key = F.lit(True), "all"
    if sizes[f"{pool_key}_pi"] >= n:
        chosen, tier = pool & F.col("_pi"), "plan_industry"
    elif sizes[f"{pool_key}_p"] >= n:
        chosen, tier = pool & F.col("_p"), "plan"
    else:
        chosen, tier = pool, "pool"
    picked = flagged.where(chosen).withColumn("probability", round_half_even(F.col("p"), 4)) \
        .orderBy(F.desc("probability"), F.asc("account_id")).limit(n)
    order = Window.orderBy(F.desc("probability"), F.asc("account_id"))
    return picked.select(
        F.row_number().over(order).cast("int").alias("rank"), "account_id", "probability",
        F.lit(tier).alias("tier"), "plan_tier", "industry", "total_usage_minutes",
        F.col("ticket_count").cast("long"), F.col("p").alias("_p_raw"), "tenure_days", "avg_mrr",
        "avg_satisfaction", "escalation_rate")


def scenario_comparison(spark: SparkSession, data_dir: str, **profile) -> DataFrame:
    """The scenario matches side by side, as a display table of twelve columns."""
    m = scenario_rows(spark, data_dir, **profile)
    names = ChurnTables(spark, data_dir).accounts.select("account_id", "account_name", "churn_flag")
    share = F.format_string("%.1f%%", F.col("probability") * 100)
    return names.join(F.broadcast(m), "account_id").orderBy("rank").select(
        F.coalesce("account_name", "account_id").alias("Customer"),
        F.col("plan_tier").alias("Plan"), F.col("industry").alias("Industry"),
        share.alias("Churn Probability"), F.upper(request_band(F.col("_p_raw"))).alias("Risk"),
        F.col("tenure_days").cast("int").alias("Tenure (days)"),
        F.format_number("avg_mrr", 0).alias("Average MRR ($)"),
        F.format_number("total_usage_minutes", 0).alias("Usage (minutes)"),
        F.col("ticket_count").alias("Tickets"),
        F.format_number("avg_satisfaction", 1).alias("Satisfaction"),
        F.format_string("%.0f%%", F.col("escalation_rate") * 100).alias("Escalated"),
        F.when(F.col("churn_flag"), "yes").otherwise("no").alias("Churned"))


def scenario_summary(spark: SparkSession, data_dir: str, **profile) -> DataFrame:
    """Mean probability, high-risk and churned counts and a level for the matches."""
    m = scenario_rows(spark, data_dir, **profile)
    acc = ChurnTables(spark, data_dir).accounts.select("account_id", "churn_flag")
    rows = m.join(acc, "account_id", "left")
    agg = rows.agg(F.count(F.lit(1)).cast("int").alias("matches"),
                   F.avg("probability").alias("_mean"),
                   F.count_if(F.col("_p_raw") >= 0.7).cast("int").alias("high_risk"),
                   F.count_if("churn_flag").cast("int").alias("churned"))
    level = (F.when(F.col("_mean") >= 0.6, "high").when(F.col("_mean") >= 0.35, "moderate")
             .when(F.col("_mean").isNotNull(), "low"))
    return agg.select("matches", round_half_even(F.col("_mean"), 4).alias("mean_probability"),
                      "high_risk", "churned", level.alias("level"))


def segment_match_count(spark: SparkSession, data_dir: str, plan: str = "Pro",
                        industry: str = "FinTech") -> DataFrame:
    """How many accounts of the feature table have a plan tier and industry
    (exact text), as the segment size shown beside a scenario."""
    acc = ChurnTables(spark, data_dir).accounts.where(
        (F.col("plan_tier") == plan) & (F.col("industry") == industry)).select("account_id")
    matched = feature_table(spark, data_dir).select("account_id").join(acc, "account_id", "inner")
    return matched.agg(F.count(F.lit(1)).alias("matches")).select(
        F.lit(plan).alias("plan_tier"), F.lit(industry).alias("industry"), "matches")
