"""How customers buy: products bought together, value scores, cohorts, and the sales cube.

Every report first combines the facts on the keys it needs, so that a guest account with a tenth
of all orders or a best seller moves as a few rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.dates import date_from_key, month_key
from martkit.functions.money import cents
from martkit.operators.ranking import values_at

# Products of one customer that a task pairs with all others of theirs.
SLOT_PRODUCTS = 200
SCORES = 5
REPEAT_DAYS = 90
CUBE_DIMENSIONS = ("order_month", "category", "state")
# Orders of the dimensions that begin with each mix of them.
CUBE_SORTS = (("order_month", "category", "state"), ("category", "state", "order_month"), ("state", "order_month", "category"))


def products_bought_together(purchases: DataFrame, min_support: str = "0.01") -> DataFrame:
    """(product_a, product_b, shared_buyers, buyers_a, buyers_b, lift) for pairs of products that at
    least ``min_support`` of all customers with orders bought both of. ``purchases`` has one row per
    customer_id and product_id; it is read a few times, so store it first.

    A pair is only as frequent as its rarer product, so rare products go first. What is left of
    any basket is then short, whatever the size of the data. A customer who bought very many
    products still has too many pairs for one task; such baskets are split."""
    buyers = purchases.select("customer_id").distinct().agg(F.count("*")).scalar()
    least = F.lit(min_support).cast("decimal(20,18)") * buyers
    products = purchases.groupBy("product_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= least)
    baskets = purchases.join(products.select("product_id"), "product_id", "left_semi")
    slots = baskets.groupBy("customer_id").agg(F.ceil(F.count("*") / SLOT_PRODUCTS).cast("int").alias("slots")).where("slots > 1")
    baskets = baskets.join(slots, "customer_id", "left").withColumn("slots", F.coalesce("slots", F.lit(1)))
    first = baskets.select("customer_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "slots").cast("int").alias("slot"))
    second = baskets.select("customer_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"))
    pairs = first.join(second, ["customer_id", "slot"]).where("product_a < product_b")
    shared = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("shared_buyers")).where(F.col("shared_buyers") >= least)
    for side in ("a", "b"):
        named = products.select(F.col("product_id").alias(f"product_{side}"), F.col("buyers").alias(f"buyers_{side}"))
        shared = shared.join(named, f"product_{side}")
    lift = F.col("shared_buyers").cast("double") * buyers / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return shared.select("product_a", "product_b", "shared_buyers", "buyers_a", "buyers_b", lift.alias("lift"))


def customer_spending(fact: DataFrame) -> DataFrame:
    """(customer_id, last_order date, orders, revenue decimal) of every customer with orders."""
    return fact.groupBy("customer_id").agg(
        date_from_key(F.max("date_key")).alias("last_order"), F.count("order_id").alias("orders"), F.sum(cents("line_total")).alias("revenue")
    )


def customer_value_scores(spending: DataFrame) -> DataFrame:
    """(customer_id, days_since_last, orders, revenue, recency_score, frequency_score, revenue_score).

    Scores run from 1 to 5: 1 + the whole part of 5 * (share of customers who do worse), so equal
    customers get equal scores. A score only depends on four values of each measure, those a
    fifth, two fifths ... up its ranking, which are found without sorting. ``spending`` is read
    a few times, so store it first."""
    ends = spending.agg(F.max("last_order").alias("last"), F.min("revenue").alias("least"), F.count("*").alias("n")).first()
    if not ends["n"]:
        ends = {"last": None, "least": None, "n": 0}
    days = F.datediff(F.lit(ends["last"]), "last_order")
    unpaid = F.lit(ends["least"] or 0).cast("decimal(38,2)") - 1
    measures = {
        "recency_score": -days.cast("long"),
        "frequency_score": F.col("orders"),
        # An unknown revenue counts as less than any.
        "revenue_score": (F.coalesce("revenue", unpaid) * 100).cast("long"),
    }
    ranks = [-(-k * ends["n"] // SCORES) for k in range(1, SCORES)]

    def score(value: Column) -> Column:
        limits = values_at(spending.select(value.alias("value")), "value", ranks) if ends["n"] else []
        return sum(((value > limit).cast("int") for limit in limits), F.lit(1))

    return spending.select(
        "customer_id", days.alias("days_since_last"), "orders", F.col("revenue").cast("double").alias("revenue"),
        *[score(value).alias(name) for name, value in measures.items()],
    )


def dashboard_sales_cube(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """(level, order_month, category, state, orders, customers, revenue) for every mix of the three
    dimensions, subtotals and total included.

    ``level`` names the dimensions of a row, or is ``total``; it tells a NULL category or state from
    a subtotal. A customer counts once in each row: of what they bought under one subtotal, only the
    first entry is marked. The marks add up like revenue, so that customers are gone before the
    cells are multiplied, and no list of customers is ever held."""
    sold = fact.groupBy(month_key(date_from_key("date_key")).alias("order_month"), "product_id", "customer_id").agg(
        F.count("order_id").alias("orders"), F.sum(cents("line_total")).alias("revenue")
    )
    sold = sold.join(dim_products.select("product_id", "category"), "product_id").join(dim_customers.select("customer_id", "state"), "customer_id")
    sold = sold.groupBy(*CUBE_DIMENSIONS, "customer_id").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    levels = {",".join(chosen) or "total": chosen for n in range(len(CUBE_DIMENSIONS) + 1) for chosen in combinations(CUBE_DIMENSIONS, n)}
    marks = {}
    # Levels that begin one order are marked in one sort.
    for order in CUBE_SORTS:
        for n in range(len(order)):
            level = ",".join(d for d in CUBE_DIMENSIONS if d in order[:n]) or "total"
            first = F.row_number().over(Window.partitionBy("customer_id", *order[:n]).orderBy(*order[n:])) == 1
            marks.setdefault(level, first)
    marks[",".join(CUBE_DIMENSIONS)] = F.lit(True)
    marked = sold.select("*", *[marks[level].alias(f"_{level}") for level in levels])
    cells = marked.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), *[F.count_if(f"`_{level}`").alias(f"_{level}") for level in levels]
    )
    rows = [
        F.struct(
            F.lit(level).alias("level"),
            *[(F.col(d) if d in chosen else F.lit(None).cast(sold.schema[d].dataType)).alias(d) for d in CUBE_DIMENSIONS],
            F.col(f"`_{level}`").alias("customers"),
        )
        for level, chosen in levels.items()
    ]
    return (
        cells.select(F.explode(F.array(*rows)).alias("cell"), "orders", "revenue")
        .select("cell.*", "orders", "revenue")
        .groupBy("level", *CUBE_DIMENSIONS)
        .agg(F.sum("orders").alias("orders"), F.sum("customers").alias("customers"), F.sum("revenue").cast("double").alias("revenue"))
    )


def revenue_by_category_and_cohort_share(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """(category, signup_year, revenue, revenue_share): what each year's new customers spend on a
    category, and their share of all that is spent on it."""
    sold = fact.groupBy("product_id", "customer_id").agg(F.sum(cents("line_total")).alias("revenue"))
    sold = sold.join(dim_products.select("product_id", "category"), "product_id")
    sold = sold.join(dim_customers.select("customer_id", F.year("signup_date").alias("signup_year")), "customer_id")
    cells = sold.groupBy("category", "signup_year").agg(F.sum("revenue").alias("revenue"))
    whole = cells.groupBy(F.col("category").alias("_category")).agg(F.sum("revenue").alias("_whole"))
    share = F.try_divide(F.col("revenue").cast("double"), F.col("_whole").cast("double"))
    return cells.join(whole, F.col("category").eqNullSafe(F.col("_category"))).select(
        "category", "signup_year", F.col("revenue").cast("double").alias("revenue"), share.alias("revenue_share")
    )


def repeat_within_90_days(fact: DataFrame, dim_customers: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """(cohort, buyers, repeat_buyers, repeat_share): per signup month, how many buyers ordered again
    within 90 days of their first order. Orders are counted by day first, so a customer's list
    is never longer than the calendar."""
    by_day = fact.groupBy("customer_id", "date_key").agg(F.count("*").alias("orders"))
    listed = by_day.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("date_key", "orders"))).alias("d"))
    first, second = date_from_key(F.col("d")[0]["date_key"]), date_from_key(F.get("d", F.lit(1))["date_key"])
    again = (F.col("d")[0]["orders"] > 1) | F.coalesce(F.datediff(second, first) <= days, F.lit(False))
    buyers = listed.select("customer_id", again.alias("again"))
    cohort = F.when(F.col("signup_date").isNotNull(), month_key("signup_date")).alias("cohort")
    return (
        buyers.join(dim_customers.select("customer_id", cohort), "customer_id")
        .groupBy("cohort")
        .agg(F.count("*").alias("buyers"), F.count_if("again").alias("repeat_buyers"))
        .withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))
    )
