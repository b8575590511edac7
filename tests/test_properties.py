"""Properties: results do not depend on partitioning, and the date parser agrees with a
brute-force parser on arbitrary texts."""

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit import jobs
from martkit.functions.dates import parse_mixed_date

LAYOUTS = [
    (re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"), "%Y-%m-%d"),
    (re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4}"), "%m/%d/%Y"),
    (re.compile(r"[0-9]{2}-[0-9]{2}-[0-9]{4}"), "%d-%m-%Y"),
]


def brute_force(text):
    """First layout whose full shape matches and whose fields form a real date."""
    if text is None:
        return None
    for shape, fmt in LAYOUTS:
        if shape.fullmatch(text):
            try:
                d = dt.datetime.strptime(text, fmt).date()
            except ValueError:
                continue
            if d.year >= 1:
                return d
    return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
near_dates = st.builds(
    lambda a, s1, b, s2, c, pad: f"{pad}{a}{s1}{b}{s2}{c}",
    digits,
    st.sampled_from(["-", "/", ".", " "]),
    digits,
    st.sampled_from(["-", "/", ".", " "]),
    digits,
    st.sampled_from(["", "", "", " "]),
)
texts = st.lists(st.one_of(near_dates, st.text(max_size=12)), min_size=1, max_size=200)


@settings(max_examples=20, deadline=None)
@given(texts)
def test_parser_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_mixed_date("t")).collect()]
    assert got == [brute_force(v) for v in values]


PARTITION_SENSITIVE = [
    jobs.dim_customers,
    jobs.clean_orders,
    jobs.monthly_revenue_by_category,
    jobs.top_customers_by_lifetime_value,
    jobs.top_products_per_category,
    jobs.quality_suite,
    jobs.column_profile,
]


@pytest.mark.parametrize("job", PARTITION_SENSITIVE, ids=[j.__name__ for j in PARTITION_SENSITIVE])
def test_results_do_not_depend_on_partitioning(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [tuple(r) for r in job(spark, sf0001).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = [tuple(r) for r in job(spark, sf0001).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a, key=repr) == sorted(b, key=repr)
