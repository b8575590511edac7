import datetime as dt

import pytest

from martkit.operators.merge import ACTION, MergeKeyError, change_report, check_source_keys, insert_new, upsert

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2025, 12, 1)
SCHEMA = "key string, value string, loaded_at timestamp_ntz"


def target(spark):
    return spark.createDataFrame(
        [("K1", "old", T0), ("K2", "same", T0), ("K3", "kept", T0), ("K5", "set", T0)], SCHEMA
    )


def source(spark):
    return spark.createDataFrame([("K1", "new"), ("K2", "same"), ("K4", "added"), ("K5", None)], "key string, value string")


def test_upsert_semantics(spark):
    merged = upsert(target(spark), source(spark), "key", ["value"], T1)
    got = {r["key"]: (r["value"], r["loaded_at"], r[ACTION]) for r in merged.collect()}
    assert got == {
        "K1": ("new", T0, "update"),
        "K2": ("same", T0, "update"),
        "K3": ("kept", T0, "keep"),
        "K4": ("added", T1, "insert"),
        "K5": (None, T0, "update"),
    }


def test_upsert_twice_changes_nothing(spark):
    once = upsert(target(spark), source(spark), "key", ["value"], T1).drop(ACTION)
    twice = upsert(once, source(spark), "key", ["value"], T1 + dt.timedelta(days=1))
    assert sorted(tuple(r)[:3] for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
    assert [r[ACTION] for r in twice.collect()].count("insert") == 0


def test_insert_only(spark):
    merged = insert_new(target(spark).drop("loaded_at"), source(spark), "key")
    got = {r["key"]: r["value"] for r in merged.collect()}
    assert got == {"K1": "old", "K2": "same", "K3": "kept", "K4": "added", "K5": "set"}


@pytest.mark.parametrize("keys", [["K1", None], ["K1", "K1"]])
def test_null_or_repeated_source_keys_are_refused(spark, keys):
    src = spark.createDataFrame([(k, "v") for k in keys], "key string, value string")
    with pytest.raises(MergeKeyError):
        check_source_keys(src, "key")


def test_change_report(spark):
    rep = change_report(source(spark), target(spark), "key", ["value"])
    got = {r["key"]: (r["status"], r["changed_columns"]) for r in rep.collect()}
    assert got == {"K1": ("changed", 1), "K2": ("unchanged", 0), "K3": ("target_only", 0), "K4": ("new", 0), "K5": ("changed", 1)}


def test_source_types_are_cast_to_target_types(spark):
    tgt = spark.createDataFrame([("K1", 20240101, T0)], "key string, date_key bigint, loaded_at timestamp_ntz")
    src = spark.createDataFrame([("K1", 20240102)], "key string, date_key int")
    merged = upsert(tgt, src, "key", ["date_key"], T1)
    assert dict(merged.dtypes)["date_key"] == "bigint"
