"""Plan shapes: the refine checks shuffle once per key type and run no Python; the bronze scan
has no exchange; filters and column pruning reach the Parquet scan; the checks and cleansing
steps are deterministic and partition-independent."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.checks import check_chain, rejected_rows, required, unique, valid_rows
from sluice.operators.cleanse import cleanse_chain, normalize_email, parse_timestamps, trim_strings
from sluice.plans.customers import shoppers
from sluice.plans.datasets import CUSTOMER_SCHEMA, customers_spec
from sluice.plans.refine import bronze_frame
from sluice.plans.sketches import approx_distinct_buyers_per_product
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_checks_plan(spark):
    tagged = check_chain(shoppers(spark, data_dir("sf0.01")), list(customers_spec().checks))
    plan = plan_of(tagged)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") <= 1
    silver = cleanse_chain(valid_rows(tagged), list(customers_spec().steps))
    assert "Python" not in plan_of(silver)


def test_bronze_rows_are_not_shuffled(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("h\n1,Ann,Lee,c,s,\"1, Road\",Home,2024-01-01,a@x,1,M,2000-01-01,2024-01-01,true,1,N\n")
    plan = plan_of(bronze_frame(spark, str(folder), CUSTOMER_SCHEMA))
    # The only shuffle finds each file's header: one row per file, which is then sent to the rows.
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    after = plan.splitlines()[plan.splitlines().index(shuffles[0]) + 1]
    assert len(shuffles) == 1 and "partial_min" in after and "BroadcastHashJoin" in plan and "Python" not in plan


def test_filters_and_pruning_reach_scan(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/order_lines.parquet")
    q = df.where(F.col("quantity") > 5).select("order_item_id")
    plan = plan_of(q)
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,5)]" in plan
    assert "ReadSchema: struct<order_item_id:bigint,quantity:int>" in plan


TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "a", " a ", "\ta", "A@B.C ", "2024-01-02", " 2024-01-02T03:04:05Z"]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", " k1", None]), TEXT, TEXT), min_size=0, max_size=25))
def test_split_is_lossless_and_keys_unique(spark, rows):
    data = [(i, k, a, b) for i, (k, a, b) in enumerate(rows)]
    schema = T.StructType([T.StructField("seq", T.IntegerType()), T.StructField("k", T.StringType()),
                           T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame(data, schema)
    tagged = check_chain(df, [required(["a"]), unique(["k"], ["seq"])]).persist()
    kept, rejected = valid_rows(tagged).collect(), rejected_rows(tagged).collect()
    assert sorted(r.seq for r in kept + rejected) == list(range(len(data)))
    assert len({r.k for r in kept}) == len(kept)
    again = check_chain(df.repartition(3), [required(["a"]), unique(["k"], ["seq"])])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, tagged.collect()))
    tagged.unpersist()


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=20))
def test_cleansing_steps_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "email string, d string")
    once = parse_timestamps(normalize_email(trim_strings(df)), ["d"])
    twice = parse_timestamps(normalize_email(trim_strings(once)), ["d"])
    assert once.collect() == twice.collect()
    assert all(r.d is None or isinstance(r.d, dt.datetime) for r in once.collect())


def test_a_task_sketches_only_its_own_products(spark):
    plan = plan_of(approx_distinct_buyers_per_product(spark, data_dir("sf0.001")))
    assert re.findall(r"HashAggregate|Exchange", plan)[:3] == ["HashAggregate", "HashAggregate", "Exchange"]
