"""Stress tests for the iterative, approximate and ML-based audits."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import avg, col, expr, xxhash64

from quayside.audits.columns import (
    ColumnClassifier,
    find_misplaced_columns,
    count_values_by_column,
)
from quayside.audits.dead_letters import plan_schema_widening
from quayside.audits.sketches import (
    DistributedBloomFilter,
    build_daily_sketches,
    estimate_distinct_payloads,
    find_frequent_payloads,
)
from quayside.operators.components import find_connected_components
from quayside.plans.dataset import VALUE_COLUMNS, read
from tests.model import reports
from tests.support import (
    assert_same_rows,
    list_files,
    create_dataframe,
    get_dataset_path,
)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in [*range(1001, 1400), 1500]),
    ]
    assert_same_rows(
        find_connected_components(spark.createDataFrame(edges, "a int, b int")),
        expected,
    )


@pytest.mark.parametrize("max_local_bytes", [0, 3_000, 10**6])
def test_schema_widening_plan_matches_for_local_and_distributed_execution(
    spark, max_local_bytes
):
    rng = random.Random(5)
    reasons = [
        "unknown_field:" + ",".join(rng.choices(["", *"abcdeÉ"], k=rng.randint(2, 4)))
        for _ in range(40)
    ]
    dead_letters_df = create_dataframe(
        spark, "dead_letters", [("{}", reason) for reason in reasons]
    )
    expected = reports.schema_widening_plan(
        SimpleNamespace(dead_letters=dead_letters_df.collect())
    )
    assert_same_rows(plan_schema_widening(dead_letters_df, max_local_bytes), expected)


def test_finds_frequent_payloads_when_cardinality_exceeds_sketch_capacity(spark):
    payload_sql = "CASE WHEN id % 1000 < 3 THEN id % 1000 WHEN id % 3 = 0 THEN -1 WHEN id % 997 = 5 THEN -2 ELSE id END"
    envelopes_df = spark.range(300_000, numPartitions=5).selectExpr(
        f"string({payload_sql}) AS payload"
    )
    expected_df = envelopes_df.groupBy("payload").count().filter("count >= 300")
    assert expected_df.count() == 4
    assert_same_rows(
        find_frequent_payloads(envelopes_df).drop("fingerprint"), expected_df
    )


def test_daily_sketches_merge_without_double_counting(spark):
    envelopes_df = spark.range(300_000).selectExpr(
        "'feed' AS feed",
        "string(id % 100000) AS payload",
        "timestamp_seconds(id) AS arrival_ts",
    )
    overall = (
        estimate_distinct_payloads(build_daily_sketches(envelopes_df))
        .filter("level = 'all'")
        .first()
    )
    assert (overall.records, overall.distinct_estimate) == (
        300_000,
        pytest.approx(100_000, rel=0.03),
    )


def test_saved_bloom_filter_flags_previously_seen_fingerprints_and_stays_compact(
    spark, tmp_path
):
    def make_daily_batch(day):
        df = spark.range(day * 20_000, day * 20_000 + 40_000)
        return df.selectExpr("id", f"{day} AS day", "md5(string(id)) AS fingerprint")

    DistributedBloomFilter.empty(spark, capacity=60_000).save_with(
        make_daily_batch(0), str(tmp_path / "0")
    )
    DistributedBloomFilter.load(spark, str(tmp_path / "0")).save_with(
        make_daily_batch(1), str(tmp_path / "1")
    )
    flagged_df = DistributedBloomFilter.load(spark, str(tmp_path / "1")).flag(
        make_daily_batch(2), day="day", row_id="id"
    )
    positive_rates = dict(
        flagged_df.groupBy(col("id") < 60_000)
        .agg(avg(col("maybe_seen").cast("int")))
        .collect()
    )
    assert positive_rates[True] == 1
    assert positive_rates[False] < 0.006
    assert sum(file.stat().st_size for file in list_files(tmp_path / "1")) < 3 * 60_000


def test_column_classifier_is_accurate_on_held_out_values(spark):
    target_df = read(spark, get_dataset_path("sf0.01"), "target_rows")
    # Files with towns in the surname column are mislabeled: keep them for training but exclude them from evaluation.
    towns_df = target_df.groupBy(col("second").alias("first")).agg(
        expr("int(count(DISTINCT source) >= 5) AS is_town")
    )
    town_ratios_df = (
        target_df.join(towns_df, "first", "left")
        .groupBy("source")
        .agg(expr("avg(coalesce(is_town, 0)) AS share"))
    )
    clean_df = target_df.join(
        town_ratios_df.filter("share > 0.3"), "source", "left_anti"
    )

    is_held_out = xxhash64("value") % 5 == 0
    model = ColumnClassifier.fit(
        count_values_by_column(target_df, VALUE_COLUMNS).filter(~is_held_out),
        len(VALUE_COLUMNS),
    )
    predictions_df = model.predict(
        count_values_by_column(clean_df, VALUE_COLUMNS).filter(is_held_out)
    )
    is_correct = expr("counts[column_no] = array_max(counts)").cast("int")
    column_accuracy_df = predictions_df.groupBy(
        expr("array_position(counts, array_max(counts))")
    ).agg(avg(is_correct))
    assert predictions_df.select(avg(is_correct)).first()[0] > 0.9
    assert min(accuracy for _, accuracy in column_accuracy_df.collect()) > 0.6


def test_detects_swapped_columns_without_leakage_from_same_source(spark):
    clean_rows = [
        (f"{n}.csv", f"Name{n}sen", f"Port Town{n}", f"Country{n}land")
        for n in range(30)
    ]
    swapped_rows = [
        ("swapped.csv", f"Port Town{n}", f"Name{n}sen", None) for n in range(100, 600)
    ]
    result_df = find_misplaced_columns(
        create_dataframe(spark, "target_rows", clean_rows + swapped_rows), VALUE_COLUMNS
    )
    assert_same_rows(
        result_df.filter("source = 'swapped.csv'").drop("source"),
        [("first", 500, "second", True), ("second", 500, "first", True)],
    )
