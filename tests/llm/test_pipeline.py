"""Tests for the corpus pipeline and built-in plans on sample data, edge-case rows and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm import plans
from quayside.llm.tokenizer_files import resolve_tokenizer_path
from quayside.llm.toxicity import ToxicityModel
from quayside.plans.dataset import read
from quayside.storage.scratch import materialize
from tests.llm.brute_force import group_exact_duplicates, sha256, similar_rows
from tests.llm.corpus import documents, build_edge_case_rows, with_extra_columns
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    count_shuffles,
    get_dataset_path,
    arrow_to_tuples,
)

PLANS = (
    *(
        plans.benchmark_leaks,
        plans.language_model_scores,
        plans.bpe_round_trip,
        plans.token_counts,
        plans.exact_copies,
    ),
    *(
        plans.quality_scores,
        plans.similar_documents,
        plans.shard_assignment,
        plans.toxicity_grades,
        plans.license_scan,
    ),
)


def stored(data_dir, table):
    return [
        row[:2] for row in arrow_to_tuples(pq.read_table(f"{data_dir}/{table}.parquet"))
    ]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(PLANS, pool.map(lambda plan: plan(spark, sample_dir).toArrow(), PLANS))
        )


@pytest.mark.parametrize("plan", PLANS)
def test_plan_returns_one_row_per_document(results, sample_dir, plan):
    assert sorted(results[plan]["doc_id"].to_pylist()) == sorted(
        doc_id for doc_id, _ in stored(sample_dir, "documents")
    )


@pytest.mark.parametrize("plan", [plans.exact_copies, plans.similar_documents])
def test_plan_matches_reference_sql(results, sample_dir, plan):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = pa.table(conn.sql(plans.get_reference_sql(plan.__name__)))
    assert expected.column_names == results[plan].column_names
    assert_same_rows(arrow_to_tuples(results[plan]), arrow_to_tuples(expected))


def test_token_id_digest_is_sha256_of_comma_separated_ids(results, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(plans.BYTE_TOKENIZER))
    encoded = [
        (doc_id, tokenizer.encode(text).ids, text)
        for doc_id, text in stored(sample_dir, "documents")
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(arrow_to_tuples(results[plans.bpe_round_trip]), expected)


@pytest.mark.parametrize(
    ("plan", "shuffles"), [(plans.shard_assignment, 1), (plans.license_scan, 0)]
)
def test_sharding_and_license_scan_run_entirely_in_jvm(
    spark, sample_dir, plan, shuffles
):
    result_df = plan(spark, sample_dir)
    assert count_shuffles(result_df) == shuffles
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(result_df),
    )


def test_both_classifiers_are_accurate_on_held_out_labels(spark):
    data_dir = get_dataset_path("sf0.1")
    corpus_df = plans.read_documents(spark, data_dir)
    labels_df = plans.read_labels(spark, data_dir, "toxic")
    toxicity_df = (
        ToxicityModel.fit(corpus_df, labels_df.where("doc_id % 4 > 0"))
        .assess(corpus_df)
        .where("doc_id % 4 = 0")
    )
    assert (
        toxicity_df.join(labels_df, "doc_id")
        .selectExpr("avg(int(toxic = (label = 1)))")
        .first()[0]
        > 0.98
    )
    quality_df = (
        plans.quality_scores(spark, data_dir)
        .where("held_out")
        .join(read(spark, data_dir, "labels"), "doc_id")
    )
    assert quality_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, sample_dir):
    rows = [
        (doc_id + 100, text) for doc_id, text in stored(sample_dir, "documents")
    ] + build_edge_case_rows()
    rows.append((999, f"{rows[0][1]} and a made-up ending"))
    docs_df, benchmark_items = documents(spark, rows), [
        text for _, text in stored(sample_dir, "benchmark")
    ]
    toxic_ids = {
        doc_id
        for doc_id, is_toxic, *_ in collect_rows(
            plans.fit_toxicity_model(spark, sample_dir).assess(docs_df)
        )
        if is_toxic
    }
    reference_filters = [
        lambda rows: [row for row in rows if row[0] not in toxic_ids],
        lambda rows: [group[0] for group in group_exact_duplicates(rows).values()],
        lambda rows: [
            rows[canonical_idx]
            for canonical_idx in {idx for _, idx, _ in similar_rows(rows, 5, 0.8)}
        ],
        lambda rows: [
            row
            for row in rows
            if not any(item in (row[1] or "") for item in benchmark_items)
        ],
    ]
    for (_, stage), reference_filter in zip(corpus_pipeline.STAGES, reference_filters):
        docs_df, expected = materialize(
            stage(spark, docs_df, sample_dir)
        ), reference_filter(rows)
        assert_same_rows(docs_df, with_extra_columns(expected))
        assert len(expected) < len(rows)
        rows = expected
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    assert_same_rows(
        encoded_df.select("doc_id", "decoded_sha256"),
        [(doc_id, sha256(text or "")) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(2, "a"), (1, "a"), (3, None)], [(1, [64]), (3, [])])],
)
def test_pipeline_runs_without_labels_or_benchmark_items(
    spark, sample_dir, tmp_path, rows, expected
):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for table in ("labels", "benchmark"):
        read(spark, sample_dir, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids"), expected
    )
