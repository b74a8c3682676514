"""Tests for every plan and stage on empty tables, nulls, duplicates and column name conflicts."""

from __future__ import annotations

import io
import pickle
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from milepost.llm import plans
from milepost.llm.__main__ import main
from milepost.llm.secret_scan import redact_secrets
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_df,
)

SCHEMAS = {
    "documents": DOCUMENTS,
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
CONFLICTING_COLUMNS = (
    "kept size count first position component_id n_words spans start end words row ids digest "
    "source_key _facts _FACTS_ _lines _wide _block a.b"
).split()
IDS = range(len(EDGE_CASE_TEXTS) + 3)


def write_test_tables(folder, **rows_by_table):
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory):
    return write_test_tables(tmp_path_factory.mktemp("no_rows"))


@pytest.fixture(scope="module")
def odd_rows(tmp_path_factory):
    """Write edge-case tables. The secret and email address in the long text are synthetic."""
    long_text = (
        generate_text(random.Random(1), 30_000) + " token=made-up-value me@example.com"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        generate_text(random.Random(2), 99),
    ]
    docs = [
        (n, text, None, [None, "", "web"][n % 3], None) for n, text in enumerate(texts)
    ]
    docs += [
        docs[0],
        docs[-1],
        (3, "another text", "en", "web", 1),
        (None, long_text, None, None, None),
    ]
    vectors = [(n, [[1.0, 2.0], None, [None, 1.0]][n % 3]) for n in IDS]
    return write_test_tables(
        tmp_path_factory.mktemp("odd_rows"),
        documents=docs + [(None,) * 5],
        labels=[(n, [0, 1, None][n % 3]) for n in [*IDS, 0, 1]]
        + [(None, 1), (3, 1), (99, 1)],
        embeddings=vectors + [vectors[0], (1, [3.0]), (None, [1.0, 2.0])],
    )


@pytest.fixture(scope="module")
def shipping():
    """Spy on cloudpickle to record all code serialized for the executors."""
    with mock.patch.object(cloudpickle, "dumps", wraps=cloudpickle.dumps) as dumps:
        yield dumps


@pytest.fixture(scope="module")
def results(spark, no_rows, odd_rows, shipping):
    """Return (dtypes, rows) futures per plan and stage on both datasets, run concurrently for speed."""

    def run_step(step, folder):
        inputs = [] if step in plans.PLANS else [plans.read_table(spark, folder)]
        result_df = step(spark, *inputs, folder)
        return result_df.dtypes, result_df.collect()

    steps = [*(stage for _, stage in corpus_pipeline.STAGES), *plans.PLANS]
    with ThreadPoolExecutor(4) as pool:
        return {
            step: [pool.submit(run_step, step, f) for f in (no_rows, odd_rows)]
            for step in steps
        }


@pytest.mark.parametrize("plan", plans.PLANS)
def test_plans_handle_empty_and_edge_case_tables(results, plan):
    empty_result, (dtypes, rows) = (future.result() for future in results[plan])
    assert empty_result == (dtypes, [])
    assert all(value is not None for row in rows for value in row)
    id_counts = Counter(row[0] for row in rows)
    assert set(id_counts) == set(IDS)
    assert plan is plans.mixture_packing or max(id_counts.values()) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_and_edge_case_tables(
    spark, results, name, stage, odd_rows
):
    empty_result, (dtypes, rows) = (future.result() for future in results[stage])
    assert empty_result == (dtypes, [])
    expected_ids = {
        "quality_rules": [7, 8, 9],
        "jaccard_join": [n for n in IDS if n != 8],
        "secret_scan": list(IDS),
    }
    ids = sorted(row.doc_id for row in rows)
    assert (
        ids == expected_ids[name]
        if name in expected_ids
        else ids and set(ids) <= set(IDS)
    )
    if name != "mixture_packing":
        assert dtypes == plans.read_table(spark, odd_rows).dtypes
        assert all(
            row[column] == "extra" for row in rows for column in CONFLICTING_COLUMNS
        )


def test_redaction_scans_and_keeps_the_same_row_for_duplicate_ids(spark):
    """The secret is synthetic."""
    rows = [
        (1, text, "en", "web", None) for text in (None, "a", "a_token=made-up-value")
    ]
    redacted_df = redact_secrets(
        make_documents_df(spark, [*rows, (2, "plain", None, None, None)])
    )
    assert sorted(map(tuple, redacted_df.collect())) == [
        (1, "a_[REDACTED]", "en", "web", 12),
        (2, "plain", None, None, None),
    ]


def test_cli_runs_plan(spark, odd_rows, tmp_path):
    main(["secret_scan", odd_rows, str(tmp_path / "found")])
    assert sorted(pq.read_table(tmp_path / "found")["n_assign"].to_pylist())[-3:] == [
        0,
        1,
        1,
    ]


def test_concurrent_runs_restore_session_config(spark, results):
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_executors_do_not_need_milepost_installed(results, shipping):
    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith("milepost"), name
            return (
                int
                if module.endswith("broadcast")
                else super().find_class(module, name)
            )

    pickled_objects = [call.args[0] for call in shipping.call_args_list]
    assert len(pickled_objects) > len(plans.PLANS)
    for obj in pickled_objects:
        RestrictedUnpickler(io.BytesIO(cloudpickle.dumps(obj))).load()
