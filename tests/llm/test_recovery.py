"""Tests that task retries do not change results and that state is kept in the shared checkpoint directory."""

from __future__ import annotations

from pyspark import TaskContext

from gustlake.llm.near_duplicates import find_near_duplicate_groups
from gustlake.llm.queries import build_packing_manifest
from gustlake.llm.sharding import assign_shards
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df, random_text

ROWS = [(doc_id, random_text(doc_id % 20, 300)) for doc_id in range(60)]


def inject_task_failure(docs):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A made-up loss of the executor")

    return docs.mapInArrow(fail_first_attempt, docs.schema)


def test_sharding_and_packing_are_deterministic_across_task_retries(spark):
    docs = make_documents_df(spark, ROWS).select("doc_id", "text")
    assert_rows(
        assign_shards(inject_task_failure(docs), 3),
        collect_rows(assign_shards(docs, 3)),
    )
    assert_rows(
        build_packing_manifest(inject_task_failure(docs)),
        collect_rows(build_packing_manifest(docs)),
    )


def test_groups_are_read_from_checkpoint_dir_instead_of_executors(spark):
    docs = inject_task_failure(make_documents_df(spark, ROWS).select("doc_id", "text"))
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_rows(groups, [(doc_id, doc_id % 20) for doc_id, _ in ROWS])
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert groups.inputFiles() and all(
        checkpoint_dir in path for path in groups.inputFiles()
    )
