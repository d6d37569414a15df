"""Tasks that fail partway through writing a file produce the same results when retried."""

from __future__ import annotations

from pyspark import TaskContext

from sparkintake.llm import hash_arrays, queries, token_files
from sparkintake.storage import publish_in_task
from tests.llm import corpus
from tests.support.helpers import assert_same_rows, collect_rows


def test_model_and_token_file_writes_are_idempotent_on_task_retry(spark, monkeypatch):
    def fail_first_write(directory, name, chunks):
        def yield_first_byte_then_fail():
            yield next(iter(chunks))[:1]
            raise OSError("executor lost")

        publish_in_task(
            directory,
            name,
            (
                chunks
                if TaskContext.get().attemptNumber()
                else yield_first_byte_then_fail()
            ),
        )

    for module, query in (
        (hash_arrays, queries.language_model_scores),
        (token_files, queries.token_file_index),
    ):
        expected = collect_rows(query(spark, corpus.get_test_data_path("sf0.001")))
        monkeypatch.setattr(module, "publish_in_task", fail_first_write)
        assert_same_rows(query(spark, corpus.get_test_data_path("sf0.001")), expected)
