"""Results do not change when shuffle files and cached blocks are lost in the middle of a job."""

import threading
import time

import pytest

from hubward.llm import queries
from tests.support import assert_rows_equal, evict_cached_blocks


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.simhash_groups,
        queries.repeat_removals,
        queries.packed_pieces,
        queries.language_model_scores,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, corpus_folder, query):
    start = time.perf_counter()
    expected = query(spark, corpus_folder).collect()
    failure_interval = (time.perf_counter() - start) / 5
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def simulate_executor_loss():
        for _ in range(3):
            time.sleep(failure_interval)
            map_output_tracker.removeOutputsOnHost(spark.conf.get("spark.driver.host"))
            evict_cached_blocks(spark)

    failure_thread = threading.Thread(target=simulate_executor_loss)
    failure_thread.start()
    result = query(spark, corpus_folder)
    assert_rows_equal(result, expected, 1e-12)
    failure_thread.join()
    failure_interval = 0
    simulate_executor_loss()
    assert_rows_equal(result, expected, 1e-12)
