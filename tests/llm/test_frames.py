"""Test the helpers that limit executor memory usage in corpus jobs."""

import pyarrow as pa
import pytest

from sqlferry.llm.frames import lean, release_memory

READER_BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"


def test_batch_size_is_reduced_in_context_and_restored_on_error(spark):
    original_size = spark.conf.get(READER_BATCH_SIZE_CONF)
    with pytest.raises(RuntimeError), lean(spark):
        with lean(spark):
            nested_size = spark.conf.get(READER_BATCH_SIZE_CONF)
        assert (
            int(spark.conf.get(READER_BATCH_SIZE_CONF))
            == int(nested_size)
            < int(original_size)
        )
        raise RuntimeError
    assert spark.conf.get(READER_BATCH_SIZE_CONF) == original_size


def test_release_memory_preserves_live_arrays():
    arrays = [pa.array([str(n)] * 10_000) for n in range(20)]
    del arrays[1::2]
    release_memory()
    assert [set(array.to_pylist()) for array in arrays] == [
        {str(n)} for n in range(0, 20, 2)
    ]
