"""Check that a task's working memory stays bounded regardless of input size."""

import tracemalloc

import pyarrow as pa
import pytest

from closecast.llm import batches, corpus, jaccard, quality, tokens
from tests.llm import made_up


def test_tokenizer_peak_memory_grows_only_with_output_ids():
    tokenizer = tokens.ByteLevelTokenizer()
    text = made_up.generate_text(1, 500).encode()
    peaks = []
    (ids,) = tokenizer.encode(pa.array([text]), end_id=1).to_pylist()
    for size in (2 << 20, 8 << 20):
        texts = pa.array([text] * (size // len(text)))
        tracemalloc.start()
        encoded = tokenizer.encode(texts, end_id=1)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert encoded.to_pylist() == [ids] * len(texts)
    assert peaks[1] < 1.5 * peaks[0]


@pytest.mark.parametrize(
    "operator", [quality.clean_documents, jaccard.cluster_near_duplicates]
)
def test_arrow_batch_size_is_bounded(spark, monkeypatch, operator):
    text = "repeat(concat('word', id, ' '), 2000) AS text"
    docs = corpus.store(
        spark.range(0, 400, 1, 1).selectExpr("id AS doc_id", text, "'a' AS source")
    )
    n_batches = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(docs).mapInArrow
    max_bytes = 2 * batches.SLICE_BYTES

    def track_batch(batch):
        n_batches.add(1)
        n_oversized.add(int(batch.nbytes > max_bytes))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda iterator: func(map(track_batch, iterator)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    operator(docs)
    assert n_batches.value and not n_oversized.value
    assert spark.conf.get(conf_key) == original_value
