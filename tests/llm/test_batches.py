import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from venuerec.llm.batches import (
    slice_by_weight,
    rebatch_by_key,
    dictionary_encode_words,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_key_keeps_groups_intact_in_minimal_batches(
    keys, input_batch_rows, min_rows
):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(input_batch_rows)
    key_batches = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", min_rows)
    ]
    assert sum(key_batches, []) == keys
    assert all(
        batch[-1] < next_batch[0] and len(batch) >= min_rows
        for batch, next_batch in zip(key_batches, key_batches[1:])
    )
    assert all(batch.index(batch[-1]) < min_rows for batch in key_batches)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_slice_by_weight_covers_input_and_splits_at_limit(weights, limit):
    chunks = [
        weights[chunk] for chunk in slice_by_weight(np.array(weights, int), limit)
    ]
    assert sum(chunks, []) == weights and all(
        chunk and sum(chunk[:-1]) < limit for chunk in chunks
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\v\f\r\x1c\x85\u00a0é").map(str.encode)))
def test_dictionary_encode_words_splits_on_ascii_whitespace(texts):
    vocabulary, codes, counts = dictionary_encode_words(texts)
    assert vocabulary.take(codes).to_pylist() == [
        word.decode() for text in texts for word in text.split()
    ]
    assert counts.tolist() == [len(text.split()) for text in texts]
