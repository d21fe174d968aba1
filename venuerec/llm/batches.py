"""Arrow and NumPy helpers for processing data in bounded-size batches within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text that a task converts to Python objects and arrays at once. Documents are never split.
TEXT_BATCH_BYTES = 2 * 1024 * 1024


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total weight, excluding the last item, is below `limit`."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Lazily yield each text as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about `limit` bytes of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_weight(sizes, limit))


def dictionary_encode_words(
    texts: Iterable[bytes],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace and return the vocabulary, each word's index in it, and word counts per text."""
    stripped = pa.array([text.strip() or None for text in texts], pa.binary())
    words = pc.ascii_split_whitespace(stripped.view(pa.string()))
    encoded = words.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        words.value_lengths().fill_null(0).to_numpy(),
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, include_initial=True).astype(np.int32), values
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by the integer `key` into batches of about `target_rows` rows, never splitting a key."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows, last_key = 0, None
    for batch in filter(len, batches):
        keys, offset = batch[key].to_numpy(), 0
        group_starts = np.flatnonzero(
            np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        )
        while (
            index := np.searchsorted(group_starts, offset + target_rows - buffered_rows)
        ) < len(group_starts):
            yield pa.concat_batches([*buffer, batch[offset : group_starts[index]]])
            buffer = []
            buffered_rows = 0
            offset = group_starts[index]
        buffer.append(batch[offset:])
        buffered_rows = buffered_rows + len(batch) - offset
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)
