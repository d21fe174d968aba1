"""Executor-side operations on a single block of the rating matrix.

A block holds the ratings of a subset of users or businesses. Each block on the opposite side sends it one
message containing only the factors its ratings reference. Sender and receiver can both derive those entities
from their own ratings, so a message omits the keys and lists the factors in entity number order.
"""

import io
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from venuerec.functions.vectors import to_matrix
from venuerec.model.sums import UpdateRule, KeyedSums, solve_factors

# Serialized blocks and factor messages are split into rows of at most this many bytes.
CHUNK_BYTES = 256 * 1024
CHUNK_SCHEMA = "block int, sender int, place int, content binary"

# Sentinel sender for metrics rows, which are forwarded with the messages and hold a block's losses in iteration `place`.
METRICS_SENDER = -1

# Number of Arrow batches of ratings that are grouped by block and compressed together.
BATCHES_PER_MESSAGE = 32
MESSAGE_SCHEMA = "block int, content binary"

# Maximum number of ratings whose terms are held in memory at once.
RATINGS_PER_SLICE = 8_192


class Runs(NamedTuple):
    """Ratings in a CSR-like layout, one contiguous run per entity. `slots` indexes the opposite side's factor rows."""

    ends: np.ndarray
    slots: np.ndarray
    stars: np.ndarray

    @classmethod
    def of(
        cls, entity_indices: np.ndarray, slots: np.ndarray, stars: np.ndarray
    ) -> "Runs":
        """Sort ratings into runs. `entity_indices` and `slots` must both be dense, zero-based indices."""
        order = np.argsort(entity_indices.astype(np.int64) * len(slots) + slots)
        stars_float32 = stars.astype(np.float32)
        stars = stars_float32 if np.array_equal(stars_float32, stars) else stars
        return cls(np.bincount(entity_indices).cumsum(), slots[order], stars[order])

    def sums(
        self, other_factors: np.ndarray, rule: UpdateRule
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (first entity index, per-entity sums) for each batch of consecutive entities."""
        carry = 0
        for start in range(0, len(self.slots), RATINGS_PER_SLICE):
            stop = min(start + RATINGS_PER_SLICE, len(self.slots))
            first, last = np.searchsorted(self.ends, [start + 1, stop])
            terms = rule.terms(
                other_factors.take(self.slots[start:stop], axis=0),
                self.stars[start:stop].astype(np.float64),
            )
            sums = np.add.reduceat(terms, np.append(0, self.ends[first:last] - start))
            sums[0] += carry
            sums, carry = (
                (sums, 0) if self.ends[last] == stop else (sums[:-1], sums[-1])
            )
            if len(sums):
                yield first, sums

    def fit(self, other_factors: np.ndarray, rule: UpdateRule) -> np.ndarray:
        return np.vstack(
            [rule.solve(sums) for _, sums in self.sums(other_factors, rule)]
        )


class RoutingTable(NamedTuple):
    """A block's entities and, for each of the `receivers`, a slice of `places` indexing the entities it needs."""

    numbers: np.ndarray
    split: np.ndarray
    receivers: np.ndarray
    starts: np.ndarray
    places: np.ndarray

    def parcels(self, sender: int, factors: np.ndarray) -> pa.Table:
        return pa.concat_tables(
            _split_into_chunks(
                receiver,
                sender,
                _to_parquet_bytes(
                    pa.table({"factors": factors.take(indices, axis=0).ravel()})
                ),
            )
            for receiver, indices in zip(
                self.receivers, np.split(self.places, self.starts[1:])
            )
        )


def encode_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    order = np.argsort(keys)
    keys, is_first, indices = (
        keys[order],
        np.ones(len(keys), bool),
        np.empty(len(keys), np.int32),
    )
    is_first[1:] = keys[1:] != keys[:-1]
    keys = keys[is_first]
    indices[order] = is_first.cumsum(dtype=np.int32) - 1
    return keys, indices


def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group (block, number, split, other, other_block, stars) ratings by block into compressed message rows."""
    while batch_group := list(islice(batches, BATCHES_PER_MESSAGE)):
        cells = pa.concat_batches(batch_group).sort_by("block")
        runs, cells = pc.run_end_encode(cells["block"]), pa.table(cells).drop_columns(
            "block"
        )
        content = [
            _to_parquet_bytes(cells[start:end])
            for start, end in pairwise([0, *runs.run_ends.to_pylist()])
        ]
        yield pa.record_batch({"block": runs.values, "content": content})


def pack(key: tuple, deliveries: pa.Table) -> pa.Table:
    """Build a chunked, serialized block from rating messages, decoding one column at a time to save memory."""
    read_column = partial(
        _column, [content.as_buffer() for content in deliveries["content"]]
    )
    numbers, entity_indices = encode_keys(read_column("number"))
    is_split = np.zeros(len(numbers), bool)
    is_split[entity_indices[read_column("split")]] = True
    other_block_prefixes = read_column("other_block").astype(np.int64) << 32
    slots = encode_keys(other_block_prefixes + encode_keys(read_column("other"))[1])[1]
    routes = encode_keys(other_block_prefixes + entity_indices)[0]
    del other_block_prefixes
    receivers, starts = np.unique(routes >> 32, return_index=True)
    content = io.BytesIO()
    for array in Runs.of(entity_indices, slots, read_column("stars")):
        np.save(content, array)
    for array in RoutingTable(
        numbers, is_split, receivers, starts, (routes % 2**32).astype(np.int32)
    ):
        np.save(content, array)
    return _split_into_chunks(key[0].as_py(), key[0].as_py(), content.getvalue())


def send(key: tuple, block: pa.Table, values: pa.Table) -> pa.Table:
    """Build outgoing messages from (number, factors) rows, which must cover every entity in the block."""
    _, sorted_indices = np.unique(values["number"].to_numpy(), return_index=True)
    return _deserialize_block(block)[1].parcels(
        key[0].as_py(), to_matrix(values["factors"])[sorted_indices]
    )


def update_block(
    key: tuple,
    block: pa.Table,
    messages: pa.Table,
    rule: UpdateRule,
    traced_iteration: int | None = None,
) -> pa.Table:
    """Fit the block's factors to the incoming messages, and return its outgoing messages and accumulated metrics."""
    runs, routes = _deserialize_block(block)
    factors = []
    losses = np.zeros(len(rule.loss_names))
    metrics = _extract_metrics(messages)
    for _, sums in runs.sums(_decode_received_factors(messages, runs), rule):
        factors.append(rule.solve(sums))
        if traced_iteration is not None:
            losses += [
                entity_losses.sum() for entity_losses in rule.losses(sums, factors[-1])
            ]
    if traced_iteration is not None:
        metrics.append((traced_iteration, losses.tobytes()))
    outgoing = routes.parcels(key[0].as_py(), np.vstack(factors))
    metric_rows = [
        dict(zip(outgoing.column_names, (routes.receivers[0], METRICS_SENDER, *metric)))
        for metric in metrics
    ]
    return (
        pa.concat_tables([outgoing, pa.Table.from_pylist(metric_rows, outgoing.schema)])
        if metrics
        else outgoing
    )


def fit(block: pa.Table, messages: pa.Table, rule: UpdateRule, key: str) -> pa.Table:
    """Fit the block's factors to the incoming messages, and return them as `solve_factors` rows.

    The first row's `noted` column holds the losses from the metrics rows received, in iteration order.
    """
    runs, routes = _deserialize_block(block)
    keys = pa.record_batch({key: routes.numbers, "split": routes.split})

    def iter_keyed_sums() -> Iterator[KeyedSums]:
        for first, sums in runs.sums(_decode_received_factors(messages, runs), rule):
            yield keys.slice(first, len(sums)), sums

    fitted = pa.Table.from_batches(solve_factors(iter_keyed_sums(), rule))
    metrics = _extract_metrics(messages)
    loss_history = np.zeros(
        (metrics[-1][0] + 1 if metrics else 0, len(rule.loss_names))
    )
    for iteration, losses in metrics:
        loss_history[iteration] += np.frombuffer(losses)
    first_row = pa.array([loss_history.ravel()], pa.list_(pa.float64()))
    return fitted.append_column(
        "noted",
        pa.concat_arrays([first_row, pa.nulls(len(fitted) - 1, first_row.type)]),
    )


def _to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize a table to Parquet losslessly. Byte stream split encoding helps numeric columns compress."""
    buffer = io.BytesIO()
    numeric_columns = [field.name for field in table.schema if field.type != pa.bool_()]
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        table,
        buffer,
        compression="zstd",
        use_byte_stream_split=numeric_columns,
        **write_options,
    )
    return buffer.getvalue()


def _column(compressed: Iterable[bytes | pa.Buffer], name: str) -> np.ndarray:
    tables = (
        pq.ParquetFile(pa.BufferReader(content)).read([name], use_threads=False)
        for content in compressed
    )
    return np.concatenate([table[name].to_numpy().copy() for table in tables])


def _split_into_chunks(block: int, sender: int, content: bytes) -> pa.Table:
    chunks = [
        content[start : start + CHUNK_BYTES]
        for start in range(0, len(content), CHUNK_BYTES)
    ]
    indices = np.arange(len(chunks), dtype=np.int32)
    return pa.table(
        {
            "block": np.full_like(indices, block),
            "sender": np.full_like(indices, sender),
            "place": indices,
            "content": chunks,
        }
    )


def _reassemble_payloads(chunks: pa.Table) -> Iterator[bytes]:
    """Yield each sender's reassembled payload in sender order, skipping metrics rows."""
    senders = chunks["sender"].to_numpy()
    content = chunks["content"]
    for sender, rows in groupby(
        np.lexsort([chunks["place"].to_numpy(), senders]), senders.item
    ):
        if sender != METRICS_SENDER:
            yield b"".join(content[row].as_buffer() for row in rows)


def _deserialize_block(block: pa.Table) -> tuple[Runs, RoutingTable]:
    buffer = io.BytesIO(next(_reassemble_payloads(block)))
    return Runs(*(np.load(buffer) for _ in Runs._fields)), RoutingTable(
        *(np.load(buffer) for _ in RoutingTable._fields)
    )


def _extract_metrics(messages: pa.Table) -> list[tuple[int, bytes]]:
    metrics = messages.filter(pc.equal(messages["sender"], METRICS_SENDER))
    return sorted(zip(metrics["place"].to_pylist(), metrics["content"].to_pylist()))


def _decode_received_factors(messages: pa.Table, runs: Runs) -> np.ndarray:
    return _column(_reassemble_payloads(messages), "factors").reshape(
        runs.slots.max() + 1, -1
    )
