"""A byte-level language model using online logistic context mixing, based on Mahoney's PAQ.

Text is predicted bit by bit. Each predictor hashes the preceding bytes into a count table and
outputs log odds for the next bit. These are mixed by a weight set selected by the bit position and
the number of contexts with non-zero log odds. An adaptive probability map refines the result.

Training first counts all events in Spark, where an event is a byte plus its preceding context. The
mixer and the map are then trained online on a shuffled stream of all events, using leave-one-out
counts. The stream is split into shards whose parameters are averaged. Scoring does not update the
model, so a score is independent of the other texts scored and of the partitioning.
"""

import math
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from shoptally.llm.arrays import (
    LOW_BYTE_MASKS,
    sizes_to_offsets,
    sliding_uint64,
    mix64,
    concat_ranges,
    sigmoid,
    top_bits,
    utf8_bytes,
)
from shoptally.llm.batches import (
    ENTRY_SCHEMA,
    count_values,
    map_texts,
    fit_and_average_shards,
    slice_batches,
    to_struct_array,
    sum_entries,
)
from shoptally.llm.columns import sanitize_text
from shoptally.sources.storage import materialize_as_parquet

# End-of-text marker, also used to left-pad contexts. This byte never occurs in UTF-8.
_BOUNDARY = 0xFF
# Sentinel for an empty cache slot. Also invalid in UTF-8, so no event can equal it.
_NO_EVENT = 0xFE
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MAX_ORDER = 7
_PSEUDO_COUNT = 0.3

# The adaptive probability map has one knot per unit of log odds over [-limit, +limit].
_MAP_LOGIT_LIMIT = 12
_KNOTS = 2 * _MAP_LOGIT_LIMIT + 2
_LEARNING_RATE = 0.05
_STEPS_PER_SHARD = 500
_EVENTS_PER_SHARD = 200_000
_EVENTS_PER_RUN = 3 * 2**20
_EVENTS_PER_CALL = 4096


@dataclass(frozen=True)
class ContextIndex:
    """Maps contexts of each order (number of preceding bytes) to rows of the count table.

    Each row counts the 16 values of one nibble following one context. ``fit`` assigns every
    observed context its own row: ``known`` holds their sorted hashes, plus a final sentinel whose
    empty row serves all unseen contexts. The table is shipped to every task, so it is capped at
    ``2 ** table_bits`` rows. If that is too few, ``fit`` warns and falls back to hash bucketing.
    """

    orders: Sequence[int] = (0, 1, 2, 3, 4)
    table_bits: int = 22
    known: np.ndarray | None = field(default=None, repr=False, compare=False)

    def __post_init__(self) -> None:
        if not self.orders or not all(
            0 <= order <= _MAX_ORDER for order in self.orders
        ):
            raise ValueError(f"orders lie between 0 and {_MAX_ORDER}")

    @property
    def table_rows(self) -> int:
        """The number of rows in the count table."""
        return 2 ** self.table_bits if self.known is None else len(self.known)

    def events(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield bounded chunks of events, one event per byte and per end-of-text marker.

        Each chunk is paired with the number of its events that belong to each text.
        """
        max_order = max(self.orders)
        rows = np.arange(len(texts) + 1)
        data, offsets = utf8_bytes(pc.ascii_lower(texts))
        windows = sliding_uint64(
            np.insert(data, np.repeat(offsets, max_order + 1), _BOUNDARY)
        )
        for start in range(0, len(data) + len(texts), _EVENTS_PER_RUN):
            chunk_offsets = np.clip(offsets + rows, start, start + _EVENTS_PER_RUN)
            positions = concat_ranges(
                (chunk_offsets + max_order * rows + 1)[:-1], np.diff(chunk_offsets)
            )
            yield pa.array(
                (windows[positions] & LOW_BYTE_MASKS[max_order + 1]).view(np.int64)
            ), np.diff(chunk_offsets)

    def hashes(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return collision-free context hashes, shaped (order, event, nibble), and target bytes."""
        max_order = max(self.orders)
        events = events.view(np.uint64)
        symbols = events >> 8 * max_order
        nibble_keys = np.stack([np.zeros_like(symbols), 1 + (symbols >> 4)], axis=1)
        hashes = []
        for order in self.orders:
            context = events >> 8 * (max_order - order) & LOW_BYTE_MASKS[order]
            hashes.append(mix64(context[:, None] << 8 | nibble_keys << 3 | order))
        return np.stack(hashes), symbols.view(np.int64)

    def locate(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return table row indices, shaped (order, event, nibble), and target bytes."""
        hashes, symbols = self.hashes(events)
        if self.known is None:
            return top_bits(hashes, self.table_bits), symbols
        rows = np.searchsorted(self.known, hashes)
        return np.where(self.known[rows] == hashes, rows, len(self.known) - 1), symbols


class Mixer:
    """Gated mixing weights and the adaptive probability map, in one flat ``parameters`` array."""

    def __init__(self, num_inputs: int, parameters: np.ndarray | None = None) -> None:
        num_weights = num_inputs * 8 * (num_inputs + 1)
        if parameters is None:
            parameters = np.repeat(
                np.float32([1 / num_inputs, 0]), [num_weights, 256 * _KNOTS]
            )
        self.parameters = parameters
        self._weight_rows = np.arange(0, num_weights, num_weights // num_inputs)[
            :, None, None
        ]
        self._map_start = num_weights
        self._squares = np.full(len(parameters), 1.0)

    def cost(self, log_odds: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each byte's log loss in nats, given log odds shaped (predictor, byte, bit)."""
        error_log_odds = self._predict(log_odds, symbols)[-1] * (1 - 2 * _bits(symbols))
        return np.logaddexp(np.float32(0), error_log_odds).sum(axis=1, dtype=float)

    def learn(
        self, log_odds: np.ndarray, symbols: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        """Take one AdaGrad step, using the mixed error for weights and the refined for the map."""
        slots, knots, fractions, mixed, refined = self._predict(log_odds, symbols)
        mix_error, map_error = (
            (sigmoid(p) - _bits(symbols)) * sample_weights[:, None]
            for p in (mixed, refined)
        )
        param_indices = np.concatenate([slots, knots, knots + 1], axis=None)
        terms = np.concatenate(
            [mix_error * log_odds, map_error * (1 - fractions), map_error * fractions],
            axis=None,
        )
        gradient = np.bincount(param_indices, terms, len(self.parameters))
        self._squares += gradient**2
        self.parameters -= _LEARNING_RATE * gradient / np.sqrt(self._squares)

    def _predict(
        self, log_odds: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        slots = self._weight_rows + (
            8 * np.count_nonzero(log_odds, axis=0) + np.arange(8)
        )
        mixed = (self.parameters[slots] * log_odds).sum(axis=0)
        fractions, bins = np.modf(
            np.clip(mixed, -_MAP_LOGIT_LIMIT, _MAP_LOGIT_LIMIT) + _MAP_LOGIT_LIMIT
        )
        bit_prefixes = (symbols[:, None] + 256) >> np.arange(8, 0, -1)
        knots = self._map_start + _KNOTS * bit_prefixes + bins.astype(np.int64)
        correction = (
            self.parameters[knots] * (1 - fractions)
            + self.parameters[knots + 1] * fractions
        )
        return slots, knots, fractions, mixed, mixed + correction


class CostCache:
    """A direct-mapped cache of event costs with ``2 ** num_bits`` slots."""

    def __init__(self, num_bits: int = 20) -> None:
        self._bits = num_bits
        self._events = np.full(2**num_bits, _NO_EVENT)
        self._costs = np.zeros(2**num_bits)

    def costs(
        self, events: np.ndarray, cost_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return ``cost_fn(events)``, evaluating only the distinct events that miss the cache."""
        slots = self._slots(events)
        is_miss = self._events[slots] != events
        costs = self._costs[slots]
        if is_miss.any():
            encoded = pa.array(events[is_miss]).dictionary_encode()
            new_events = encoded.dictionary.to_numpy()
            chunks = np.array_split(new_events, 1 + len(new_events) // _EVENTS_PER_CALL)
            new_costs = np.concatenate([cost_fn(chunk) for chunk in chunks])
            costs[is_miss] = new_costs[encoded.indices.to_numpy()]
            new_slots, first_indices = np.unique(
                self._slots(new_events), return_index=True
            )
            self._events[new_slots], self._costs[new_slots] = (
                new_events[first_indices],
                new_costs[first_indices],
            )
        return costs

    def _slots(self, events: np.ndarray) -> np.ndarray:
        return top_bits(events.view(np.uint64) * _GOLDEN_RATIO, self._bits)


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted model. Each table row holds the log odds at each node of a nibble's binary tree."""

    contexts: ContextIndex
    odds: np.ndarray
    mixer: Mixer

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return each event's log loss in nats."""
        rows, symbols = self.contexts.locate(events)
        nodes = _split_nibbles(symbols)[..., None] + 16 >> np.arange(4, 0, -1)
        log_odds = self.odds.ravel()[16 * rows[..., None] + nodes].astype(np.float32)
        return self.mixer.cost(log_odds.reshape(len(rows), -1, 8), symbols)

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``log10_probability`` and ``bits_per_byte`` for each text; see ``score``."""
        total_costs = np.zeros(len(texts))
        for events, sizes in self.contexts.events(texts):
            costs = self._memo.costs(events.to_numpy(), self.costs)
            total_costs[sizes > 0] += np.add.reduceat(
                costs, sizes_to_offsets(sizes[sizes > 0])[:-1]
            )
        return to_struct_array(
            log10_probability=-total_costs / math.log(10),
            bits_per_byte=total_costs
            / math.log(2)
            / (pc.binary_length(texts).to_numpy() + 1),
        )

    @cached_property
    def _memo(self) -> CostCache:
        """A per-task cost cache, created lazily so that it is not serialized with the model."""
        return CostCache()


def score(model: ContextMixingModel, column: str = "text") -> Column:
    """Return a struct column with each text's total ``log10_probability`` and ``bits_per_byte``.

    ASCII letters are lowercased. The end-of-text marker counts as a byte, so a null or empty text
    has length one.
    """
    schema = "log10_probability double, bits_per_byte double"
    return map_texts(sanitize_text(column), model.measure, schema)


def fit(
    training_df: DataFrame, contexts: ContextIndex = ContextIndex()
) -> ContextMixingModel:
    """Fit a model on every ``text``, including duplicates. With no rows, each byte costs 8 bits."""

    def extract_events(batches):
        return (
            chunk
            for batch in slice_batches(batches)
            for chunk, _ in contexts.events(batch["text"])
        )

    event_counts = materialize_as_parquet(
        count_values(
            training_df.select(sanitize_text().alias("text")), extract_events, "long"
        )
    )
    contexts = replace(contexts, known=_collect_context_hashes(event_counts, contexts))
    count_table = _build_count_table(event_counts, contexts)
    log_odds = np.concatenate(
        [_node_log_odds(chunk) for chunk in np.array_split(count_table, 64)]
    )
    return ContextMixingModel(
        contexts, log_odds, _fit_mixer(event_counts, contexts, count_table)
    )


def _collect_context_hashes(
    event_counts: DataFrame, contexts: ContextIndex
) -> np.ndarray | None:
    """Return sorted context hashes plus a max-value sentinel, or None if the table is too small."""

    def extract_hashes(batches):
        for batch in batches:
            hashes, _ = contexts.hashes(batch["value"].to_numpy())
            yield pa.array(hashes.ravel().view(np.int64))

    distinct_hashes = materialize_as_parquet(
        count_values(event_counts, extract_hashes, "long").select("value")
    )
    num_contexts = distinct_hashes.count()
    max_rows = 2**contexts.table_bits
    if num_contexts >= max_rows:
        warnings.warn(
            f"{num_contexts} contexts share {max_rows} rows; raise table_bits",
            stacklevel=3,
        )
        return None
    return np.sort(
        np.append(distinct_hashes.toArrow()["value"].to_numpy(), -1).view(np.uint64)
    )


def _build_count_table(event_counts: DataFrame, contexts: ContextIndex) -> np.ndarray:
    """Count nibble values per table row. Tasks emit sparse entries to avoid a dense table each."""

    def emit_entries(batches):
        for batch in batches:
            rows, symbols = contexts.locate(batch["value"].to_numpy())
            slots, inverse = np.unique(
                (16 * rows + _split_nibbles(symbols)).ravel(), return_inverse=True
            )
            amounts = np.broadcast_to(
                batch["count"].to_numpy()[:, None], rows.shape
            ).ravel()
            sums = np.bincount(inverse, amounts)
            yield pa.record_batch({"slot": slots.astype(np.int32), "amount": sums})

    entries = event_counts.mapInArrow(emit_entries, ENTRY_SCHEMA)
    return sum_entries(entries, 16 * contexts.table_rows).reshape(-1, 16)


def _fit_mixer(
    event_counts: DataFrame, contexts: ContextIndex, count_table: np.ndarray
) -> Mixer:
    num_inputs = len(contexts.orders)
    num_shards = math.ceil(event_counts.count() / _EVENTS_PER_SHARD)
    if not num_shards:
        return Mixer(num_inputs)

    def fit_shard(shard: pa.Table) -> np.ndarray:
        mixer = Mixer(num_inputs)
        for events, sample_weights in _iter_minibatches(shard):
            rows, symbols = contexts.locate(events)
            mixer.learn(
                _leave_one_out_log_odds(count_table[rows], symbols),
                symbols,
                sample_weights,
            )
        return mixer.parameters

    num_params = len(Mixer(num_inputs).parameters)
    return Mixer(
        num_inputs,
        fit_and_average_shards(
            event_counts, "value", num_shards, fit_shard, num_params
        ),
    )


def _iter_minibatches(
    event_counts: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield shuffled (events, weights) minibatches. Frequent events repeat with split weights."""
    counts = event_counts["count"].to_numpy()
    repeats = np.ceil(counts / counts.mean()).astype(np.int64)
    events = event_counts["value"].to_numpy()
    sample_weights = counts / counts.mean() / repeats
    shuffled_indices = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(repeats)), repeats)
    )
    for batch_indices in np.array_split(
        shuffled_indices, min(_STEPS_PER_SHARD, len(shuffled_indices))
    ):
        yield events[batch_indices], sample_weights[batch_indices]


def _bits(symbols: np.ndarray) -> np.ndarray:
    return np.unpackbits(symbols.astype(np.uint8)[:, None], axis=1).astype(np.float32)


def _split_nibbles(symbols: np.ndarray) -> np.ndarray:
    return np.stack([symbols >> 4, symbols & 15], axis=1)


def _node_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert counts of the 16 nibble values to the log odds of a 1 bit at tree nodes 1 to 15."""
    log_odds = np.zeros(counts.shape, np.float16)
    for num_nodes in (8, 4, 2, 1):
        zeros, ones = counts[..., 0::2], counts[..., 1::2]
        log_odds[..., num_nodes : 2 * num_nodes] = np.log(
            (ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)
        )
        counts = zeros + ones
    return log_odds


def _leave_one_out_log_odds(counts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Compute each event's log odds from its count table rows, excluding its own occurrence."""
    nibbles = _split_nibbles(symbols)[..., None]
    log_odds = _node_log_odds(counts - (nibbles == np.arange(16)))
    path_log_odds = np.take_along_axis(
        log_odds, (nibbles + 16 >> np.arange(4, 0, -1))[None], axis=-1
    )
    return path_log_odds.reshape(len(counts), -1, 8).astype(np.float32)
