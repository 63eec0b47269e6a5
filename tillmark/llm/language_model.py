"""A hierarchical Pitman-Yor bigram language model, trained on a full corpus.

In Chinese restaurant process terms, each context word is a restaurant whose customers are the words that follow it.
Each of its tables is a customer of a parent (unigram) restaurant shared by all contexts. The parent's base distribution
is uniform over the vocabulary plus one unknown word. See Teh (2006), "A Hierarchical Bayesian Language Model Based on
Pitman-Yor Processes".

The model is partitioned into cells and is never collected to the driver. Each word is also hashed to an owner
partition. Training alternates two Gibbs steps. First, cells resample their table counts given the parent. They then
send those counts to the owners, which resample the parent and respond with its counts and with the totals of contexts
split across cells. Predictions average the table counts of the final sweeps.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import factorize
from tillmark.llm.bigrams import CellLayout, group_by_destination, symbol_hash
from tillmark.llm.parcels import pack, unpack
from tillmark.llm.saving import ScratchTable, store
from tillmark.llm.seating import PitmanYorPrior, sample_table_counts
from tillmark.llm.selection import select_texts_with_id
from tillmark.llm.tasks import Batches, split_batches_by_bytes, map_batches, map_groups

_CELLS_PER_OWNER = 2
_MERGE_PAIRS = 1 << 20
_CELL_SCHEMA = "cell long, tokens long, parcel binary"
# Sort order within a cell: its state first, then the responses ordered by owner, then the texts to score.
_CELL_SLOT, _TEXT_SLOT = -1, 1 << 62


@dataclass(frozen=True)
class SamplerConfig:
    """Priors and Gibbs iteration counts: ``exchanges`` parent updates, each after ``sweeps`` passes over all cells."""

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.85, strength=100.0)
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.6, strength=100.0)
    exchanges: int = 2
    sweeps: int = 4
    seed: int = 0


@dataclass(frozen=True)
class _ParentTotals:
    """Total counts of the parent restaurant. ``tables`` is summed over the most recent sweeps."""

    words: int = 0
    customers: int = 0
    tables: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``tokens`` is the total training token count, and ``cell_tokens`` is the count per cell."""

    sampler: SamplerConfig
    layout: Broadcast
    state: DataFrame
    parent: _ParentTotals
    cell_tokens: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.cell_tokens.sum())

    def score(self, docs: DataFrame, *, smoothing: float = 0.1) -> DataFrame:
        """Score each full text as its lowercased words plus an end token. A null text has only the end token.

        Rows with a null id are dropped, and other columns are ignored. Rows with the same id are summed.

        Returns:
            ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10 probability),
            ``perplexity`` and ``base_score`` (a unigram baseline score with additive ``smoothing``).
        """
        # To mitigate skew, replicate cells with very frequent bigrams and spread their texts over the replicas (lanes).
        lanes = np.maximum(
            1, self.cell_tokens // max(1.0, self.cell_tokens.mean())
        ).astype(np.int64)
        num_cells = len(lanes)
        schema = "lane long, slot long, parcel binary"
        texts = select_texts_with_id(docs).withColumn("sender", F.spark_partition_id())
        requests = map_batches(
            texts, partial(_route_bigrams_to_cells, self.layout, lanes), schema
        )
        replicas = map_batches(self.state, partial(_replicate_cells, lanes), schema)
        scorer = partial(
            _score_replica, self.sampler, self.parent, self.tokens, smoothing
        )
        sum_cols = ("n_tokens", "n_known", "base_score", "score")
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        partial_scores = map_groups(
            replicas.union(requests),
            "lane",
            scorer,
            schema,
            order=["slot"],
            groups=num_cells * int(lanes.max()),
        )
        totals = partial_scores.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        return totals.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )


def fit_language_model(
    docs: DataFrame,
    sampler: SamplerConfig = SamplerConfig(),
    *,
    tokens_per_cell: int = 2_000_000,
) -> LanguageModel:
    """Fit a model on the ``text`` column, treating null as empty. With no input rows, every token has probability 1."""
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    layout = spark.sparkContext.broadcast(CellLayout.plan(texts, tokens_per_cell))
    num_cells = layout.value.cells
    # Every cell must exist, since a split context may route scoring requests to a cell with no training data.
    empty_cells = spark.range(num_cells, numPartitions=1).select(
        "id", F.lit(pack(*np.zeros((3, 0), np.int64)))
    )
    pairs = map_batches(
        texts, partial(_count_pairs, layout), "cell long, parcel binary"
    ).union(empty_cells)
    cells = store(
        map_groups(
            pairs,
            "cell",
            partial(_initialize_cell, sampler, layout),
            _CELL_SCHEMA,
            groups=num_cells,
        ),
        "cells",
    )
    symbol_stats, parent = _exchange_symbol_counts(
        cells.frame, num_cells, sampler, None, 0
    )
    for turn in range(1, sampler.exchanges + 1):
        resample = partial(_resample_cell, sampler, parent, turn)
        resampled = store(
            map_groups(
                _union_cell_state(cells, symbol_stats),
                "cell",
                resample,
                _CELL_SCHEMA,
                order=["slot"],
                groups=num_cells,
            ),
            "cells",
        )
        cells.discard()
        symbol_stats.discard()
        cells = resampled
        symbol_stats, parent = _exchange_symbol_counts(
            cells.frame, num_cells, sampler, parent, turn
        )
    cell_tokens = (
        cells.frame.select("cell", "tokens")
        .toArrow()
        .sort_by("cell")["tokens"]
        .to_numpy()
    )
    return LanguageModel(
        sampler, layout, _union_cell_state(cells, symbol_stats), parent, cell_tokens
    )


@dataclass(frozen=True)
class _CellState:
    """Per-bigram counts for one cell. ``contexts`` and ``words`` index into ``symbols``, which is sorted by owner."""

    symbols: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    summed_tables: np.ndarray

    def per_symbol(self, indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.bincount(indices, counts, len(self.symbols)).astype(np.int64)

    def as_row(self, cell: int) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "cell": [cell],
                "tokens": [self.customers.sum()],
                "parcel": [pack(*vars(self).values())],
            }
        )


@dataclass(frozen=True)
class _SymbolStats:
    """Statistics aggregated by each symbol's owner: its totals as a context, and its counts as a word in the parent."""

    customers: np.ndarray
    summed_tables: np.ndarray
    parent_customers: np.ndarray
    summed_parent_tables: np.ndarray

    def parent_probabilities(
        self, sampler: SamplerConfig, parent: _ParentTotals
    ) -> np.ndarray:
        discounted = sampler.parent.own_share(
            self.parent_customers,
            self.summed_parent_tables / sampler.sweeps,
            parent.customers,
        )
        return discounted + sampler.parent.backoff(
            parent.tables / sampler.sweeps, parent.customers
        ) / (parent.words + 1)


def _count_pairs(layout: Broadcast, batches: Batches) -> Batches:
    for chunk in split_batches_by_bytes(batches, "text"):
        tokens = layout.value.tokens(chunk["text"])
        pairs, counts = np.unique(
            tokens.contexts.astype(np.int64) << 32 | tokens.words, return_counts=True
        )
        contexts, words = pairs >> 32, pairs & 0xFFFFFFFF
        payloads = {
            cell: pack(
                tokens.symbols[contexts[indices]],
                tokens.symbols[words[indices]],
                counts[indices],
            )
            for cell, indices in layout.value.deal(tokens.symbols, contexts, words)
        }
        yield pa.record_batch(
            {"cell": list(payloads), "parcel": list(payloads.values())}
        )


def _initialize_cell(
    sampler: SamplerConfig, layout: Broadcast, cell: int, batches: Batches
) -> Batches:
    """Aggregate a cell's bigram counts and initialize each bigram's table count to 1."""
    pending, num_unmerged = [], 0
    for payload in _iter_payloads(batches):
        pending.append(unpack(payload))
        num_unmerged += len(pending[-1][0])
        if num_unmerged > _MERGE_PAIRS:
            symbols, contexts, words, counts = _merge_pair_counts(pending)
            pending = [[symbols[contexts], symbols[words], counts]]
            num_unmerged = 0
    symbols, contexts, words, counts = _merge_pair_counts(pending)
    symbols = np.concatenate(
        [
            symbols,
            np.setdiff1d(
                layout.value.split_contexts(cell), symbols, assume_unique=True
            ),
        ]
    )
    symbol_order = np.lexsort((symbols, _assign_owners(symbols, layout.value.cells)))
    ranks = np.argsort(symbol_order)
    ones = np.ones(len(counts), np.int64)
    # Sort the bigrams so that their random draws do not depend on input order.
    pair_order = np.argsort(ranks[contexts] << 32 | ranks[words])
    contexts = ranks[contexts[pair_order]]
    words = ranks[words[pair_order]]
    yield _CellState(
        symbols[symbol_order],
        contexts,
        words,
        counts[pair_order],
        ones,
        ones * sampler.sweeps,
    ).as_row(cell)


def _merge_pair_counts(
    pending: list[list[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge and clear a list of (contexts, words, counts). Return symbols, distinct bigrams as indices, and counts."""
    symbols, indices = factorize(
        np.concatenate([part[column] for column in (0, 1) for part in pending])
    )
    counts = np.concatenate([part[2] for part in pending])
    pending.clear()
    pairs = indices[: len(counts)].astype(np.int64) << 32 | indices[len(counts) :]
    order = np.argsort(pairs)
    pairs = pairs[order]
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return (
        symbols,
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.add.reduceat(counts[order], starts),
    )


def _exchange_symbol_counts(
    cells: DataFrame,
    num_cells: int,
    sampler: SamplerConfig,
    parent: _ParentTotals | None,
    turn: int,
) -> tuple[ScratchTable, _ParentTotals]:
    """Shuffle each cell's per-symbol counts to the owner partitions and store their responses."""

    def emit_symbol_counts(batches: Batches) -> Batches:
        for batch in batches:
            for cell_id, payload in zip(
                batch["cell"].to_pylist(), batch["parcel"], strict=True
            ):
                cell = _CellState(*unpack(payload.as_py()))
                counts = (
                    cell.symbols,
                    cell.per_symbol(cell.contexts, cell.customers),
                    cell.per_symbol(cell.contexts, cell.summed_tables),
                    cell.per_symbol(cell.words, cell.tables),
                )
                for owner, indices in group_by_destination(
                    _assign_owners(cell.symbols, num_cells)
                ):
                    message = pack(*(array[indices] for array in counts))
                    yield pa.record_batch(
                        {"owner": [owner], "cell": [cell_id], "parcel": [message]}
                    )

    messages = map_batches(
        cells, emit_symbol_counts, "owner long, cell long, parcel binary"
    )
    schema = (
        "cell long, slot long, parcel binary, words long, customers long, tables long"
    )
    responses = map_groups(
        messages,
        "owner",
        partial(_resample_parent, sampler, parent, turn),
        schema,
        order=["cell"],
        groups=_num_owners(num_cells),
    )
    stored = store(
        responses,
        "answers",
        **{name: F.coalesce(F.sum(name), F.lit(0)) for name in vars(_ParentTotals())},
    )
    return stored, _ParentTotals(**stored.stats)


def _resample_parent(
    sampler: SamplerConfig,
    parent: _ParentTotals | None,
    turn: int,
    owner: int,
    batches: Batches,
) -> Batches:
    """Gibbs-sample the parent table counts of one owner's words, or initialize them to 1 if ``parent`` is None."""
    rows = pa.concat_batches(list(batches))
    messages = [unpack(payload) for payload in _iter_payloads([rows])]
    indices = factorize(np.concatenate([message[0] for message in messages]))[1]
    customers, summed_tables, parent_counts = (
        np.bincount(
            indices, np.concatenate([message[column] for message in messages])
        ).astype(np.int64)
        for column in (1, 2, 3)
    )
    tables = np.full(len(parent_counts), sampler.sweeps)
    if parent:
        # The parent is a single restaurant, so all owners must draw the same auxiliary variables.
        shared_rng = np.random.default_rng([sampler.seed, turn])
        rng = np.random.default_rng([sampler.seed, turn, 1, owner])
        draws = sampler.parent.draw_openness(
            np.full(sampler.sweeps, parent.tables / sampler.sweeps), shared_rng
        )
        uniform = np.full(len(parent_counts), 1 / (parent.words + 1))
        tables = sum(
            sample_table_counts(
                parent_counts, draw * uniform, sampler.parent.discount, rng
            )
            for draw in draws
        )
    indices_by_cell = np.split(
        indices, np.cumsum([len(message[0]) for message in messages])[:-1]
    )
    is_first_row = np.arange(len(rows)) == 0
    yield pa.record_batch(
        {
            "cell": rows["cell"],
            "slot": rows["owner"],
            "parcel": [
                pack(
                    customers[idx], summed_tables[idx], parent_counts[idx], tables[idx]
                )
                for idx in indices_by_cell
            ],
            "words": is_first_row * len(parent_counts),
            "customers": is_first_row * parent_counts.sum(),
            "tables": is_first_row * tables.sum(),
        }
    )


def _resample_cell(
    sampler: SamplerConfig,
    parent: _ParentTotals,
    turn: int,
    number: int,
    batches: Batches,
) -> Batches:
    """Run Gibbs sweeps over one cell. For split contexts, other cells' counts stay at their last reported values."""
    cell, stats = _deserialize_cell(list(_iter_payloads(batches)))
    rng = np.random.default_rng([sampler.seed, turn, 2, number])
    prior = sampler.contexts
    # A bigram seen once always has exactly one table, so it needs no resampling.
    repeated = np.flatnonzero(cell.customers > 1)
    contexts = cell.contexts[repeated]
    customers = cell.customers[repeated]
    tables = cell.tables[repeated]
    unique_contexts, indices = factorize(contexts)
    fixed_tables = (
        stats.summed_tables[unique_contexts]
        - np.bincount(indices, cell.summed_tables[repeated])
    ) / sampler.sweeps
    probabilities = stats.parent_probabilities(sampler, parent)[cell.words[repeated]]
    summed_tables = 0
    for _ in range(sampler.sweeps):
        new_table_weights = prior.draw_openness(
            fixed_tables + np.bincount(indices, tables), rng
        )
        tables = sample_table_counts(
            customers, new_table_weights[indices] * probabilities, prior.discount, rng
        )
        summed_tables = summed_tables + tables
    cell.tables[repeated], cell.summed_tables[repeated] = tables, summed_tables
    yield cell.as_row(number)


def _route_bigrams_to_cells(
    layout: Broadcast, lanes: np.ndarray, batches: Batches
) -> Batches:
    """Route the bigrams in each chunk of texts to their cells, along with their document ids."""
    for chunk in split_batches_by_bytes(batches, "text"):
        tokens = layout.value.tokens(chunk["text"])
        partition_id = chunk["sender"][0].as_py()
        contexts = tokens.contexts
        rows = np.repeat(np.arange(len(chunk), dtype=np.int32), tokens.counts)
        doc_ids, payloads = chunk["doc_id"].to_numpy(), {}
        for cell, indices in layout.value.deal(tokens.symbols, contexts, tokens.words):
            unique_rows, counts = np.unique(rows[indices], return_counts=True)
            pairs = (
                tokens.symbols[contexts[indices]],
                tokens.symbols[tokens.words[indices]],
            )
            payloads[cell + len(lanes) * (partition_id % int(lanes[cell]))] = pack(
                doc_ids[unique_rows], counts, *pairs
            )
        yield pa.record_batch(
            {
                "lane": list(payloads),
                "slot": [_TEXT_SLOT] * len(payloads),
                "parcel": list(payloads.values()),
            }
        )


def _replicate_cells(lanes: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        cells = batch["cell"].to_numpy()
        for replica in range(lanes[cells].max()):
            replica_batch = pa.record_batch(
                {
                    "lane": cells + len(lanes) * replica,
                    "slot": batch["slot"],
                    "parcel": batch["parcel"],
                }
            )
            yield replica_batch.filter(lanes[cells] > replica)


def _score_replica(
    sampler: SamplerConfig,
    parent: _ParentTotals,
    tokens: int,
    smoothing: float,
    _: int,
    batches: Batches,
) -> Batches:
    model_payloads, scorer = [], None
    for batch in batches:
        for slot, payload in zip(
            batch["slot"].to_pylist(), _iter_payloads([batch]), strict=True
        ):
            if slot == _TEXT_SLOT:
                scorer = scorer or _CellScorer(
                    *_deserialize_cell(model_payloads),
                    sampler,
                    parent,
                    tokens,
                    smoothing,
                )
                yield scorer.sums(*unpack(payload))
            else:
                model_payloads.append(payload)


class _CellScorer:
    """Compute one cell's contribution to each document's scores.

    ``P(word | context)`` is ``backoff(context) * parent(word) * lift(context, word)``, where the lift is 1 for a bigram
    not seen in training. The same boundary token starts and ends a text, so its contexts are the same tokens as its
    words. ``parent(context)`` can therefore replace ``parent(word)`` in the product, and each cell needs only its
    local bigrams.
    """

    def __init__(
        self,
        cell: _CellState,
        stats: _SymbolStats,
        sampler: SamplerConfig,
        parent: _ParentTotals,
        tokens: int,
        smoothing: float,
    ):
        # The last entry of each lookup array represents an unknown symbol or bigram.
        stats = _SymbolStats(*(np.append(counts, 0) for counts in vars(stats).values()))
        probabilities = stats.parent_probabilities(sampler, parent)
        backoff = sampler.contexts.backoff(
            stats.summed_tables / sampler.sweeps, stats.customers
        )
        discounted = sampler.contexts.own_share(
            cell.customers,
            cell.summed_tables / sampler.sweeps,
            stats.customers[cell.contexts],
        )
        self._log_lift = np.append(
            np.log10(
                1 + discounted / (backoff[cell.contexts] * probabilities[cell.words])
            ),
            0,
        )
        self._log_rest = np.log10(backoff * probabilities)
        self._log_base = np.log10(
            (stats.customers + smoothing) / (tokens + smoothing * (parent.words + 1))
        )
        self._symbols = pd.Index(cell.symbols)
        self._pairs = pd.Index(symbol_hash(cell.contexts << 32 | cell.words))

    def sums(
        self,
        doc_ids: np.ndarray,
        counts: np.ndarray,
        contexts: np.ndarray,
        words: np.ndarray,
    ) -> pa.RecordBatch:
        contexts = self._symbols.get_indexer(contexts)
        words = self._symbols.get_indexer(words)
        pairs = self._pairs.get_indexer(symbol_hash(contexts << 32 | words))
        starts = np.cumsum(counts) - counts
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": counts,
                "n_known": np.add.reduceat(contexts >= 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(self._log_base[contexts], starts),
                "score": np.add.reduceat(
                    self._log_rest[contexts] + self._log_lift[pairs], starts
                ),
            }
        )


def _union_cell_state(cells: ScratchTable, symbol_stats: ScratchTable) -> DataFrame:
    cell_rows = cells.frame.select(
        "cell", F.lit(_CELL_SLOT).cast("long").alias("slot"), "parcel"
    )
    return cell_rows.union(symbol_stats.frame.select("cell", "slot", "parcel"))


def _deserialize_cell(payloads: list[bytes]) -> tuple[_CellState, _SymbolStats]:
    """Deserialize a cell's state followed by its responses, which must be in owner order to align with its symbols."""
    responses = [
        np.zeros((4, 0), np.int64),
        *(unpack(payload) for payload in payloads[1:]),
    ]
    return _CellState(*unpack(payloads[0])), _SymbolStats(
        *np.concatenate(responses, axis=1)
    )


def _iter_payloads(batches: Batches) -> Iterator[bytes]:
    return (payload.as_py() for batch in batches for payload in batch["parcel"])


def _num_owners(num_cells: int) -> int:
    return math.ceil(num_cells / _CELLS_PER_OWNER)


def _assign_owners(symbols: np.ndarray, num_cells: int) -> np.ndarray:
    return symbol_hash(symbols) % _num_owners(num_cells)
