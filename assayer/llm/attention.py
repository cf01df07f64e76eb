"""A small causal self-attention language model in NumPy: forward pass, backpropagation and Adagrad updates.

One attention layer with a learned relative position bias feeds one tanh layer. That layer also takes a hashed bigram
embedding of the last two tokens (Roy et al., 2022), which captures word spelling at the cost of one lookup.
The output is a hierarchical softmax over a Huffman tree of the vocabulary, so a token costs about two small softmaxes
instead of one over all ids, and the probabilities still sum to one. That keeps it cheap enough to train on every
token of a corpus.
"""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from assayer.llm.words import lengths_to_offsets, concat_ranges

NO_TOKEN = -1

_BRANCHING_FACTOR = 32
_MAX_LOGIT = 40.0
_SCORING_BATCH_SIZE = 4096
# Block sizes (windows, and tokens per tree node) that keep the working arrays in the CPU cache.
_WINDOWS_IN_CACHE, _TOKENS_IN_CACHE = 192, 3072
# Every token updates the dense parameters. A large initial Adagrad accumulator keeps attention from saturating early.
_FIRST_SQUARES, _FIRST_DENSE_SQUARES = 1.0, 1e4
_DENSE_PARAMS = ("query", "own", "context", "distance")
_BIGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Gradients = dict[str, tuple[np.ndarray, np.ndarray]]


def _build_huffman_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's edge per level (`node * _BRANCHING_FACTOR + branch`, or -1) and each edge's count."""
    heap = [(float(count), token, [token]) for token, count in enumerate(counts)]
    heapq.heapify(heap)
    paths, nodes, num_children = (
        [[] for _ in counts],
        [],
        (len(counts) - 2) % (_BRANCHING_FACTOR - 1) + 2,
    )
    while len(heap) > 1:
        children = [heapq.heappop(heap) for _ in range(num_children)]
        for branch, (_, _, tokens) in enumerate(children):
            for token in tokens:
                paths[token].append(len(nodes) * _BRANCHING_FACTOR + branch)
        nodes.append(
            [count for count, _, _ in children]
            + [0.0] * (_BRANCHING_FACTOR - num_children)
        )
        subtree_tokens = [token for _, _, tokens in children for token in tokens]
        heapq.heappush(heap, (sum(nodes[-1]), len(counts) + len(nodes), subtree_tokens))
        num_children = _BRANCHING_FACTOR
    depth = max(map(len, paths))
    edges = np.array(
        [path[::-1] + [-1] * (depth - len(path)) for path in [*paths, []]], np.int32
    )
    return np.ascontiguousarray(edges.T), np.array(nodes)


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Each window predicts `stride` tokens, with `overlap` context tokens from the previous window.

    Bigrams are hashed into 2 ** `pair_bits` embeddings.
    """

    width: int = 8
    stride: int = 16
    overlap: int = 8
    pair_bits: int = 16

    def __post_init__(self):
        if (
            min(self.width, self.stride, self.overlap) < 1
            or not 0 < self.pair_bits < 32
        ):
            raise ValueError(
                "width, stride and overlap must be at least 1, and pair_bits from 1 to 31."
            )

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows whose last `stride` columns hold each token exactly once, and per-text offsets.

        Each text is left-padded with `end_id` and right-padded with `NO_TOKEN`, so no window spans two texts.
        """
        lengths = np.diff(offsets)
        left_pad = self.overlap + 1
        counts = -(-lengths // self.stride)
        starts = lengths_to_offsets(left_pad + counts * self.stride)
        padded = np.full(starts[-1], NO_TOKEN, np.int32)
        padded[concat_ranges(starts[:-1], np.full(len(lengths), left_pad))] = end_id
        for dest, (start, end) in zip(
            (starts[:-1] + left_pad).tolist(), pairwise(offsets.tolist()), strict=True
        ):
            padded[dest : dest + end - start] = ids[start:end]
        window_starts = (
            np.repeat(starts[:-1], counts)
            + concat_ranges(np.zeros_like(counts), counts) * self.stride
        )
        return np.lib.stride_tricks.sliding_window_view(padded, left_pad + self.stride)[
            window_starts
        ], lengths_to_offsets(counts)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and key of each run of equal keys."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return starts, keys[starts]


def _hash_bigrams(windows: np.ndarray, config: ModelConfig) -> np.ndarray:
    """Hash the two tokens before each target token to a row of the bigram embedding table."""
    ids = windows.astype(np.uint32)
    bigrams = (
        ids[:, config.overlap - 1 : -2] * _BIGRAM_HASH_MULTIPLIER
        + ids[:, config.overlap : -1]
    )
    return (
        ((bigrams * _BIGRAM_HASH_MULTIPLIER) >> (32 - config.pair_bits))
        .astype(np.intp)
        .ravel()
    )


def _sum_gradients_by_row(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indices in `rows` and their summed gradients. `columns` holds the gradients by column."""
    indices = np.bincount(rows)
    unique_rows = np.flatnonzero(indices > 0)
    indices[unique_rows] = np.arange(len(unique_rows))
    indices = indices.take(rows)
    return unique_rows, np.stack(
        [np.bincount(indices, col.ravel()) for col in columns],
        axis=1,
        dtype=columns.dtype,
    )


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Equivalent to `table[rows] = values`, but several times faster because each row is copied as one element."""
    row_dtype = np.dtype((np.void, table[0].nbytes))
    table.reshape(-1).view(row_dtype).put(
        rows, values.astype(table.dtype, copy=False).reshape(-1).view(row_dtype)
    )


def _flatten_batch(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def _transpose_batch(batch: np.ndarray) -> np.ndarray:
    return batch.transpose(0, 2, 1)


class _Targets(NamedTuple):
    """Target tokens sorted by leaf: the sort `order`, each leaf's `bounds` in that order, and its `edges` per level.

    `states` and `paths` have one column per token. `paths` sums the edge weights from the root to the token's leaf.
    """

    order: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    states: np.ndarray
    paths: np.ndarray


class Network:
    """The model architecture. Weights and Adagrad accumulators are passed in as one flat parameter vector."""

    def __init__(self, config: ModelConfig, token_counts: np.ndarray):
        self.design = config
        width = config.width
        window_size = config.stride + config.overlap
        edges, self._edge_counts = _build_huffman_tree(token_counts)
        self._is_child = (self._edge_counts > 0).astype(np.float32)
        # Number tokens in leaf order, so that one sort groups them by node at every level.
        leaves = np.lexsort(edges[::-1])
        self._edges = edges[:, leaves]
        self._leaf_of = np.argsort(leaves).astype(np.min_scalar_type(len(leaves)))
        distances = np.arange(config.overlap, window_size)[:, None] - np.arange(
            window_size
        )
        self._future = np.where(distances < 0, -np.inf, 0).astype(np.float32)
        self._distances = np.maximum(distances, 0)
        self._shapes = {
            "embeddings": (len(token_counts), width),
            "pairs": (1 << config.pair_bits, width),
            "query": (width, width),
            "distance": (window_size,),
            "own": (width, width),
            "context": (width, width),
            "tree": (len(self._edge_counts), width, _BRANCHING_FACTOR),
        }

    def parts(self, params: np.ndarray, half: int = 0) -> dict[str, np.ndarray]:
        """Return named views of the weights in `params`, or of their Adagrad accumulators if `half=1`."""
        bounds = np.cumsum([math.prod(shape) for shape in self._shapes.values()])
        flat = np.split(params.reshape(2, -1)[half], bounds[:-1])
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self._shapes.items(), flat, strict=True)
        }

    def initial(self, seed: int) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution. Hidden unit 0 is a bias fixed at 1."""
        size = sum(map(math.prod, self._shapes.values()))
        rng = np.random.default_rng(seed)
        params = np.concatenate(
            [
                rng.normal(0, self.design.width**-0.5, size),
                np.full(size, _FIRST_SQUARES),
            ]
        )
        weights = self.parts(params := params.astype(np.float32))
        weights["distance"][:] = -np.log(
            np.maximum(np.arange(len(weights["distance"])), 1)
        )
        weights["tree"][:] = weights["pairs"][:] = 0
        for name in _DENSE_PARAMS:
            self.parts(params, half=1)[name][:] = _FIRST_DENSE_SQUARES
        branch_probs = self._edge_counts / self._edge_counts.sum(axis=1, keepdims=True)
        weights["tree"][:, 0] = np.log(branch_probs + math.exp(-_MAX_LOGIT))
        return params

    def _attend(
        self, weights: dict[str, np.ndarray], windows: np.ndarray, hidden: np.ndarray
    ) -> Iterator[tuple]:
        """Write each target token's hidden state to `hidden`, yielding per-block activations for backpropagation."""
        bias = weights["distance"][self._distances] + self._future
        ones = np.ones((bias.shape[1], self.design.width), hidden.dtype)
        weights["pairs"].take(
            _hash_bigrams(windows, self.design),
            axis=0,
            out=_flatten_batch(hidden),
            mode="clip",
        )
        for start in range(0, len(windows), _WINDOWS_IN_CACHE):
            block = slice(start, start + _WINDOWS_IN_CACHE)
            embedded = weights["embeddings"].take(
                windows[block, :-1], axis=0, mode="clip"
            )
            current = _flatten_batch(embedded[:, self.design.overlap :])
            keys = _transpose_batch(embedded).copy()
            states = _flatten_batch(hidden[block])
            queries = (current @ weights["query"]).reshape(hidden[block].shape)
            attention = queries @ keys
            if not -_MAX_LOGIT < attention.min() <= attention.max() < _MAX_LOGIT:
                np.clip(attention, -_MAX_LOGIT, _MAX_LOGIT, out=attention)
            attention += bias
            normalizers = _flatten_batch(np.exp(attention, out=attention)) @ ones
            context = _flatten_batch(attention @ embedded) / normalizers
            states += current @ weights["own"] + context @ weights["context"]
            np.tanh(states, out=states)
            states[:, 0] = 1
            yield block, embedded, current, keys, queries, attention, normalizers, context

    def _by_leaf(
        self, tree: np.ndarray, hidden: np.ndarray, windows: np.ndarray
    ) -> _Targets:
        leaves = self._leaf_of.take(windows[:, -self.design.stride :]).ravel()
        order = np.argsort(leaves, kind="stable")
        starts, unique_leaves = _runs(leaves.take(order))
        edges = self._edges[:, unique_leaves]
        bounds = np.append(starts, len(order))
        paths = (
            tree[edges // _BRANCHING_FACTOR, :, edges % _BRANCHING_FACTOR]
            * (edges >= 0)[:, :, None]
        ).sum(axis=0)
        states = _flatten_batch(hidden).take(order, axis=0).T.copy()
        return _Targets(
            order, bounds, edges, states, paths.T.repeat(np.diff(bounds), axis=1)
        )

    def _branch_odds(self, tree: np.ndarray, targets: _Targets) -> Iterator[tuple]:
        """Yield (node, column slice, exponentiated branch logits, softmax normalizers) per token block at each node."""
        for edges in targets.edges:
            run_starts, nodes = _runs(edges // _BRANCHING_FACTOR)
            bounds = targets.bounds[np.append(run_starts, -1)].tolist()
            for node, (start, end) in zip(
                nodes.tolist(), pairwise(bounds), strict=True
            ):
                for block_start in range(
                    start, end if node >= 0 else start, _TOKENS_IN_CACHE
                ):
                    block = slice(block_start, min(block_start + _TOKENS_IN_CACHE, end))
                    scores = tree[node].T.copy() @ targets.states[:, block]
                    yield node, block, scores, self._is_child[node] @ np.exp(
                        scores, out=scores
                    )

    def _new_states(self, params: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return np.empty(
            (len(windows), self.design.stride, self.design.width), params.dtype
        )

    def log_probabilities(self, params: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target token in each window, or 0 for `NO_TOKEN`."""
        weights = self.parts(params)
        scores = np.zeros((len(windows), self.design.stride), params.dtype)
        for start in range(0, len(windows), _SCORING_BATCH_SIZE):
            batch = windows[start : start + _SCORING_BATCH_SIZE]
            deque(
                self._attend(weights, batch, hidden := self._new_states(params, batch)),
                maxlen=0,
            )
            targets = self._by_leaf(weights["tree"], hidden, batch)
            log_probs = np.einsum("ij,ij->j", targets.states, targets.paths)
            for _, block, _, normalizers in self._branch_odds(weights["tree"], targets):
                log_probs[block] -= np.log(normalizers)
            scores[start : start + len(batch)].reshape(-1)[targets.order] = log_probs
        return scores

    def _output_gradients(
        self, tree: np.ndarray, hidden: np.ndarray, windows: np.ndarray
    ) -> tuple:
        """Return the loss gradients with respect to the hidden states and the visited tree nodes."""
        order, bounds, edges, states, paths = targets = self._by_leaf(
            tree, hidden, windows
        )
        d_states, d_tree, (_, leaves), edge_ids = (
            -paths,
            np.zeros_like(tree),
            np.nonzero(edges >= 0),
            edges[edges >= 0],
        )
        leaf_sums = np.add.reduceat(states, bounds[:-1], axis=1).T
        np.subtract.at(
            _transpose_batch(d_tree),
            np.divmod(edge_ids, _BRANCHING_FACTOR),
            leaf_sums[leaves],
        )
        for node, block, exp_logits, normalizers in self._branch_odds(tree, targets):
            inv_normalizers = np.reciprocal(normalizers)
            d_tree[node] += (
                (states[:, block] * inv_normalizers)
                @ exp_logits.T
                * self._is_child[node]
            )
            d_states[:, block] += (
                (tree[node] * self._is_child[node]) @ exp_logits * inv_normalizers
            )
        inverse_order = np.empty_like(order)
        visited_nodes = np.unique(edge_ids // _BRANCHING_FACTOR)
        inverse_order[order] = np.arange(len(order))
        # Multiplying by the identity materializes the transpose faster than a copy.
        d_hidden = d_states.T @ np.eye(len(d_states), dtype=d_states.dtype)
        return d_hidden.take(inverse_order, axis=0).reshape(hidden.shape), (
            visited_nodes,
            d_tree[visited_nodes],
        )

    def gradients(self, params: np.ndarray, windows: np.ndarray) -> Gradients:
        """Return the sparse gradient of the windows' summed log loss as (row indices, values) per parameter."""
        weights = self.parts(params)
        hidden = self._new_states(params, windows)
        activations = list(self._attend(weights, windows, hidden))
        d_hidden, d_tree = self._output_gradients(weights["tree"], hidden, windows)
        weights_t = {
            name: weights[name].T.copy() for name in ("query", "own", "context")
        }
        grad_sums = dict.fromkeys(_DENSE_PARAMS, 0)
        d_inputs = np.empty(
            (self.design.width, len(windows), windows.shape[1] - 1), params.dtype
        )
        for (
            block,
            embedded,
            current,
            keys,
            queries,
            attention,
            normalizers,
            context,
        ) in activations:
            d_hidden[block] *= 1 - hidden[block] ** 2
            d_states = _flatten_batch(d_hidden[block])
            d_weighted_sum = (d_states @ weights_t["context"] / normalizers).reshape(
                queries.shape
            )
            d_scores = d_weighted_sum @ keys
            _flatten_batch(d_scores)[:] -= (
                _flatten_batch(d_weighted_sum) * context
            ) @ np.ones_like(keys[0])
            d_scores *= attention
            d_queries = _flatten_batch(d_scores @ embedded)
            d_embedded = (
                _transpose_batch(attention) @ d_weighted_sum
                + _transpose_batch(d_scores) @ queries
            )
            d_current = d_states @ weights_t["own"] + d_queries @ weights_t["query"]
            d_embedded[:, self.design.overlap :] += d_current.reshape(queries.shape)
            d_inputs[:, block] = d_embedded.transpose(2, 0, 1)
            grad_sums["query"] += current.T @ d_queries
            grad_sums["own"] += current.T @ d_states
            grad_sums["context"] += context.T @ d_states
            grad_sums["distance"] += d_scores.sum(axis=0)
        grad_sums["distance"] = np.bincount(
            self._distances.ravel(), grad_sums["distance"].ravel()
        )
        d_embeddings = _sum_gradients_by_row(
            np.maximum(windows[:, :-1], 0, dtype=np.intp).ravel(), d_inputs
        )
        d_bigrams = _sum_gradients_by_row(
            _hash_bigrams(windows, self.design), _flatten_batch(d_hidden).T
        )
        dense_grads = {
            name: (np.arange(len(gradient)), gradient)
            for name, gradient in grad_sums.items()
        }
        return {
            **dense_grads,
            "embeddings": d_embeddings,
            "pairs": d_bigrams,
            "tree": d_tree,
        }

    def step(self, params: np.ndarray, windows: np.ndarray, rate: float) -> None:
        """Update `params` in place with one Adagrad step on a batch of windows."""
        weights = self.parts(params)
        accumulators = self.parts(params, half=1)
        for name, (rows, gradient) in self.gradients(params, windows).items():
            sum_squares = accumulators[name].take(rows, axis=0) + gradient * gradient
            _put_rows(accumulators[name], rows, sum_squares)
            _put_rows(
                weights[name],
                rows,
                weights[name].take(rows, axis=0)
                - rate * gradient / np.sqrt(sum_squares),
            )
