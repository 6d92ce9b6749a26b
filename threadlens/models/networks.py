"""Feed-forward sentiment networks over sparse features, with variance-scaled initialisation.

The fitted models are MLlib multilayer perceptrons, but training bypasses MLlib, which would cache
and multiply every row as a dense vector: 48 KB for a text with a few dozen of 6,000 features set.
Instead, tasks compute gradients from the active entries only, and Spark sums them in chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.matrices import to_lists
from threadlens.functions.sentiment import CLASSES, class_index
from threadlens.models.classifier import select_features_and_label
from threadlens.models.descent import minimise
from threadlens.models.partitions import (
    repartition_deterministically,
    compute_task_count,
)
from threadlens.session import cached, run_concurrently, eager_shuffle_cleanup

MAX_ITERATIONS = 15
SEED = 42

# Value and derivative of the sigmoid at zero.
_REST, _SLOPE = 0.5, 0.25
_ROWS_PER_BLOCK = 128
_VALUES_PER_CHUNK = 50_000
_CHUNK_SCHEMA = "piece int, numbers binary"


def fit_networks(
    training: DataFrame,
    key: str,
    n_features: int,
    architectures: Mapping[str, Sequence[int]],
    passes: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> dict[str, MultilayerPerceptronClassificationModel]:
    """Concurrently fit one network to ``actual`` for each named list of hidden layer sizes.

    Each iteration uses the full-batch gradient, and partitioning depends only on the row count and
    the unique ``key``, so a given seed produces the same networks on any cluster.
    """
    spark = training.sparkSession
    n_rows = training.count()
    n_tasks = compute_task_count(n_rows, least=2_500, most=200_000)
    layer_configs = [
        [n_features, *hidden, len(CLASSES)] for hidden in architectures.values()
    ]

    def fit_weights(layers: Sequence[int]) -> np.ndarray:
        loss_fn = partial(_compute_loss_and_gradient, examples, n_tasks, layers)
        return minimise(loss_fn, _initialize_weights(layers, seed), passes)

    with cached(
        repartition_deterministically(
            _build_sparse_examples(training, key, n_rows), ["key"], n_tasks
        )
    ) as examples:
        examples.count()
        with eager_shuffle_cleanup(spark):
            weights = run_concurrently(spark, fit_weights, layer_configs)
    return dict(
        zip(
            architectures,
            map(partial(_build_model_from_weights, training), layer_configs, weights),
        )
    )


class SparseScorer(Transformer):
    """Transformer that adds a network's ``probability`` column using a sparse forward pass."""

    def __init__(self, network: MultilayerPerceptronClassificationModel) -> None:
        super().__init__()
        self.network = network

    def _transform(self, df: DataFrame) -> DataFrame:
        weights = _unpack_layer_weights(
            self.network.weights.toArray(), self.network.getLayers()
        )
        bc_weights = df.sparkSession.sparkContext.broadcast(weights)

        @F.arrow_udf("array<double>")
        def predict_probabilities(indices: pa.Array, values: pa.Array) -> pa.Array:
            # Treat each row as its own matrix so floating-point rounding is batch-independent.
            pre_activation = _compute_first_layer(
                len(indices), _cells(indices, values), bc_weights.value[0]
            )[:, None]
            return to_lists(
                np.exp(_forward(pre_activation, bc_weights.value[1:])[-1][:, 0])
            )

        return df.withColumn(
            "probability",
            array_to_vector(predict_probabilities(*_get_active_entries("features"))),
        )


def _get_active_entries(features_col: str) -> tuple[Column, Column]:
    """Return the stored indices (``slots``) and ``values`` of a sparse or dense vector."""
    vector = F.unwrap_udt(features_col)
    dense_indices = F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    return F.coalesce(vector["indices"], dense_indices).alias("slots"), vector[
        "values"
    ].alias("values")


def _build_sparse_examples(training: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Select ``key``, indices (``slots``), ``values``, ``label`` and sample weight (``share``).

    As in MLlib's perceptron, the loss is averaged within each block of rows, then across blocks.
    """
    bucket = F.pmod(
        F.hash(key), F.lit(compute_task_count(n_rows, least=400, most=200_000))
    )
    bucket_window = Window.partitionBy(bucket)
    row_index = F.row_number().over(bucket_window.orderBy(F.xxhash64(key), key)) - 1
    rows_from_block_start = (
        F.count("*").over(bucket_window) - row_index + row_index % _ROWS_PER_BLOCK
    )
    return training.select(
        F.col(key).alias("key"),
        *_get_active_entries("features"),
        class_index(F.col("actual")).alias("label"),
        (1 / F.least(rows_from_block_start, F.lit(_ROWS_PER_BLOCK))).alias("share"),
    )


def _compute_loss_and_gradient(
    examples: DataFrame, n_tasks: int, layers: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the full-batch loss and gradient. Only the totals are collected to the driver."""
    bc_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + len(bc_weights.value))
        for batch in batches:
            sums[0] += batch["share"].to_numpy().sum()
            sums[1] += _backpropagate(
                batch,
                _unpack_layer_weights(bc_weights.value, layers),
                _unpack_layer_weights(sums[2:], layers),
            )
        for chunk_id, start in enumerate(range(0, len(sums), _VALUES_PER_CHUNK)):
            yield _serialize_chunk(chunk_id, sums[start : start + _VALUES_PER_CHUNK])

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(payload.as_buffer()) for payload in chunks["numbers"])
        return pa.table(_serialize_chunk(chunks["piece"][0].as_py(), total))

    try:
        chunks_df = examples.drop("key").mapInArrow(compute_partial_sums, _CHUNK_SCHEMA)
        grouped_chunks = chunks_df.repartitionById(n_tasks // 4 + 1, "piece").groupBy(
            "piece"
        )
        totals = (
            grouped_chunks.applyInArrow(sum_chunks, _CHUNK_SCHEMA)
            .toArrow()
            .sort_by("piece")
        )
    finally:
        bc_weights.destroy()
    sums = np.frombuffer(b"".join(totals["numbers"].to_pylist()))
    return sums[1] / sums[0], sums[2:] / sums[0]


def _serialize_chunk(chunk_id: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"piece": pa.array([chunk_id], pa.int32()), "numbers": [values.tobytes()]}
    )


def _backpropagate(
    batch: pa.RecordBatch,
    weights: Sequence[np.ndarray],
    gradients: Sequence[np.ndarray],
) -> float:
    """Return the batch loss and accumulate each layer's gradient into ``gradients`` in place."""
    row_indices, col_indices, values = entries = _cells(batch["slots"], batch["values"])
    label_indices = (np.arange(len(batch)), batch["label"].to_numpy())
    sample_weights = batch["share"].to_numpy()
    *activations, log_probs = _forward(
        _compute_first_layer(len(batch), entries, weights[0]), weights[1:]
    )

    error = np.exp(log_probs) * sample_weights[:, None]
    error[label_indices] -= sample_weights
    for layer, gradient, layer_input in zip(
        weights[::-1], gradients[::-1], activations[::-1]
    ):
        gradient[:-1] += layer_input.T @ error
        gradient[-1] += error.sum(axis=0)
        error = error @ layer[:-1].T * layer_input * (1 - layer_input)
    _add_product(gradients[0], col_indices, row_indices, values, error)
    gradients[0][-1] += error.sum(axis=0)
    return -sample_weights @ log_probs[label_indices]


def _cells(indices: pa.Array, values: pa.Array) -> list[np.ndarray]:
    """Return a batch's active entries in COO format: row indices, column indices and values."""
    coo_arrays = (indices.value_parent_indices(), indices.flatten(), values.flatten())
    return [array.to_numpy() for array in coo_arrays]


def _compute_first_layer(
    n_rows: int, entries: Sequence[np.ndarray], layer: np.ndarray
) -> np.ndarray:
    pre_activation = np.tile(layer[-1], (n_rows, 1))
    _add_product(pre_activation, *entries, layer)
    return pre_activation


def _forward(
    pre_activation: np.ndarray, remaining_layers: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return each hidden layer's activations, followed by the class log probabilities."""
    activations = []
    for layer in remaining_layers:
        activations.append(1 / (1 + np.exp(np.minimum(-pre_activation, 700))))
        pre_activation = activations[-1] @ layer[:-1] + layer[-1]
    return [
        *activations,
        pre_activation - np.logaddexp.reduce(pre_activation, axis=-1, keepdims=True),
    ]


def _add_product(
    target: np.ndarray,
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
) -> None:
    """Add the product of a sparse COO matrix and ``dense`` to ``target`` in place.

    Rows with the same number of entries are multiplied in batches that fit in the CPU cache.
    """
    order = np.argsort(row_indices, kind="stable")
    row_nnz = np.bincount(row_indices)
    row_offsets = np.cumsum(row_nnz) - row_nnz
    for nnz in np.unique(row_nnz[row_nnz > 0]):
        group_rows = np.flatnonzero(row_nnz == nnz)
        batch_size = 256 // nnz + 1
        entry_indices = order[row_offsets[group_rows, None] + np.arange(nnz)]
        group_values = values[entry_indices][:, None]
        group_cols = col_indices[entry_indices]
        for start in range(0, len(group_rows), batch_size):
            batch = slice(start, start + batch_size)
            target[group_rows[batch]] += (
                group_values[batch] @ dense.take(group_cols[batch], axis=0)
            )[:, 0]


def _unpack_layer_weights(
    weights: np.ndarray, layers: Sequence[int]
) -> list[np.ndarray]:
    """Split flat weights into per-layer ``[input, unit]`` views, with biases in the last row."""
    end_offsets = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(layers)])
    return [
        part.reshape(-1, n_out)
        for part, n_out in zip(np.split(weights, end_offsets), layers[1:])
    ]


def _build_model_from_weights(
    training: DataFrame, layers: Sequence[int], weights: np.ndarray
) -> MultilayerPerceptronClassificationModel:
    """Build a model from ``weights`` with a zero-iteration fit, the only way MLlib allows it."""
    model = MultilayerPerceptronClassifier(
        layers=layers, initialWeights=Vectors.dense(weights), solver="gd", maxIter=0
    ).fit(select_features_and_label(training.limit(1)))
    # Clear the param so the weights are not serialised twice or saved a second time as text.
    model.clear(model.initialWeights)
    return model


def _initialize_weights(layers: Sequence[int], seed: int) -> np.ndarray:
    """Return initial weights that centre pre-activations at zero and preserve their variance.

    With MLlib's default initialisation the variance shrinks in each sigmoid layer, and a deep
    network spends dozens of iterations predicting the majority class.
    """
    rng, params = np.random.default_rng(seed), []
    for depth, (n_in, n_out) in enumerate(pairwise(layers)):
        matrix = rng.normal(0, n_in**-0.5 / (_SLOPE if depth else 1), (n_in, n_out))
        params += [matrix.ravel(), -matrix.sum(axis=0) * (_REST if depth else 0)]
    return np.concatenate(params)
