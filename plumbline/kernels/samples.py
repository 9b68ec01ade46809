"""Group a batch's cells by sample. A cell is a row of two class counts followed by features."""

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa

Parts = Iterator[tuple[object, np.ndarray]]


def as_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack the given columns into a float64 matrix."""
    return np.column_stack([batch[name].to_numpy() for name in columns]).astype(
        float, copy=False
    )


def own_cells(
    samples: pa.Array, cells: np.ndarray, wanted: Collection | None = None
) -> Parts:
    """Group cells by sample with a single sort, yielding only the `wanted` samples if given."""
    encoded = samples.dictionary_encode()
    codes = encoded.indices.to_numpy()
    groups = np.split(
        cells[np.argsort(codes, kind="stable")], np.bincount(codes).cumsum()[:-1]
    )
    for sample, group in zip(encoded.dictionary.to_pylist(), groups):
        if wanted is None or sample in wanted:
            yield sample, group


def earlier_cells(periods: pa.Array, cells: np.ndarray, wanted: Collection) -> Parts:
    """For each `wanted` period, yield all earlier periods' cells, aggregated by feature vector."""
    vectors, vector_ids = np.unique(cells[:, 2:], axis=0, return_inverse=True)
    order = np.argsort(periods.to_numpy(), kind="stable")
    cutoffs = sorted(wanted)
    row_batches = np.split(order, np.searchsorted(periods.to_numpy()[order], cutoffs))
    counts = np.zeros((len(vectors), 2))
    for period, rows in zip(cutoffs, row_batches):
        np.add.at(counts, vector_ids[rows], cells[rows, :2])
        if (seen := counts.any(axis=1)).any():
            yield period, np.column_stack([counts[seen], vectors[seen]])
