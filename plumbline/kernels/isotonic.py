"""Pool adjacent violators algorithm (PAVA) for isotonic regression."""

import numpy as np


def pool_adjacent_violators(positives: np.ndarray, sizes: np.ndarray) -> list[int]:
    """Merge adjacent blocks until positive rates strictly increase, and return their start indices.

    Rates are compared exactly using integer cross-multiplication.
    """
    blocks: list[tuple[int, int, int]] = []
    for start, (num_pos, size) in enumerate(
        zip(positives.tolist(), sizes.tolist(), strict=True)
    ):
        while blocks and blocks[-1][1] * size >= num_pos * blocks[-1][2]:
            start, prev_num_pos, prev_size = blocks.pop()
            num_pos += prev_num_pos
            size += prev_size
        blocks.append((start, num_pos, size))
    return [start for start, _, _ in blocks]
