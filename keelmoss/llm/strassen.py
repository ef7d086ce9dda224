"""Exact integer matrix multiplication by Strassen's algorithm (1969): seven half-sized products instead of eight."""

import numpy as np

# Below this dimension, the additions of another recursion level cost more than the multiplication they save.
LEAF_SIZE = 32


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the four quadrants in row-major order, zero-padding odd dimensions first."""
    rows, columns = matrix.shape
    if rows % 2 or columns % 2:
        matrix = np.pad(matrix, ((0, rows % 2), (0, columns % 2)))
    mid_row = (rows + 1) // 2
    mid_col = (columns + 1) // 2
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_side: int = LEAF_SIZE
) -> np.ndarray:
    """Multiply two int64 matrices of any compatible shapes.

    Only addition, subtraction and multiplication are used, and all wrap modulo 2**64. An entry is therefore exact
    whenever its true value fits in 64 bits, even if an intermediate sum overflows.
    """
    (rows, inner), columns = left.shape, right.shape[1]
    if min(rows, inner, columns) < max(leaf_side, 2):
        return left @ right
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b12, b21, b22 = _split_quadrants(right)
    m1 = multiply(a11 + a22, b11 + b22, leaf_side)
    m2 = multiply(a21 + a22, b11, leaf_side)
    m3 = multiply(a11, b12 - b22, leaf_side)
    m4 = multiply(a22, b21 - b11, leaf_side)
    m5 = multiply(a11 + a12, b22, leaf_side)
    m6 = multiply(a21 - a11, b11 + b12, leaf_side)
    m7 = multiply(a12 - a22, b21 + b22, leaf_side)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        :rows, :columns
    ]
