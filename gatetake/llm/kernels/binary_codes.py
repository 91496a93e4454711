"""Binary codes for randomly rotated unit vectors, with correction factors (Gao and Long, "RaBitQ", 2024).

A code stores the sign bits of the rotated vector, and its correction factor is the cosine similarity between the
vector and its reconstruction. The reconstruction divided by the factor equals the vector plus an orthogonal error
of known norm and uniformly random direction. Each vector is encoded under two independent rotations. The dot
product of one vector's first corrected reconstruction and another's second is then an unbiased estimate of their
cosine similarity, with a variance determined by the factors.
"""

import numpy as np

MIN_BITS = 128


class Quantiser:
    """Encodes fixed-dimension vectors under two rotations. Short vectors are padded, which tightens error bounds."""

    def __init__(self, dimension: int, seed: int):
        self.dimension = dimension
        self.bits = max(MIN_BITS, -(-dimension // 8) * 8)
        gaussian = np.random.default_rng([seed, dimension, 0]).standard_normal(
            (2, self.bits, dimension)
        )
        orthonormal, triangular = np.linalg.qr(gaussian)
        self._rotations = (
            orthonormal * np.sign(np.linalg.diagonal(triangular))[:, None, :]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two bit-packed codes and their correction factors for each vector."""
        rotated = (unit_vectors.astype(np.float32) @ self._rotations.mT).swapaxes(0, 1)
        factors = np.abs(rotated).sum(axis=2) / np.float32(np.sqrt(self.bits))
        return np.packbits(rotated >= 0, axis=2), factors

    def _expand(
        self, codes: np.ndarray, factors: np.ndarray, code_index: int
    ) -> np.ndarray:
        signs = np.unpackbits(codes[:, code_index], axis=1).astype(np.float32) * 2 - 1
        return (
            signs
            @ self._rotations[code_index]
            / (np.float32(np.sqrt(self.bits)) * factors[:, code_index, None])
        )

    def estimate(self, left: tuple, right: tuple) -> np.ndarray:
        """Estimate pairwise cosine similarities between two sets of vectors, each as returned by `encode`."""
        return self._expand(*left, 0) @ self._expand(*right, 1).T

    def deviation(
        self, left_factors: np.ndarray, right_factors: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Bound the standard deviation of `estimate` for pairs with a cosine similarity of at least `min_cosine`."""
        left, right = (
            np.maximum(factors**-2 - 1, 0)
            for factors in (left_factors[:, 0, None], right_factors[:, 1])
        )
        # Error components in the padded dimensions do not contribute to the dot product.
        cross_term = left * right * ((self.dimension - 1) / (self.bits - 1))
        return np.sqrt(
            ((left + right) * (1 - min_cosine**2) + cross_term) / (self.bits - 1)
        )
