"""Product quantization: encodes a vector as one byte per subvector."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nearwise.kernels.arrays import ArrowColumn, to_contiguous_array
from nearwise.kernels.metrics import SquaredL2
from nearwise.kernels.seeding import approx_nearest_centres

CODEWORDS_PER_BYTE = 256


def balanced_rotation(axes: np.ndarray, num_subspaces: int) -> np.ndarray:
    """Build a rotation onto the principal axes that balances variance across subspaces.

    It preserves distances and avoids encoding redundant information across bytes. See Ge et al.,
    "Optimized Product Quantization" (2013). Subspaces are zero-padded to equal width.
    """
    axes = np.pad(axes, [(0, 0), (0, -len(axes) % num_subspaces)])
    axis_order = np.arange(axes.shape[1]).reshape(-1, num_subspaces)
    axis_order[1::2] = axis_order[1::2, ::-1]
    return axes[:, axis_order.T.ravel()]


@dataclass(frozen=True, eq=False)
class Codebook(SquaredL2):
    """The shared PQ codebook. As a metric, it scores rotated queries against decoded vectors."""

    rotation: np.ndarray
    words: np.ndarray
    """Codewords in the rotated space, indexed by subspace and byte value."""

    column = "code_distance"
    stored = "code"

    def slices_of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate the vectors and split them into one matrix per subspace."""
        return np.split(vectors @ self.rotation, len(self.words), axis=1)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bytes."""
        nearest = [
            approx_nearest_centres(*pair)[0]
            for pair in zip(self.slices_of(vectors), self.words)
        ]
        return np.column_stack(nearest).astype(np.uint8)

    def read(self, column: ArrowColumn, dim: int) -> np.ndarray:
        width = len(self.words)
        codes = to_contiguous_array(column).cast(pa.binary(width))
        flat = np.frombuffer(
            codes.buffers()[1], np.uint8, len(codes) * width, codes.offset * width
        )
        return flat.reshape(len(codes), width)

    def decode(self, stored: np.ndarray) -> np.ndarray:
        num_subspaces, num_codewords, width = self.words.shape
        rows = stored + np.arange(num_subspaces) * num_codewords
        return (
            self.words.reshape(-1, width)
            .take(rows, axis=0)
            .reshape(-1, num_subspaces * width)
        )
