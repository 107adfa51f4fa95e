"""Per-image numpy kernels.

Each function works on one image held in memory; Spark runs them inside
Arrow-batched pandas UDFs, one image per row, in parallel over the
collection. Pixel rows never leave their image: every result is either a new
raster or a short vector of counts that Spark then aggregates.
"""

from __future__ import annotations

import numpy as np


def to_rgb(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """H x W x 3 uint8 view of raw channels-last pixels: grey is repeated, alpha dropped."""
    a = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels >= 3:
        return a[:, :, :3]
    return np.repeat(a[:, :, :1], 3, axis=2)


def pack(rgb: np.ndarray) -> np.ndarray:
    """One integer per pixel: r << 16 | g << 8 | b."""
    r = rgb[..., 0].astype(np.int64)
    g = rgb[..., 1].astype(np.int64)
    b = rgb[..., 2].astype(np.int64)
    return (r << 16) | (g << 8) | b


def palette_lookup(entries: list[tuple[int, list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted packed colours and their class ids; for a repeated colour the last entry wins."""
    table: dict[int, int] = {}
    for class_id, color in entries:
        table[(int(color[0]) << 16) | (int(color[1]) << 8) | int(color[2])] = int(class_id)
    keys = np.array(sorted(table), dtype=np.int64)
    values = np.array([table[k] for k in keys], dtype=np.int32)
    return keys, values


def class_map(rgb: np.ndarray, keys: np.ndarray, values: np.ndarray, unknown: int = 0) -> np.ndarray:
    """Class id of every pixel by exact colour match; unknown colours get ``unknown``."""
    packed = pack(rgb).ravel()
    if len(keys) == 0:
        return np.full(packed.shape, unknown, dtype=np.int32)
    pos = np.clip(np.searchsorted(keys, packed), 0, len(keys) - 1)
    hit = keys[pos] == packed
    return np.where(hit, values[pos], unknown).astype(np.int32)


def distinct_colours(rgb: np.ndarray) -> np.ndarray:
    """Sorted distinct packed colours of an image."""
    return np.unique(pack(rgb))


def edges(classes: np.ndarray, height: int, width: int, n_classes: int) -> np.ndarray:
    """Per class, |up + down + left + right - 4 x centre| on the 0/1 plane, zero outside."""
    planes = (classes.reshape(1, height, width) == np.arange(n_classes).reshape(n_classes, 1, 1)).astype(np.int32)
    padded = np.pad(planes, ((0, 0), (1, 1), (1, 1)))
    neighbours = padded[:, :-2, 1:-1] + padded[:, 2:, 1:-1] + padded[:, 1:-1, :-2] + padded[:, 1:-1, 2:]
    return np.abs(neighbours - 4 * planes)


def logits_matrix(logits, n_classes: int) -> np.ndarray:
    """Class x pixel float64 matrix from a flat class-row-column array."""
    return np.asarray(logits, dtype=np.float64).reshape(n_classes, -1)


def argmax_classes(z: np.ndarray) -> np.ndarray:
    """Per pixel the class with the largest score; the lowest index wins ties."""
    return np.argmax(z, axis=0).astype(np.int32)


def log_softmax(z: np.ndarray) -> np.ndarray:
    """Log class probabilities per pixel, computed stably."""
    top = z.max(axis=0, keepdims=True)
    return z - top - np.log(np.exp(z - top).sum(axis=0, keepdims=True))


def softmax(z: np.ndarray) -> np.ndarray:
    """Class probabilities per pixel."""
    e = np.exp(z - z.max(axis=0, keepdims=True))
    return e / e.sum(axis=0, keepdims=True)


def resample_weights(n_in: int, n_out: int) -> np.ndarray:
    """Linear (triangle) resampling weights, widened when shrinking so it antialiases."""
    scale = n_in / n_out
    support = max(scale, 1.0)
    centres = (np.arange(n_out) + 0.5) * scale
    src = np.arange(n_in) + 0.5
    w = np.maximum(0.0, 1.0 - np.abs((src[None, :] - centres[:, None]) / support))
    w /= w.sum(axis=1, keepdims=True)
    return w


def enlarge(planes: np.ndarray, height: int, width: int) -> np.ndarray:
    """Class planes (class, row, column) enlarged linearly to ``height`` x ``width``."""
    return resample_weights(planes.shape[1], height) @ planes @ resample_weights(planes.shape[2], width).T


def resize_bilinear(rgb: np.ndarray, size: int) -> np.ndarray:
    """Bilinear resize to size x size, antialiased when shrinking."""
    wy = resample_weights(rgb.shape[0], size)
    wx = resample_weights(rgb.shape[1], size)
    rows = np.tensordot(wy, rgb.astype(np.float64), axes=(1, 0))
    out = np.tensordot(rows, wx, axes=(1, 1)).transpose(0, 2, 1)
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def resize_and_back(classes: np.ndarray, size: int) -> np.ndarray:
    """A class map resized to ``size`` x ``size`` by nearest neighbour and back to its own shape."""
    for axis, length in enumerate(classes.shape):
        kept = (2 * np.arange(size) + 1) * length // (2 * size)
        classes = classes.take(kept[(2 * np.arange(length) + 1) * size // (2 * length)], axis=axis)
    return classes


def resize_nearest(rgb: np.ndarray, size: int) -> np.ndarray:
    """Nearest-neighbour resize to size x size (labels stay exact palette colours)."""
    ys = np.minimum(((np.arange(size) + 0.5) * rgb.shape[0] / size).astype(np.int64), rgb.shape[0] - 1)
    xs = np.minimum(((np.arange(size) + 0.5) * rgb.shape[1] / size).astype(np.int64), rgb.shape[1] - 1)
    return rgb[ys][:, xs]
