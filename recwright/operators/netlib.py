"""Small NumPy networks used inside training tasks: settings, forward and backward
passes of the factor, perceptron and autoencoder models, and Adam updates.

These run on executors over one block of examples at a time; Spark moves the
blocks and merges the results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Settings:
    """Settings of one model.

    ``kind`` is ``gmf`` (factors only), ``ncf`` (factors and a perceptron), ``rating`` (the same with
    a linear output and squared error) or ``autoencoder`` (of the context).  ``layers`` lists the
    perceptron's widths, input first; ``context`` the positions of the context values that the model
    sees, which enter the perceptron; ``dropout`` acts after each of its layers, in training only.
    Items may have ``item_values`` fixed values that enter it too.  Of the last ``item_choices`` context
    values each item sees one, whose place is its last fixed value (such as holidays by region).
    """

    kind: str = "gmf"
    factors: int = 8
    layers: tuple[int, ...] = (64, 32, 16, 8)
    context: tuple[int, ...] = ()
    dropout: float = 0.0
    batch: int = 256
    negatives: int = 5
    rate: float = 0.001
    seed: int = 42
    factor_std: float = 0.01
    mlp_std: float = 1.0
    item_values: int = 0
    item_choices: int = 0

    @property
    def fixed(self) -> int:
        """The number of fixed values kept with each item."""
        return self.item_values + bool(self.item_choices)

    @property
    def embedding(self) -> int:
        """The length of a user's or item's part of the perceptron's input."""
        if self.kind in ("gmf", "autoencoder"):
            return 0
        free = self.layers[0] - len(self.context) - self.fixed
        if free <= 0 or free % 2:
            raise ValueError("layers[0] minus the context width must be a positive even number")
        return free // 2

    @property
    def width(self) -> int:
        """The length of a user's or item's vector."""
        return 0 if self.kind == "autoencoder" else self.factors + self.embedding

    @property
    def work(self) -> float:
        """About how much work an example is, for comparing models."""
        return (3 * self.width + sum(math.prod(x) for x in self.shapes()) / 16) * (1.3 if self.dropout else 1)

    def shapes(self) -> list[tuple[int, ...]]:
        """Shapes of the dense parameters: weights and bias of each layer, the output layer last."""
        sizes = [] if self.kind == "gmf" else list(zip(self.layers[:-1], self.layers[1:]))
        if self.kind != "autoencoder":
            sizes.append((self.factors + (self.layers[-1] if self.kind != "gmf" else 0), 1))
        return [shape for n_in, n_out in sizes for shape in ((n_out, n_in), (n_out,))]

    def initial_dense(self) -> np.ndarray:
        """All dense parameters in one row, uniform within 1 / sqrt(inputs) of zero."""
        rng = np.random.default_rng(self.seed)
        bounds = [1 / math.sqrt(shape[1]) for shape in self.shapes()[::2] for _ in range(2)]
        return flatten([rng.uniform(-b, b, shape) for b, shape in zip(bounds, self.shapes())])


def _passed(pre: np.ndarray, act: str, dropout: float, rng: np.random.Generator | None):
    """A layer's output after dropout, computed in place, and its slope at the layer's sums ``pre``."""
    if act == "sigmoid":
        out = 1.0 / (1.0 + np.exp(-np.clip(pre, -60, 60)))
        slope = out * (1.0 - out)
    elif act == "relu":
        slope = (pre > 0).astype(pre.dtype)
        out = np.multiply(pre, slope, out=pre)
    else:
        out, slope = pre, np.ones_like(pre)
    if dropout and rng is not None:
        keep = (rng.random(out.shape) >= dropout) / (1 - dropout)
        out *= keep
        slope *= keep
    return out, slope


def mlp_forward(x: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], acts: list[str], dropout: float = 0.0,
                rng: np.random.Generator | None = None):
    """The output and what :func:`mlp_backward` needs.  With ``rng``, each output value is dropped with
    probability ``dropout`` and the others are scaled up to the same expected sum."""
    cache = []
    h = x
    for (w, b), a in zip(layers, acts):
        pre = h @ w.T
        pre += b
        after, slope = _passed(pre, a, dropout, rng)
        cache.append((h, slope))
        h = after
    return h, cache


def mlp_backward(grad_out: np.ndarray, layers, cache):
    """Gradients of the layers and of their input; ``grad_out`` is overwritten."""
    grads = [None] * len(layers)
    g, ones = grad_out, np.ones(len(grad_out))
    for n in range(len(layers) - 1, -1, -1):
        h_in, slope = cache[n]
        g *= slope
        grads[n] = (g.T @ h_in, ones @ g)
        g = g @ layers[n][0]
    return grads, g


class Network:
    """One model's dense parameters (views into one row) and its passes over a batch.

    A batch pairs each user with one item or with several: ``items`` then has the first item of all users, the
    second of all users, and so on.  What depends on the user alone is computed once for all of the user's items.
    """

    def __init__(self, settings: Settings, dense: np.ndarray):
        self.settings, self.dense = settings, dense
        arrays = unflatten(dense, settings.shapes())
        pairs = list(zip(arrays[::2], arrays[1::2]))
        self.layers, self.head = (pairs, None) if settings.kind == "autoencoder" else (pairs[:-1], pairs[-1])
        self.acts = ["relu"] * len(self.layers)
        if settings.kind == "autoencoder":
            self.acts[-1] = "sigmoid"
        elif self.layers:
            self.first_layer = self._first_layer()

    def inputs(self, context: np.ndarray, fixed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """What the perceptron sees of each user's context, and of each item's fixed values if it has any."""
        s = self.settings
        seen = context[:, list(s.context)]
        if not s.fixed:
            return seen, None
        parts = [fixed[:, :s.item_values]]
        if s.item_choices:
            at = context.shape[1] - s.item_choices + np.rint(fixed[:, -1]).astype(np.int64)
            parts.append(context[np.arange(len(fixed)) % max(len(context), 1), at][:, None])
        return seen, np.concatenate(parts, axis=1)

    def _first_layer(self) -> tuple[np.ndarray, np.ndarray]:
        """Columns of the first layer's weights for a user and the context, and for an item and its fixed values."""
        s = self.settings
        own, seen = np.arange(s.embedding), 2 * s.embedding + np.arange(len(s.context) + s.fixed)
        return np.r_[own, seen[:len(s.context)]], np.r_[s.embedding + own, seen[len(s.context):]]

    def forward(self, users: np.ndarray, items: np.ndarray, inputs: tuple[np.ndarray, np.ndarray | None],
                rng: np.random.Generator | None = None):
        """Linear outputs of pairs of vectors; for the autoencoder, the context built again."""
        s, (context, fixed) = self.settings, inputs
        if s.kind == "autoencoder":
            return mlp_forward(context, self.layers, self.acts)
        f, weights, bias = s.factors, self.head[0][0], self.head[1][0]
        factors = items[:, :f].reshape(len(items) // max(len(users), 1), len(users), f)
        z, cache = (users[:, :f] * factors).reshape(len(items), f), None
        out = z @ weights[:f] + bias
        if s.kind != "gmf":
            (w, b), (of_user, of_item) = self.layers[0], self.first_layer
            own = np.concatenate([users[:, f:], context], axis=1)
            other = items[:, f:] if fixed is None else np.concatenate([items[:, f:], fixed], axis=1)
            pre = other @ w[:, of_item].T
            by_user = pre.reshape(*factors.shape[:2], len(b))
            by_user += own @ w[:, of_user].T + b
            h, slope = _passed(pre, self.acts[0], s.dropout, rng)
            h, rest = mlp_forward(h, self.layers[1:], self.acts[1:], s.dropout, rng)
            out += h @ weights[f:]
            cache = own, other, slope, rest, h
        return out, (users, factors, z, cache)

    def backward(self, d_out: np.ndarray, cache) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
        """Gradients of the dense parameters, of the users' and of the items' vectors."""
        s = self.settings
        if s.kind == "autoencoder":
            return flatten([g for pair in mlp_backward(d_out.copy(), self.layers, cache)[0] for g in pair]), None, None
        users, factors, z, mlp = cache
        f, weights = s.factors, self.head[0][0]
        each = d_out.reshape(*factors.shape[:2], 1)
        d_users, d_items = np.empty((len(users), s.width), d_out.dtype), np.empty((len(z), s.width), d_out.dtype)
        d_users[:, :f] = (each * factors).sum(0) * weights[:f]
        d_items[:, :f] = (each * (users[:, :f] * weights[:f])).reshape(len(z), f)
        grads, d_head = [], d_out @ z
        if s.kind != "gmf":
            own, other, slope, rest, h = mlp
            grads, d_pre = mlp_backward(np.outer(d_out, weights[f:]), self.layers[1:], rest)
            d_pre *= slope
            by_user = d_pre.reshape(*factors.shape[:2], d_pre.shape[1]).sum(0)
            (w, _), (of_user, of_item) = self.layers[0], self.first_layer
            d_w = np.empty_like(w)
            d_w[:, of_user], d_w[:, of_item] = by_user.T @ own, d_pre.T @ other
            d_users[:, f:] = by_user @ w[:, :s.embedding]
            np.matmul(d_pre, w[:, s.embedding:2 * s.embedding], out=d_items[:, f:])
            grads, d_head = [(d_w, by_user.sum(0)), *grads], np.r_[d_head, d_out @ h]
        return flatten([g for pair in grads for g in pair] + [d_head, d_out.sum()]), d_users, d_items


def adam(values: np.ndarray, grad: np.ndarray, m: np.ndarray, v: np.ndarray, step, rate: float,
         beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8) -> None:
    """One Adam update in place; ``step`` counts the updates so far, this one included."""
    part = grad * (1 - beta1)
    m *= beta1
    m += part
    np.multiply(grad, grad, out=part)
    part *= 1 - beta2
    v *= beta2
    v += part
    # both corrections for the first steps are numbers of a row, and so is the factor that is left of them
    root = np.sqrt(1 - beta2 ** step)
    offset, factor = eps * root, rate * root / (1 - beta1 ** step)
    if np.ndim(step):  # NumPy is faster with both spread over their rows
        offset, factor = (np.repeat(x, grad.shape[1], axis=1) for x in (offset, factor))
    np.sqrt(v, out=part)
    part += offset
    np.divide(m, part, out=part)
    part *= factor
    values -= part


def state_parts(state: np.ndarray, width: int) -> list[np.ndarray]:
    """Views of the vectors, their two moments and their step counts in the rows of ``state``; what follows them is fixed."""
    return [state[:, n * width:(n + 1) * width] for n in range(3)] + [state[:, 3 * width]]


def adam_rows(state: np.ndarray | list[np.ndarray], rows: np.ndarray, grad: np.ndarray, rate: float) -> None:
    """Adam for the touched rows of a table, in place.  ``state`` is a matrix as in :func:`state_parts`, or those parts
    as arrays of their own, which is faster."""
    parts = state_parts(state, grad.shape[1]) if isinstance(state, np.ndarray) else state
    touched, total = sum_rows(rows, grad, len(parts[0]))
    values, m, v, step = (part.take(touched, 0) for part in parts)
    step += 1
    adam(values, total, m, v, step[:, None], rate)
    for part, new in zip(parts, (values, m, v, step)):
        part[touched] = new


def sum_rows(rows: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in ``rows``, all below ``n``, in ascending order, and the sums of their ``values``."""
    order = np.argsort(rows.astype(np.uint16) if n <= 1 << 16 else rows, kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    end = np.append(first[1:], len(rows))
    total = values.take(order[first], 0)
    # most numbers come once or a few times: add the second values of all, then the third ones, and the rest by number
    at = first + 1
    more = np.flatnonzero(at < end)
    while len(more) > 8:
        total[more] += values.take(order[at[more]], 0)
        at[more] += 1
        more = more[at[more] < end[more]]
    for x in more:
        total[x] += values.take(order[at[x]:end[x]], 0).sum(0)
    return ordered[first], total


def flatten(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.ravel(a) for a in arrays]) if arrays else np.zeros(0)


def unflatten(flat: np.ndarray, shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
    """Views of one row as arrays of the given shapes."""
    out, pos = [], 0
    for s in shapes:
        n = int(np.prod(s))
        out.append(flat[pos:pos + n].reshape(s))
        pos += n
    return out
