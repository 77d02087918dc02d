"""Recurrent next-close networks in NumPy: forward pass, backpropagation, Adam.

Two architectures are supported, both mapping a window ``(time_step,
features)`` to one value:

* ``stacked_lstm``: LSTM(50) -> LSTM(50) -> LSTM(50, last state) -> Dense(1).
* ``bidirectional_lstm``: BiLSTM(50) -> BiLSTM(50) -> BiLSTM(25), all steps;
  mean and max over time, concatenated; Dense(25, ReLU) -> Dense(1).

The LSTM has input, forget, cell and output gates (Hochreiter and
Schmidhuber, 1997; Gers et al., 2000), with the gate blocks in that order.
A bidirectional layer runs a second LSTM over the reversed sequence and
concatenates its time-aligned outputs (Schuster and Paliwal, 1997). Training
minimises mean squared error with Adam (Kingma and Ba, 2015).

Parameters live in one flat vector so that they can be stored in a
table column, averaged across shards and shipped to executors.

This module is the per-task arithmetic; :mod:`candlewick.models.training`
distributes it over symbols and shards with Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STACKED = "stacked_lstm"
BIDIRECTIONAL = "bidirectional_lstm"

# Adam settings: learning rate, moment decays and the stabilising epsilon.
LEARNING_RATE = 0.001
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7


_BLAS_LIMITED = False


def limit_blas_threads() -> None:
    """Run NumPy's matrix products on one thread in this process.

    The networks multiply small matrices, where a multithreaded BLAS spends
    more time coordinating threads than computing; and each Spark task is
    already one of many running side by side. Works with the OpenBLAS that
    NumPy bundles; elsewhere it does nothing.
    """
    global _BLAS_LIMITED
    if _BLAS_LIMITED:
        return
    _BLAS_LIMITED = True
    import ctypes
    import glob
    import os

    libdir = os.path.join(os.path.dirname(np.__file__), os.pardir, "numpy.libs")
    for path in glob.glob(os.path.join(libdir, "*openblas*")):
        lib = ctypes.CDLL(path)
        for name in ("scipy_openblas_set_num_threads64_", "scipy_openblas_set_num_threads", "openblas_set_num_threads"):
            setter = getattr(lib, name, None)
            if setter is not None:
                setter(1)
                return


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * z) + 1.0)


@dataclass(frozen=True)
class Architecture:
    """Layer sizes of one of the two network families."""

    kind: str
    n_features: int
    units: tuple[int, ...]
    dense_units: int = 25

    def shapes(self) -> list[tuple[str, tuple[int, ...]]]:
        shapes: list[tuple[str, tuple[int, ...]]] = []
        width = self.n_features
        directions = ("f", "b") if self.kind == BIDIRECTIONAL else ("f",)
        for layer, u in enumerate(self.units):
            for d in directions:
                shapes += [
                    (f"l{layer}{d}_W", (width, 4 * u)),
                    (f"l{layer}{d}_U", (u, 4 * u)),
                    (f"l{layer}{d}_b", (4 * u,)),
                ]
            width = u * len(directions)
        if self.kind == BIDIRECTIONAL:
            shapes += [("d0_W", (2 * width, self.dense_units)), ("d0_b", (self.dense_units,))]
            width = self.dense_units
        shapes += [("out_W", (width, 1)), ("out_b", (1,))]
        return shapes

    def size(self) -> int:
        return sum(int(np.prod(s)) for _, s in self.shapes())


def architecture(kind: str, n_features: int) -> Architecture:
    if kind == STACKED:
        return Architecture(STACKED, n_features, (50, 50, 50))
    if kind == BIDIRECTIONAL:
        return Architecture(BIDIRECTIONAL, n_features, (50, 50, 25))
    raise ValueError(f"unknown architecture {kind!r}")


def unpack(arch: Architecture, flat: np.ndarray) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for name, shape in arch.shapes():
        n = int(np.prod(shape))
        out[name] = flat[pos : pos + n].reshape(shape)
        pos += n
    return out


def pack(arch: Architecture, params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([params[name].ravel() for name, _ in arch.shapes()])


def initial_weights(arch: Architecture, seed: int) -> np.ndarray:
    """Glorot-uniform kernels, orthogonal recurrent matrices, zero biases with forget bias 1."""
    rng = np.random.default_rng(seed)
    params = {}
    for name, shape in arch.shapes():
        if name.endswith("_b"):
            b = np.zeros(shape)
            if name.startswith("l"):
                u = shape[0] // 4
                b[u : 2 * u] = 1.0
            params[name] = b
        elif name.endswith("_U"):
            u = shape[0]
            blocks = []
            for _ in range(4):
                q, r = np.linalg.qr(rng.standard_normal((u, u)))
                blocks.append(q * np.sign(np.diag(r)))
            params[name] = np.concatenate(blocks, axis=1)
        else:
            limit = np.sqrt(6.0 / (shape[0] + shape[1]))
            params[name] = rng.uniform(-limit, limit, shape)
    return pack(arch, params)


def _lstm_forward(x: np.ndarray, W: np.ndarray, U: np.ndarray, b: np.ndarray):
    """Run LSTMs over ``x (directions, steps, batch, inputs)``, one for each direction.

    The directions of a bidirectional layer advance together. In memory the batch comes last, so that each gate of a step is one
    contiguous block. A step's inputs, the output before it and a one for the bias lie below each other and take one matrix product.
    """
    dirs, steps, batch, inputs = x.shape
    u = U.shape[1]
    # Every gate is 1 / (1 + exp(-z)); the cell candidate is a tanh, which is twice that of the doubled argument, less one.
    scale = np.full(4 * u, -1, W.dtype)
    scale[2 * u : 3 * u] = -2
    kernel = np.ascontiguousarray((np.concatenate([W, U, b[:, None]], axis=1) * scale).transpose(0, 2, 1))
    joint = np.empty((dirs, steps + 1, inputs + u + 1, batch), W.dtype)
    joint[:, :steps, :inputs] = x.transpose(0, 1, 3, 2)
    joint[:, 0, inputs:-1] = 0
    joint[:, :, -1] = 1
    hs = joint[:, 1:, inputs:-1]
    gates = np.empty((dirs, steps, 4 * u, batch), W.dtype)
    cs, tanh_cs = np.empty((2, dirs, steps, u, batch), W.dtype)
    kept = np.empty((dirs, u, batch), W.dtype)
    with np.errstate(over="ignore"):  # an infinite exponential closes a gate
        for t in range(steps):
            a, c, tanh_c = gates[:, t], cs[:, t], tanh_cs[:, t]
            _logistic(np.matmul(kernel, joint[:, t], out=a))
            candidate = a[:, 2 * u : 3 * u]
            candidate *= 2
            candidate -= 1
            np.multiply(a[:, :u], candidate, out=c)
            if t:
                c += np.multiply(a[:, u : 2 * u], cs[:, t - 1], out=kept)
            np.exp(np.multiply(c, -2, out=tanh_c), out=tanh_c)
            tanh_c += 1
            np.divide(2, tanh_c, out=tanh_c)
            tanh_c -= 1
            np.multiply(a[:, 3 * u :], tanh_c, out=hs[:, t])
    return hs.transpose(0, 1, 3, 2), (cs, tanh_cs, gates, joint)


def _logistic(negated: np.ndarray) -> None:
    """Replace ``-z`` by the logistic function of ``z``. An exponential takes a fraction of the time of NumPy's tanh."""
    np.exp(negated, out=negated)
    negated += 1
    np.reciprocal(negated, out=negated)


def _lstm_backward(W, U, cache, dhs):
    """Gradients of the LSTMs of :func:`_lstm_forward` given ``dloss/dh`` at every step."""
    cs, tanh_cs, gates, joint = cache
    dirs, steps, u, batch = cs.shape
    inputs = W.shape[1]
    i, f, g, o = (gates[:, :, k * u : (k + 1) * u] for k in range(4))
    dc_from_h = o * (1 - tanh_cs * tanh_cs)
    # How the cell state depends on the first three gates' inputs, and the output on the last one's; then the gradients of these inputs.
    dz = gates * (1 - gates)
    dz[:, :, :u] *= g
    dz[:, 1:, u : 2 * u] *= cs[:, :-1]
    dz[:, 0, u : 2 * u] = 0
    np.multiply(i, 1 - g * g, out=dz[:, :, 2 * u : 3 * u])
    dz[:, :, 3 * u :] *= tanh_cs
    of_cell = dz.reshape(dirs, steps, 4, u, batch)[:, :, :3]
    dhs = dhs.transpose(0, 1, 3, 2)
    # The gradients of a step's inputs and of the output before it; none comes from beyond the last step.
    djoint = np.empty((dirs, steps + 1, inputs + u, batch), W.dtype)
    djoint[:, steps, inputs:] = 0
    dc_next = np.zeros((dirs, u, batch), W.dtype)
    kernel = np.concatenate([W, U], axis=1)
    for t in range(steps - 1, -1, -1):
        dh = dhs[:, t] + djoint[:, t + 1, inputs:]
        dc = dh * dc_from_h[:, t]
        dc += dc_next
        of_cell[:, t] *= dc[:, None]
        dz[:, t, 3 * u :] *= dh
        np.multiply(dc, f[:, t], out=dc_next)
        np.matmul(kernel, dz[:, t], out=djoint[:, t])
    flat = lambda values: values.transpose(0, 2, 1, 3).reshape(dirs, values.shape[2], -1)
    dkernel = flat(joint[:, :steps]) @ flat(dz).transpose(0, 2, 1)
    return djoint[:, :steps, :inputs].transpose(0, 1, 3, 2), dkernel[:, :inputs], dkernel[:, inputs:-1], dkernel[:, -1]


class Network:
    """Forward and backward passes of an :class:`Architecture` with flat weights."""

    def __init__(self, arch: Architecture, weights: np.ndarray):
        self.arch = arch
        self.weights = np.asarray(weights)
        if self.weights.dtype != np.float32:  # single precision only where it is asked for
            self.weights = self.weights.astype(np.float64)
        self.p = unpack(arch, self.weights)

    def _directions(self):
        return ("f", "b") if self.arch.kind == BIDIRECTIONAL else ("f",)

    def forward(self, x: np.ndarray):
        """Predictions ``(batch,)`` and what backpropagation needs."""
        p = self.p
        caches = []
        h = x.transpose(1, 0, 2)  # steps first
        dirs = self._directions()
        for layer in range(len(self.arch.units)):
            seqs = np.stack([h, h[::-1]]) if len(dirs) > 1 else h[None]
            W = np.stack([p[f"l{layer}{d}_W"] for d in dirs])
            U = np.stack([p[f"l{layer}{d}_U"] for d in dirs])
            b = np.stack([p[f"l{layer}{d}_b"] for d in dirs])
            hs, cache = _lstm_forward(seqs, W, U, b)
            caches.append((W, U, cache))
            outs = [hs[k] if d == "f" else hs[k, ::-1] for k, d in enumerate(dirs)]
            h = np.concatenate(outs, axis=2) if len(outs) > 1 else outs[0]
        if self.arch.kind == STACKED:
            feat = h[-1]
            head = {"seq": h, "feat": feat}
            out = feat @ p["out_W"] + p["out_b"]
        else:
            mean = h.mean(axis=0)
            arg = h.argmax(axis=0)[None]
            mx = np.take_along_axis(h, arg, axis=0)[0]
            pooled = np.concatenate([mean, mx], axis=1)
            pre = pooled @ p["d0_W"] + p["d0_b"]
            dense = np.maximum(pre, 0.0)
            head = {"seq": h, "arg": arg, "pooled": pooled, "pre": pre, "dense": dense}
            out = dense @ p["out_W"] + p["out_b"]
        return out[:, 0], (caches, head)

    def predict(self, x: np.ndarray, batch: int = 64) -> np.ndarray:
        if len(x) == 0:
            return np.zeros(0)
        return np.concatenate([self.forward(x[i : i + batch])[0] for i in range(0, len(x), batch)])

    def backward(self, state, dpred: np.ndarray) -> np.ndarray:
        """Gradient of the loss with respect to the flat weights, given ``dloss/dpred``."""
        p = self.p
        caches, head = state
        grads = {}
        dout = dpred[:, None]
        seq = head["seq"]
        if self.arch.kind == STACKED:
            grads["out_W"] = head["feat"].T @ dout
            grads["out_b"] = dout.sum(axis=0)
            dseq = np.zeros_like(seq)
            dseq[-1] = dout @ p["out_W"].T
        else:
            grads["out_W"] = head["dense"].T @ dout
            grads["out_b"] = dout.sum(axis=0)
            ddense = dout @ p["out_W"].T
            dpre = ddense * (head["pre"] > 0)
            grads["d0_W"] = head["pooled"].T @ dpre
            grads["d0_b"] = dpre.sum(axis=0)
            dpooled = dpre @ p["d0_W"].T
            width = seq.shape[2]
            dmean, dmax = dpooled[:, :width], dpooled[:, width:]
            dseq = np.repeat(dmean[None] / len(seq), len(seq), axis=0)
            np.put_along_axis(dseq, head["arg"], np.take_along_axis(dseq, head["arg"], axis=0) + dmax[None], axis=0)
        dirs = self._directions()
        for layer in reversed(range(len(self.arch.units))):
            W, U, cache = caches[layer]
            u = self.arch.units[layer]
            parts = np.stack([dseq[..., :u], dseq[::-1, :, u:]]) if len(dirs) > 1 else dseq[None]
            dx, dW, dU, db = _lstm_backward(W, U, cache, parts)
            for k, d in enumerate(dirs):
                grads[f"l{layer}{d}_W"], grads[f"l{layer}{d}_U"], grads[f"l{layer}{d}_b"] = dW[k], dU[k], db[k]
            dseq = dx[0] + dx[1, ::-1] if len(dirs) > 1 else dx[0]
        return pack(self.arch, grads)


def metrics(y: np.ndarray, pred: np.ndarray) -> tuple[float, float, float]:
    """MSE, MAE and MAPE (percent, denominators floored at 1e-7)."""
    e = y - pred
    if len(e) == 0:
        return float("nan"), float("nan"), float("nan")
    return (
        float(np.mean(e * e)),
        float(np.mean(np.abs(e))),
        float(100.0 * np.mean(np.abs(e) / np.maximum(np.abs(y), 1e-7))),
    )


class Adam:
    """Adam with bias correction; moments may be carried between training calls."""

    def __init__(self, size: int, lr: float = LEARNING_RATE, dtype: type = np.float64):
        self.lr = lr
        self.m, self.v = np.zeros((2, size), dtype)
        self.t = 0

    def step(self, weights: np.ndarray, grad: np.ndarray) -> np.ndarray:
        self.t += 1
        self.m = BETA_1 * self.m + (1 - BETA_1) * grad
        self.v = BETA_2 * self.v + (1 - BETA_2) * grad * grad
        scale = self.lr / (1 - BETA_1**self.t)
        return weights - scale * self.m / (np.sqrt(self.v / (1 - BETA_2**self.t)) + EPSILON)


def fit_epoch(
    arch: Architecture, weights: np.ndarray, optimiser: Adam, x: np.ndarray, y: np.ndarray, order: np.ndarray, batch_size: int
) -> tuple[np.ndarray, tuple[float, float, float]]:
    """One epoch of mini-batch Adam on MSE over the samples ``order``; the new weights and the running metrics."""
    sums = np.zeros(3)
    for start in range(0, len(order), batch_size):
        rows = order[start : start + batch_size]
        # Products of whole vectors are faster. The batch is filled up with samples of its own, which get no weight.
        filled = np.resize(rows, -(-len(rows) // 16) * 16)
        net = Network(arch, weights)
        pred, state = net.forward(x[filled])
        sums += np.array(metrics(y[rows], pred[: len(rows)])) * len(rows)
        slope = (2 / len(rows)) * (pred - y[filled])
        slope[len(rows) :] = 0
        weights = optimiser.step(weights, net.backward(state, slope))
    return weights, tuple(sums / len(order))


def windows(values: np.ndarray, time_step: int) -> np.ndarray:
    """All ``time_step``-row windows of a ``(rows, features)`` array that precede a row."""
    n = len(values) - time_step
    if n <= 0:
        return np.zeros((0, time_step, values.shape[1]))
    view = np.lib.stride_tricks.sliding_window_view(values, time_step, axis=0)
    return view[:n].transpose(0, 2, 1)
