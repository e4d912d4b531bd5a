"""A character-level bidirectional LSTM with a CRF on top, in numpy.

Texts come as arrays of symbol numbers.  ``train`` fits the weights to
sequences of equal length with a tag for each character; ``scores`` gives the
tag scores and ``viterbi`` the best tags under the learned transitions.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def initial(symbols: int, hidden: int, tags: int, seed: int = 5) -> Weights:
    r = np.random.default_rng(seed)
    w: Weights = {"out": r.normal(0, 0.1, (2 * hidden, tags)), "bias": np.zeros(tags), "next": np.zeros((tags, tags))}
    for way in ("f", "b"):
        w[way + "x"] = r.normal(0, 0.3, (symbols, 4 * hidden))
        w[way + "h"] = r.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        w[way + "x"][:, hidden : 2 * hidden] += 1  # remember at first
    return {k: v.astype(np.float32) for k, v in w.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _forward(x: np.ndarray, wx: np.ndarray, wh: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """x: time by sequence.  Gates lie in the order input, forget, output, new."""
    n, size = x.shape[1], wh.shape[0]
    h, c, out, steps = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32), np.empty((len(x), n, size), np.float32), []
    for t, symbols in enumerate(x):
        g = wx[symbols] + h @ wh
        g[:, : 3 * size] = _sigmoid(g[:, : 3 * size])
        g[:, 3 * size :] = np.tanh(g[:, 3 * size :])
        new = g[:, size : 2 * size] * c + g[:, :size] * g[:, 3 * size :]
        squashed = np.tanh(new)
        if keep:
            steps.append((h, c, g, squashed))
        c, h = new, g[:, 2 * size : 3 * size] * squashed
        out[t] = h
    return out, steps


def _backward(x: np.ndarray, wh: np.ndarray, steps: list, dout: np.ndarray, dwx: np.ndarray, dwh: np.ndarray) -> None:
    size, symbols = wh.shape[0], np.arange(len(dwx))
    dh, dc = np.zeros_like(dout[0]), np.zeros_like(dout[0])
    for t in range(len(x) - 1, -1, -1):
        h, c, g, squashed = steps[t]
        i, f, o, new = (g[:, k * size : (k + 1) * size] for k in range(4))
        dh = dh + dout[t]
        dc = dc + dh * o * (1 - squashed**2)
        dg = np.concatenate([dc * new * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1)
        dwx += (x[t][:, None] == symbols).T.astype(np.float32) @ dg
        dwh += h.T @ dg
        dh, dc = dg @ wh.T, dc * f


def scores(w: Weights, x: np.ndarray) -> np.ndarray:
    """Tag scores, sequence by time by tag, for ``x``, sequence by time."""
    x = x.T
    ahead, _ = _forward(x, w["fx"], w["fh"], False)
    back, _ = _forward(x[::-1], w["bx"], w["bh"], False)
    return (np.concatenate([ahead, back[::-1]], 2) @ w["out"] + w["bias"]).transpose(1, 0, 2)


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Best tag sequences for scores of sequence by time by tag."""
    total, back = emissions[:, 0], []
    for t in range(1, emissions.shape[1]):
        paths = total[:, :, None] + transitions
        back.append(paths.argmax(1))
        total = paths.max(1) + emissions[:, t]
    tags = [total.argmax(1)]
    for step in reversed(back):
        tags.append(np.take_along_axis(step, tags[-1][:, None], 1)[:, 0])
    return np.stack(tags[::-1], 1)


def _crf(e: np.ndarray, y: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the mean negative log-likelihood by emissions (time by sequence by tag) and transitions."""
    steps, n, k = e.shape
    shift, p = transitions.max(), np.exp(e - e.max(2, keepdims=True))
    a, m = np.empty_like(p), np.exp(transitions - shift)
    a[0] = p[0] / p[0].sum(1, keepdims=True)
    for t in range(1, steps):
        a[t] = (a[t - 1] @ m) * p[t]
        a[t] /= a[t].sum(1, keepdims=True)
    marginal, pairs, b = np.empty_like(p), np.zeros((k, k), np.float32), np.ones((n, k), np.float32)
    marginal[-1] = a[-1]
    for t in range(steps - 2, -1, -1):
        ahead = p[t + 1] * b
        joint = a[t][:, :, None] * m * ahead[:, None, :]
        joint /= joint.sum((1, 2), keepdims=True)
        pairs += joint.sum(0)
        marginal[t] = joint.sum(2)
        b = ahead @ m.T
        b /= b.max(1, keepdims=True)
    np.put_along_axis(marginal, y[:, :, None], np.take_along_axis(marginal, y[:, :, None], 2) - 1, 2)
    np.subtract.at(pairs, (y[:-1].ravel(), y[1:].ravel()), 1)
    return marginal / n, pairs / n


def train(w: Weights, x: np.ndarray, y: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02, seed: int = 7) -> Weights:
    """Fit ``w`` to tags ``y`` of ``x`` (both sequence by time) with Adam; returns new weights."""
    r = np.random.default_rng(seed)
    w = {k: v.copy() for k, v in w.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = r.integers(0, len(x), batch)
        xs, ys = x[pick].T, y[pick].T
        ahead, kept_f = _forward(xs, w["fx"], w["fh"], True)
        back, kept_b = _forward(xs[::-1], w["bx"], w["bh"], True)
        both = np.concatenate([ahead, back[::-1]], 2)
        de, dnext = _crf(both @ w["out"] + w["bias"], ys, w["next"])
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["out"], g["bias"], g["next"] = np.einsum("tnh,tnk->hk", both, de, optimize=True), de.sum((0, 1)), dnext
        dboth, size = de @ w["out"].T, w["fh"].shape[0]
        _backward(xs, w["fh"], kept_f, dboth[:, :, :size], g["fx"], g["fh"])
        _backward(xs[::-1], w["bh"], kept_b, dboth[::-1, :, size:], g["bx"], g["bh"])
        scale = min(1.0, 5 / (sum(float((v**2).sum()) for v in g.values()) ** 0.5 + 1e-9))
        now = rate * min(1, 2 * (1 - step / (steps + 1)))
        for k in w:
            mean[k] = 0.9 * mean[k] + 0.1 * scale * g[k]
            square[k] = 0.99 * square[k] + 0.01 * (scale * g[k]) ** 2
            w[k] -= (now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w
