"""A gated recurrent language model in numpy, with a class-factored output softmax.

Frequent words form classes of similar frequency; their probability is that of the class
times that of the word within it, both softmax layers on the recurrent state.  All other
words belong to a class by their last letter or sign; only that class is predicted here,
and word counts share it out.  Symbols are numbers: frequent words first (word ``w`` is in
class ``w // CLASS_WORDS``), then the classes of the others.
"""

from __future__ import annotations

import numpy as np

STATE = 16
CLASS_WORDS = 32
WINDOW = 24


def _softmax_log(logits: np.ndarray) -> np.ndarray:
    top = logits.max(axis=-1, keepdims=True)
    return logits - top - np.log(np.exp(logits - top).sum(axis=-1, keepdims=True))


class RecurrentModel:
    """``counts`` are the training counts of all symbols; untrained, the model gives their frequencies."""

    def __init__(self, counts: np.ndarray, others: int, seed: int = 3):
        random = np.random.default_rng(seed)
        self.words = len(counts) - others
        self.classes = -(-self.words // CLASS_WORDS)
        inner = np.full(self.classes * CLASS_WORDS, -30.0)
        inner[:self.words] = np.log(counts[:self.words] + 1)
        inner = inner.reshape(self.classes, CLASS_WORDS)
        outer = np.concatenate((np.log(np.exp(inner).sum(axis=1)), np.log(counts[self.words:] + 1)))
        small = lambda *shape: random.normal(0, 0.1, shape)
        self.weights = {key: value.astype(np.float32) for key, value in {
            "input": small(len(counts), 3 * STATE), "state": small(STATE, 3 * STATE) * 2, "outer": small(STATE, self.classes + others) * 0.1,
            "outer_bias": outer, "inner": small(self.classes, STATE, CLASS_WORDS) * 0.1, "inner_bias": _softmax_log(inner)}.items()}

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what the backward pass needs: reset and update gates, proposal, its state part."""
        given, held = self.weights["input"][symbols], state @ self.weights["state"]
        gates = 1 / (1 + np.exp(-(given[:, :2 * STATE] + held[:, :2 * STATE])))
        reset, update = gates[:, :STATE], gates[:, STATE:]
        proposal = np.tanh(given[:, 2 * STATE:] + reset * held[:, 2 * STATE:])
        return proposal + update * (state - proposal), reset, update, proposal, held[:, 2 * STATE:]

    def class_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < self.words, symbols // CLASS_WORDS, symbols - self.words + self.classes)

    def log_likelihood(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of each target symbol after each state."""
        weights, group = self.weights, self.class_of(targets)
        order = np.argsort(group, kind="stable")
        states, targets, group = states[order], targets[order], group[order]
        logits = states @ weights["outer"] + weights["outer_bias"]
        found = logits[np.arange(len(group)), group] - np.log(np.exp(logits).sum(axis=1))
        bounds = np.searchsorted(group, np.arange(self.classes + 1))
        for number, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if start < end:
                logits = states[start:end] @ weights["inner"][number] + weights["inner_bias"][number]
                found[start:end] += logits[np.arange(end - start), targets[start:end] % CLASS_WORDS] - np.log(np.exp(logits).sum(axis=1))
        result = np.empty_like(found)
        result[order] = found
        return result

    def score(self, sequences: np.ndarray, bounds: np.ndarray, first: int) -> np.ndarray:
        """Log probability of each whole sequence, which symbol ``first`` precedes.

        ``bounds`` are the starts of the sequences within ``sequences``, and its end.  All
        sequences advance together in windows, and each carries its state to the next window.
        """
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = bounds[:-1][order], lengths[order]
        total = np.zeros(len(order))
        state = np.zeros((len(order), STATE), dtype=np.float32)
        previous = np.full(len(order), first, dtype=np.int64)
        for begin in range(0, int(lengths.max(initial=0)), WINDOW):
            states, targets, owners = [], [], []
            for at in range(begin, min(begin + WINDOW, int(lengths[0]))):
                active = int(np.searchsorted(-lengths, -at, side="left"))
                state = self.step(previous[:active], state[:active])[0]
                previous = sequences[starts[:active] + at]
                states.append(state)
                targets.append(previous)
                owners.append(np.arange(active))
            gained = self.log_likelihood(np.concatenate(states), np.concatenate(targets))
            owners = np.concatenate(owners)
            total[:len(states[0])] += np.bincount(owners, weights=gained, minlength=len(states[0]))
        result = np.empty_like(total)
        result[order] = total
        return result

    def train(self, stream: np.ndarray, first: int, lanes: int = 128, epochs: int = 2, rate: float = 4e-3) -> None:
        """Truncated backpropagation through time over a stream of sequences that each end with ``first``."""
        length = len(stream) // lanes
        if length < 2:
            return
        lanes_of = stream[:length * lanes].reshape(lanes, length).T
        moments = {key: (np.zeros_like(value), np.zeros_like(value)) for key, value in self.weights.items()}
        updates, planned = 0, epochs * -(-(length - 1) // WINDOW)
        for _ in range(epochs):
            state = np.zeros((STATE, lanes), dtype=np.float32)
            for begin in range(0, length - 1, WINDOW):
                window = lanes_of[begin:begin + WINDOW + 1]
                gradients, state = self._gradients(window[:-1], window[1:], state, first)
                updates += 1
                now = rate * (1.05 - updates / planned)
                scale = float(now * np.sqrt(1 - 0.99**updates) / (1 - 0.9**updates))
                for key, gradient in gradients.items():
                    mean, square = moments[key]
                    mean += (gradient - mean) * 0.1
                    gradient *= gradient
                    gradient -= square
                    gradient *= 0.01
                    square += gradient
                    change = np.sqrt(square, out=gradient)
                    change += 1e-6
                    np.divide(mean, change, out=change)
                    change *= scale
                    self.weights[key] -= change

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray, first: int) -> tuple[dict, np.ndarray]:
        """Mean gradients over a window of ``steps x lanes`` symbols, and the state after it.

        States and gates are kept as ``features x lanes``, so that each gate is one block of memory.
        """
        weights, (steps, lanes) = self.weights, inputs.shape
        given = np.ascontiguousarray(weights["input"][inputs].transpose(0, 2, 1))
        goes_on = (inputs != first).astype(np.float32)[:, None, :]  # 0 where a new sequence begins
        before, proposal, held, states = (np.empty((steps, STATE, lanes), dtype=np.float32) for _ in range(4))
        gates, from_state = given[:, :2 * STATE], np.ascontiguousarray(weights["state"].T)
        for at in range(steps):
            np.multiply(state, goes_on[at], out=before[at])
            parts, gate = from_state @ before[at], gates[at]
            gate += parts[:2 * STATE]
            np.exp(np.negative(gate, out=gate), out=gate)
            gate += 1
            np.reciprocal(gate, out=gate)
            held[at] = parts[2 * STATE:]
            np.tanh(given[at, 2 * STATE:] + gate[:STATE] * held[at], out=proposal[at])
            state = np.add(proposal[at], gate[STATE:] * (before[at] - proposal[at]), out=states[at])

        back, gradients = self._output_gradients(states.transpose(0, 2, 1).reshape(-1, STATE), targets.reshape(-1))
        back = np.ascontiguousarray(back.reshape(steps, lanes, STATE).transpose(0, 2, 1))
        reset, update = gates[:, :STATE], gates[:, STATE:]
        to_proposal, to_reset = (1 - update) * (1 - proposal**2), held * reset * (1 - reset)
        to_update = (before - proposal) * update * (1 - update)
        errors, carried = np.empty((steps, 3 * STATE, lanes), dtype=np.float32), np.float32(0)
        through = np.empty_like(errors)
        for at in range(steps - 1, -1, -1):
            error = back[at] + carried
            inner = np.multiply(error, to_proposal[at], out=errors[at, 2 * STATE:])
            np.multiply(inner, to_reset[at], out=errors[at, :STATE])
            np.multiply(error, to_update[at], out=errors[at, STATE:2 * STATE])
            through[at, :2 * STATE] = errors[at, :2 * STATE]
            np.multiply(inner, reset[at], out=through[at, 2 * STATE:])
            carried = (error * update[at] + weights["state"] @ through[at]) * goes_on[at]
        gradients["state"] = before.transpose(1, 0, 2).reshape(STATE, -1) @ through.transpose(1, 0, 2).reshape(3 * STATE, -1).T

        symbols = inputs.reshape(-1)
        order = np.argsort(symbols.astype(np.min_scalar_type(len(weights["input"]))), kind="stable")
        symbols = symbols[order]
        starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        gradients["input"] = np.zeros_like(weights["input"])
        gradients["input"][symbols[starts]] = np.add.reduceat(errors.transpose(0, 2, 1).reshape(-1, 3 * STATE)[order], starts, axis=0)
        for gradient in gradients.values():
            gradient /= len(symbols)
        return gradients, state

    def _output_gradients(self, hidden: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, dict]:
        """Gradients of both softmax layers, summed over all targets, and of each state in ``hidden``."""
        weights, group = self.weights, self.class_of(wanted)
        # Targets of a class stand together, so that each class takes few operations on one block.
        order = np.argsort(group.astype(np.min_scalar_type(len(weights["outer_bias"]))), kind="stable")
        hidden, wanted, group = hidden[order], wanted[order], group[order]
        outer = weights["outer"].T @ hidden.T
        outer += weights["outer_bias"][:, None]
        outer -= outer.max(axis=0)
        np.exp(outer, out=outer)
        outer /= outer.sum(axis=0)
        outer[group, np.arange(len(group))] -= 1
        back = outer.T @ weights["outer"].T
        gradients = {"outer": (outer @ hidden).T, "outer_bias": outer.sum(axis=1), "inner": np.zeros_like(weights["inner"]),
                     "inner_bias": np.zeros_like(weights["inner_bias"])}
        bounds = np.searchsorted(group, np.arange(self.classes + 1))
        blocks = [(number, slice(start, end)) for number, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if start < end]
        inner = weights["inner_bias"][group[:bounds[-1]]]
        for number, block in blocks:
            inner[block] += hidden[block] @ weights["inner"][number]
        inner -= inner.max(axis=1, keepdims=True)
        np.exp(inner, out=inner)
        inner /= inner.sum(axis=1, keepdims=True)
        inner[np.arange(len(inner)), wanted[:len(inner)] % CLASS_WORDS] -= 1
        for number, block in blocks:
            gradients["inner"][number] = hidden[block].T @ inner[block]
            gradients["inner_bias"][number] = inner[block].sum(axis=0)
            back[block] += inner[block] @ weights["inner"][number].T
        result = np.empty_like(back)
        result[order] = back
        return result, gradients
