"""A bidirectional GRU layer with backpropagation through time, and an Adam optimizer to train it.

Many short sequences are batched and both directions run together, so each time step is a few vectorized operations.
The gate arrays have axes (update, reset, candidate), (forward, backward), sequence, hidden unit.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def random_weights(rng: np.random.Generator, *shape: int, scale: float) -> np.ndarray:
    return (rng.standard_normal(shape) * scale).astype(np.float32)


def init_layer(rng: np.random.Generator, input_size: int, hidden_size: int) -> Weights:
    return {
        "input": random_weights(
            rng, 3, 2, input_size, hidden_size, scale=input_size**-0.5
        ),
        "recurrent": random_weights(
            rng, 3, 2, hidden_size, hidden_size, scale=0.5 * hidden_size**-0.5
        ),
        "bias": np.zeros((3, 2, 1, hidden_size), np.float32),
    }


class Encoder:
    """A bidirectional GRU over a fixed embedding matrix. Input sequences are row indices into `embeddings`."""

    def __init__(self, weights: Weights, embeddings: np.ndarray) -> None:
        self._weights, self._vectors = weights, embeddings
        self._units = weights["bias"].shape[-1]
        self._drive = (embeddings @ weights["input"] + weights["bias"]).reshape(
            3, -1, self._units
        )

    def forward(self, token_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the hidden states of both directions for `token_ids` of shape (steps, sequences).

        If `cache` is given, append the activations that `backward` needs to it.
        """
        num_steps, batch_size = token_ids.shape
        indices = np.stack([token_ids, token_ids[::-1] + len(self._vectors)], axis=1)
        states = np.zeros(
            (num_steps + 1, 2, batch_size, self._units), self._drive.dtype
        )
        for step in range(num_steps):
            gates = self._drive.take(indices[step], axis=1)
            hidden_proj = states[step] @ self._weights["recurrent"]
            update, reset, candidate = gates
            # (1 + tanh x) / 2 equals sigmoid(2x) and is faster to compute.
            sigmoid_gates = gates[:2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = np.subtract(candidate, states[step], out=states[step + 1])
            state *= update
            state += states[step]
            if cache is not None:
                cache.append((states[step], gates, hidden_proj[2]))
        return np.stack([states[1:, 0], states[:0:-1, 1]])

    def backward(
        self, token_ids: np.ndarray, cache: list, d_states: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the weight and embedding gradients, given the gradient of the output of `forward`."""
        d_steps = np.stack([d_states[0], d_states[1, ::-1]], axis=1)
        d_gates = np.empty((3, 2, *token_ids.shape, self._units), d_steps.dtype)
        d_recurrent = np.zeros_like(self._weights["recurrent"])
        d_state = 0
        for step in reversed(range(len(cache))):
            prev_state, (update, reset, candidate), hidden_proj = cache[step]
            d_state = d_state + d_steps[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * 2 * update * (1 - update)
            d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_gates[:, :, step] = d_hidden_proj = np.array(
                [d_update, d_reset, d_candidate]
            )
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ self._weights["recurrent"].mT
            ).sum(axis=0)

        d_gates = d_gates.reshape(3, 2, -1, self._units)
        input_ids = np.stack([token_ids, token_ids[::-1]]).reshape(2, -1)
        gradients = {
            "input": self._vectors[input_ids].mT @ d_gates,
            "recurrent": d_recurrent,
            "bias": d_gates.sum(axis=2, keepdims=True),
        }
        d_inputs = (d_gates @ self._weights["input"].mT).sum(axis=0)
        return gradients, sum_rows_by_group(
            d_inputs.reshape(input_ids.size, -1), input_ids.ravel(), len(self._vectors)
        )


def sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum `rows` by group id, returning one row for each of the `num_groups` groups."""
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T], axis=1
    ).astype(rows.dtype)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax along the first axis, where NumPy reductions are fastest."""
    probs = np.exp(logits - logits.max(axis=0))
    probs /= probs.sum(axis=0)
    return probs


@dataclass
class Adam:
    """Adam (Kingma and Ba, 2015) with gradient clipping and linear learning rate decay to zero over `steps`."""

    weights: Weights
    rate: float
    steps: int

    def __post_init__(self) -> None:
        self._done = 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in self.weights.items()
        }

    def step(self, gradients: Weights) -> None:
        learning_rate = self.rate * (1 - self._done / self.steps)
        self._done += 1
        norm = max(
            1.0,
            float(
                np.sqrt(
                    sum(np.square(gradient).sum() for gradient in gradients.values())
                )
            ),
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * (np.square(gradient / norm) - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.99**self._done))
            self.weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._done) / (rms + 1e-4)
            )
