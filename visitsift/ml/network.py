"""NumPy routines that each task runs on its local rows: a dense ReLU network, backpropagation and the Adam update."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from visitsift.operators.scaling import CLIP_BOUND, Scaler

Layer = tuple[np.ndarray, np.ndarray]

# Coefficients that reduce the last layer to a logit: a sigmoid's only output, or a softmax's second minus its first.
_HEAD_COEFFICIENTS = {1: (1.0,), 2: (-1.0, 1.0)}

# Rows per matrix product. A fixed size fits in the CPU cache and makes a row's result independent of its batch.
_TILE_ROWS = 256

# Adam's decay rates for the first and second moment (Kingma and Ba, 2015).
_BETA_1, _BETA_2 = 0.9, 0.999

# Steps between flushes of moments that have decayed to near zero, as happens for dead ReLU units.
_FLUSH_INTERVAL = 16


@dataclass(frozen=True, eq=False)
class Network:
    """A dense network: layer widths from input to output, a flat parameter vector, and an optional input scaler."""

    widths: tuple[int, ...]
    parameters: np.ndarray
    scaler: Scaler | None = None

    @classmethod
    def from_layers(
        cls, layers: Sequence[Layer], scaler: Scaler | None = None
    ) -> "Network":
        widths = (len(layers[0][0]), *(len(bias) for _, bias in layers))
        if widths[-1] not in _HEAD_COEFFICIENTS or [
            weights.shape for weights, _ in layers
        ] != list(pairwise(widths)):
            raise ValueError(f"layers of widths {widths} do not make a spam network")
        return cls(widths, _flatten(layers).astype(np.float64), scaler)

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        return replace(self, parameters=parameters)

    def layers(self) -> list[Layer]:
        """Return ``(weights, bias)`` per layer, where ``weights[i, j]`` connects input ``i`` to output ``j``."""
        rest, layers = self.parameters, []
        for n_in, n_out in pairwise(self.widths):
            block = rest[: (n_in + 1) * n_out].reshape(n_in + 1, n_out)
            rest = rest[(n_in + 1) * n_out :]
            layers.append((block[:-1], block[-1]))
        return layers

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return the first layer's input: the features, standardised and clipped if there is a scaler."""
        if self.scaler is None:
            return features
        with np.errstate(over="ignore"):
            return np.clip(
                (features - self.scaler.mean) / self.scaler.scale,
                -CLIP_BOUND,
                CLIP_BOUND,
            )

    def last_hidden(self, inputs: np.ndarray) -> np.ndarray:
        """Return the activations that feed the output layer."""
        return _activations(self.layers(), inputs)[-1]

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log odds of spam per row, in double precision and without dropout."""
        layers = self.layers()
        tile = np.zeros((_TILE_ROWS, self.widths[0]))
        logits = np.empty(len(inputs))
        for start in range(0, len(inputs), _TILE_ROWS):
            rows = inputs[start : start + _TILE_ROWS]
            tile[: len(rows)] = rows
            logits[start : start + _TILE_ROWS] = _logits(
                layers, _activations(layers, tile)[-1]
            )[: len(rows)]
        return logits

    def gradient(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        keep_probs: Sequence[float] = (),
        rng: np.random.Generator | None = None,
    ) -> np.ndarray:
        """Return the gradient of the cross-entropy summed over the rows, in the same dtype as the parameters.

        ``keep_probs`` holds the dropout keep probability of each hidden layer.
        """
        layers = self.layers()
        dtype = self.parameters.dtype
        activations = _activations(
            layers, inputs.astype(dtype, copy=False), keep_probs, rng
        )
        errors = sigmoid(_logits(layers, activations[-1])) - labels
        delta = np.outer(errors, _HEAD_COEFFICIENTS[self.widths[-1]]).astype(dtype)
        _flush_to_zero(delta)
        gradient = self.with_parameters(np.empty_like(self.parameters))
        for depth, (weights_grad, bias_grad) in reversed(
            list(enumerate(gradient.layers()))
        ):
            layer_input = activations.pop()
            np.matmul(layer_input.T, delta, out=weights_grad)
            delta.sum(axis=0, out=bias_grad)
            if depth:
                weights = layers[depth][0]
                active_mask = layer_input > 0
                delta = np.matmul(
                    delta,
                    weights.T / keep_probs[depth - 1] if keep_probs else weights.T,
                    out=layer_input,
                )
                delta *= active_mask
        return gradient.parameters


@dataclass(eq=False)
class Adam:
    """Adam optimiser state: the first and second moment estimates and the step count."""

    first: np.ndarray
    second: np.ndarray
    steps: int = 0

    @classmethod
    def start(cls, network: Network) -> "Adam":
        return cls(np.zeros_like(network.parameters), np.zeros_like(network.parameters))

    def step(
        self,
        network: Network,
        gradient: np.ndarray,
        lr: float,
        epsilon: float,
        batch_fraction: float = 1.0,
    ) -> Network:
        """Update the moments in place and return the network after one Adam step.

        A gradient over part of a batch has ``1 / batch_fraction`` times the batch's variance, which would shrink
        Adam's steps. To compensate, its square's excess over the squared running mean is scaled by ``batch_fraction``.
        """
        self.steps += 1
        moment_update = (1 - _BETA_1) * gradient
        self.first *= _BETA_1
        self.first += moment_update
        mean = self.first * (1 / (1 - _BETA_1**self.steps))

        np.square(gradient, out=moment_update)
        moment_update *= batch_fraction
        buffer = np.square(mean)
        buffer *= 1 - batch_fraction
        moment_update += buffer
        moment_update *= 1 - _BETA_2
        self.second *= _BETA_2
        self.second += moment_update

        np.multiply(self.second, 1 / (1 - _BETA_2**self.steps), out=buffer)
        np.sqrt(buffer, out=buffer)
        buffer += epsilon
        mean *= lr
        mean /= buffer
        if self.steps % _FLUSH_INTERVAL == 0:
            _flush_to_zero(self.first)
            self.second *= self.second >= np.finfo(self.second.dtype).smallest_normal
        return network.with_parameters(np.subtract(network.parameters, mean, out=mean))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the unclamped binary cross-entropy of each row."""
    return np.maximum(np.where(labels == 1, -logits, logits), 0) + np.log1p(
        np.exp(-np.abs(logits))
    )


def _activations(
    layers: Sequence[Layer],
    inputs: np.ndarray,
    keep_probs: Sequence[float] = (),
    rng: np.random.Generator | None = None,
) -> list[np.ndarray]:
    """Run the forward pass through the hidden layers and return the input to every layer."""
    activations = [inputs]
    for depth, (weights, bias) in enumerate(layers[:-1]):
        hidden = activations[-1] @ weights
        hidden += bias
        np.maximum(hidden, 0, out=hidden)
        if keep_probs:
            hidden *= _sample_bernoulli(rng, hidden.size, keep_probs[depth]).reshape(
                hidden.shape
            )
            hidden *= 1 / keep_probs[depth]
        activations.append(hidden)
    return activations


def _logits(layers: Sequence[Layer], last_hidden: np.ndarray) -> np.ndarray:
    weights, bias = layers[-1]
    return (last_hidden @ weights + bias) @ np.array(_HEAD_COEFFICIENTS[len(bias)])


def _sample_bernoulli(rng: np.random.Generator, count: int, prob: float) -> np.ndarray:
    """Draw Bernoulli samples using 16 random bits each, which is several times faster than drawing floats."""
    return rng.bit_generator.random_raw(count // 4 + 1).view(np.uint16)[:count] < int(
        prob * 2**16
    )


def _flush_to_zero(values: np.ndarray) -> None:
    """Zero values whose squares would underflow. This avoids subnormal numbers, on which CPUs are many times slower."""
    values *= np.abs(values) >= np.sqrt(np.finfo(values.dtype).smallest_normal)


def _flatten(layers: Sequence[Layer]) -> np.ndarray:
    return np.concatenate([np.ravel(array) for layer in layers for array in layer])
