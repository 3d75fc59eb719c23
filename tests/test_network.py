"""Test the per-task neural network computations and the training configuration."""

from dataclasses import replace

import numpy as np
import pytest
from visitsift.ml.network import Adam, Network, cross_entropy
from visitsift.ml.recipes import COMPACT, DEEP, SHALLOW, TrainingConfig


def test_presets_have_expected_parameter_counts():
    assert [
        len(config.new_network().parameters) for config in (SHALLOW, COMPACT, DEEP)
    ] == [1_233, 3_378, 89_682]


@pytest.mark.parametrize("keep", [(), (0.5, 0.7)])
@pytest.mark.parametrize("outputs", [1, 2])
def test_gradient_matches_finite_differences(outputs, keep):
    rng = np.random.default_rng(0)
    network = TrainingConfig(hidden=(4, 4), outputs=outputs).new_network()
    network = network.with_parameters(rng.normal(0, 0.4, len(network.parameters)))
    inputs = rng.normal(size=(30, 75))
    labels = rng.integers(2, size=30)
    bit_generator = np.random.default_rng(1).bit_generator
    dropout_masks = [
        bit_generator.random_raw(31).view(np.uint16)[:120].reshape(30, 4)
        < int(keep_prob * 2**16)
        for keep_prob in keep
    ]

    def compute_loss(parameters):
        *hidden_layers, (weights, bias) = network.with_parameters(parameters).layers()
        activations = inputs
        for i, layer in enumerate(hidden_layers):
            activations = np.maximum(activations @ layer[0] + layer[1], 0) * (
                dropout_masks[i] / keep[i] if keep else 1
            )
        logits = activations @ weights + bias
        logits = logits if outputs == 2 else np.column_stack([np.zeros(30), logits])
        return (
            np.logaddexp(logits[:, 0], logits[:, 1]) - logits[np.arange(30), labels]
        ).sum()

    perturbations = np.eye(len(network.parameters)) * 1e-6
    expected = [
        (
            compute_loss(network.parameters + delta)
            - compute_loss(network.parameters - delta)
        )
        / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        network.gradient(inputs, labels, keep, np.random.default_rng(1)),
        expected,
        atol=1e-6,
    )


def count_subnormal(values: np.ndarray) -> int:
    return np.count_nonzero(
        values[np.abs(values) < np.finfo(values.dtype).smallest_normal]
    )


def test_saturated_predictions_produce_no_subnormal_gradients():
    network = replace(DEEP, output_bias=-90).new_network()
    network = network.with_parameters(network.parameters.astype(np.float32))
    inputs = np.random.default_rng(0).normal(size=(30, 75))
    assert count_subnormal(network.gradient(inputs, np.zeros(30))) == 0
    assert network.gradient(inputs, np.ones(30))[-2:].tolist() == [30, -30]


def test_adam_moments_decay_to_zero_for_dead_units():
    network = SHALLOW.new_network()
    network = network.with_parameters(network.parameters.astype(np.float32))
    adam = Adam(
        np.full_like(network.parameters, 1e-12), np.full_like(network.parameters, 2e-38)
    )
    for _ in range(1000):
        network = adam.step(network, np.zeros_like(network.parameters), 0.001, 1e-7)
    assert not adam.first.any()
    assert not adam.second.any()


def test_logits_are_batch_invariant():
    network = DEEP.new_network()
    inputs = np.random.default_rng(0).normal(size=(700, 75))
    full_batch_logits = network.logits(inputs)
    assert network.logits(inputs[::-1])[::-1].tolist() == full_batch_logits.tolist()
    assert network.logits(inputs[333:334]).item() == full_batch_logits[333]
    assert network.logits(inputs[:0]).shape == (0,)


def test_loss_is_finite_for_largest_valid_inputs():
    logits = DEEP.new_network().logits(np.full((2, 75), 9e37) * [[1], [-1]])
    assert np.isfinite(cross_entropy(logits, np.array([0, 1]))).all()


@pytest.mark.parametrize("recipe", [SHALLOW, COMPACT])
def test_output_bias_sets_initial_logit(recipe):
    assert (
        replace(recipe, output_bias=-2.2).new_network().logits(np.zeros((1, 75))).item()
        == -2.2
    )


@pytest.mark.parametrize(
    ("initializer", "deviation", "limit"),
    [
        ("glorot_uniform", (2 / 275) ** 0.5, (6 / 275) ** 0.5),
        ("he_normal", (2 / 75) ** 0.5, 1),
        ("truncated_normal", 0.88, 2),
    ],
)
def test_weight_initialization(initializer, deviation, limit):
    weights, bias = (
        TrainingConfig(hidden=(200,), initializer=initializer).new_network().layers()[0]
    )
    assert weights.std() == pytest.approx(deviation, rel=0.03)
    assert np.abs(weights).max() <= limit
    assert not bias.any()


@pytest.mark.parametrize(
    "change",
    [
        {"keep": (0.5, 0.5)},
        {"keep": (0,)},
        {"outputs": 3},
        {"epochs": 0},
        {"initializer": "zeros"},
    ],
)
def test_rejects_invalid_training_config(change):
    with pytest.raises(ValueError):
        replace(SHALLOW, **change)


def test_rejects_incompatible_layer_shapes():
    with pytest.raises(ValueError, match="do not make a spam network"):
        Network.from_layers(
            [(np.zeros((75, 4)), np.zeros(4)), (np.zeros((5, 1)), np.zeros(1))]
        )
