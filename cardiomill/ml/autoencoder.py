"""An autoencoder with one ReLU hidden layer, whose reconstruction error is used to detect outliers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cardiomill.functions.arrow import apply_matrix_udf, reduce_batches
from cardiomill.ml.base import BaseModel, BaseEstimator
from cardiomill.ml.descent import Adam, Shards
from cardiomill.ml.networks import Layer, Network
from cardiomill.operators.columns import get_num_features
from cardiomill.operators.splits import assign_holdout
from cardiomill.runtime import checkpoint


def _to_channels(x: np.ndarray) -> np.ndarray:
    return x.T[:, :, None, None]


def _reconstruction_errors(network: Network, x: np.ndarray) -> np.ndarray:
    return np.mean((network.trace(_to_channels(x))[0][:, :, 0, 0].T - x) ** 2, axis=1)


@dataclass(eq=False)
class AutoencoderModel(BaseModel):
    """Adds the reconstruction MSE as `error`. Stores the mean batch loss and the validation error for each epoch."""

    network: Network
    training_loss: np.ndarray
    held_out_loss: np.ndarray

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "error",
            apply_matrix_udf(
                lambda x: _reconstruction_errors(self.network, x), "double", "features"
            ),
        )


@dataclass(eq=False)
class Autoencoder(BaseEstimator):
    """Trains an autoencoder with a sigmoid output layer, or a linear one if `linear_output` is set.

    Unlike a linear output, a sigmoid cannot reconstruct values far outside [0, 1], so extreme rows get a high error.
    """

    units: int = 32
    activity_penalty: float = 1e-4
    epochs: int = 50
    batch_size: int = 64
    held_out_share: float = 0.2
    rate: float = 0.004
    linear_output: bool = False
    seed: int = 42
    shards: int | None = None

    def _fit(self, df: DataFrame) -> AutoencoderModel:
        rng = np.random.default_rng(self.seed)
        num_features = get_num_features(df)
        encoder = Network(
            [Layer.random("dense", num_features, self.units, rng), Layer("relu")]
        )
        output_activation = [] if self.linear_output else [Layer("sigmoid")]
        decoder = Network(
            [Layer.random("dense", self.units, num_features, rng), *output_activation]
        )
        network = Network(encoder.layers + decoder.layers)
        num_encoder_params = len(encoder.parameters)

        def loss_and_gradient(
            weights: np.ndarray, x: np.ndarray
        ) -> tuple[float, np.ndarray]:
            latent, encoder_backward = encoder.with_parameters(
                weights[:num_encoder_params]
            ).trace(_to_channels(x))
            reconstruction, decoder_backward = decoder.with_parameters(
                weights[num_encoder_params:]
            ).trace(latent)
            error = reconstruction - _to_channels(x)
            l1_weight = self.activity_penalty / len(x)
            latent_grad, decoder_grad = decoder_backward(2 * error / error.size)
            _, encoder_grad = encoder_backward(latent_grad + l1_weight)
            return np.mean(error**2) + l1_weight * latent.sum(), np.concatenate(
                [encoder_grad, decoder_grad]
            )

        split_df = checkpoint(
            assign_holdout(df.select("id", "features"), self.held_out_share, self.seed)
        )
        train_df = split_df.filter("role = 'fit'")
        shards = Shards(train_df, ["id"], self.batch_size, self.seed, self.shards)
        states, losses = shards.train(
            Adam(network.parameters),
            self.epochs,
            ["features"],
            loss_and_gradient,
            self.rate,
        )
        networks = [network.with_parameters(state.weights) for state in states]

        validation_df = split_df.filter("role = 'validation'").select("features")
        totals = reduce_batches(
            validation_df,
            lambda x: (
                len(x),
                np.array([_reconstruction_errors(net, x).sum() for net in networks]),
            ),
        )
        held_out_loss = (
            totals[1] / totals[0] if totals else np.full(self.epochs, np.nan)
        )
        return AutoencoderModel(networks[-1], np.array(losses), held_out_loss)
