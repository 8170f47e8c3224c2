"""A character-level CNN that classifies a value together with its surrounding context."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bankfolio.llm.fitting import Weights, sigmoid

BEFORE, VALUE, AFTER = 28, 48, 8
_KERNEL_SIZE = 5
_VOCAB_SIZE = 128
# Each convolution output is pooled in the region that contains its central character.
_VALUE_REGION = slice(BEFORE - _KERNEL_SIZE // 2, BEFORE + VALUE - _KERNEL_SIZE // 2)
_POOLING_REGIONS = (
    slice(0, _VALUE_REGION.start),
    _VALUE_REGION,
    slice(_VALUE_REGION.stop, None),
)


def extract_windows(text: str, start: int, end: int) -> list[str]:
    """Return fixed-width input windows covering `text[start:end]`, each with the same context."""
    left_context = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0")
    right_context = text[end : end + AFTER].ljust(AFTER, "\0")
    # The last window overlaps the previous one instead of being padded.
    starts = [*range(start, end - VALUE, VALUE), max(start, end - VALUE)]
    return [
        left_context
        + text[pos : min(pos + VALUE, end)].ljust(VALUE, "\0")
        + right_context
        for pos in starts
    ]


def symbols(windows: Sequence[str]) -> np.ndarray:
    """Encode windows as a matrix of ASCII codes, mapping non-ASCII characters to 127."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32)
    return (
        codes.clip(max=_VOCAB_SIZE - 1)
        .astype(np.uint8)
        .reshape(-1, BEFORE + VALUE + AFTER)
    )


@dataclass(frozen=True)
class CharCNN:
    """A CNN with an embedding, one convolution, per-region max/mean pooling and a hidden layer."""

    weights: Weights

    @classmethod
    def initial(
        cls,
        rng: np.random.Generator,
        embedding_dim: int = 12,
        num_filters: int = 32,
        hidden_dim: int = 24,
    ) -> "CharCNN":
        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

        weights = {
            "embedding": rng.normal(0, 0.3, (_VOCAB_SIZE, embedding_dim)),
            "filters": init_layer(_KERNEL_SIZE * embedding_dim, num_filters),
            "filter_bias": np.zeros(num_filters),
            "hidden": init_layer(2 * len(_POOLING_REGIONS) * num_filters, hidden_dim),
            "hidden_bias": np.zeros(hidden_dim),
            "output": init_layer(hidden_dim, 1)[:, 0],
            "offset": np.zeros(1),
        }
        # Seed the embedding with character classes so the network does not have to learn them.
        for dim, predicate in enumerate((str.islower, str.isupper, str.isdigit)):
            weights["embedding"][:, dim] = [
                predicate(chr(code)) for code in range(_VOCAB_SIZE)
            ]
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        weights = self.weights
        ngrams = sliding_window_view(inputs, _KERNEL_SIZE, axis=1)
        patches = (
            weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(-1, len(weights["filters"]))
        )
        feature_maps = np.maximum(
            patches @ weights["filters"] + weights["filter_bias"], 0
        )
        feature_maps = feature_maps.reshape(
            *ngrams.shape[:2], len(weights["filter_bias"])
        )
        regions = [feature_maps[:, region] for region in _POOLING_REGIONS]
        pooled = np.hstack(
            [pool(region, axis=1) for region in regions for pool in (np.max, np.mean)]
        )
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        return (
            ngrams,
            patches,
            feature_maps,
            pooled,
            hidden,
            hidden @ weights["output"] + weights["offset"],
        )

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        """Return one logit per row of `inputs`, as encoded by `symbols`."""
        return self._forward(inputs)[-1]

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean logistic loss."""
        weights = self.weights
        ngrams, patches, feature_maps, pooled, hidden, logits = self._forward(inputs)
        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(
            feature_maps.dtype
        )
        grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
        grad_pooled = (grad_hidden @ weights["hidden"].T).reshape(
            len(inputs), len(_POOLING_REGIONS), 2, 1, -1
        )
        grad_maps = np.empty_like(feature_maps)
        for region, (grad_max, grad_mean) in zip(
            _POOLING_REGIONS, grad_pooled.transpose(1, 2, 0, 3, 4)
        ):
            grad_per_position = grad_mean / feature_maps[:, region].shape[1]
            grad_maps[:, region] = grad_per_position
            max_indices = feature_maps[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                grad_maps[:, region], max_indices, grad_per_position + grad_max, axis=1
            )
        grad_maps = (grad_maps * (feature_maps > 0)).reshape(len(patches), -1)
        grad_embedded = (grad_maps @ weights["filters"].T).reshape(ngrams.size, -1)
        char_ids = ngrams.ravel().astype(np.intp)
        return {
            "embedding": np.transpose(
                [np.bincount(char_ids, grad, _VOCAB_SIZE) for grad in grad_embedded.T]
            ),
            "filters": patches.T @ grad_maps,
            "filter_bias": grad_maps.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
            "offset": grad_logits.sum(keepdims=True),
        }
