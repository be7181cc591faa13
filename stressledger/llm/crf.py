"""A linear-chain conditional random field with two labels, decoded by the Viterbi algorithm."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stressledger.llm.training import minimize_with_adam

# Feature names, and the type of the edge from the previous step (selects the transition matrix).
Step = tuple[Sequence[str], int]


@dataclass(frozen=True)
class LinearChainCrf:
    """Emission weights for label 1, and transition scores by [edge type][previous label][label]."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, steps: Sequence[Step]) -> list[bool]:
        """Return the highest-scoring label sequence, assuming label 0 before the first step."""
        best_scores, backpointers = (0.0, -np.inf), []
        for features, edge_type in steps:
            from_0, from_1 = self.transitions[edge_type]
            path_scores = [
                (best_scores[0] + from_0[label], best_scores[1] + from_1[label])
                for label in (0, 1)
            ]
            backpointers.append([via_1 > via_0 for via_0, via_1 in path_scores])
            emission_score = sum(self.weights.get(feature, 0.0) for feature in features)
            best_scores = (max(path_scores[0]), max(path_scores[1]) + emission_score)
        labels, label = [], best_scores[1] > best_scores[0]
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def compute_pairwise_marginals(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Run forward-backward over concatenated sequences, vectorized across them at each position.

    `scores[i, a, b]` is for label a at the previous step and label b at step i. The result is
    indexed the same way.
    """
    starts = lengths.cumsum() - lengths
    steps_by_position = [
        starts[lengths > position] + position for position in range(1, lengths.max())
    ]
    log_alpha, log_beta = np.zeros((2, len(scores), 2))
    log_alpha[starts, 1] = -np.inf
    for steps in steps_by_position:
        log_alpha[steps] = np.logaddexp.reduce(
            log_alpha[steps - 1, :, None] + scores[steps - 1], axis=1
        )
    for steps in reversed(steps_by_position):
        log_beta[steps - 1] = np.logaddexp.reduce(
            scores[steps] + log_beta[steps, None, :], axis=2
        )
    log_joint = log_alpha[:, :, None] + scores + log_beta[:, None, :]
    unnormalized = np.exp(log_joint - log_joint.max(axis=(1, 2), keepdims=True))
    return unnormalized / unnormalized.sum(axis=(1, 2), keepdims=True)


def fit_crf(
    sequences: Sequence[tuple[Sequence[Step], Sequence[bool]]],
    n_edge_types: int,
    l2_penalty: float = 0.3,
) -> LinearChainCrf:
    """Maximize the log-likelihood minus `l2_penalty` / 2 times the sum of squared weights."""
    steps = [step for seq_steps, _ in sequences for step in seq_steps]
    if not steps:
        raise ValueError("There is no labelled step to learn from.")
    lengths = np.array([len(labels) for _, labels in sequences if labels])
    feature_names = sorted({feature for features, _ in steps for feature in features})
    name_to_id = {name: index for index, name in enumerate(feature_names)}
    feature_ids = np.array(
        [name_to_id[name] for step_features, _ in steps for name in step_features]
    )
    step_ids = np.arange(len(steps)).repeat(
        [len(step_features) for step_features, _ in steps]
    )
    edge_one_hot = np.eye(n_edge_types)[[edge_type for _, edge_type in steps]]
    label_pairs = [
        2 * a + b for _, labels in sequences for a, b in zip([False, *labels], labels)
    ]
    observed = np.eye(4)[label_pairs]

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        scores = edge_one_hot @ weights[len(feature_names) :].reshape(n_edge_types, 4)
        scores[:, 1::2] += np.bincount(step_ids, weights[feature_ids], len(steps))[
            :, None
        ]
        score_grad = (
            compute_pairwise_marginals(scores.reshape(-1, 2, 2), lengths).reshape(-1, 4)
            - observed
        )
        feature_grad = np.bincount(
            feature_ids, score_grad[:, 1::2].sum(axis=1)[step_ids], len(feature_names)
        )
        return (
            np.append(feature_grad, edge_one_hot.T @ score_grad) + l2_penalty * weights
        )

    weights = minimize_with_adam(
        compute_gradient, len(feature_names) + 4 * n_edge_types, steps=150, rate=0.2
    )
    transitions = weights[len(feature_names) :].reshape(n_edge_types, 2, 2)
    return LinearChainCrf(
        dict(zip(feature_names, weights.tolist())), transitions.tolist()
    )
