"""A generative label model that combines noisy labeling function (LF) votes into a probabilistic binary label."""

from dataclasses import dataclass

import numpy as np

_MIN_CORRELATION = 0.3
_STRUCTURE_PASSES = 2
_MAX_ITERATIONS = 300
_CONVERGENCE_TOLERANCE = 1e-5
_PSEUDO_COUNT = 0.25


@dataclass(frozen=True)
class LabelModel:
    """A model in which each LF's vote depends on the latent label and on at most one parent LF.

    The dependencies form a forest of the strongest correlations (after Chow and Liu, 1968), so correlated LFs are not
    treated as independent evidence. ``joint[label, i, j, a, b]`` is the probability that LFs ``i`` and ``j`` vote
    ``a`` and ``b`` given the label. A root is its own parent.
    """

    prevalence: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        unlabelled_counts: np.ndarray,
        labelled_counts: np.ndarray,
    ) -> "LabelModel":
        """Fit by expectation-maximisation (EM) on the distinct rows of ``votes``, initialised with their logical OR.

        ``unlabelled_counts`` holds the number of unlabelled documents per row. ``labelled_counts`` has two columns,
        counting the documents labelled 0 and 1. Known labels help but are not required. The dependency forest is
        updated only between full EM runs and only from strong correlations, because an unconstrained structure would
        explain away the agreement between LFs that identifies the label.
        """

        def expected_counts(probs: np.ndarray) -> np.ndarray:
            return labelled_counts + unlabelled_counts[:, None] * np.column_stack(
                [1 - probs, probs]
            )

        probs = votes.any(axis=1).astype(float)
        model = cls._from_counts(
            votes, expected_counts(probs), np.arange(votes.shape[1])
        )
        for _ in range(_STRUCTURE_PASSES):
            parents = _maximum_spanning_forest(model.correlations)
            for _ in range(_MAX_ITERATIONS):
                model = cls._from_counts(votes, expected_counts(probs), parents)
                prev_probs, probs = probs, model.posterior(votes)
                if np.abs(probs - prev_probs).max(initial=0) < _CONVERGENCE_TOLERANCE:
                    break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of ``votes``."""
        lf_indices = np.arange(len(self.parents))
        int_votes = votes.astype(np.intp)
        pair_probs = self.joint[
            :, lf_indices, self.parents, int_votes, int_votes[:, self.parents]
        ]
        parent_probs = self.joint.sum(axis=3)[
            :, lf_indices, self.parents, int_votes[:, self.parents]
        ]
        log_lik_0, log_lik_1 = np.log(
            pair_probs / np.where(self.parents == lf_indices, 1, parent_probs)
        ).sum(axis=2)
        return sigmoid(
            log_lik_1 - log_lik_0 + np.log(self.prevalence / (1 - self.prevalence))
        )

    @property
    def fire_rates(self) -> np.ndarray:
        """The probability that each LF votes positive, with one row for label 0 and one for label 1."""
        return np.diagonal(self.joint[..., 1, 1], axis1=1, axis2=2)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that its positive vote is correct."""
        false_positives, true_positives = self.fire_rates * [
            [1 - self.prevalence],
            [self.prevalence],
        ]
        return true_positives / (false_positives + true_positives)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, conditional on the label."""
        rates = self.fire_rates
        cov_by_label = self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        covariances = (1 - self.prevalence) * cov_by_label[
            0
        ] + self.prevalence * cov_by_label[1]
        return covariances / np.sqrt(
            np.outer(np.diagonal(covariances), np.diagonal(covariances))
        )

    @classmethod
    def _from_counts(
        cls, votes: np.ndarray, counts: np.ndarray, parents: np.ndarray
    ) -> "LabelModel":
        """Estimate the parameters, smoothing with pseudo-counts that assume LFs are independent given the label."""
        one_hot = np.stack([~votes, votes], axis=2).astype(float)
        label_totals = counts.sum(axis=0)
        marginals = np.einsum("py,pia->yia", counts, one_hot) + _PSEUDO_COUNT
        marginals /= marginals.sum(axis=2, keepdims=True)
        independence_prior = np.einsum("yia,yjb->yijab", marginals, marginals)
        joint = (
            np.einsum("py,pia,pjb->yijab", counts, one_hot, one_hot, optimize=True)
            + independence_prior
        )
        joint /= joint.sum(axis=(3, 4), keepdims=True)
        lf_indices = np.arange(votes.shape[1])
        joint[:, lf_indices, lf_indices] = marginals[..., None] * np.eye(2)
        return cls(
            float(
                (label_totals[1] + _PSEUDO_COUNT)
                / (label_totals.sum() + 2 * _PSEUDO_COUNT)
            ),
            joint,
            parents,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _maximum_spanning_forest(correlations: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree, with weakly correlated edges pruned."""
    parents = np.arange(len(correlations))
    in_tree = parents == 0
    while not in_tree.all():
        candidate_edges = np.where(np.outer(in_tree, ~in_tree), correlations, -np.inf)
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        parents[child] = (
            parent if candidate_edges[parent, child] >= _MIN_CORRELATION else child
        )
        in_tree[child] = True
    return parents
