"""Generative model of noisy, correlated labelling functions (Ratner et al., 2016), fitted by expectation maximisation.

Given the latent class, each labelling function (LF) depends on at most one other. The dependencies form a
maximum spanning forest over conditional mutual information (Chow and Liu, 1968; Friedman, Geiger and
Goldszmidt, 1997), so correlated LFs are not double-counted. Fitting needs only the count of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 100
TOLERANCE = 1e-6

# Per-class pseudocount that smooths each LF towards its overall vote rate, regularizing LFs that rarely vote.
PRIOR_PSEUDOCOUNT = 2.0


@dataclass(frozen=True)
class LabelModel:
    """Binary label model (0 is clean, 1 is toxic). `pairs[y, i, a, j, b]` is P(LF i = a, LF j = b | class y)."""

    class_shares: np.ndarray
    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        polarities: np.ndarray,
        unlabelled: np.ndarray,
        labelled: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to distinct vote patterns (the rows of `votes`), where LF i votes for class `polarities[i]`.

        `unlabelled` counts the unlabelled texts per pattern, and the two rows of `labelled` count those labelled
        clean and toxic. EM is initialized from the labels, falling back to a majority vote where there are none.
        """
        majority = votes @ (2 * polarities - 1) > 0
        p_toxic = (labelled[1] + majority) / (labelled.sum(axis=0) + 1)
        for _ in range(MAX_ITERATIONS):
            model = cls._estimate(
                votes, labelled + unlabelled * np.stack([1 - p_toxic, p_toxic])
            )
            p_toxic, prev_p_toxic = model.posterior(votes), p_toxic
            if np.abs(p_toxic - prev_p_toxic).max(initial=0) < TOLERANCE:
                break
        return model

    @property
    def vote_rates(self) -> np.ndarray:
        """The fraction of texts on which each LF votes, indexed by class and LF."""
        return np.einsum("yii->yi", self.pairs[:, :, 1, :, 1])

    def accuracies(self, polarities: np.ndarray) -> np.ndarray:
        """Return each LF's estimated accuracy on the texts where it votes."""
        joint = self.class_shares[:, None] * self.vote_rates
        return joint[polarities, np.arange(len(polarities))] / joint.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs after controlling for class."""
        rates = self.vote_rates
        class_covariances = (
            self.pairs[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot(self.class_shares, class_covariances, 1)
        return covariance / np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each vote pattern."""
        log_joint = np.log(self.class_shares)[:, None] + np.zeros(len(votes))
        for lf, parent in enumerate(self.parents):
            lf_votes = votes[:, lf]
            parent_votes = votes[:, parent]
            log_joint += np.log(self.pairs[:, lf, lf_votes, parent, parent_votes])
            if parent != lf:
                log_joint -= np.log(
                    self.pairs[:, parent, parent_votes, parent, parent_votes]
                )
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        num_lfs = votes.shape[1]
        class_counts = weights.sum(axis=1) + PRIOR_PSEUDOCOUNT
        one_hot = (
            np.stack([1 - votes, votes], axis=2)
            .reshape(len(votes), 2 * num_lfs)
            .astype(np.float64)
        )
        base_rates = (weights.sum(axis=0) @ one_hot + 0.5) / (weights.sum() + 1)
        independent = np.outer(base_rates, base_rates)
        same_lf = np.kron(np.eye(num_lfs), np.ones((2, 2))) > 0
        prior = PRIOR_PSEUDOCOUNT * np.where(same_lf, np.diag(base_rates), independent)
        joint = (
            np.stack([(one_hot.T * weight) @ one_hot + prior for weight in weights])
            / class_counts[:, None, None]
        )

        marginals = np.einsum("yii->yi", joint)
        pmi = np.log(
            np.where(
                same_lf, 1, joint / (marginals[:, :, None] * marginals[:, None, :])
            )
        )
        gains = (
            np.tensordot(class_counts, joint * pmi, 1)
            .reshape(num_lfs, 2, num_lfs, 2)
            .sum(axis=(1, 3))
        )
        # Apply the Bayesian information criterion (BIC) penalty for the two parameters each dependency adds.
        parents = _maximum_spanning_forest(gains - np.log(class_counts.sum()))
        return cls(
            class_counts / class_counts.sum(),
            joint.reshape(2, num_lfs, 2, num_lfs, 2),
            parents,
        )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest (Prim's algorithm). A root is its own parent."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
