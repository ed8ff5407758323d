"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow.parquet as pq

from sessionflow.plans.sql import load_statement
from tests.support.compare import run_sql


def fetch_sql_records(name: str, data_dir: str) -> list[dict]:
    """Run a named SQL statement from the library and return its rows as dicts."""
    columns, rows = run_sql(load_statement(name), data_dir)
    return [dict(zip(columns, row)) for row in rows]


class SavedNetwork:
    """Reference LSTM that runs a directory's ``saved_model`` one window and timestep at a time."""

    def __init__(self, data_dir: str) -> None:
        (self.row,) = pq.read_table(f"{data_dir}/saved_model.parquet").to_pylist()
        self.categories = self.row["categories"]
        self.probabilities = cache(self._probabilities)

    def known_ids(self, names: Sequence[str | None] | None) -> tuple[int, ...]:
        return tuple(
            self.categories.index(n) for n in names or [] if n in self.categories
        )

    def window(self, names: Sequence[str | None] | None) -> tuple[int, ...]:
        ids = self.known_ids(names)[-5:]
        return ids[:1] * (5 - len(ids)) + ids

    def forecast(self, names: Sequence[str | None] | None) -> tuple[str, float]:
        probs = self.probabilities(self.window(names))
        return self.categories[probs.argmax()], float(probs.max())

    def _probabilities(self, window: tuple[int, ...]) -> np.ndarray:
        if not window:
            return np.zeros(len(self.categories))
        inputs = [np.array(self.row["embedding"][category]) for category in window]
        for layer in self.row["layers"]:
            w_input, w_hidden, b_input, b_hidden = map(np.array, layer.values())
            h = c = np.zeros(w_hidden.shape[1])
            outputs = []
            for x in inputs:
                i, f, g, o = np.split(
                    w_input @ x + b_input + w_hidden @ h + b_hidden, 4
                )
                c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
                h = np.tanh(c) / (1 + np.exp(-o))
                outputs.append(h)
            inputs = outputs
        exp_logits = np.exp(
            np.array(self.row["out_weight"]) @ inputs[-1] + self.row["out_bias"]
        )
        return exp_logits / exp_logits.sum()


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.linalg.norm(points - other, axis=1) for other in other_points], axis=1
    )


def silhouette_scores(distance_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from a pairwise distance matrix."""
    scores = np.zeros(len(labels))
    for index, (row, label) in enumerate(zip(distance_matrix, labels)):
        if (labels == label).sum() > 1:
            a = row[labels == label].sum() / ((labels == label).sum() - 1)
            b = min(
                row[labels == other].mean()
                for other in np.unique(labels)
                if other != label
            )
            scores[index] = (b - a) / max(a, b)
    return scores
