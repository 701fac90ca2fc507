"""Brute-force vector search, used as ground truth for the distributed search implementations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.support import load_table


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def load_vectors(
    data_dir: str, table: str, column: str = "vector", zeros: bool = False
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the rows with finite 512-dimensional vectors, and the vector matrix. Drop zero vectors unless ``zeros``."""
    pdf = load_table(data_dir, table)
    is_valid = pdf[column].map(
        lambda v: v is not None
        and len(v) == 512
        and np.isfinite(v).all()
        and (zeros or v.any())
    )
    pdf = pdf[is_valid.astype(bool)].reset_index(drop=True)
    return pdf, np.stack(pdf[column]).astype(float)


def make_clustered_points(
    n_points: int, dim: int, n_centres: int = 12, seed: int = 0
) -> np.ndarray:
    """Generate random points around cluster centres, with values exactly representable as float32."""
    centres = np.random.default_rng(0).normal(size=(n_centres, dim))
    rng = np.random.default_rng(seed + 1)
    points = centres[rng.integers(n_centres, size=n_points)] + 0.4 * rng.normal(
        size=(n_points, dim)
    )
    return points.astype(np.float32).astype(float)


def cosine_similarities(queries: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    return l2_normalize(queries) @ l2_normalize(corpus).T


def euclidean_distances(queries: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(corpus - query, axis=1) for query in queries])


@dataclass
class GroundTruth:
    """Exact similarity of every query to every corpus row, with ``-inf`` where the row is not a candidate."""

    query_ids: np.ndarray
    ids: np.ndarray
    closeness: np.ndarray
    depths: np.ndarray | int

    def recall(self, hits: DataFrame) -> float:
        """Return the fraction of ``(query, rank, id, closeness)`` rows that reach their query's exact k-th best score.

        Also assert that every query has the expected number of distinct hits, correctly scored and ordered.
        """
        hits_pdf = (
            hits.toDF("query", "rank", "id", "closeness")
            .toArrow()
            .to_pandas()
            .sort_values("rank")
        )
        hits_by_query = dict(list(hits_pdf.groupby("query")))
        id_to_index = {key: idx for idx, key in enumerate(self.ids)}
        in_top_k = []
        for query_id, scores, k in zip(
            self.query_ids,
            self.closeness,
            np.broadcast_to(self.depths, len(self.query_ids)),
        ):
            top_scores = np.sort(scores[np.isfinite(scores)])[::-1][: max(k, 0)]
            actual = hits_by_query.pop(query_id, hits_pdf[:0])
            assert list(actual["rank"]) == list(range(1, len(top_scores) + 1))
            np.testing.assert_allclose(
                actual["closeness"],
                scores[[id_to_index[key] for key in actual["id"]]],
                rtol=0,
                atol=1e-10,
            )
            sort_keys = list(zip(-actual["closeness"].round(9), actual["id"]))
            assert sort_keys == sorted(set(sort_keys))
            in_top_k += (
                list(actual["closeness"] >= top_scores[-1] - 1e-9)
                if len(top_scores)
                else []
            )
        assert not hits_by_query
        return float(np.mean(in_top_k))

    def exact_hits(self) -> list[tuple[int, int, int]]:
        """Return the exact top-k hits as ``(query, rank, id)`` tuples in ascending order."""
        k_per_query = np.broadcast_to(self.depths, len(self.query_ids))
        return sorted(
            (query_id, rank, self.ids[idx])
            for query_id, scores, k in zip(self.query_ids, self.closeness, k_per_query)
            for rank, idx in enumerate(
                np.lexsort((self.ids, -scores.round(9)))[: max(k, 0)], 1
            )
            if np.isfinite(scores[idx])
        )


def build_query_log_ground_truth(data_dir: str) -> GroundTruth:
    """Build ground truth for the query log against the passages, using each query's top-k and language filter."""
    (queries, query_vectors), (passages, passage_vectors) = load_vectors(
        data_dir, "search_queries"
    ), load_vectors(data_dir, "passages")
    queries = queries.drop_duplicates("query_id")
    query_langs = queries["lang"].to_numpy()[:, None]
    lang_mask = pd.isna(query_langs) | (query_langs == passages["lang"].to_numpy())
    similarities = np.where(
        lang_mask,
        cosine_similarities(query_vectors[queries.index], passage_vectors),
        -np.inf,
    )
    k_per_query = queries["top_k"].fillna(10).astype(int).to_numpy()
    return GroundTruth(
        queries["query_id"].to_numpy(),
        passages["id"].to_numpy(),
        similarities,
        k_per_query,
    )
