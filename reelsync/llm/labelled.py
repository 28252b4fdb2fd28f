"""Bounded samples of labelled texts, and calibration of scores by logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsync.session import shared_root

def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int,
                    calibrate_every: int = 2, seed: int = 17) -> DataFrame:
    """Up to ``rows_per_class`` labelled texts of each class (0 and 1), whole and of any length.

    The columns are ``doc_id``, ``text``, ``label``, ``place`` (a random order within the class, from 1) and
    ``calibrates``, true for one row in ``calibrate_every`` of each class: those are kept from fitting.
    Ids are drawn by hash before they meet the documents, so no more texts than
    that move, and reruns agree. Texts stay in the cluster: they are saved once,
    and a model collects only what it learns from them."""
    shared_root(documents.sparkSession)  # the sample is saved there
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    order = F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")
    ids = None
    for value in (0, 1):
        drawn = known.where(F.col("label") == value).orderBy(*order).limit(rows_per_class)
        ids = drawn if ids is None else ids.unionByName(drawn)
    ids = ids.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    return (texts.join(F.broadcast(ids), "doc_id").distinct()
            .withColumn("calibrates", F.col("place") % calibrate_every == 0).checkpoint())


def fit_logistic(features: np.ndarray, labels: np.ndarray, share: float, penalty: float = 1.0) -> np.ndarray:
    """Weights (intercept first) of a logistic regression with a small penalty.

    Rows are weighted so that class 1 counts as the given share of all rows:
    the sample may hold the classes in other shares than the table."""
    x, y = np.c_[np.ones(len(features)), features], np.asarray(labels, float)
    weights = np.zeros(x.shape[1])
    if len(y) == 0 or y.min() == y.max():
        weights[0] = np.log((share + 1e-3) / (1 - share + 1e-3))
        return weights
    row = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    penalties = np.r_[0.0, np.full(x.shape[1] - 1, penalty)]
    for _ in range(100):
        p = probability(x, weights)
        gradient = x.T @ (row * (p - y)) + penalties * weights
        hessian = (x.T * (row * p * (1 - p))) @ x + np.diag(penalties + 1e-6)
        step = np.linalg.solve(hessian, gradient)
        weights -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40)))


def class_share(labels: DataFrame, label: str) -> float:
    """The share of class 1 among all labelled rows; a half if there are none."""
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(F.col(label).cast("double"))).first()[0]
    return 0.5 if share is None else share
