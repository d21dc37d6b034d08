"""NumPy and pandas reference implementations used to verify the distributed model fits and metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.compare import run_sql


def query_to_pandas(sql: str, tables_dir: str) -> pd.DataFrame:
    return run_sql(sql, tables_dir).to_pandas()


def design_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), np.stack(pdf.inputs)])


def least_squares(pdf: pd.DataFrame, target_col: str = "label") -> np.ndarray:
    scale = np.abs(design_matrix(pdf)).max(axis=0)
    return (
        np.linalg.lstsq(design_matrix(pdf) / scale, pdf[target_col], rcond=None)[0]
        / scale
    )


def mse(predictions, labels) -> float:
    return float(np.mean((np.asarray(predictions) - np.asarray(labels)) ** 2))


def metrics(predictions, labels) -> dict:
    has_variance = len(set(predictions)) > 1 and len(set(labels)) > 1
    return {
        "sign_accuracy": np.mean(np.sign(predictions) == np.sign(labels)),
        "correlation": np.corrcoef(predictions, labels)[0, 1] if has_variance else None,
        "mse": mse(predictions, labels),
    }


def validation_mask(pdf: pd.DataFrame, order_by: list[str]) -> pd.Series:
    by_symbol = pdf[pdf.split == "train"].sort_values(order_by).groupby("symbol")
    held_out = (
        by_symbol.cumcount(ascending=False) < by_symbol.label.transform("size") // 5
    )
    return held_out.reindex(pdf.index, fill_value=False)
