"""Parameters of the feature and model jobs, with the business defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeatureSpec:
    """Thresholds that define the behavioural features.

    * off hours: hour >= ``late`` or hour <= ``early`` (23:00:00 .. 06:59:59 by default)
    * large transaction: |amount| >= ``large``; small: |amount| < ``small``
    * direction codes: ``debit`` and ``credit`` compare exactly
    """

    late: int = 23
    early: int = 6
    large: int = 1000
    small: int = 10
    debit: str = "B"
    credit: str = "C"
    # A training customer is implausible when age - job_year <= max_bad_gap.
    max_bad_gap: int = 14
    # Text that stands for a missing value in the raw exports.
    missing_marker: str = "\\N"


# The ten categorical columns of the customer feature table that are one-hot encoded.
CATEGORY_COLUMNS = (
    "top_category",
    "views_missing",
    "txns_missing",
    "edu_deg_cd",
    "net_nonnegative",
    "gdr_cd",
    "mrg_situ_cd",
    "acdm_deg_cd",
    "top_channel",
    "top_page",
)


@dataclass(frozen=True)
class ModelSpec:
    """Boosted-tree settings. Defaults follow the original default-risk model:
    learning rate 0.03, depth 6, half the features per tree, all rows, at most
    1000 rounds, early stopping after 30 rounds without validation AUC gain."""

    eta: float = 0.03
    max_depth: int = 6
    subsample: float = 1.0
    colsample: float = 0.5
    rounds: int = 1000
    patience: int = 30
    gamma: float = 0.0
    max_bins: int = 32
    seed: int = 1001
    folds: int = 5
    extra: dict = field(default_factory=dict)
