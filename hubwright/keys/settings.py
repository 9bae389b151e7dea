"""Configuration for key discovery."""

from dataclasses import dataclass

# Column name substrings that suggest an identifier.
IDENTIFIER_PATTERNS = ("_id", "_code", "_number", "cpf", "cnpj", "email", "sku")


@dataclass(frozen=True)
class DiscoverySettings:
    """Search limits and thresholds for key discovery.

    max_columns: maximum number of columns in a key.
    threshold: minimum uniqueness ratio for a key.
    max_candidates: maximum number of candidate keys reported per table.
    combination_limit: maximum number of columns per table used to build composite keys.
    min_column_ratio: minimum uniqueness ratio for a column in a composite key, unless its name
        contains one of the `name_patterns`.
    batch_size: maximum number of column sets profiled per table scan.
    estimate_error: relative standard error of the estimates used to screen column sets.
    latest_snapshot_only: search only the latest source date instead of the full history.
    """

    max_columns: int = 2
    threshold: float = 0.999
    max_candidates: int = 10
    combination_limit: int = 12
    min_column_ratio: float = 0.01
    name_patterns: tuple[str, ...] = IDENTIFIER_PATTERNS
    batch_size: int = 100
    estimate_error: float = 0.01
    latest_snapshot_only: bool = True

    def __post_init__(self):
        constraints = {
            "max_columns": (1 <= self.max_columns <= 3, "from 1 to 3"),
            "threshold": (0 < self.threshold <= 1, "in (0, 1]"),
            "estimate_error": (0 < self.estimate_error <= 0.1, "in (0, 0.1]"),
            "max_candidates": (self.max_candidates >= 1, "1 or more"),
            "batch_size": (self.batch_size >= 1, "1 or more"),
            "combination_limit": (self.combination_limit >= 2, "2 or more"),
        }
        for name, (is_valid, expected) in constraints.items():
            if not is_valid:
                raise ValueError(
                    f"{name} is {getattr(self, name)}, but has to be {expected}"
                )

    @property
    def shortlist_ratio(self) -> float:
        """The minimum estimated uniqueness ratio for a column to be shortlisted."""
        return round(self.threshold - max(0.02, 3 * self.estimate_error), 12)

    def could_pass(self, approx_distinct: int, total_rows: int) -> bool:
        """Return whether a key could meet the threshold and therefore needs an exact count.

        The margin is wide enough to avoid false negatives from estimation error.
        """
        margin = max(0.02, 7 * self.estimate_error)
        return approx_distinct + 2 >= total_rows * (self.threshold - margin)
