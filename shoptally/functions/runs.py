"""Expressions over run records: modes, settings and ratios."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptally.schemas import UNSET

# Known modes in report order, each mapped to a regex for its master URLs.
MODE_PATTERNS = {"local": "local.*", "cluster": "spark://.*", "yarn": "yarn"}
KNOWN_MODES = tuple(MODE_PATTERNS)
OTHER_MODE = "other"

# Recommended shuffle partitions on a single machine: two per core, with a minimum of eight.
PARTITIONS_PER_CORE = 2
MIN_PARTITIONS = 8


def mode_of(master: str) -> str:
    """Return the run mode for a master URL."""
    matches = (
        mode
        for mode, pattern in MODE_PATTERNS.items()
        if re.fullmatch(pattern, master, re.DOTALL)
    )
    return next(matches, OTHER_MODE)


def mode_column(master: Column) -> Column:
    """Column version of ``mode_of``. Returns null if the master is null or unset."""
    mode = F.when(master.isNull() | (master == UNSET), None)
    for name, pattern in MODE_PATTERNS.items():
        mode = mode.when(master.rlike(rf"(?s)^{pattern}\z"), name)
    return mode.otherwise(OTHER_MODE)


def mode_sort_key(mode: Column) -> Column:
    """Return a sort key that puts known modes in report order, with all others tied for last."""
    position = F.array_position(F.lit(list(KNOWN_MODES)), mode)
    return F.when(position > 0, position).otherwise(len(KNOWN_MODES) + 1)


def get_setting(name: str | Column, config_col: str = "effective_config") -> Column:
    """Look up a recorded setting. Returns ``UNSET`` for a null map, missing key or null value."""
    return F.coalesce(F.try_element_at(config_col, F.lit(name)), F.lit(UNSET))


def get_int_setting(name: str) -> Column:
    """Return a recorded setting as an integer if it is one to nine digits, otherwise null."""
    value = get_setting(name)
    return F.when(value.rlike(r"^[0-9]{1,9}\z"), value.try_cast("int"))


def recommended_partitions(cores: Column) -> Column:
    """Return the recommended shuffle partition count, or null if ``cores`` is null."""
    return F.when(
        cores.isNotNull(),
        F.greatest(cores * PARTITIONS_PER_CORE, F.lit(MIN_PARTITIONS)),
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns. Returns null if either is null, otherwise 0 for a zero denominator."""
    return F.when(denominator != 0, numerator / denominator).when(
        numerator.isNotNull() & denominator.isNotNull(), 0.0
    )
