"""Evaluate named rules and report which ones match."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_matching_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the names of the matching rules, in input order. A null condition does not match."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
