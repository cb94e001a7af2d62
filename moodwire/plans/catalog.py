"""The plans by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from moodwire.plans import (
    archive,
    estimates,
    feed,
    feed_job,
    hashtags,
    learning,
    lexicon,
    messages,
    rankings,
    regions,
    scoring,
    search_index,
    streams,
)

_MODULES = (
    scoring,
    rankings,
    regions,
    hashtags,
    lexicon,
    feed,
    archive,
    messages,
    search_index,
    feed_job,
    streams,
    estimates,
    learning,
)


class Plan(NamedTuple):
    """A query, and the DuckDB statement with the same result if there is one."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_plans() -> dict[str, Plan]:
    """Every public function of the plan modules."""
    return {
        name: Plan(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
