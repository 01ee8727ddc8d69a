"""Discover the library's jobs by name and load their equivalent SQL queries."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame

from blockflow import plans, streaming
from blockflow.streaming.job import StreamJob


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first parameters are `spark` and `data_dir`, by name."""
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return all public `StreamJob` subclasses, by name."""
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isclass(member)
        and issubclass(member, StreamJob)
        and member is not StreamJob
    }


def load_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of a job with default parameters, or None if it has none.

    Reads `{name}.sql`, next to the job's code, and expands each `${other}` placeholder into a
    subquery loaded from `other.sql`.
    """
    for path in Path(__file__).parent.rglob(f"{name}.sql"):
        sql = path.read_text(encoding="utf-8")
        return re.sub(
            r"\$\{(\w+)}", lambda match: f"(\n{load_equivalent_sql(match[1])})", sql
        )
    return None


def _iter_public_members() -> Iterator[tuple[str, object]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(member, "__module__", None) == module.name
                ):
                    yield name, member
