"""Fixtures for the corpus tests."""

from types import FunctionType

import pytest
from pyspark.cloudpickle import Pickler


@pytest.fixture(autouse=True)
def task_code_is_self_contained(monkeypatch):
    """Fail any test whose serialized tasks require this package to be installed on executors."""
    original_reducer = Pickler.reducer_override

    def checked_reducer(pickler, value):
        reduced = original_reducer(pickler, value)
        if reduced is NotImplemented and isinstance(value, FunctionType | type):
            assert not str(value.__module__).startswith(
                "secondbite"
            ), f"a task imports {value}"
        return reduced

    monkeypatch.setattr(Pickler, "reducer_override", checked_reducer)
