"""Query plan checks for every table written by the corpus tests."""

import pytest

from tests.llm.corpus import PYTHON_OPERATORS
from tests.support import forbidding_in_writes


@pytest.fixture
def without_python():
    """Fail the test if a write uses Python operators, a Cartesian product or a nested loop join."""
    with forbidding_in_writes(*PYTHON_OPERATORS, "CartesianProduct", "NestedLoopJoin"):
        yield
