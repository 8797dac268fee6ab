import re

import pytest

from rollbook.llm.bpe import MULTILINGUAL_RANKS, Vocabulary
from rollbook.llm.tokenizing import vocabulary_path


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_ranks(vocabulary_path(MULTILINGUAL_RANKS))


@pytest.fixture
def jvm_only(spark):
    """Fail the test if any of its queries has a Python operator in the physical plan."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(50)
        return [recent.apply(i) for i in range(recent.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    yield
    plans = [
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() > baseline_id
    ]
    operators = {op for plan in plans for op in re.findall(r"(?m)^\(\d+\) (\w+)", plan)}
    assert operators and not [
        op for op in operators if re.search("Python|Pandas|Arrow", op)
    ]
