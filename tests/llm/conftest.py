import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter


@pytest.fixture
def only_native_steps(monkeypatch):
    """Fail if the plan of any DataFrame written to Parquet during the test runs Python on the executors."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    yield
    assert plans and not re.search("Python|Pandas|Arrow", "".join(plans))
