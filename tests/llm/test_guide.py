"""Check that the README's Python example and CLI command run as documented."""

import re
from importlib import resources

import pytest

from daybook.llm.__main__ import main
from daybook.runtime.session import configured


@pytest.fixture(autouse=True)
def restored_time_zone(spark):
    with configured(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield


def test_readme_python_example_runs(sample, tmp_path):
    readme = (resources.files("daybook.llm") / "README.md").read_text()
    namespace = {"tables": sample, "out": str(tmp_path)}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert 0.7 < namespace["stored"].count() / namespace["documents"].count() < 0.95


def test_cli_runs_job_by_name(spark, sample, tmp_path):
    main(["url_verdicts", sample, "--output", str(tmp_path / "verdicts")])
    assert "verdict" in spark.read.parquet(str(tmp_path / "verdicts")).columns
