"""Check that the README's examples run as written."""

import json
import re
import shutil
from pathlib import Path
from daybook.runtime.session import configured

ROOT = Path(__file__).parents[1]


def test_readme_python_examples_run(spark, sample, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copyfile(f"{sample}/rate_changes.parquet", input_dir / "first.parquet")
    namespace = {"tables": sample, "out": str(tmp_path), "inbox": str(input_dir)}
    with configured(spark, {"spark.sql.session.timeZone": "UTC"}):
        for example in re.findall(
            r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
        ):
            exec(example, namespace)
    assert namespace["load"].content().count() > 0
