"""Tests that the README examples run as written."""

import re
from pathlib import Path

from tests.odd_bank import CUSTOMER_IDS

README = Path(__file__).parents[1] / "README.md"


def test_readme_python_examples_run(spark, odd_dir, tmp_path):
    namespace = {"spark": spark, "data_dir": odd_dir, "warehouse_dir": str(tmp_path)}
    for example in re.findall(
        r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
    ):
        exec(example, namespace)
    assert namespace["report"].published
    assert namespace["latest"].count() == len(CUSTOMER_IDS)
    assert not namespace["latest"].dropna().isEmpty()
