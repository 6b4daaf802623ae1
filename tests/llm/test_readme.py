"""Test that the examples in the subpackage's README run unmodified."""

import re
import runpy
from pathlib import Path

import tableferry.llm


def test_readme_examples_run(spark, small_dir, tokenizer_dir):
    readme = Path(tableferry.llm.__file__).with_name("README.md").read_text()
    namespace = {"spark": spark, "data": small_dir, "tokenizers": tokenizer_dir}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert (
        namespace["tokens"].filter("size(token_ids) > 0").count()
        == namespace["docs"].count()
    )


def test_job_runs_from_cli(spark, small_dir, tmp_path, monkeypatch):
    output_path = str(tmp_path / "report")
    monkeypatch.setattr("tableferry.cli.build_session", lambda _master: spark)
    monkeypatch.setattr(
        "sys.argv", ["llm", "personal_data_report", small_dir, "--output", output_path]
    )
    runpy.run_module("tableferry.llm", run_name="__main__")
    assert spark.read.parquet(output_path).filter("n_email > 0").count() > 0
