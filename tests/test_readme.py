"""Check that the README examples run as written on the synthetic data in examples/."""

import re
import shlex
from pathlib import Path

import pytest

from tripweave.cli import main
from tripweave.cli.commands import STREAMS
from tripweave.cli.reports import REPORTS

ROOT = Path(__file__).parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")

pytestmark = pytest.mark.usefixtures("spark")


def first_example(language):
    code = re.search(rf"```{language}\n(.*?)```", README, re.DOTALL)[1]
    return code.replace("examples/", f"{ROOT}/examples/")


def test_shell_example_enriches_trips(tmp_path, capsys):
    script = first_example("sh").replace("\\\n", "").replace("$work", str(tmp_path))
    for arguments in re.findall(r"^tripweave (.*)", script, re.MULTILINE):
        main(shlex.split(arguments))
    assert (
        "6001,420,1,demo,America/Toronto,2,Market,6002,45.51,-73.51,null"
        in capsys.readouterr().out
    )


def test_python_example_quarantines_malformed_record(configure, capsys):
    configure({"spark.sql.session.timeZone": "UTC"})
    exec(first_example("python"), {})
    assert "is_member is missing or no int" in capsys.readouterr().out


def test_readme_lists_all_jobs():
    jobs_table = README.partition("| Purpose | Jobs |")[2].partition("\n\n")[0]
    assert set(re.findall(r"`(\w+)`", jobs_table)) == set(REPORTS)
    assert set(re.findall(r"\(([\w-]+)\)", jobs_table)) == set(STREAMS)
