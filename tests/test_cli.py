import pytest

from cutline.cli import build_parser, run
from cutline.jobs import JOBS


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_remote_model_analysis_requires_endpoint(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["remote_model_analysis", "--data", "tables"])
    assert "--endpoint" in capsys.readouterr().err
