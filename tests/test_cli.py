import pytest

from bellwether import cli


def test_every_job_prints_help_from_docstring(capsys):
    parser = cli.build_parser()
    for name, job in cli.discover_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
