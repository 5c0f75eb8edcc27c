import pytest

from lotwise import cli
from tests.support import report


def test_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )
