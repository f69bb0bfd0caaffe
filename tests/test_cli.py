"""The command-line runner finds jobs and forwards only the options a job takes."""

from __future__ import annotations

import pytest

from flightlens.__main__ import find_job, main


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_option_a_job_does_not_take_is_refused(sf001):
    with pytest.raises(SystemExit):
        main(["route_delay_stats", sf001, "--day", "2016-12-01"])
