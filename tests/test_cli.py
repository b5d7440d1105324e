"""The command line lists the jobs and refuses incomplete calls."""

import pytest

from eventide.__main__ import jobs, main


def test_job_registry():
    registry = jobs()
    for name in ("windowed_word_count", "board_churn", "topic_snapshot", "board_churn_stream",
                 "count_log_drift", "stateful_transform_slots"):
        assert name in registry


def test_incomplete_call_is_refused(capsys):
    with pytest.raises(SystemExit):
        main(["board_churn"])
