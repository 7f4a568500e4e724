"""Tests for ordered, exactly-once printing, with backlogs printed on executors. All text is synthetic."""

import json
import os
from pathlib import Path

import pytest

from tests.crashes import delete_last_commits
from tests.rows import create_df
from tickpane.session import pickle_module_by_value
from tickpane.sinks import console
from tickpane.sources.topics import FolderTopic
from tickpane.streaming.text_relay import TextRelayJob, landed_lines

pickle_module_by_value(__name__)

LINES = [f"é {number}\n  end" if number % 7 else "" for number in range(100)]


class RecordingStdout:
    """Fake stdout that logs each line to a file with the PID of the process that printed it."""

    def __init__(self, path):
        self._path = path
        self.breaks_at = None

    def __call__(self, line):
        if line == self.breaks_at:
            raise BrokenPipeError("a made-up broken pipe")
        with self._path.open("a") as log_file:
            log_file.write(json.dumps([os.getpid(), line]) + "\n")

    def lines(self, here):
        entries = map(json.loads, self._path.read_text().splitlines())
        return [line for pid, line in entries if (pid == os.getpid()) == here]


@pytest.fixture
def output(tmp_path, monkeypatch):
    recorder = RecordingStdout(tmp_path / "output")
    monkeypatch.setattr(console, "print_at_once", recorder)
    return recorder


@pytest.fixture
def print_lines(spark, tmp_path, monkeypatch):
    """Print a batch in small chunks, using a new sink on each call to simulate a restart."""
    monkeypatch.setattr(console, "_PART_BYTES", 300)

    def run(lines, printer, batch_id=0):
        lines_df = create_df(
            spark, "number bigint, line string", list(enumerate(lines))[::-1]
        )
        sink = console.ConsoleSink(spark, str(tmp_path / "marks"), printer)
        sink.print_batch(lines_df, "line", ["number"], batch_id)

    return run


def test_backlog_prints_on_executors_and_live_text_on_driver(
    spark, tmp_path, job_folder, output
):
    landing_dir = tmp_path / "landing"
    topic = FolderTopic(str(tmp_path / "topic"))
    backlog = [f"line {number} {'x' * 20_000}" for number in range(1000)]
    landing_dir.mkdir()
    (landing_dir / "backlog").write_text("\n".join(backlog))
    TextRelayJob(spark, job_folder, topic, output).drain(
        landed_lines(spark, str(landing_dir))
    )
    delete_last_commits(Path(job_folder))
    (landing_dir / "live").write_text("pong\n")
    TextRelayJob(spark, job_folder, topic, output).drain(
        landed_lines(spark, str(landing_dir))
    )
    assert output.lines(here=True) == ["pong"]
    assert output.lines(here=False) == backlog


@pytest.mark.parametrize("broken", [1, 60, 99])
def test_tasks_resume_after_last_printed_line(print_lines, output, broken):
    output.breaks_at = LINES[broken]
    with pytest.raises(BrokenPipeError):
        print_lines(LINES, output)
    assert output.lines(here=False) == LINES[:broken]
    output.breaks_at = None
    for batch_id in (0, 0, 1):
        print_lines(LINES, output, batch_id)
    assert output.lines(here=False) == LINES * 2


def test_custom_printer_receives_all_lines_on_driver(print_lines):
    printed = []
    print_lines([], printed.append)
    print_lines(LINES, printed.append, batch_id=1)
    assert printed == LINES
