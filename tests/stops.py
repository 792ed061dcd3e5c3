"""Fault injection helpers for simulating job crashes and task failures."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from meterproof.sources.folders import HadoopFolder


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_commit(place):
    """Inject and expect a crash just before a commit to a path containing ``place``."""
    original_write_note = HadoopFolder.write_note
    original_move = HadoopFolder.move

    def crash_if_target(folder, name):
        if f"/{place}/" in f"{folder.path}/{name}/":
            raise SimulatedCrash("staged stop")

    def write_or_crash(folder, name, text):
        crash_if_target(folder, name)
        original_write_note(folder, name, text)

    def move_or_crash(folder, name, new_name):
        if not new_name.startswith("earlier/"):
            crash_if_target(folder, new_name)
        original_move(folder, name, new_name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFolder, "write_note", write_or_crash)
        patch.setattr(HadoopFolder, "move", move_or_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="staged stop"
        ):
            yield


def fail_first_task_attempt(df):
    """Return ``df`` with its rows unchanged, failing each task's first attempt after one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("staged loss of a task")

    return df.mapInArrow(inject_failure, df.schema)
