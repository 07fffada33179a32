"""Fault injection that simulates a node failure partway through a job."""

from contextlib import contextmanager
from unittest import mock

from closecast.sources.outputs import Outputs, Table


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def fail_before_write(table: Table):
    """Raise InjectedFailure on any write to `table`, letting the job's earlier writes proceed."""
    original_new_path = Outputs.new_path

    def failing_new_path(outputs, name, *args, **kwargs):
        if name == table.name:
            raise InjectedFailure(name)
        return original_new_path(outputs, name, *args, **kwargs)

    with mock.patch.object(Outputs, "new_path", failing_new_path):
        yield
