"""Fault injection helpers that fail a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from claque.sources import files


@contextmanager
def stopped_before(path_part: str) -> Iterator[None]:
    """Fail the first JSON commit or metadata write to a matching path; expect the block to raise."""
    original_create_json = files.create_json

    def create_json_or_fail(spark, path, value):
        if path_part in path:
            raise ConnectionError("made-up outage")
        original_create_json(spark, path, value)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(files, "create_json", create_json_or_fail)
        yield


@contextmanager
def unreadable(file: Path) -> Iterator[None]:
    """Temporarily corrupt a file and expect the block to raise a read error."""
    original_content = file.read_bytes()
    file.write_bytes(bytes(len(original_content)))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        yield
    file.write_bytes(original_content)
