"""Fault injection helpers for tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType

import pytest
from pyspark import TaskContext

from climaloom.sources.keyed_table import KeyedTable


def inject_write_failures(monkeypatch: pytest.MonkeyPatch, module: ModuleType) -> None:
    """Make the first attempt of every task of the module die halfway through a file."""
    original_write = module.write_staged

    def fail_first_attempt(store, staging, chunks):
        if TaskContext.get().attemptNumber() == 0:
            original_write(store, staging, [b"half a file"])
            raise OSError("executor lost")
        return original_write(store, staging, chunks)

    monkeypatch.setattr(module, "write_staged", fail_first_attempt)


@contextmanager
def crash_after_a_write() -> Iterator[None]:
    """Simulate a crash right after a successful `KeyedTable` write, and assert that the block triggers it."""
    original_write = KeyedTable._write

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="power cut"
    ):
        monkeypatch.setattr(KeyedTable, "_write", write_and_crash)
        yield


@contextmanager
def only_touching(table: Path, *partitions: int) -> Iterator[None]:
    """Assert that the block reads and writes only these `KeyedTable` partitions, temporarily corrupting the rest."""

    def list_other_partition_files() -> set[Path]:
        return {
            file
            for file in table.rglob("*.parquet")
            if int(file.parent.name.partition("=")[2]) not in partitions
        }

    original_contents = {
        file: file.read_bytes() for file in list_other_partition_files()
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert original_contents and list_other_partition_files() == set(original_contents)
