"""Stopping a job in the middle of a write, as the loss of its application would."""

from pathlib import Path

from stressledger.incremental import keyed_table


class Stopped(Exception):
    pass


def inject_write_failures(monkeypatch, *path_parts: str) -> None:
    """Let the first write to each matching stored folder leave a torn file behind and fail."""
    pending = set(path_parts)
    write_table = keyed_table.write_table

    def write_or_stop(rows, path):
        for part in [part for part in pending if part in path]:
            pending.remove(part)
            Path(path).mkdir(parents=True, exist_ok=True)
            Path(path, "part-torn.parquet").write_bytes(b"made up")
            raise Stopped(path)
        return write_table(rows, path)

    monkeypatch.setattr(keyed_table, "write_table", write_or_stop)
