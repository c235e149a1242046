"""Reading files that grow between runs."""

import os
import random

import pytest
from pyarrow import fs

from tickflow.sources import growing


@pytest.mark.parametrize("seed", range(40))
def test_splits_hold_every_line_once(tmp_path, monkeypatch, seed):
    rng = random.Random(seed)
    monkeypatch.setattr(growing, "BLOCK", rng.choice([1, 3, 8, 64]))
    lines = [bytes(rng.choices(b"abc", k=rng.choice([0, 0, 1, 5, 30]))) for _ in range(rng.randint(0, 30))]
    content = b"".join(line + b"\n" for line in lines)
    path, size = f"{tmp_path}/log", rng.choice([1, 2, 7, 20, 1000])
    with open(path, "wb") as file:
        file.write(content + b"unfinished"[:rng.randint(0, 10)])
    reader = growing.GrowingLines({"path": str(tmp_path), "splitBytes": str(size)}).streamReader(None)
    end = reader.latestOffset()
    assert end == {path: len(content)}
    start = {path: len(b"".join(line + b"\n" for line in lines[:len(lines) // 2]))}
    for begin, want in (({}, lines), (start, lines[len(lines) // 2:]), (end, [])):
        rows = [row for split in reader.partitions(begin, end) for batch in reader.read(split) for row in batch.to_pylist()]
        assert [row["line"].encode() for row in rows] == want
    assert len({(row["split"], row["number"]) for row in rows}) == len(rows)


def test_paths_and_uris_name_the_same_file(tmp_path):
    for path in (str(tmp_path), f"file://{tmp_path}"):
        store, name = growing.opened(path)
        assert (type(store), name) == (fs.LocalFileSystem, str(tmp_path))
