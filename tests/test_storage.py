"""Stored folders that several runs write at once."""

from __future__ import annotations

from ballotscope.sources import storage


def test_of_two_folders_for_one_name_only_the_first_is_read(spark, tmp_path, monkeypatch):
    root, find_fs = str(tmp_path / "table"), storage._fs
    late, seen = [spark.range(3)], []

    class Shared:
        """The file system, on which another run stores the same part between two steps of the first one."""

        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def exists(self, path):
            found = self.fs.exists(path)
            if late and "/part" in str(path):
                storage.add_subfolder(late.pop(), root, "part", [])
            return found

        def rename(self, old, new):
            done = self.fs.rename(old, new)
            seen.append(spark.read.parquet(f"{root}/part").count())
            return done

    monkeypatch.setattr(storage, "_fs", lambda *where: (find_fs(*where)[0], Shared(find_fs(*where)[1])))
    assert storage.add_subfolder(spark.range(3), root, "part", []) == ["part"]
    # The other run's folder takes the name, the first run's one lands inside it and is taken out again.
    assert seen == [3, 3, 3]
