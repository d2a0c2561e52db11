import os

import pytest

from dwell.sources.logs import read_log_folder, read_log_folder_whole_files


@pytest.mark.parametrize("read", [read_log_folder, read_log_folder_whole_files])
def test_names_for_every_form_of_path(spark, tmp_path, monkeypatch, read):
    folder = tmp_path / "my logs" / "day+1"
    folder.mkdir(parents=True)
    (folder / "a b.jsonl").write_text("one\ntwo\n")
    monkeypatch.chdir(tmp_path)
    top = str(tmp_path)
    forms = {f"{top}/my logs": "day+1/a b.jsonl", f"{top}//my logs/": "day+1/a b.jsonl", f"{top}/./my logs": "day+1/a b.jsonl"}
    forms |= {f"{top}/my logs/day+1/a b.jsonl": "a b.jsonl", f"{top}/my logs/day*/*.jsonl": "a b.jsonl"}
    forms[os.path.relpath(f"{top}/my logs", spark._jvm.java.lang.System.getProperty("user.dir"))] = "day+1/a b.jsonl"
    for path, name in forms.items():
        rows = sorted((r.file_name, r.line_no, r.value) for r in read(spark, path).collect())
        assert rows == [(name, 1, "one"), (name, 2, "two")], path
