"""Archived files: repeated archives copy only what differs, and damaged copies are found."""

from pathlib import Path

from ordermart.plans.publication import verify_publication
from ordermart.sinks.archive import archive_files, file_digests
from ordermart.specs import DATASETS

FILES = {"orders/a b.csv": b"1,2\n", "orders/day=1%2F2/x.csv": b"", "reviews/r.CSV": b"\x00\xff" * 50, "sellers/s.csv": b"s"}


def write(folder: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def content(folder: Path) -> dict[str, bytes]:
    return {str(p.relative_to(folder)): p.read_bytes() for p in folder.rglob("*") if p.is_file() and p.suffix != ".crc"}


def test_a_repeated_archive_copies_only_files_that_differ(spark, tmp_path):
    source, target = tmp_path / "in put", tmp_path / "out"
    write(source, FILES)
    first = archive_files(spark, str(source), str(target), prefix="raw").collect()
    assert {r["key"]: (r["bytes"], r["copied"]) for r in first} == {f"raw/{k}": (len(v), True) for k, v in FILES.items()}
    assert content(target) == FILES

    times = {name: (target / name).stat().st_mtime_ns for name in FILES}
    assert not any(r["copied"] for r in archive_files(spark, str(source), str(target)).collect())
    assert times == {name: (target / name).stat().st_mtime_ns for name in FILES}

    # A stopped copy, a damaged one of the same length, and a new file.
    write(target, {"reviews/r.CSV": b"\x00", "sellers/s.csv": b"t"})
    write(source, {"orders/new.csv": b"n"})
    again = archive_files(spark, str(source), str(target)).collect()
    assert {r["key"] for r in again if r["copied"]} == {"reviews/r.CSV", "sellers/s.csv", "orders/new.csv"}
    assert content(target) == content(source)


def test_damaged_lost_and_stray_copies_are_found(spark, tmp_path):
    source, target, report = tmp_path / "source", tmp_path / "target", str(tmp_path / "report")
    write(source, FILES)
    write(target, {**FILES, "reviews/r.CSV": b"\x01" * 100, "orders/stray.csv": b"", "other/x": b"x"})
    (target / "sellers/s.csv").unlink()
    before = content(source), content(target)
    got = {r[0]: tuple(r)[1:] for r in verify_publication(spark, str(source), str(target), report).collect()}
    expected = dict.fromkeys(DATASETS, (0, 0, 0, 0, 0)) | {
        "orders": (2, 2, 0, 0, 1), "reviews": (1, 0, 1, 0, 0), "sellers": (1, 0, 0, 1, 0), "other": (0, 0, 0, 0, 1),
    }
    assert got == expected
    listed = {r["key"]: r["state"] for r in spark.read.parquet(report).where("state <> 'intact'").collect()}
    assert listed == {
        "reviews/r.CSV": "altered", "sellers/s.csv": "missing", "orders/stray.csv": "unexpected", "other/x": "unexpected",
    }
    assert (content(source), content(target)) == before


def test_folders_are_listed_by_tasks_and_hidden_files_are_left_out(spark, tmp_path, monkeypatch):
    names = [f"orders/day={n}/part {n}.csv" for n in range(60)]
    write(tmp_path, dict.fromkeys([*names, "orders/_SUCCESS", ".hidden/x.csv", "top.CSV", "notes.txt"], b"x"))
    # Spark's file index would gather the status of every file in the driver.
    monkeypatch.setattr(type(spark.range(1)), "inputFiles", None)
    got = [r["key"] for r in file_digests(spark, str(tmp_path), "*.{csv,tsv}").collect()]
    assert sorted(got) == sorted([*names, "top.CSV"])
