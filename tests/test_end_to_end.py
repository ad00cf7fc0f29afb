"""The whole chain as one application: a stopped run continues and ends in the same state."""

import pytest

from ordermart.plans import end_to_end
from ordermart.plans.journal import StageJournal, fingerprint
from ordermart.sinks.fs import list_names
from ordermart.sinks.versions import read_committed


def test_journal_counts_only_stages_of_the_same_inputs(spark, tmp_path):
    path, calls = str(tmp_path / "journal"), []
    for inputs, stages in (("a", "xy"), ("a", "xyz"), ("b", "x"), ("b", "x")):
        journal = StageJournal(spark, path, inputs)
        for stage in stages:
            journal.run(stage, lambda: calls.append(inputs + stage))
    assert calls == ["ax", "ay", "az", "bx"]
    journal.finish()
    StageJournal(spark, path, "b").run("x", lambda: calls.append("again"))
    assert calls[-1] == "again"


def test_fingerprint_follows_names_and_contents(spark, tmp_path):
    (tmp_path / "in").mkdir()
    seen = set()
    for name, content in (("a", "1"), ("b", "1"), ("b", "12")):
        (tmp_path / "in" / name).write_text(content)
        seen.add(fingerprint(spark, [str(tmp_path / "in")]))
        assert fingerprint(spark, [str(tmp_path / "in")]) in seen
    assert len(seen) == 3


def test_stopped_run_continues_after_its_last_finished_stage(spark, data_dir, tmp_path, monkeypatch):
    source = f"{data_dir}/sf0.001"

    def run(name):
        folders = [str(tmp_path / name / part) for part in ("run", "warehouse", "published")]
        return end_to_end.run_end_to_end(spark, source, *folders, load=True, publish=True).collect()

    def refuse(*_):
        raise RuntimeError("stopped")

    whole = run("whole")
    with monkeypatch.context() as patch:
        patch.setattr(end_to_end, "refresh_star_schema", refuse)
        with pytest.raises(RuntimeError, match="stopped"):
            run("stopped")
    assert list_names(spark, str(tmp_path / "stopped" / "published")) == []
    with monkeypatch.context() as patch:
        patch.setattr(end_to_end, "raw_to_processed", refuse)
        patch.setattr(end_to_end, "load_operational", refuse)
        assert run("stopped") == whole
    assert [whole[0]["overall_status"], sum(whole[0][1:])] == ["WARNING", 9]

    def fact(name):
        return sorted(map(repr, read_committed(spark, str(tmp_path / name / "warehouse/star"))["fact_order_item"].collect()))

    assert fact("stopped") == fact("whole") != []
