from pathlib import Path
from shutil import copytree

from meterproof.llm.byte_bpe import encode_text
from meterproof.llm.cli import main
from meterproof.sources.workspace import Workspace
from tests.llm.corpora import collect_sorted, read_stored_rows


def test_run_writes_operator_output(spark, tiny_dir, out_dir):
    main(["run", "piece_ids", "--data", tiny_dir, "--out", out_dir])
    output_table = Workspace(spark, out_dir).table("piece_ids", "doc_id bigint")
    assert collect_sorted(output_table.read()) == sorted(
        read_stored_rows(tiny_dir, "documents", "doc_id")
    )


def test_audit_detects_truncated_replica(spark, tiny_dir, tmp_path, out_dir):
    primary = f"{tmp_path}/first copy"
    mirror = f"{tmp_path}/mirror"
    main(["archive", "--data", tiny_dir, "--out", primary])
    file = max(Path(copytree(primary, mirror)).iterdir())
    file.write_bytes(file.read_bytes()[:-1])
    main(["audit", f"file://{primary}", mirror, "--out", out_dir])
    findings = Workspace(spark, out_dir).table(
        "findings", "replica string, status string"
    )
    assert collect_sorted(findings.read().filter("status <> 'intact'")) == [
        (mirror, "unreadable")
    ]
