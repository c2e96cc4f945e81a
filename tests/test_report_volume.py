"""Tests for shuffle and output volume when publishing assessment reports. All schools and marks are synthetic."""

import gzip
import json
import re
from pathlib import Path

from rollbook.plans.publishing import reports
from rollbook.plans.publishing.jobs import assessment_report
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize
from tests.support import read_json_documents, collect_sorted_rows
from tests.test_assessment import programme


def test_charts_use_one_shuffle_and_documents_do_not_shuffle_unpacked_bands(
    spark, small_data, monkeypatch, capsys
):
    monkeypatch.setattr(
        reports, "materialize", lambda df: df.explain("formatted") or materialize(df)
    )
    documents_df = reports.documents(Tables(spark, small_data))
    assert len(re.findall(r"\) Exchange", capsys.readouterr().out)) == 1
    documents_df.explain("formatted")
    assert not re.search(r"\) Exchange\nInput.*bands#", capsys.readouterr().out)


def test_reports_for_many_schools_are_gzipped_unless_compression_is_disabled(
    spark, made_up, out_dir
):
    def publish(mark, **options):
        tables = programme((1, 10, mark)) | {
            "schools": [{"sid": sid, "bid": 3} for sid in range(1, 5002)]
        }
        report_df = assessment_report(spark, made_up(**tables), out_dir, **options)
        return collect_sorted_rows(
            report_df.where("level = 'school' AND section = 'baseline'"), "band", "pct"
        )

    def read_gzipped_bands():
        files = Path(out_dir).rglob("part-*.json.gz")
        lines = (
            line
            for file in files
            for line in gzip.decompress(file.read_bytes()).splitlines()
        )
        return [json.loads(line)["baseline"][0]["bands"] for line in lines]

    assert publish("0") == [("0", 100)]
    assert read_gzipped_bands() == [[{"band": "0", "pct": 100}]] * 4
    assert publish("0.15", programme=1) == [("4", 100)]
    assert read_gzipped_bands() == [[{"band": "4", "pct": 100}]] * 4
    assert publish("0", programme=1, compression="none") == [("0", 100)]
    assert read_gzipped_bands() == [] and len(read_json_documents(out_dir)) == 4
