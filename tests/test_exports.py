"""Exports of several tools, made up for the test, read as one feed."""

from __future__ import annotations

import datetime as dt

from alertlens import schemas
from alertlens.sources.exports import SourceExport, read_exports


def test_formats_columns_and_texts_survive(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'status,alert_id,note,ingested_at,batch_id,alert_type\n'
        'Open,A-1,ignored,2025-09-01 12:00:00.250000,7," padded, ""quoted""\nand broken "\n'
        '"",A-2,,2025-09-01 12:00:00,8,\n'
    )
    (tmp_path / "b.json").write_text(
        '{"batch_id": 9, "alert_id": "B-1", "severity": "", "extra": {"x": 1}, "ingested_at": "2025-09-01 12:00:00.000001"}\n'
        '{"batch_id": 9, "alert_type": "line\\nbreak", "ingested_at": "2025-09-01 12:00:00.000000", "source_system": "not this"}\n'
    )
    found = read_exports(spark, [SourceExport("Mail", str(tmp_path / "a.csv"), "csv"), SourceExport(None, str(tmp_path / "b.json"), "json")])
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in schemas.ALERT_FEED]
    rows = {(r.batch_id, r.alert_id): {k: v for k, v in r.asDict().items() if v is not None} for r in found.collect()}
    noon = dt.datetime(2025, 9, 1, 12)
    assert rows == {
        (7, "A-1"): {"alert_id": "A-1", "source_system": "Mail", "status": "Open", "alert_type": ' padded, "quoted"\nand broken ', "batch_id": 7, "ingested_at": noon.replace(microsecond=250000)},
        (8, "A-2"): {"alert_id": "A-2", "source_system": "Mail", "status": "", "batch_id": 8, "ingested_at": noon},
        (9, "B-1"): {"alert_id": "B-1", "severity": "", "batch_id": 9, "ingested_at": noon.replace(microsecond=1)},
        (9, None): {"alert_type": "line\nbreak", "batch_id": 9, "ingested_at": noon},
    }
    assert read_exports(spark, []).collect() == []
