"""The command-line entry points, run in-process on the small invented export."""

from __future__ import annotations

import glob
import os

from golden import golden_frame

from blotter.cli import main


def test_batch_report_and_validate_commands(spark, scratch, capsys):
    export = os.path.join(scratch, "export")
    golden_frame(spark).write.parquet(export)
    assert main(["batch-report", export, os.path.join(scratch, "out")]) == 0
    assert sorted(os.listdir(os.path.join(scratch, "out"))) == [
        "_counts",
        "block",
        "domestic",
        "type",
        "year",
    ]
    assert main(["validate", export]) == 0
    assert "repeated_id" in capsys.readouterr().out


def test_publish_then_stream_once(spark, scratch):
    export = os.path.join(scratch, "export")
    golden_frame(spark).write.parquet(export)
    log = os.path.join(scratch, "log")
    assert main(["publish", export, "-", "--log", log]) == 0
    out = os.path.join(scratch, "rt")
    assert (
        main(["stream-domestic-type", "crime2k18", "type2k18", "--out", out, "--log", log, "--once"])
        == 0
    )
    for name, first_rows in (("domesticRT", ["TYPE,TOTAL NUM", "false,5", "true,4"]),
                             ("typeRT", ["TYPE,TOTAL NUM", "THEFT,5"])):
        (path,) = glob.glob(os.path.join(out, name, "*.csv"))
        with open(path, encoding="utf-8") as handle:
            assert handle.read().splitlines()[: len(first_rows)] == first_rows


def test_batch_report_from_csv_text(spark, scratch, capsys):
    from golden import GOLDEN_LINES

    from blotter.operators.records import incident_records
    from blotter.plans import batch_reports as br
    from blotter.sources.exports import read_export_text

    text_dir = os.path.join(scratch, "csv")
    os.makedirs(text_dir)
    with open(os.path.join(text_dir, "export.csv"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(GOLDEN_LINES) + "\n")
    lines = read_export_text(spark, text_dir)
    assert lines.select("line_no").distinct().count() == len(GOLDEN_LINES)
    assert [tuple(r) for r in br.incident_total(incident_records(lines)).collect()] == [(9,)]
    capsys.readouterr()
    options = ["--text", "--top", "1", "--offset", "1", "--exclude-year", "2015"]
    assert main(["batch-report", text_dir, os.path.join(scratch, "out"), *options]) == 0
    years = capsys.readouterr().out.split("\n\n")[0]
    assert "'2017'" in years and "2015" not in years and "'2016'" not in years
