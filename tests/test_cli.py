"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from forecourt.cli import build_parser, main
from forecourt.jobs import JOBS
from tests.helpers import write_gzip


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for job in (job for jobs in JOBS.values() for job in jobs):
        with pytest.raises(SystemExit):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_as_parameter_types():
    command = ["monthly_insights_backfill", "in", "out", "--month-ends", "2023-02-28"]
    assert build_parser().parse_args(command).month_ends == [date(2023, 2, 28)]


def test_job_that_writes_output_requires_output_path():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["deal_insights", "in"])


def test_save_option_writes_and_prints_result(awkward, tmp_path, capsys):
    main(["insights_preview", awkward.dir, "--rows", "3", "--save", str(tmp_path)])
    assert awkward.spark.read.parquet(str(tmp_path)).count() == 3
    assert "deal" in capsys.readouterr().out


def test_load_feed_prints_outcomes(spark, tmp_path, capsys):
    # The second line is deliberately malformed so that it is rejected.
    write_gzip(tmp_path / "feed" / "ads.gz", [json.dumps({"uniqueId": "a"}), "{"])
    main(["load_feed", f"{tmp_path}/feed", f"{tmp_path}/load"])
    stdout = capsys.readouterr().out
    assert "loaded" in stdout and "malformed" in stdout
