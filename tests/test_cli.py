"""Test that the CLI exposes each job's keyword arguments as command-line options."""

import json
from datetime import date

import pytest

from tagloom import catalog, cli
from tests.support import (
    cdc_message,
    cdc_feed_rows,
    run_log,
    collect_sorted_tuples,
    write_tables,
)


def parse(job, *options, source="in", target="out"):
    arguments = [job, f"--source={source}", f"--target={target}", *options]
    return cli.build_parser().parse_args(arguments)


def test_every_job_has_help(capsys):
    for name in catalog.jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.build_parser().parse_args([name, "--help"])
        assert name in capsys.readouterr().out


@pytest.mark.parametrize("options", [(), ("--run-date=yesterday",)])
def test_daily_job_requires_valid_run_date(capsys, options):
    with pytest.raises(SystemExit, match="2"):
        parse("age_tag_daily", *options)
    assert "--run-date" in capsys.readouterr().err.splitlines()[-1]


def test_date_dependent_stream_requires_either_date_or_follow():
    assert parse("user_tags_stream", "--follow").follow
    for options in [(), ("--year=2025", "--follow")]:
        with pytest.raises(SystemExit, match="2"):
            parse("user_tags_stream", *options)


def test_writes_result_of_job_without_outputs(spark, awkward_dir, tmp_path, capsys):
    result_df = cli.run(
        spark, parse("sku_dimension", "--show=2", source=awkward_dir, target=tmp_path)
    )
    stored_df = spark.read.parquet(str(tmp_path / "results" / "sku_dimension"))
    assert stored_df.count() == result_df.count() > 2
    assert capsys.readouterr().out.count("sku_dimension> {") == 2
    assert run_log(tmp_path)[0]["finished"]


def test_birthday_format_options_are_passed_to_job(spark, tmp_path):
    feed = cdc_feed_rows([cdc_message("user_info", {"id": 1, "birthday": -1}, 1)])
    source_dir = write_tables(tmp_path / "source", {"cdc_feed": feed})
    options = ("--birthdays-in-days", "--birthdays-before-1970")
    signs_df = cli.run(
        spark, parse("zodiac_tag_daily", *options, source=source_dir, target=tmp_path)
    )
    assert collect_sorted_tuples(signs_df) == [(1, date(1969, 12, 31), "摩羯座")]
