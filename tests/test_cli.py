"""The command line runs a report over a data folder."""

from lakeloom import cli


def test_report_from_the_command_line(spark, small_root, capsys):
    cli.main(["report", "spend_by_period", small_root, "--rows", "2"])
    out = capsys.readouterr().out
    assert "payment_year" in out and "total_amount" in out
