import pytest

from reelspark.cli import discover_plans, build_parser, main
from tests.support import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("reelspark.cli.build_session", lambda: spark)


def test_every_plan_is_a_documented_command():
    parser = build_parser()
    for name, plan in discover_plans().items():
        assert plan.__doc__
        assert parser.parse_args([name, "folder"]).run is plan


def test_prints_sorted_report(odd_dir, capsys):
    options = ["--year", "2023", "--order-by", "month_num:desc", "--show", "1"]
    main(["monthly_stats", odd_dir, *options])
    output = capsys.readouterr().out
    assert "December" in output and "November" not in output


def test_stored_tables_can_be_listed_and_shown(odd_dir, target, capsys):
    main(["movie_feed_load", odd_dir, "--target", target, "--show", "0"])
    main(["show", target])
    main(["show", target, "--table", "feed_rejects", "--show", "100"])
    output = capsys.readouterr().out
    assert "feed_movies" in output and "broken_quoting" in output


def test_invalid_parameter_exits_with_error_message(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["users_by_subscription", odd_dir, "--plan", "gold"])
    assert "unknown plan 'gold'" in capsys.readouterr().err
