"""End-to-end CLI tests, from landing files to a report. The malformed records are synthetic."""

from pathlib import Path

import pytest

from stayflow.cli import main
from stayflow.commands import COMMANDS
from stayflow.feeds import BOOKINGS, PAYMENTS
from stayflow.queries import QUERIES
from tests.builders import day, write_landing_file, list_visible_names
from tests.compare import assert_rows_equal

COMMAND_NAMES = [command.__name__.replace("_", "-") for command in COMMANDS]


@pytest.fixture
def stayflow(spark, tmp_path_factory):
    """Return a CLI runner. If ``result`` is true, the runner returns the DataFrame written to ``--output``."""

    def run_command(*arguments, result=True):
        output_path = str(tmp_path_factory.mktemp("cli") / "result")
        main(
            [*map(str, arguments), *(["--output", output_path] if result else [])],
            spark,
        )
        return spark.read.parquet(output_path) if result else None

    return run_command


def test_daily_workflow_from_landing_to_report(stayflow, landing, tmp_path):
    dates = "2026-03-01,2026-03-05,2026-03-07"
    write_landing_file(
        landing,
        BOOKINGS,
        1,
        f"B1,L1,G1,{dates},2,200",
        f"B2,L1,G1,{dates},99,300",
        f"B3,L1,G1,{dates},2,abc",
    )
    write_landing_file(landing, PAYMENTS, 1, "P1,B1,150,Card")
    root = tmp_path / "rentals"
    tables_dir = tmp_path / "tables"
    config_path = tmp_path / "rentals.toml"
    config_path.write_text(
        f'targets.root = "{root}"\nfeeds.payments = {{}}\nfeeds.bookings.rules.crowd = "no_of_guests > 50"'
    )
    listings_dir = Path(root, "warehouse", "dimensions", "listings")
    listings_dir.mkdir(parents=True)
    (listings_dir / "first.csv").write_text("header\nL1,H1\n")

    assert_rows_equal(
        stayflow("malformed", landing).select("record_no", "unparsable_columns"),
        [(4, "price")],
    )
    report_df = stayflow("run", landing, "--config", config_path).drop("archive_name")
    assert_rows_equal(
        report_df, [("bookings", day(1), 3, 2, 1), ("payments", day(1), 1, 0, 1)]
    )
    assert list_visible_names(landing) == []
    assert_rows_equal(
        stayflow("reconcile", "--config", config_path).select("status"), [("ok",)] * 5
    )
    assert_rows_equal(
        stayflow("reconcile", "--feed-tables", "--config", config_path).select(
            "status"
        ),
        [("ok",)] * 5,
    )
    assert_rows_equal(
        stayflow("sql", "SELECT paymentId FROM Payments", "--root", root), [("P1",)]
    )
    assert_rows_equal(
        stayflow("release", "--config", config_path).select("outcome"),
        [("refused",)] * 2,
    )

    stayflow("rebuild", "bookings", "--config", config_path)
    statement = "SELECT bookingId, hostId FROM Booking JOIN Listings USING (listingId)"
    assert_rows_equal(stayflow("sql", statement, "--root", root), [("B1", "H1")])

    stayflow("refresh-tables", landing, tables_dir, "--root", root, result=False)
    balances_df = stayflow("query", "paid_vs_booked", tables_dir).select(
        "booking_id", "balance"
    )
    assert_rows_equal(balances_df, [("B1", 50.0), ("B2", 300.0)])


def test_fail_if_exits_when_rows_match_condition(stayflow, landing, capsys):
    write_landing_file(landing, PAYMENTS, 1)
    (landing / "payments-2026-03-02.csv").write_text(
        "payment_id,booking_id,payment_method,amount\n"
    )
    stayflow("headers", landing, "--fail-if", "status = 'mismatch'", result=False)
    with pytest.raises(SystemExit, match="status <> 'ok': 1"):
        stayflow("headers", landing, "--fail-if", "status <> 'ok'")
    assert "payments-2026-03-02.csv" in capsys.readouterr().out


def test_every_query_is_listed_with_a_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_every_command_and_query_is_documented():
    docs_text = (
        Path(__file__).parents[1].joinpath("docs", "queries.md").read_text("utf-8")
    )
    assert [
        name for name in (*COMMAND_NAMES, *QUERIES) if f"`{name}`" not in docs_text
    ] == []


@pytest.mark.parametrize("command", COMMAND_NAMES)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: stayflow {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("run landing", "say where to write"),
        ("load refunds landing --root out", "unknown feed 'refunds'"),
        ("run landing --root out --days 2026-02-30", "invalid fromisoformat value"),
        ("run landing --config absent.toml", "absent.toml"),
    ],
)
def test_invalid_arguments_exit_before_spark_starts(capsys, arguments, complaint):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err
