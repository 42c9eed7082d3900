"""Tests for parsing the TOML deployment config."""

from pathlib import Path

import pytest

from stayflow.config import Config, read_config
from stayflow.feeds import BOOKINGS, FEEDS
from stayflow.operators.rules import Rule

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "rentals.toml"


@pytest.fixture
def parse(tmp_path):
    def parse_config(text):
        (tmp_path / "config.toml").write_text(text)
        return read_config(tmp_path / "config.toml")

    return parse_config


def test_example_config_parses_as_documented():
    config = read_config(EXAMPLE_CONFIG_PATH)
    targets = config.targets(state="/elsewhere")
    assert (targets.warehouse, targets.archive) == (
        "/data/rentals/warehouse",
        "/data/cold/rentals",
    )
    assert (targets.state, targets.database, targets.connector) == (
        "/elsewhere",
        "rentals",
        None,
    )
    assert config.feed("bookings").rules == (
        *BOOKINGS.rules,
        Rule("crowd", "no_of_guests > 50"),
    )
    assert config.feeds[1:] == FEEDS[1:]


def test_empty_config_defaults_to_all_feeds_and_no_targets(parse):
    assert parse("") == Config()
    assert Config().targets() is None


def test_connector_resolves_table_per_feed_and_omits_options_from_repr(parse):
    # The password is a dummy value.
    config = parse(
        '[connector]\nsource = "jdbc"\noptions = { dbtable = "dw.{feed}", password = "not-a-real-one" }'
    )
    targets = config.targets(root="/data")
    assert (
        targets.connector.options_for("reviews", "Reviews")["dbtable"] == "dw.reviews"
    )
    assert "not-a-real-one" not in repr(targets)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[target]", "unknown section 'target'"),
        ('[targets]\narchiv = "/a"', "unknown target 'archiv'"),
        ('[targets]\narchive = "/a"', "need a root"),
        ("[feeds.booking]", "unknown feed 'booking'"),
        ("[feeds.bookings]\nrule = {}", "unknown setting of bookings"),
        ('[connector]\nsource = "jdbc"', "a source and options"),
        (
            '[connector]\nsource = "jdbc"\noptions = { dbtable = "one_for_all" }',
            "must name the table",
        ),
    ],
)
def test_invalid_config_raises_value_error(parse, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse(text).targets()
